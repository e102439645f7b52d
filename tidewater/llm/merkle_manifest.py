"""A Merkle manifest of a corpus, and proofs that single documents belong to it.

Every document is a leaf: the SHA-256 of its fields.  The leaves of a language, in order of doc_id, are hashed in runs
of eight, level by level, up to one digest; the languages' digests are hashed up to the root in the same way.  Who
knows the root can check one document with the few digests beside its path, and needs no other document.

The manifest is a store of records that name the children of a digest.  A proof is found by descent from the root:
the octal digits of a leaf's place among its leaves select the next child, the children not selected belong to the
proof, and the path is turned round at the end.  Trees are cut into blocks of 4096 nodes with the four levels above
them, and the blocks' tops form the next blocks.  So no task sees more than a block, and the number of passes grows
with the logarithm of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tidewater.llm.shared import number_in_order, stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
LEVELS = 4
BLOCK = FANOUT**LEVELS
_STEP = StructType().add("left", StringType()).add("right", StringType())


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of a document's fields; each is ``-`` if null, else its length in bytes, a colon and its value."""

    def encoded(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    columns = [F.col(name) if name != "text" or text is None else text for name in FIELDS]
    return F.sha2(F.concat(*map(encoded, columns)), 256)


def _height(size: int) -> int:
    """Levels of a block above its nodes, in a tree of ``size`` nodes: enough for a single top, ``LEVELS`` at most."""
    levels = 0
    while levels < LEVELS and size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


@dataclass
class Forest:
    """Hash trees by name, in passes from the leaves up: the nodes of each pass, and the records above them."""

    nodes: list[DataFrame] = field(default_factory=list)  # tree, rank, size, digest
    records: list[DataFrame] = field(default_factory=list)  # tree, block, size, digest, children, top

    def tops(self) -> DataFrame:
        """tree and digest, the single node at the top."""
        return self.records[-1].where("top").select("tree", "digest")


def _block_records(table):
    """The records of one block of nodes; its top comes last, without children if it is a leaf itself."""
    import pyarrow as pa

    table = table.sort_by("rank")
    digests, size = table["digest"].to_pylist(), table["size"][0].as_py()
    parents, children = [], []
    for _ in range(_height(size)):
        runs = [digests[i : i + FANOUT] for i in range(0, len(digests), FANOUT)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        parents += digests
        children += runs
    if not parents:
        parents, children = digests, [None]
    n = len(parents)
    return pa.table(
        {
            "tree": pa.array([table["tree"][0].as_py()] * n, pa.string()),
            "block": pa.array([table["rank"][0].as_py() // BLOCK] * n, pa.int64()),
            "size": pa.array([-(-size // BLOCK)] * n, pa.int64()),
            "digest": pa.array(parents, pa.string()),
            "children": pa.array(children, pa.list_(pa.string())),
            "top": pa.array([False] * (n - 1) + [True]),
        }
    )


def _grow(leaves: DataFrame) -> Forest:
    """Hash the leaves (tree, rank, size, digest) of every tree up to one node."""
    forest, nodes = Forest(), leaves
    schema = "tree string, block long, size long, digest string, children array<string>, top boolean"
    while True:
        blocks = nodes.select("tree", "rank", "size", "digest").groupBy("tree", F.expr(f"rank div {BLOCK}"))
        records = stage(blocks.applyInArrow(_block_records, schema), "manifest-records")
        forest.nodes.append(nodes)
        forest.records.append(records)
        nodes = records.where("top").select("tree", F.col("block").alias("rank"), "size", "digest")
        if nodes.where("size > 1").isEmpty():
            return forest


_FOUND = StructType().add("subroot", StringType()).add("proof", ArrayType(_STEP))


def _find_proofs(requests, records):
    """Descend from a block's top to each requested node; the digests beside the path and those above are its proof."""
    import pyarrow as pa

    children, top, subroot, above = {}, None, None, []
    columns = (records[name].to_pylist() for name in ("digest", "children", "top", "subroot", "proof"))
    for digest, run, is_top, tree_top, proof in zip(*columns, strict=True):
        if proof is not None:
            subroot, above = tree_top, [(step["left"], step["right"]) for step in proof]
        elif run:
            children[digest] = run
        if is_top:
            top = digest
    height = _height(requests["size"][0].as_py()) if requests.num_rows else 0
    lefts, rights, ends = [], [], [0]
    for rank in requests["rank"].to_pylist():
        node, path = top, []
        for level in reversed(range(height)):
            run, digit = children[node], (rank >> (FANOUT_BITS * level)) % FANOUT
            path.append(("".join(run[:digit]), "".join(run[digit + 1 :])))
            node = run[digit]
        path.reverse()
        for left, right in (*path, *above):
            lefts.append(left)
            rights.append(right)
        ends.append(len(lefts))
    steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], names=["left", "right"])
    found = requests.append_column("subroot", pa.array([subroot] * requests.num_rows, pa.string()))
    return found.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))


def _prove(forest: Forest, above: DataFrame) -> DataFrame:
    """The leaves of a forest with subroot and proof.

    ``above`` (tree, subroot, proof) goes on from the trees' tops: what to call subroot, and the rest of every proof.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for nodes, records in zip(reversed(forest.nodes), reversed(forest.records), strict=True):
        records = records.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
        pairs = nodes.groupBy("tree", F.expr(f"rank div {BLOCK}")).cogroup(records)
        found = pairs.applyInArrow(_find_proofs, StructType(nodes.schema.fields + _FOUND.fields))
        above = found.select("tree", F.col("rank").alias("block"), "subroot", "proof")
    return found


@dataclass
class Manifest:
    """The hash trees of a corpus: one for each language, and one over these."""

    documents: Forest
    languages: Forest
    root: str | None

    def proofs(self) -> DataFrame:
        """Every leaf with the columns kept beside it, subroot (its language's digest) and proof.

        A proof has one step per level, from the leaf up: the digests left and right of the path, concatenated.
        """
        nothing = [F.lit(None).cast("string").alias("subroot"), F.array().cast(ArrayType(_STEP)).alias("proof")]
        root = self.languages.records[0].sparkSession.range(1).select(F.lit("").alias("tree"), *nothing)
        languages = _prove(self.languages, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof")
        return _prove(self.documents, languages).withColumnRenamed("digest", "leaf").drop("tree", "rank", "size")


def build_manifest(documents: DataFrame, **kept: Column) -> Manifest:
    """Build the manifest of all documents; ``kept`` columns, by name, stay beside the leaves.

    Leaves ascend by doc_id, nulls first, and rows that repeat a doc_id by their digests.  Languages ascend by name,
    null first.  Without documents there is no root.
    """
    # A null language's tree is the one whose name has no "=".
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = documents.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest"), *[c.alias(n) for n, c in kept.items()]
    )
    trees = _grow(number_in_order(stage(leaves, "manifest-leaves"), "tree", ["doc_id", "digest"]))
    names = trees.tops().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    languages = _grow(number_in_order(names, "tree", ["name"]))
    top = languages.tops().first()
    return Manifest(trees, languages, top and top["digest"])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def audit(documents: DataFrame, received: str) -> DataFrame:
    """Check received texts against the manifest of the documents.

    ``received`` names the column with the text that arrived, which may differ from ``text``.  Returns doc_id, leaf,
    subroot, root, proof_sha256 (of the proof's digests in a row), folded_root (from what arrived) and verified, which
    says whether that is the root.
    """
    manifest = build_manifest(documents, received_leaf=leaf_digest(F.col(received)))
    digests = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    checked = manifest.proofs().select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(digests, 256).alias("proof_sha256"), fold(F.col("received_leaf"), F.col("proof")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
