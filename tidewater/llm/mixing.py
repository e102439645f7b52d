"""Mixing sources to target weights with exact quotas.

Every source is cut into blocks of documents by hash.  A source's target is met by drawing its blocks in a
permuted order, a second time once all are drawn; blocks that would overshoot it are left out.  A tree of multivariate hypergeometric draws splits the block
quotas of all sources between the halves of the output shards, and so on down to single shards; each shard then
takes the next blocks of each source.  So shards differ in composition only as random samples do, their totals are
exact, and every choice follows from the seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import read_documents, stage

if TYPE_CHECKING:
    import pyarrow as pa

WEIGHTS = (5.0, 2.0, 1.0)
BLOCKS = 1024
WORD = r"[^ \t-\r]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words each source gives: ``share`` of all words by weight, at most ``most`` times its own size.

    What a full source cannot take is shared among the others by weight until none is above its limit.
    """
    targets, left, open_sources = [0.0] * len(sizes), share * sum(sizes), list(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to ``quotas``, rows differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    half = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.concatenate([split_quotas(half, left, rng), split_quotas(quotas - half, shards - left, rng)])


def draw_blocks(blocks: pa.Table, most: int) -> pa.Table:
    """Draw the blocks of one source (block, words, place, target), each up to ``most`` times, to meet its target.

    They come in the order of ``place``, round after round.  A block that doesn't fit is left out, and the next ones
    may fit.  At last one more block is drawn if the sum comes nearer to the target with it.
    """
    import pyarrow as pa

    rows = sorted(zip(*(blocks[c].to_pylist() for c in ("place", "block", "words")), strict=True))
    left, drawn, skipped = (blocks["target"][0].as_py() if rows else 0.0), [], []
    if left > 0:
        for _ in range(most):
            for _, block, words in rows:
                if words <= left:
                    drawn.append(block)
                    left -= words
                else:
                    skipped.append((words, block))
        if skipped and min(skipped)[0] < 2 * left:
            drawn.append(min(skipped)[1])
    source = pa.array([blocks["source"][0].as_py()] * len(drawn), pa.string())
    return pa.table({"source": source, "block": pa.array(drawn, pa.int32()), "draw": pa.array(range(len(drawn)), pa.int32())})


def mix(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    shards: int | None = None,
    seed: int = 42,
    blocks: int = BLOCKS,
) -> DataFrame:
    """The documents with their part in the mix.

    Sources, by code point and null last, take the ``weights`` in turn.  Adds a struct ``mix``: size (words),
    source_size, target (its source's) and shards, the output shards that hold the document, one entry per copy.
    There are as many shards as shuffle partitions unless ``shards`` says otherwise.  Null texts have no words.  One
    row per source passes through the driver; blocks and documents never do.
    """
    spark = documents.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col("source").cast("string").alias("source"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(blocks)).cast("int").alias("block"),
    )
    sized = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), key.alias("own"))
    table = stage(sized.groupBy("own.source", "own.block").agg(F.sum("own.size").alias("words")), "source-blocks")

    totals = {r.source: r.words for r in table.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = source_targets([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], share, most)
    rows = [(s, int(totals[s]), float(t)) for s, t in zip(names, targets, strict=True)]
    # Staged, the small tables have a known size, so the planner can tell whether to broadcast them.
    wanted = stage(spark.createDataFrame(rows, "name string, source_size long, target double"), "source-targets")

    permuted = table.withColumn("place", F.xxhash64(F.lit(seed), "source", "block")).join(wanted, F.col("source").eqNullSafe(F.col("name")))
    permuted = permuted.select("source", "block", "words", "place", "target")
    drawn = permuted.groupBy("source").applyInArrow(lambda blocks: draw_blocks(blocks, most), "source string, block int, draw int")
    draws = stage(drawn, "block-draws")

    counts = {r.source: r["count"] for r in draws.groupBy("source").count().collect()}
    quotas = np.array([counts.get(s, 0) for s in names], np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0) if names else np.zeros((shards, 0))
    bounds = spark.createDataFrame([(s, ends[:, i].tolist()) for i, s in enumerate(names)], "name string, ends array<long>")
    placed = draws.join(bounds, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "block", F.size(F.filter("ends", lambda e: e <= F.col("draw"))).alias("shard")
    )
    placed = stage(placed.groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")), "placed-blocks")

    joined = sized.join(wanted, F.col("own.source").eqNullSafe(F.col("name")), "left").join(
        placed, F.col("own.source").eqNullSafe(F.col("source")) & (F.col("own.block") == F.col("block")), "left"
    )
    none = F.array().cast("array<int>")
    part = F.struct(F.col("own.size"), "source_size", "target", F.coalesce("shards", none).alias("shards"))
    return joined.select("document", part.alias("mix"))


def mixed_documents(mixed: DataFrame, shards: int | None = None, seed: int = 42) -> DataFrame:
    """The mix itself: every document once per copy, in its shard's partition and shuffled there."""
    shards = shards or int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = mixed.select("document", F.explode("mix.shards").alias("shard"))
    return rows.repartitionById(shards, "shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "shard", "document.doc_id")).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of a data folder the standard mix takes."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return mix(documents).select(
        "document.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.shards")).alias("taken")
    )
