"""Near-duplicate documents by SimHash, with pivot distance tables.

A fingerprint holds, bit by bit, the majority over the hashes of a text's word shingles.  Documents link when
their fingerprints differ in at most ``max_bits`` bits, and linked documents form groups.

Only distinct fingerprints are compared, so a large group of copies is one row.  The Hamming distances of each
fingerprint to a fixed set of pivots are computed once.  Distances obey the triangle inequality: if any pivot is
more than ``max_bits`` farther from one fingerprint than from another, the two cannot link, and the pair is
discarded; the survivors are verified bit by bit.  Pairs are proposed by equal bytes: two fingerprints that differ
in at most two bits agree in at least six of their eight bytes, so no link is lost and no cross join is needed.
A fingerprint has a bounded number of neighbours, so the links grow with the number of distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shared import ASCII_LOWER, read_documents, stage, use_small_batches, utf8_texts

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS = 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text as an unsigned 64-bit integer; zero for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, the fingerprint of each whole text, as a signed long with the same bits, and text_hash, which tells texts apart."""
    import pyarrow as pa

    use_small_batches(documents.sparkSession)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in utf8_texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)], names=["doc_id", "print", "text_hash"])

    text = F.col("text").cast("string")
    columns = documents.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("text_hash"))
    return columns.mapInArrow(hash_texts, "doc_id long, print long, text_hash long")


def pivot_distances(fingerprint: Column, pivots: int = PIVOTS) -> Column:
    """Hamming distances to the pivots, which are hashes of the numbers from 0."""
    return F.array(*[F.bit_count(fingerprint.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("tinyint") for i in range(pivots)])


def links(prints: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints in column ``print`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7")
    masks = []
    for changed in combinations(range(8), max_bits):
        mask = ((1 << 64) - 1) ^ sum(0xFF << (8 * i) for i in changed)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    table = prints.select("print").distinct().select("print", pivot_distances(F.col("print"), pivots).alias("far"))
    table = stage(table, "pivot-distances")
    keys = F.array(*[F.struct(F.lit(i).alias("m"), F.col("print").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(masks)])
    proposed = table.select("print", "far", F.explode(keys).alias("key")).select("key.m", "key.k", "print", "far")
    a, b = proposed.alias("a"), proposed.alias("b")
    near_pivots = F.forall(F.zip_with("a.far", "b.far", lambda x, y: F.abs(x - y)), lambda d: d <= max_bits)
    bits = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    same_key = (F.col("a.k") == F.col("b.k")) & (F.col("a.m") == F.col("b.m"))
    # The planner judges the proposals by the small files of the table they are made from, and would broadcast them all.
    pairs = a.join(b.hint("merge"), same_key & (F.col("a.print") < F.col("b.print")) & near_pivots & (bits <= max_bits))
    return pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct()


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, pivots: int = PIVOTS
) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links reach.

    Texts without words, null texts included, share fingerprint zero.  Repeated rows link to each other.  A null
    doc_id gets a row, but names no component unless every document of it has none.
    """
    return _grouped(documents, shingle_words, max_bits, pivots).drop("text_hash")


def _grouped(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """The near duplicates with the text_hash of each row."""
    prints = stage(fingerprints(documents, shingle_words), "fingerprints")
    groups = stage(connected_components(links(prints, max_bits, pivots)), "fingerprint-groups")
    # A group's name is its smallest fingerprint; a fingerprint without links is its own group.
    # These tables grow with the documents, so they are merged: a broadcast would pass them through the driver.
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    named = classes.join(groups.withColumnRenamed("node", "print").hint("merge"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = stage(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "first-documents")
    named = named.join(smallest.hint("merge"), "component").select(F.col("print").alias("p"), "component_id")
    named = stage(named, "fingerprint-classes")
    return prints.join(named.hint("merge"), F.col("print") == F.col("p")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"
    )


def group_representatives(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id of their group.

    Rows without a doc_id stay, and rows that repeat a kept doc_id stay together.
    """
    others = _grouped(documents).where("doc_id != component_id")
    others = others.select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_text"))
    # A doc_id can have other texts, which stay.
    same_text = F.xxhash64(documents["text"].cast("string")) == F.col("dropped_text")
    return documents.join(others, (documents["doc_id"] == F.col("dropped_id")) & same_text, "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a data folder."""
    return near_duplicates(read_documents(spark, data_dir))
