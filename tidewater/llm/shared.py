"""Helpers the corpus operators share: staged tables, Arrow batches and words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import new_folder
from tidewater.tables import read_table

# Texts can be very long, so fewer rows than Spark's default go into one Arrow batch.
ROWS_PER_BATCH = 1000

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes | str) -> int:
        self[word] = number = len(self)
        return number


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This fixes its rows for every later reader, cuts the lineage, and outlives lost executors.
    The files stay, as results read them lazily; clear the checkpoint folder between runs.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_in_order(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add rank, a row's place from 0 among the rows with the same ``key``, and size, the number of these rows.

    The rows are cut into ranges by key and order, nulls first, so a key that holds a third of them spreads over many
    tasks; only the number of rows that each range has of each key meets in a window.
    """
    in_ranges = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # The upper bits of a place are its range.
    placed = stage(in_ranges.withColumn("place", F.monotonically_increasing_id()), "ordered-rows")
    pieces = placed.groupBy(F.col(key).alias("of_key"), F.shiftright("place", 33).alias("range")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")
    )
    same_key = Window.partitionBy("of_key")
    up_to = same_key.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.select(
        "of_key", "range", (F.sum("n").over(up_to) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(same_key).alias("size")
    )
    here = F.col(key).eqNullSafe(F.col("of_key")) & (F.shiftright("place", 33) == F.col("range"))
    return placed.join(pieces, here).withColumn("rank", F.col("place") + F.col("shift")).drop("of_key", "range", "shift", "place")


def use_small_batches(spark: SparkSession) -> None:
    """Bound the memory of one Arrow batch of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, data_dir, "documents")


def utf8_texts(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; null counts as empty.

    ``bytes.split`` and ``bytes.strip`` treat exactly the six ASCII white-space characters as space.
    """
    import pyarrow as pa

    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
