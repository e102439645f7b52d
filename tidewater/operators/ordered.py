"""Prefix scans over an order, without sending a group or the whole table to one task.

Several jobs ask, for every row, about the rows that come before it in some
order: the running count of a driver's events, the latest event time seen
before a fare arrived (a watermark), the previous transaction of an account.
A plain ``Window.partitionBy(key).orderBy(...)`` sends a whole key to one task,
and a window without ``partitionBy`` sends the whole table to one task.  Both
break down when one key holds a large share of the rows.

The scans here cut the order into buckets with fixed bounds instead, ten
minutes of event time for instance, so a row's bucket follows from the row
alone:

1. Each (bucket, keys) is summarised (sum, maximum or last row) from the few
   columns that takes; map-side aggregation keeps this small.
2. What all earlier buckets of the same keys hold becomes one more row, which
   goes in front of the bucket's own rows.
3. One window partitioned by (bucket, keys) then gives every row its prefix.

The rows themselves are shuffled once.  A busy key is spread over as many
tasks as it has buckets.  Without keys, a whole span of time would be one task,
however many rows arrive in it; such scans take ranges of the order instead
(:func:`in_ranges`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.session import materialize

ROWS_PER_RANGE = 100_000

_B = "_scan_bucket"
_OWN = "_scan_own"  # false for the row that stands for all earlier buckets, which sorts first


def time_bucket(column: str | Column, seconds: int = 600) -> Column:
    """Bucket number of a timestamp: spans of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(column) / F.lit(seconds * 1_000_000))


def number_bucket(column: str | Column, size: int = 1_000_000) -> Column:
    """Bucket number of an integer, such as a message offset: spans of ``size`` values."""
    column = F.col(column) if isinstance(column, str) else column
    return F.floor(column / F.lit(size))


def _earlier(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)


def _scan(rows: DataFrame, carried: DataFrame, keys: Sequence[str], order: Sequence[str], prefixes) -> DataFrame:
    """Put the ``carried`` rows in front of their buckets, add the columns ``prefixes(window)`` and drop them again."""
    both = rows.withColumn(_OWN, F.lit(True)).unionByName(carried.withColumn(_OWN, F.lit(False)), allowMissingColumns=True)
    window = Window.partitionBy(_B, *keys).orderBy(_OWN, *order)
    return both.withColumns(prefixes(window)).where(_OWN).drop(_B, _OWN)


def running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, sums: dict[str, str | Column]
) -> DataFrame:
    """Add each name in ``sums``: the sum of its value over rows with the same keys up to and including this one.

    ``order`` columns are sorted ascending with nulls first; rows that tie on
    every order column are taken in an arbitrary order.  ``bucket`` must never
    fall along that order.  Null values add 0.
    """
    values = {f"_val_{out}": F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0)) for out, value in sums.items()}
    rows = df.withColumn(_B, bucket).withColumns(values)
    held = rows.groupBy(_B, *keys).agg(*[F.sum(v).alias(v) for v in values])
    carried = held.select(_B, *keys, *[F.sum(v).over(_earlier(keys)).alias(v) for v in values]).where(F.col(next(iter(values))).isNotNull())
    to_here = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _scan(rows, carried, keys, order, lambda w: {out: F.sum(f"_val_{out}").over(to_here(w)) for out in sums}).drop(*values)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str | Column, out: str
) -> DataFrame:
    """Add ``out``, one running sum as in :func:`running_sums`."""
    return running_sums(df, keys, order, bucket, {out: value})


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the number of rows with the same keys up to and including this one.

    As :func:`running_sum`; rows that tie on every order column get
    consecutive counts in an arbitrary order.
    """
    return running_sum(df, keys, order, bucket, F.lit(1).cast("long"), out)


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with ``_range``, a bucket number for scans without keys, where times can't bound a bucket.

    Ranges of the whole order hold about as many rows each, even if all rows have the same time.  They follow from a
    sample, so the rows are fixed before a scan reads them twice.  The number of ranges follows from the number of rows:
    many small ranges spread evenly over the tasks of a scan.
    """
    ranges = 1 + df.count() // ROWS_PER_RANGE
    return materialize(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id().cast("long")))


def prior_max(
    df: DataFrame, order: Sequence[str], bucket: Column, value: str, out: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before this one.

    Null when no earlier row (with the same keys) has a non-null value.  Rows
    that tie on every order column are taken in an arbitrary order, so one of
    two exact copies sees the other.  ``bucket`` must never fall along the order.
    """
    rows = df.withColumn(_B, bucket).withColumn("_val", F.col(value))
    largest = rows.groupBy(_B, *keys).agg(F.max("_val").alias("_max"))
    carried = largest.select(_B, *keys, F.max("_max").over(_earlier(keys)).alias("_val")).where("_val IS NOT NULL")
    return _scan(
        rows, carried, keys, order, lambda w: {out: F.max("_val").over(w.rowsBetween(Window.unboundedPreceding, -1))}
    ).drop("_val")


def previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, cols: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the values of the previous row with the same keys.

    All null for the first row of a key.  ``order`` must be a total order
    within a key for the result to be deterministic, and ``bucket`` must never
    fall along it.
    """
    rows = df.withColumn(_B, bucket).withColumn("_row", F.struct(*cols))
    position = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], "_row")
    last = rows.groupBy(_B, *keys).agg(F.max(position).alias("_last"))
    before = F.lag("_last._row").over(Window.partitionBy(*keys).orderBy(_B))
    carried = last.select(_B, *keys, before.alias("_row")).where("_row IS NOT NULL")
    found = _scan(rows, carried, keys, order, lambda w: {"_prev": F.lag("_row").over(w)})
    return found.withColumns({prefix + c: F.col("_prev")[c] for c in cols}).drop("_row", "_prev")
