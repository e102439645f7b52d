"""How long a watermark must wait for late rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered

SHARES = (100, 1000, 10_000)


def lateness_ms(rows: DataFrame, seen: str, time: str) -> DataFrame:
    """behind_ms: whole milliseconds that a row is behind the largest event time before it; null for the first row."""
    return rows.select(F.floor((F.unix_micros(seen) - F.unix_micros(time)) / 1000).alias("behind_ms"))


def watermark_delays(behind: DataFrame, shares: Sequence[int] = SHARES) -> DataFrame:
    """Per feed and share, the smallest delay in milliseconds with which at most one in so many rows is late.

    ``behind`` has feed and behind_ms.  Rows are late when they are at least the delay behind.  Rows are counted by
    lateness first, and the counts added up from the latest rows on, in spans of a minute.
    """
    totals = behind.groupBy("feed").agg(F.count(F.lit(1)).alias("total_rows"))
    counts = behind.where("behind_ms >= 0").groupBy("feed", (-F.col("behind_ms")).alias("ahead_ms")).agg(F.count(F.lit(1)).alias("rows"))
    late = ordered.running_sum(counts, ["feed"], ["ahead_ms"], ordered.number_bucket("ahead_ms", 60_000), "rows", "late_rows")
    wanted = totals.withColumn("one_in", F.explode(F.array(*map(F.lit, shares))))
    # The least late of the rows that are too many: the delay must be longer than that.
    too_many = F.col("late_rows") * F.col("one_in") > F.col("total_rows")
    first = F.max(F.when(too_many, F.struct(-F.col("ahead_ms"), F.col("late_rows") - F.col("rows"))))
    # The few wanted rows go to the counts, so that no task gets all counts of a feed.
    found = late.join(F.broadcast(wanted), "feed").groupBy("feed", "one_in").agg(first.alias("first"), F.max("late_rows").alias("all_late"))
    return wanted.join(found, ["feed", "one_in"], "left").select(
        "feed", "one_in", "total_rows",
        F.coalesce(F.col("first.col1") + 1, F.lit(0)).cast("long").alias("delay_ms"),
        F.coalesce("first.col2", "all_late", F.lit(0)).cast("long").alias("late_rows"),
    )
