"""Late-data routing: which rows a watermarked stream would drop or flag.

A stream's watermark is the largest event time seen so far minus a delay.
These batch operators apply that rule per row, in arrival order, so they give
the exact set a stream advancing its watermark after every message would
route aside; a stream that advances it once per micro-batch drops a subset.
The running maximum over the global arrival order is computed in buckets (:mod:`tidewater.operators.ordered`), never in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.rides import event_time, kind_rank, seconds_between


def with_watermark_at_row(
    df: DataFrame, offset: str, time_col: str, delay: str, out: str = "watermark"
) -> DataFrame:
    """Add ``out``: the largest ``time_col`` among rows of a lower ``offset`` minus ``delay`` (null for none)."""
    scanned = ordered.prior_max(df, [offset], ordered.number_bucket(offset, 100_000), time_col, "_seen")
    return scanned.withColumn(out, F.col("_seen") - F.expr(f"INTERVAL {delay}")).drop("_seen")


def late_window_rows(
    df: DataFrame, offset: str, time_col: str, window: str, delay: str
) -> DataFrame:
    """Rows whose tumbling window had closed (window end <= watermark) when they arrived."""
    marked = with_watermark_at_row(df, offset, time_col, delay).withColumn("_w", F.window(time_col, window))
    return marked.where(F.col("_w.end") <= F.col("watermark"))


def late_clicks(clicks: DataFrame, delay: str = "200 milliseconds", window: str = "15 seconds") -> DataFrame:
    """Decoded clicks a watermarked 15 s window count would drop, in msg_offset order."""
    late = late_window_rows(clicks, "msg_offset", "click_time", window, delay)
    return late.select("msg_offset", F.col("_w.start").alias("window_start"), "page", "msg_time")


def late_payments(payments: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Parsed payments whose hour had closed behind the watermark, in msg_offset order."""
    late = late_window_rows(payments, "msg_offset", "payment_time", "1 hour", delay)
    return late.select("msg_offset", "account_id", F.col("_w.start").alias("log_ts"), "amount")


def late_ride_events(rides: DataFrame, delay: str = "100 seconds") -> DataFrame:
    """Ride events at or behind the ride stream's watermark, with how far behind they were.

    Arrival order is arrival_time, then ride_id, then START before END; rows
    without a kind or an event time are skipped.  lag_s is the newest event
    time seen before the row minus the row's own event time.
    """
    timed = rides.select(
        "ride_id", "is_start", "arrival_time", event_time().alias("event_time"), kind_rank().alias("_kind")
    ).where(F.col("event_time").isNotNull())
    order = ["arrival_time", "ride_id", "_kind", "event_time"]
    scanned = ordered.prior_max(ordered.in_ranges(timed, order), order, F.col("_range"), "event_time", "_seen")
    late = scanned.where(F.col("event_time") <= F.col("_seen") - F.expr(f"INTERVAL {delay}"))
    return late.select(
        "ride_id", "is_start", "event_time", "arrival_time",
        seconds_between("_seen", "event_time").alias("lag_s"),
    )
