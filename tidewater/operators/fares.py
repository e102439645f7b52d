"""Operators over fares: current versions, hourly tips and late-fare routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered

FARE_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare", "arrival_time",
]

# Arrival order of the fare feed, with the remaining columns as a final tie-break.
FARE_ARRIVAL_ORDER = [
    "arrival_time", "ride_id", "start_time", "taxi_id", "driver_id", "payment_type", "tip", "tolls", "total_fare",
]


def current_fares(fares: DataFrame) -> DataFrame:
    """One fare per ride: the latest arrival, ties to the larger total fare.

    A single aggregation by ride_id; a later correction replaces an earlier
    fare and exact repeats change nothing.  Versions that also tie on the
    total are told apart by the remaining columns, largest first, a null
    counting as lowest, so the pick is always the same.
    """
    latest = F.max(
        F.struct(
            F.col("arrival_time").alias("_a"),
            F.col("total_fare").alias("_t"),
            *[F.col(c).alias(c) for c in FARE_COLUMNS if c not in ("ride_id",)],
        )
    )
    return fares.groupBy("ride_id").agg(latest.alias("_f")).select(
        "ride_id", *[F.col(f"_f.{c}").alias(c) for c in FARE_COLUMNS if c != "ride_id"]
    )


def fare_corrections(fares: DataFrame) -> DataFrame:
    """Rides sent in more than one version (exact copies count once).

    first_total and latest_total are the total fares of the earliest and the
    latest arriving version; ties go to the larger total.
    """
    versions = fares.distinct()
    return (
        versions.groupBy("ride_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(F.struct(F.col("arrival_time").alias("a"), (-F.col("total_fare")).alias("neg"))).alias("_first"),
            F.max(F.struct(F.col("arrival_time").alias("a"), F.col("total_fare").alias("t"))).alias("_latest"),
        )
        .where(F.col("versions") >= 2)
        .select("ride_id", "versions", (-F.col("_first.neg")).alias("first_total"), F.col("_latest.t").alias("latest_total"))
    )


def driver_daily_summary(fares: DataFrame) -> DataFrame:
    """Per driver and UTC day of the current fares: rides, fare total and tip total."""
    cur = current_fares(fares)
    return cur.groupBy("driver_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.round(F.sum(F.col("total_fare").cast("double")), 2).alias("fare_total"),
        F.round(F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)), 2).alias("tip_total"),
    )


def payment_type_hourly_revenue(fares: DataFrame) -> DataFrame:
    """Current fares and their revenue per payment type (as stored) per UTC hour."""
    cur = current_fares(fares)
    return cur.groupBy(F.date_trunc("hour", "start_time").alias("hour_start"), "payment_type").agg(
        F.count(F.lit(1)).alias("fares"),
        F.round(F.sum(F.col("total_fare").cast("double")), 2).alias("revenue"),
    )


def _tip_sum():
    return F.round(F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)), 2)


def hourly_tips(fares: DataFrame) -> DataFrame:
    """Tip sum per driver per event-time hour over every fare, labelled by the hour's end."""
    return (
        fares.groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
        .agg(_tip_sum().alias("tip_sum"))
        .select(F.col("w.end").alias("window_end"), "driver_id", "tip_sum")
    )


def tag_late_fares(fares: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Add ``is_late``: start_time at or before the watermark of earlier arrivals.

    The watermark at a fare is the largest start_time among the fares that
    arrived before it, minus ``delay``; the first fare is never late.  The
    scan over the global arrival order runs in ranges of about as many fares
    (see :mod:`tidewater.operators.ordered`), however many arrive at once.
    """
    ranges = ordered.in_ranges(fares, FARE_ARRIVAL_ORDER)
    scanned = ordered.prior_max(ranges, FARE_ARRIVAL_ORDER, F.col("_range"), "start_time", "_seen").drop("_range")
    watermark = F.col("_seen") - F.expr(f"INTERVAL {delay}")
    return scanned.withColumn("is_late", F.coalesce(F.col("start_time") <= watermark, F.lit(False))).drop("_seen")


def late_fares(fares: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Fares at or behind the watermark of earlier arrivals, every column as stored."""
    return tag_late_fares(fares, delay).where("is_late").select(*FARE_COLUMNS)


def hourly_tips_on_time(tagged: DataFrame) -> DataFrame:
    """Per driver and hour over on-time fares: window_ts = hour end - 1 ms, tip_sum."""
    return (
        tagged.where(~F.col("is_late"))
        .groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
        .agg(_tip_sum().alias("tip_sum"))
        .select("driver_id", (F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND")).alias("window_ts"), "tip_sum")
    )


def hourly_top_driver(hourly: DataFrame) -> DataFrame:
    """Per hour the driver with the largest tip sum, ties to the lowest driver id.

    An aggregation by hour (partial and final), so the pick stays parallel.
    """
    best = F.min(F.struct((-F.col("tip_sum")).alias("neg"), F.col("driver_id").alias("d")))
    return hourly.groupBy("window_ts").agg(best.alias("_b")).select(
        "window_ts", F.col("_b.d").alias("driver_id"), (-F.col("_b.neg")).alias("tip_sum")
    )


def running_max_tips(hourly: DataFrame, key: str = "driver_id", time_col: str = "window_ts") -> DataFrame:
    """Best hourly result so far per ``key``, one row per hourly result in time order.

    On a tie the earlier hour stays the best.  A key has at most one row per
    hour of data, so the per-key window is bounded by the time span.  With
    ``key`` set to the hour column instead, the same step keeps the best
    driver of each hour.
    """
    w = Window.partitionBy(key).orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_time = hourly.schema[time_col].dataType.typeName() == "timestamp"
    earlier_first = -F.unix_micros(time_col) if is_time else -F.col(time_col)
    best = F.max(F.struct(F.col("tip_sum").alias("t"), earlier_first.alias("neg_ts"), F.col(time_col).alias("ts")))
    return hourly.withColumn("_best", best.over(w)).select(
        key,
        F.col(time_col).alias(f"input_{time_col}"),
        F.col("_best.ts").alias(time_col),
        F.col("_best.t").alias("tip_sum"),
    )
