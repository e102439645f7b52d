"""Working shifts of drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered


def driver_shifts(trips: DataFrame, pause: str = "2 hours") -> DataFrame:
    """One row per shift: a driver's trips without more than ``pause`` between a start and all earlier ends.

    ``trips`` has driver_id, ride_id, start_time, end_time and total_fare, none ending before it starts.  busy_s counts
    the seconds with at least one trip under way.  The scans cut a driver's trips into days, so a driver with a large
    share of all trips is not one task, and a shift may have any length.
    """
    order = ["start_time", "ride_id"]
    day = lambda: ordered.time_bucket("start_time", 86_400)
    # How far the driver's earlier trips reach decides whether a shift begins, and which seconds are new.
    seen = ordered.prior_max(trips, order, day(), "end_time", "reach", keys=["driver_id"])
    begins = F.when(F.col("start_time") <= F.col("reach") + F.expr(f"INTERVAL {pause}"), 0).otherwise(1)
    numbered = ordered.running_sum(seen, ["driver_id"], order, day(), begins, "shift")
    fresh = F.unix_micros("end_time") - F.greatest(F.unix_micros("start_time"), F.coalesce(F.unix_micros("reach"), F.unix_micros("start_time")))
    return (
        numbered.groupBy("driver_id", "shift")
        .agg(
            F.min("start_time").alias("shift_start"), F.max("end_time").alias("shift_end"), F.count(F.lit(1)).alias("trips"),
            (F.sum(F.greatest(fresh, F.lit(0))) / F.lit(1e6)).alias("busy_s"),
            F.round(F.coalesce(F.sum(F.col("total_fare").cast("double")), F.lit(0.0)), 2).alias("revenue"),
        )
        .drop("shift")
    )
