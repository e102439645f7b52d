"""How many rides are under way, and who drives which taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered


def peak_in_progress(rides: DataFrame) -> DataFrame:
    """Per hour with a start or an end, the largest number of rides under way at one instant, and the first such instant.

    ``rides`` has start_time and end_time; a ride is under way from its start up to, but not including, its end.  The
    changes at each instant are added up first, then counted along time in spans of a minute, so a busy hour spreads
    over sixty tasks and what earlier spans leave under way is carried along.
    """
    change = F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change"))
    ))
    changes = rides.where("end_time > start_time").select(change).groupBy("at").agg(F.sum("change").alias("change"))
    counted = ordered.running_sum(changes, [], ["at"], ordered.time_bucket("at", 60), "change", "under_way")
    per_hour = counted.groupBy(F.date_trunc("hour", "at").alias("hour_start")).agg(
        F.max(F.struct(F.col("under_way").alias("rides"), (-F.unix_micros("at")).alias("earlier"), F.col("at").alias("at"))).alias("most"),
        F.min(F.struct(F.col("at").alias("at"), (F.col("under_way") - F.col("change")).alias("rides"))).alias("first"),
    )
    # What is under way when the hour begins stays until the hour's first change.
    from_start = (F.col("first.at") > F.col("hour_start")) & (F.col("first.rides") >= F.col("most.rides"))
    return per_hour.select(
        "hour_start",
        F.when(from_start, F.col("first.rides")).otherwise(F.col("most.rides")).alias("peak"),
        F.when(from_start, F.col("hour_start")).otherwise(F.col("most.at")).alias("peak_time"),
    )


def driver_periods(rides: DataFrame) -> DataFrame:
    """Each taxi's history as periods of consecutive rides by one driver, numbered from 1.

    Only START rows with a start time count, in order of start time, ride and driver; repeated rows change nothing.
    The scans cut a taxi's history into days, so a taxi with very many rides is not one task.
    """
    order = ["start_time", "ride_id", "driver_id"]
    starts = rides.where("is_start and start_time is not null").select("taxi_id", *order).distinct()
    day = lambda: ordered.time_bucket("start_time", 86_400)
    before = ordered.previous_row(starts, ["taxi_id"], order, day(), ["driver_id"])
    new = F.when(F.col("prev_driver_id") == F.col("driver_id"), 0).otherwise(1)
    numbered = ordered.running_sum(before, ["taxi_id"], order, day(), new, "period")
    # Two rows of one ride can lie in one period; a ride's rows meet before rides are counted.
    per_ride = numbered.groupBy("taxi_id", "period", "driver_id", "ride_id").agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    return per_ride.groupBy("taxi_id", "period", "driver_id").agg(
        F.min("first").alias("first_start"), F.max("last").alias("last_start"), F.count(F.lit(1)).alias("rides")
    )
