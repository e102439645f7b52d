"""Operators over ride events (two per ride: START and END).

A START row carries the ride's start time and an epoch-0 end time; an END row
carries both times.  Both kinds carry all four coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geo
from tidewater.operators import ordered

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id", "arrival_time",
]


def event_time() -> Column:
    """Start time for START rows, end time for END rows, null when the kind is null."""
    return F.when(F.col("is_start"), F.col("start_time")).when(~F.col("is_start"), F.col("end_time"))


def kind_rank() -> Column:
    """0 for START, 1 for END, 2 for a null kind: START before END before unknown."""
    return F.when(F.col("is_start"), F.lit(0)).when(~F.col("is_start"), F.lit(1)).otherwise(F.lit(2))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in seconds as DOUBLE, at microsecond precision."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def cleanse(rides: DataFrame) -> DataFrame:
    """Rows whose start and end both lie in the city box; all columns unchanged."""
    return rides.where(geo.ride_in_city())


def running_ride_count(rides: DataFrame) -> DataFrame:
    """One row per event with the driver's running number of events in arrival order.

    Arrival order is arrival_time, then ride_id, then START before END before
    a null kind.  A finished ride counts twice.  The scan is split into spans
    of arrival time, so a driver holding a large share of rows is not one task.
    """
    keyed = rides.select("driver_id", "ride_id", "is_start", "arrival_time", kind_rank().alias("_kind"))
    counted = ordered.running_count(
        keyed,
        keys=["driver_id"],
        order=["arrival_time", "ride_id", "_kind"],
        bucket=ordered.time_bucket("arrival_time"),
        out="ride_count",
    )
    return counted.select("driver_id", "ride_id", "is_start", "arrival_time", "ride_count")


def driver_totals(rides: DataFrame) -> DataFrame:
    """Final number of events per driver (the last running count)."""
    return rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("ride_count"))


def event_order(rides: DataFrame) -> DataFrame:
    """Events numbered per driver in event-time order, START before END on ties.

    Order: event time ascending with nulls last, then START, END, null kind,
    then ride_id, then arrival_time.
    """
    keyed = rides.select(
        "ride_id", "is_start", "driver_id", "arrival_time",
        event_time().alias("event_time"),
        event_time().isNull().alias("_et_null"),
        kind_rank().alias("_kind"),
    )
    numbered = ordered.running_count(
        keyed,
        keys=["driver_id"],
        order=["_et_null", "event_time", "_kind", "ride_id", "arrival_time"],
        bucket=F.coalesce(ordered.time_bucket("event_time"), F.lit(2**62)),  # no event time: last
        out="driver_seq",
    )
    return numbered.select("ride_id", "is_start", "event_time", "driver_id", "driver_seq")


def ride_summary(rides: DataFrame) -> DataFrame:
    """One row per ride_id: first START time, last END time and what else the reports need.

    A single aggregation with map-side partial aggregation, so repeated rows
    and busy drivers cost nothing extra.
    """
    is_start = F.col("is_start")
    is_end = ~F.col("is_start")
    return rides.groupBy("ride_id").agg(
        F.min(F.when(is_start, F.col("start_time"))).alias("first_start"),
        F.max(F.when(is_end, F.col("end_time"))).alias("last_end"),
        F.min(F.when(is_end, F.col("end_time"))).alias("first_end"),
        F.max(F.when(is_end, F.lit(True))).alias("has_end"),
        F.min("driver_id").alias("min_driver_id"),
        F.max(F.when(is_start, F.col("passenger_cnt"))).alias("start_passenger_cnt"),
    )


def completed_rides(rides: DataFrame) -> DataFrame:
    """Rides with a START (non-null start time) and an END.

    start_time is the earliest START time, end_time the latest END time,
    duration_s their difference in seconds (negative when the END is stamped
    earlier), driver_id the smallest driver among the ride's rows.
    """
    s = ride_summary(rides)
    return s.where(F.col("first_start").isNotNull() & F.col("has_end")).select(
        "ride_id",
        F.col("min_driver_id").alias("driver_id"),
        F.col("first_start").alias("start_time"),
        F.col("last_end").alias("end_time"),
        seconds_between("last_end", "first_start").alias("duration_s"),
        "start_passenger_cnt",
    )


def long_ride_alerts(rides: DataFrame, timeout: str = "2 hours") -> DataFrame:
    """Rides with no END at or before (first START time + timeout).

    Arrival order does not matter: an END stamped before the start cancels,
    an END at exactly the timeout cancels, a missing END alerts.  Rows with a
    null kind are ignored.  driver_id is the smallest driver among the START
    rows that carry the first start time.  One aggregation per ride_id.
    """
    is_start = F.col("is_start") & F.col("start_time").isNotNull()
    per_ride = rides.groupBy("ride_id").agg(
        F.min(F.when(is_start, F.struct("start_time", "driver_id"))).alias("first"),
        F.min(F.when(~F.col("is_start"), F.col("end_time"))).alias("first_end"),
    )
    deadline = F.col("first.start_time") + F.expr(f"INTERVAL {timeout}")
    return per_ride.where(
        F.col("first").isNotNull() & (F.col("first_end").isNull() | (F.col("first_end") > deadline))
    ).select("ride_id", F.col("first.start_time").alias("start_time"), F.col("first.driver_id").alias("driver_id"))


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per driver per UTC day of the ride's start."""
    return alerts.groupBy("driver_id", F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))


def distinct_events(rides: DataFrame) -> DataFrame:
    """One copy of each distinct row (null equals null, NaN equals NaN)."""
    return rides.distinct()


def repeated_events(rides: DataFrame) -> DataFrame:
    """Distinct rows received more than once, with their number of copies."""
    return (
        rides.groupBy(*RIDE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("ride_id", "is_start", "driver_id", "arrival_time", "copies")
    )


def _bad_coordinate() -> Column:
    cols = ["start_lon", "start_lat", "end_lon", "end_lat"]
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull() | F.isnan(c)
    return bad


def quarantine_reason() -> Column:
    """The first validation rule a ride event breaks, or null when it is clean."""
    return (
        F.when(F.col("is_start").isNull(), F.lit("null_flag"))
        .when(F.col("start_time").isNull(), F.lit("null_time"))
        .when(_bad_coordinate(), F.lit("bad_coordinate"))
        .when(~F.col("is_start") & (F.col("end_time") < F.col("start_time")), F.lit("end_before_start"))
    )


def with_quarantine_reason(rides: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule the row breaks, null when clean."""
    return rides.withColumn("reason", quarantine_reason())


def quarantined(rides: DataFrame) -> DataFrame:
    """Rejected rows with their reason: ride_id, is_start, arrival_time, reason."""
    return (
        with_quarantine_reason(rides)
        .where(F.col("reason").isNotNull())
        .select("ride_id", "is_start", "arrival_time", "reason")
    )


def hourly_activity(rides: DataFrame) -> DataFrame:
    """Per UTC hour of event time: distinct active drivers and distinct rides started."""
    timed = rides.select(
        "ride_id", "driver_id", "is_start", F.date_trunc("hour", event_time()).alias("hour_start")
    ).where(F.col("hour_start").isNotNull())
    return timed.groupBy("hour_start").agg(
        F.count_distinct("driver_id").alias("active_drivers"),
        F.count_distinct(F.when(F.col("is_start"), F.col("ride_id"))).alias("rides_started"),
    )


# Of a driver's events the largest by these columns is the latest; ties in time go to END over START.
LATEST_EVENT = ["last_event", "ended", "ride_id", "arrival_time", "taxi_id", "lon", "lat"]


def latest_events(rides: DataFrame) -> DataFrame:
    """driver_id and the driver's latest event: its time, whether it ended the ride, and where it happened.

    Rows without a kind or an event time are skipped.
    """
    at = lambda start, end: F.when(F.col("is_start"), F.col(start)).otherwise(F.col(end))
    events = rides.select(
        "driver_id", event_time().alias("last_event"), (~F.col("is_start")).alias("ended"), "ride_id", "arrival_time", "taxi_id",
        at("start_lon", "end_lon").alias("lon"), at("start_lat", "end_lat").alias("lat"),
    ).where("last_event is not null")
    return events.groupBy("driver_id").agg(F.max(F.struct(*LATEST_EVENT)).alias("latest")).select("driver_id", "latest.*")


def fleet_status(latest: DataFrame) -> DataFrame:
    """What a driver's latest event says: on a ride or free, in which taxi, and where."""
    return latest.select("driver_id", "last_event", (~F.col("ended")).alias("on_ride"), "ride_id", "taxi_id", "lon", "lat")
