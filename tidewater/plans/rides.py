"""Jobs over the ride-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formats import iso_instant, null_text, shortest_decimal
from tidewater.operators import capacity, lateness
from tidewater.operators import rides as ride_ops
from tidewater.tables import read_table


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


def ride_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of events per driver, one row per event in arrival order."""
    return ride_ops.running_ride_count(_rides(spark, data_dir))


def driver_ride_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final number of events per driver."""
    return ride_ops.driver_totals(_rides(spark, data_dir))


def ride_cleansing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose start and end both lie in the city box."""
    return ride_ops.cleanse(_rides(spark, data_dir))


def long_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with no END within two hours of their start."""
    return ride_ops.long_ride_alerts(_rides(spark, data_dir))


def long_ride_alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-ride alerts per driver per UTC day."""
    return ride_ops.daily_alert_counts(long_rides_job(spark, data_dir))


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ride with both a START and an END: driver, start, end, duration."""
    return ride_ops.completed_rides(_rides(spark, data_dir)).drop("start_passenger_cnt")


def ride_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in event-time order, START before END on ties, numbered per driver."""
    return ride_ops.event_order(_rides(spark, data_dir))


def ride_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct event row."""
    return ride_ops.distinct_events(_rides(spark, data_dir))


def duplicate_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows received more than once, with their number of copies."""
    return ride_ops.repeated_events(_rides(spark, data_dir))


def ride_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events no ride job can use, each with the first rule it breaks."""
    return ride_ops.quarantined(_rides(spark, data_dir))


def late_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events behind the ride stream's 100 s watermark."""
    return lateness.late_ride_events(_rides(spark, data_dir))


def driver_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: active drivers and rides started."""
    return ride_ops.hourly_activity(_rides(spark, data_dir))


def ride_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completed ride durations by hour of day."""
    done = ride_ops.completed_rides(_rides(spark, data_dir))
    return done.groupBy(F.hour("start_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("duration_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("duration_s", 0.9, accuracy).alias("p90_s"),
    )


def ride_lines(rides: DataFrame) -> DataFrame:
    """Ride events in the feed's print format, one comma-joined line per row."""
    kind = F.when(F.col("is_start"), F.lit("START")).when(~F.col("is_start"), F.lit("END"))
    fields = [
        F.col("ride_id").cast("string"),
        kind,
        iso_instant("start_time"),
        iso_instant("end_time"),
        shortest_decimal("start_lon"),
        shortest_decimal("start_lat"),
        shortest_decimal("end_lon"),
        shortest_decimal("end_lat"),
        F.col("passenger_cnt").cast("string"),
        F.col("taxi_id").cast("string"),
        F.col("driver_id").cast("string"),
    ]
    return rides.select(F.concat_ws(",", *[null_text(f) for f in fields]).alias("value"))


def ride_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event as a text line in the feed's print format."""
    return ride_lines(_rides(spark, data_dir))


def peak_rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the largest number of rides under way at one moment, and when it was reached."""
    return capacity.peak_in_progress(completed_rides(spark, data_dir))


def taxi_driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who had which taxi when."""
    return capacity.driver_periods(_rides(spark, data_dir))


# DuckDB statements of what the ride jobs return, over views named after the tables.

KIND_RANK_SQL = "CASE WHEN is_start THEN 0 WHEN NOT is_start THEN 1 ELSE 2 END"
EVENT_TIME_SQL = "CASE WHEN is_start THEN start_time WHEN NOT is_start THEN end_time END"

LONG_RIDES_JOB_SQL = """
WITH s AS (
  SELECT ride_id, MIN(start_time) AS s FROM ride_events
  WHERE is_start AND start_time IS NOT NULL GROUP BY ride_id
), d AS (
  SELECT r.ride_id, MIN(r.driver_id) AS driver_id FROM ride_events r JOIN s
    ON r.ride_id = s.ride_id AND r.is_start AND r.start_time = s.s GROUP BY r.ride_id
), e AS (
  SELECT ride_id, MIN(end_time) AS first_end FROM ride_events WHERE NOT is_start GROUP BY ride_id
)
SELECT s.ride_id, s.s AS start_time, d.driver_id
FROM s JOIN d USING (ride_id) LEFT JOIN e USING (ride_id)
WHERE e.first_end IS NULL OR e.first_end > s.s + INTERVAL 2 HOUR
"""

LONG_RIDE_ALERTS_DAILY_SQL = f"""
WITH a AS ({LONG_RIDES_JOB_SQL})
SELECT driver_id, CAST(start_time AS DATE) AS day, COUNT(*) AS alerts FROM a GROUP BY ALL
"""

RIDE_COUNT_JOB_SQL = f"""
SELECT driver_id, ride_id, is_start, arrival_time,
  COUNT(*) OVER (PARTITION BY driver_id ORDER BY arrival_time, ride_id, {KIND_RANK_SQL}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ride_count
FROM ride_events
"""

DRIVER_RIDE_TOTALS_SQL = "SELECT driver_id, COUNT(*) AS ride_count FROM ride_events GROUP BY driver_id"

RIDE_CLEANSING_JOB_SQL = """
SELECT * FROM ride_events
WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0
  AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0
  AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
  AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
  AND NOT isnan(start_lon) AND NOT isnan(end_lon) AND NOT isnan(start_lat) AND NOT isnan(end_lat)
"""

COMPLETED_RIDES_SQL = """
SELECT ride_id, driver_id, start_time, end_time,
  (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s
FROM (
  SELECT ride_id, MIN(driver_id) AS driver_id,
    MIN(start_time) FILTER (WHERE is_start) AS start_time,
    MAX(end_time) FILTER (WHERE NOT is_start) AS end_time,
    COUNT(*) FILTER (WHERE NOT is_start) AS ends
  FROM ride_events GROUP BY ride_id
) WHERE start_time IS NOT NULL AND ends > 0
"""

RIDE_EVENT_ORDER_SQL = f"""
SELECT ride_id, is_start, {EVENT_TIME_SQL} AS event_time, driver_id,
  COUNT(*) OVER (PARTITION BY driver_id
    ORDER BY {EVENT_TIME_SQL} ASC NULLS LAST, {KIND_RANK_SQL}, ride_id, arrival_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS driver_seq
FROM ride_events
"""

RIDE_EVENTS_DEDUP_SQL = "SELECT DISTINCT * FROM ride_events"

DUPLICATE_RIDE_EVENTS_SQL = """
SELECT ride_id, is_start, driver_id, arrival_time, COUNT(*) AS copies
FROM ride_events GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING COUNT(*) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, "
    "passenger_cnt, taxi_id, driver_id, arrival_time",
)

RIDE_EVENT_QUARANTINE_SQL = """
SELECT ride_id, is_start, arrival_time, reason FROM (
  SELECT *, CASE
    WHEN is_start IS NULL THEN 'null_flag'
    WHEN start_time IS NULL THEN 'null_time'
    WHEN start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL
      OR isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon) OR isnan(end_lat) THEN 'bad_coordinate'
    WHEN NOT is_start AND end_time < start_time THEN 'end_before_start'
  END AS reason FROM ride_events
) WHERE reason IS NOT NULL
"""

LATE_RIDE_EVENTS_SQL = f"""
WITH t AS (
  SELECT ride_id, is_start, arrival_time, {EVENT_TIME_SQL} AS event_time, {KIND_RANK_SQL} AS k
  FROM ride_events WHERE is_start IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL
), w AS (
  SELECT *, MAX(event_time) OVER (ORDER BY arrival_time, ride_id, k, event_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM t
)
SELECT ride_id, is_start, event_time, arrival_time, (epoch_us(seen) - epoch_us(event_time)) / 1e6 AS lag_s
FROM w WHERE event_time <= seen - INTERVAL 100 SECOND
"""

DRIVER_HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', {EVENT_TIME_SQL}) AS hour_start,
  COUNT(DISTINCT driver_id) AS active_drivers,
  COUNT(DISTINCT ride_id) FILTER (WHERE is_start) AS rides_started
FROM ride_events WHERE {EVENT_TIME_SQL} IS NOT NULL GROUP BY 1
"""

PEAK_RIDES_IN_PROGRESS_SQL = f"""
WITH c AS (
  SELECT moment, SUM(SUM(d)) OVER (ORDER BY moment) AS n FROM (
    SELECT start_time AS moment, 1 AS d FROM ({COMPLETED_RIDES_SQL}) WHERE duration_s > 0
    UNION ALL SELECT end_time, -1 FROM ({COMPLETED_RIDES_SQL}) WHERE duration_s > 0
  ) GROUP BY moment
), h AS (SELECT DISTINCT date_trunc('hour', moment) AS hour_start FROM c),
p AS (
  SELECT date_trunc('hour', moment) AS hour_start, moment, n FROM c
  UNION ALL SELECT hour_start, hour_start, COALESCE(n, 0) FROM h ASOF LEFT JOIN c ON c.moment <= h.hour_start
)
SELECT DISTINCT ON (hour_start) hour_start, CAST(n AS BIGINT) AS peak, moment AS peak_time FROM p ORDER BY hour_start, n DESC, moment
"""

TAXI_DRIVER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT taxi_id, start_time, ride_id, driver_id FROM ride_events WHERE is_start AND start_time IS NOT NULL),
f AS (
  SELECT *, CASE WHEN LAG(driver_id) OVER w IS DISTINCT FROM driver_id THEN 1 ELSE 0 END AS begins
  FROM s WINDOW w AS (PARTITION BY taxi_id ORDER BY start_time, ride_id, driver_id)
), n AS (SELECT *, SUM(begins) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id, driver_id) AS period FROM f)
SELECT taxi_id, CAST(period AS BIGINT) AS period, driver_id, MIN(start_time) AS first_start, MAX(start_time) AS last_start,
  COUNT(DISTINCT ride_id) AS rides
FROM n GROUP BY 1, 2, 3
"""
