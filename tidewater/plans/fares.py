"""Jobs over the fare feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formats import iso_instant, null_text, shortest_decimal
from tidewater.operators import fares as fare_ops
from tidewater.tables import read_table


def _fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fares")


def hourly_tips_by_window_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip sum per driver per hour over every fare, labelled by the hour's end."""
    return fare_ops.hourly_tips(_fares(spark, data_dir))


def late_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares at or behind the watermark of earlier fares (side output)."""
    return fare_ops.late_fares(_fares(spark, data_dir))


def hourly_tips_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip sum per driver per hour over on-time fares, labelled by the hour's last millisecond."""
    return fare_ops.hourly_tips_on_time(fare_ops.tag_late_fares(_fares(spark, data_dir)))


def hourly_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the driver with the largest on-time tip sum."""
    return fare_ops.hourly_top_driver(hourly_tips_per_driver(spark, data_dir))


def running_max_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best hourly tip result so far per driver, in hour order."""
    return fare_ops.running_max_tips(hourly_tips_per_driver(spark, data_dir))


def fare_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose fare was sent in more than one version."""
    return fare_ops.fare_corrections(_fares(spark, data_dir))


def driver_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and UTC day: rides, fare total and tip total of current fares."""
    return fare_ops.driver_daily_summary(_fares(spark, data_dir))


def payment_type_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fares and revenue per payment type per hour."""
    return fare_ops.payment_type_hourly_revenue(_fares(spark, data_dir))


def fare_lines(fares: DataFrame) -> DataFrame:
    """Fares in the feed's print format, one comma-joined line per row."""
    fields = [
        F.col("ride_id").cast("string"),
        F.col("taxi_id").cast("string"),
        F.col("driver_id").cast("string"),
        iso_instant("start_time"),
        F.col("payment_type"),
        shortest_decimal("tip"),
        shortest_decimal("tolls"),
        shortest_decimal("total_fare"),
    ]
    return fares.select(F.concat_ws(",", *[null_text(f) for f in fields]).alias("value"))


def fare_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fare as a text line in the feed's print format."""
    return fare_lines(_fares(spark, data_dir))


# DuckDB statements of what the fare jobs return.

FARE_ARRIVAL_ORDER_SQL = (
    "arrival_time NULLS FIRST, ride_id NULLS FIRST, start_time NULLS FIRST, taxi_id NULLS FIRST, "
    "driver_id NULLS FIRST, payment_type NULLS FIRST, tip NULLS FIRST, tolls NULLS FIRST, total_fare NULLS FIRST"
)

TAGGED_FARES_SQL = f"""
SELECT *, COALESCE(start_time <= MAX(start_time) OVER (ORDER BY {FARE_ARRIVAL_ORDER_SQL}
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
FROM fares
"""

CURRENT_FARES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ride_id ORDER BY arrival_time DESC, total_fare DESC, taxi_id DESC NULLS LAST, driver_id DESC NULLS LAST, start_time DESC NULLS LAST, payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC NULLS LAST) AS rn FROM fares
) WHERE rn = 1
"""

HOURLY_TIPS_BY_WINDOW_END_SQL = """
SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
  round(COALESCE(SUM(CAST(tip AS DOUBLE)), 0), 2) AS tip_sum
FROM fares GROUP BY 1, 2
"""

LATE_FARES_SQL = f"""
SELECT ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare, arrival_time
FROM ({TAGGED_FARES_SQL}) WHERE is_late
"""

HOURLY_TIPS_PER_DRIVER_SQL = f"""
SELECT driver_id, date_trunc('hour', start_time) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS window_ts,
  round(COALESCE(SUM(CAST(tip AS DOUBLE)), 0), 2) AS tip_sum
FROM ({TAGGED_FARES_SQL}) WHERE NOT is_late GROUP BY 1, 2
"""

HOURLY_TIPS_JOB_SQL = f"""
SELECT window_ts, driver_id, tip_sum FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_ts ORDER BY tip_sum DESC, driver_id ASC) AS rn
  FROM ({HOURLY_TIPS_PER_DRIVER_SQL})
) WHERE rn = 1
"""

RUNNING_MAX_TIPS_SQL = f"""
WITH h AS ({HOURLY_TIPS_PER_DRIVER_SQL}),
b AS (
  SELECT driver_id, window_ts AS input_window_ts,
    MAX({{'t': tip_sum, 'neg_ts': -epoch_us(window_ts), 'ts': window_ts}}) OVER (
      PARTITION BY driver_id ORDER BY window_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM h
)
SELECT driver_id, input_window_ts, best.ts AS window_ts, best.t AS tip_sum FROM b
"""

FARE_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM fares),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ride_id ORDER BY arrival_time ASC, total_fare DESC) AS rf,
    ROW_NUMBER() OVER (PARTITION BY ride_id ORDER BY arrival_time DESC, total_fare DESC) AS rl,
    COUNT(*) OVER (PARTITION BY ride_id) AS versions
  FROM v
)
SELECT ride_id, versions,
  MAX(total_fare) FILTER (WHERE rf = 1) AS first_total, MAX(total_fare) FILTER (WHERE rl = 1) AS latest_total
FROM r WHERE versions >= 2 GROUP BY ride_id, versions
"""

DRIVER_DAILY_SUMMARY_SQL = f"""
SELECT driver_id, CAST(start_time AS DATE) AS day, COUNT(*) AS rides,
  round(SUM(CAST(total_fare AS DOUBLE)), 2) AS fare_total,
  round(COALESCE(SUM(CAST(tip AS DOUBLE)), 0), 2) AS tip_total
FROM ({CURRENT_FARES_SQL}) GROUP BY 1, 2
"""

PAYMENT_TYPE_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', start_time) AS hour_start, payment_type, COUNT(*) AS fares,
  round(SUM(CAST(total_fare AS DOUBLE)), 2) AS revenue
FROM ({CURRENT_FARES_SQL}) GROUP BY 1, 2
"""
