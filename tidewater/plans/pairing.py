"""Jobs that pair or reconcile rides and fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import joins
from tidewater.tables import read_table


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "fares")


def rides_and_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every START event paired with every fare of the same ride."""
    return joins.rides_with_fares(*_both(spark, data_dir))


def rides_fares_consume_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """STARTs and fares paired one at a time per ride in arrival order."""
    return joins.consume_once_pairs(*_both(spark, data_dir))


def ride_fare_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events and fares that disagree on driver, taxi or start time."""
    return joins.ride_fare_mismatch(*_both(spark, data_dir))


def fares_without_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares whose ride never appears in the ride feed."""
    return joins.fares_without_rides(*_both(spark, data_dir))


def rides_without_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that ended but never received a fare."""
    return joins.rides_without_fares(*_both(spark, data_dir))


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trip record per completed ride with its latest fare."""
    return joins.trip_facts(*_both(spark, data_dir))


# DuckDB statements of what the pairing and reconciliation jobs return.

RIDES_AND_FARES_JOB_SQL = """
SELECT r.ride_id, r.start_time, r.driver_id, r.taxi_id, f.payment_type, f.tip, f.tolls, f.total_fare
FROM ride_events r JOIN fares f ON r.ride_id = f.ride_id WHERE r.is_start
"""

RIDE_FARE_MISMATCH_SQL = """
SELECT DISTINCT r.ride_id, r.driver_id AS ride_driver_id, f.driver_id AS fare_driver_id,
  r.taxi_id AS ride_taxi_id, f.taxi_id AS fare_taxi_id, r.start_time AS ride_start, f.start_time AS fare_start
FROM ride_events r JOIN fares f ON r.ride_id = f.ride_id
WHERE r.is_start AND NOT (COALESCE(r.driver_id = f.driver_id, false)
  AND COALESCE(r.taxi_id = f.taxi_id, false) AND COALESCE(r.start_time = f.start_time, false))
"""

FARES_WITHOUT_RIDES_SQL = """
SELECT ride_id, MIN(driver_id) AS driver_id, COUNT(*) AS fare_rows, MIN(arrival_time) AS first_arrival
FROM fares WHERE ride_id NOT IN (SELECT ride_id FROM ride_events WHERE ride_id IS NOT NULL)
GROUP BY ride_id
"""

RIDES_WITHOUT_FARES_SQL = """
SELECT ride_id, MIN(driver_id) AS driver_id, MAX(end_time) FILTER (WHERE NOT is_start) AS end_time
FROM ride_events
WHERE ride_id NOT IN (SELECT ride_id FROM fares WHERE ride_id IS NOT NULL)
GROUP BY ride_id HAVING COUNT(*) FILTER (WHERE NOT is_start) > 0
"""

TRIP_FACTS_SQL = """
WITH c AS (
  SELECT ride_id, MIN(driver_id) AS driver_id,
    MIN(start_time) FILTER (WHERE is_start) AS start_time,
    MAX(end_time) FILTER (WHERE NOT is_start) AS end_time,
    COUNT(*) FILTER (WHERE NOT is_start) AS ends,
    MAX(passenger_cnt) FILTER (WHERE is_start) AS passenger_cnt
  FROM ride_events GROUP BY ride_id
), f AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ride_id ORDER BY arrival_time DESC, total_fare DESC, taxi_id DESC NULLS LAST, driver_id DESC NULLS LAST, start_time DESC NULLS LAST, payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC NULLS LAST) AS rn FROM fares
  ) WHERE rn = 1
)
SELECT c.ride_id, c.driver_id, c.start_time, c.end_time,
  (epoch_us(c.end_time) - epoch_us(c.start_time)) / 1e6 AS duration_s, c.passenger_cnt,
  f.payment_type, f.tip, f.tolls, f.total_fare
FROM c LEFT JOIN f ON c.ride_id = f.ride_id
WHERE c.start_time IS NOT NULL AND c.ends > 0
"""

RIDES_FARES_CONSUME_ONCE_SQL = """
WITH RECURSIVE ev AS (
  SELECT ride_id, arrival_time, 0 AS side, start_time, driver_id, NULL::FLOAT AS tip, NULL::FLOAT AS total_fare
  FROM ride_events WHERE is_start
  UNION ALL
  SELECT ride_id, arrival_time, 1, NULL::TIMESTAMPTZ, NULL::BIGINT, tip, total_fare FROM fares
), seq AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ride_id ORDER BY arrival_time, side, start_time NULLS FIRST,
    driver_id NULLS FIRST, tip NULLS FIRST, total_fare NULLS FIRST) AS i FROM ev
), walk AS (
  SELECT ride_id, i, side, arrival_time AS p_arrival, start_time AS p_start, driver_id AS p_driver,
    tip AS p_tip, total_fare AS p_total, side AS p_side, NULL::BOOLEAN AS paired,
    NULL::TIMESTAMPTZ AS ra, NULL::TIMESTAMPTZ AS fa, NULL::TIMESTAMPTZ AS st, NULL::BIGINT AS dr,
    NULL::FLOAT AS tp, NULL::FLOAT AS tf
  FROM seq WHERE i = 1
  UNION ALL
  SELECT s.ride_id, s.i, s.side,
    CASE WHEN w.p_side IS NOT NULL AND w.p_side <> s.side THEN NULL ELSE s.arrival_time END,
    CASE WHEN w.p_side IS NOT NULL AND w.p_side <> s.side THEN NULL ELSE s.start_time END,
    CASE WHEN w.p_side IS NOT NULL AND w.p_side <> s.side THEN NULL ELSE s.driver_id END,
    CASE WHEN w.p_side IS NOT NULL AND w.p_side <> s.side THEN NULL ELSE s.tip END,
    CASE WHEN w.p_side IS NOT NULL AND w.p_side <> s.side THEN NULL ELSE s.total_fare END,
    CASE WHEN w.p_side IS NOT NULL AND w.p_side <> s.side THEN NULL ELSE s.side END,
    w.p_side IS NOT NULL AND w.p_side <> s.side,
    CASE WHEN s.side = 0 THEN s.arrival_time ELSE w.p_arrival END,
    CASE WHEN s.side = 1 THEN s.arrival_time ELSE w.p_arrival END,
    CASE WHEN s.side = 0 THEN s.start_time ELSE w.p_start END,
    CASE WHEN s.side = 0 THEN s.driver_id ELSE w.p_driver END,
    CASE WHEN s.side = 1 THEN s.tip ELSE w.p_tip END,
    CASE WHEN s.side = 1 THEN s.total_fare ELSE w.p_total END
  FROM walk w JOIN seq s ON s.ride_id = w.ride_id AND s.i = w.i + 1
)
SELECT ride_id, ra AS ride_arrival, fa AS fare_arrival, st AS start_time, dr AS driver_id, tp AS tip, tf AS total_fare
FROM walk WHERE paired
"""
