"""Jobs that plan and watch over the services: shifts, traffic, pooling, late data and unusual spending."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import delays, demand, grid, joins, ordered, pooling, rides, shifts, spikes
from tidewater.operators.fares import FARE_ARRIVAL_ORDER
from tidewater.operators.lateness import with_watermark_at_row
from tidewater.session import materialize
from tidewater.sources.clicks import decode_clicks
from tidewater.sources.payments import parsed_payments
from tidewater.tables import read_table


def driver_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working shifts of every driver, with time on rides and revenue."""
    trips = joins.trip_facts(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "fares"))
    return shifts.driver_shifts(trips.where("duration_s >= 0"))


def spend_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payments far above what the account usually paid in the 24 hours before."""
    return spikes.spend_spikes(read_table(spark, data_dir, "card_txns"))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rides close in time, start and destination."""
    return pooling.shareable_rides(rides.cleanse(read_table(spark, data_dir, "ride_events")))


def traffic_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast rides crossing each grid cell travel at each hour of the day."""
    return grid.cell_speeds(read_table(spark, data_dir, "ride_events"))


def pickup_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides expected to start in each grid cell in every hour of the day after the feed's last one."""
    pickups = materialize(grid.hourly_pickups(read_table(spark, data_dir, "ride_events")))
    return demand.forecast_day(pickups, demand.next_day(pickups))


def watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event-time feed, how long a watermark must wait so that few rows come too late."""
    events = read_table(spark, data_dir, "ride_events").select(
        "arrival_time", "ride_id", rides.kind_rank().alias("kind"), rides.event_time().alias("time")
    ).where("time is not null")
    event_order = ["arrival_time", "ride_id", "kind", "time"]
    fares = read_table(spark, data_dir, "fares").withColumn("time", F.col("start_time"))
    payments = parsed_payments(read_table(spark, data_dir, "payment_feed")).select("msg_offset", F.col("payment_time").alias("time"))
    clicks = decode_clicks(read_table(spark, data_dir, "click_feed")).select("msg_offset", F.col("click_time").alias("time"))

    def ranged(rows: DataFrame, order: list[str]) -> DataFrame:
        return ordered.prior_max(ordered.in_ranges(rows, order), order, F.col("_range"), "time", "seen")

    feeds = {
        "ride_events": ranged(events, event_order),
        "fares": ranged(fares, FARE_ARRIVAL_ORDER),
        "payment_feed": with_watermark_at_row(payments, "msg_offset", "time", "0 seconds", "seen"),
        "click_feed": with_watermark_at_row(clicks, "msg_offset", "time", "0 seconds", "seen"),
    }
    behind = [delays.lateness_ms(rows, "seen", "time").withColumn("feed", F.lit(name)) for name, rows in feeds.items()]
    return delays.watermark_delays(reduce(DataFrame.unionByName, behind))


# DuckDB statements of what these jobs return, over the tables and the results they build on.

SPEND_SPIKE_ALERTS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (txn_id) *, CAST(round(amount * 100) AS BIGINT) AS cents, epoch_us(txn_time) AS us FROM card_txns
  WHERE amount IS NOT NULL AND isfinite(amount)
), p AS (
  SELECT *, COUNT(*) OVER w AS n, SUM(cents) OVER w AS paid FROM t
  WINDOW w AS (PARTITION BY account_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
)
SELECT txn_id, account_id, amount, txn_time, CAST(paid AS DOUBLE) / n / 100 AS usual FROM p WHERE n >= 10 AND cents * n > 10 * paid
"""

SHAREABLE_RIDES_SQL = """
WITH s AS (
  SELECT DISTINCT ride_id, start_time, start_lon, start_lat, end_lon, end_lat FROM ride_events
  WHERE is_start AND start_time IS NOT NULL
    AND start_lon BETWEEN -74.05 AND -73.7 AND end_lon BETWEEN -74.05 AND -73.7
    AND start_lat BETWEEN 40.5 AND 41.0 AND end_lat BETWEEN 40.5 AND 41.0
)
SELECT DISTINCT a.ride_id, b.ride_id AS other_ride_id FROM s a JOIN s b
  ON a.ride_id < b.ride_id AND b.start_time BETWEEN a.start_time - INTERVAL 10 MINUTE AND a.start_time + INTERVAL 10 MINUTE
WHERE 110.25e0 * sqrt(pow(CAST(a.start_lat - b.start_lat AS DOUBLE), 2)
    + pow(CAST(a.start_lon - b.start_lon AS DOUBLE) * cos(CAST(b.start_lat AS DOUBLE)), 2)) <= 1
  AND 110.25e0 * sqrt(pow(CAST(a.end_lat - b.end_lat AS DOUBLE), 2)
    + pow(CAST(a.end_lon - b.end_lon AS DOUBLE) * cos(CAST(b.end_lat AS DOUBLE)), 2)) <= 1
"""
