"""Streaming jobs run over a whole stored feed, from its first file to its last.

Each job replays its feed in order, one file per trigger, and returns what the stream leaves behind.  In production the
same streams (:mod:`tidewater.streaming.jobs`) read the live feed and never end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.joins import PAIR_ORDER, merged_sides
from tidewater.operators.rides import LATEST_EVENT, fleet_status
from tidewater.session import new_folder
from tidewater.sinks.tables import KeyedTable, SummedTable
from tidewater.sources.replay import replay
from tidewater.streaming import jobs
from tidewater.streaming.state import pending_rows
from tidewater.tables import read_table

TO_THE_END = {"availableNow": True}


def _finish(*queries: StreamingQuery) -> None:
    for query in queries:
        query.awaitTermination()


def card_spend_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish card transactions as keyed messages, and keep hourly spend per account from the published messages.

    Two linked streams: the second one reads only what the first one has published.
    """
    work = new_folder(spark, "card-spend")
    txns = replay(read_table(spark, data_dir, "card_txns"), ["arrival_time"], f"{work}/incoming")
    _finish(jobs.payment_export_stream(txns, f"{work}/messages", f"{work}/published", TO_THE_END))
    published = spark.read.parquet(f"{work}/messages").schema
    messages = spark.readStream.schema(published).option("maxFilesPerTrigger", "8").parquet(f"{work}/messages")
    _finish(jobs.card_spend_stream(messages, f"{work}/card_spend", f"{work}/reported", TO_THE_END))
    return SummedTable(f"{work}/card_spend", ["account_id", "log_ts"]).read(spark)


def fleet_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table of every driver's latest known state, after the whole ride feed."""
    work = new_folder(spark, "fleet-status")
    rides = replay(read_table(spark, data_dir, "ride_events"), ["arrival_time"], f"{work}/incoming")
    _finish(jobs.fleet_status_stream(rides, f"{work}/fleet_status", f"{work}/checkpoint", TO_THE_END))
    return fleet_status(KeyedTable(f"{work}/fleet_status", ["driver_id"], newest=LATEST_EVENT).read(spark))


def spend_report_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly spend table that a stream with a 5-second watermark leaves after the whole payment feed."""
    work = new_folder(spark, "spend-report")
    feed = replay(read_table(spark, data_dir, "payment_feed"), ["msg_offset"], f"{work}/incoming")
    _finish(*jobs.spend_report_stream(feed, f"{work}/report", f"{work}/rejects", f"{work}/checkpoint", trigger=TO_THE_END))
    return KeyedTable(f"{work}/report", ["account_id", "log_ts"]).read(spark)


def hourly_top_driver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's driver with the largest tip sum, published once when the fares' watermark closes the hour.

    A fare that arrives after its hour has closed is left out.
    """
    work = new_folder(spark, "top-driver")
    fares = replay(read_table(spark, data_dir, "fares"), ["arrival_time", "ride_id", "start_time"], f"{work}/incoming")
    _finish(jobs.hourly_top_driver_stream(fares, f"{work}/top", f"{work}/checkpoint", TO_THE_END))
    return spark.read.schema("window_ts timestamp, driver_id long, tip_sum double").parquet(f"{work}/top")


def pending_rides(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rides that a stopped ``pairing_stream`` still holds waiting for a fare, read from its saved state.

    Reading changes nothing, so the stream can go on and pair these rides later.
    """
    pending = pending_rows(spark.read.format("statestore").load(checkpoint))
    return pending.where("side = 0").select("ride_id", "driver_id", "start_time", F.col("arrival_time").alias("waiting_since"))


def pending_rides_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that wait for a fare after the stream that pairs rides with fares has read both feeds."""
    work = new_folder(spark, "pairing")
    sides = merged_sides(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "fares"))
    _finish(jobs.pairing_stream(replay(sides, PAIR_ORDER, f"{work}/incoming"), f"{work}/pairs", f"{work}/checkpoint", TO_THE_END))
    return pending_rides(spark, f"{work}/checkpoint")


# DuckDB statements of what the exact ones leave behind.

CARD_SPEND_RELAY_JOB_SQL = """
SELECT account_id, date_trunc('hour', txn_time) AS log_ts, COUNT(*) AS payments, COALESCE(SUM(amount), 0) AS amount
FROM card_txns GROUP BY 1, 2
"""

FLEET_STATUS_JOB_SQL = """
SELECT driver_id, last_event, is_start AS on_ride, ride_id, taxi_id, lon, lat FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY driver_id ORDER BY last_event DESC, is_start, ride_id DESC, arrival_time DESC,
    taxi_id DESC, lon DESC NULLS LAST, lat DESC NULLS LAST) AS rn
  FROM (
    SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS last_event,
      CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon, CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
    FROM ride_events WHERE is_start IS NOT NULL
  ) WHERE last_event IS NOT NULL
) WHERE rn = 1
"""
