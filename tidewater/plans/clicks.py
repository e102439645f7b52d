"""Jobs over the JSON click feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formats import CLICK_TIME_PATTERN
from tidewater.operators import lateness, reports
from tidewater.session import materialize
from tidewater.sources.clicks import decode_clicks
from tidewater.tables import read_table


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_clicks(read_table(spark, data_dir, "click_feed"))


def click_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per page per 15 s event-time window."""
    return reports.click_counts(_clicks(spark, data_dir))


def click_counts_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per page per 15 s window of broker arrival time."""
    return reports.click_counts(_clicks(spark, data_dir), time_col="msg_time")


def top_page_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-clicked page of each 15 s event-time window."""
    return reports.top_page_per_window(click_count_job(spark, data_dir))


def late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks a 200 ms watermark would drop because their window had closed."""
    clicks = _clicks(spark, data_dir).select("msg_offset", "msg_time", "click_time", "page")
    return lateness.late_clicks(materialize(clicks))  # read twice, decoded once


def click_messages(clicks: DataFrame, time_pattern: str = CLICK_TIME_PATTERN) -> DataFrame:
    """Decoded clicks re-encoded as compact JSON {timestamp, page}: msg_offset, value."""
    body = F.to_json(
        F.struct(F.date_format("click_time", time_pattern).alias("timestamp"), F.col("page").alias("page")),
        {"ignoreNullFields": "false"},
    )
    return clicks.select("msg_offset", body.alias("value"))


def click_events_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click message re-encoded in the feed's wire format."""
    return click_messages(_clicks(spark, data_dir))


def click_statistics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON statistics messages the click count publishes, one per (window, page)."""
    return click_statistics_messages(click_count_job(spark, data_dir))


def click_statistics_messages(counts: DataFrame, time_pattern: str = CLICK_TIME_PATTERN) -> DataFrame:
    """Window counts as JSON statistics messages {windowStart, windowEnd, page, count}."""
    body = F.to_json(
        F.struct(
            F.date_format("window_start", time_pattern).alias("windowStart"),
            F.date_format("window_end", time_pattern).alias("windowEnd"),
            F.col("page").alias("page"),
            F.col("count").alias("count"),
        ),
        {"ignoreNullFields": "false"},
    )
    return counts.select(body.alias("value"))


# DuckDB statements of what the click jobs return.

DECODED_CLICKS_SQL = r"""
SELECT msg_offset, msg_partition, msg_time, page,
  make_timestamp(CAST(r.y AS BIGINT), CAST(r.m AS BIGINT), CAST(r.d AS BIGINT), CAST(r.h AS BIGINT) % 12,
    CAST(r.mi AS BIGINT), CAST(r.s AS DOUBLE) + CAST(r.ms AS DOUBLE) / 1000) AS click_time
FROM (
  SELECT msg_offset, msg_partition, msg_time, json_extract_string(body, '$.page') AS page,
    regexp_extract(json_extract_string(body, '$.timestamp'),
      '^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}):([0-9]{3})$',
      ['d', 'm', 'y', 'h', 'mi', 's', 'ms']) AS r
  FROM click_feed
)
"""

CLICK_COUNT_JOB_SQL = f"""
SELECT make_timestamp(epoch_us(click_time) // 15000000 * 15000000) AS window_start,
  make_timestamp(epoch_us(click_time) // 15000000 * 15000000 + 15000000) AS window_end, page, COUNT(*) AS count
FROM ({DECODED_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

CLICK_COUNTS_ARRIVAL_SQL = f"""
SELECT make_timestamp(epoch_us(msg_time) // 15000000 * 15000000) AS window_start,
  make_timestamp(epoch_us(msg_time) // 15000000 * 15000000 + 15000000) AS window_end, page, COUNT(*) AS count
FROM ({DECODED_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

TOP_PAGE_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, page, count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start ORDER BY count DESC, page ASC) AS rn
  FROM ({CLICK_COUNT_JOB_SQL}) WHERE page IS NOT NULL
) WHERE rn = 1
"""

LATE_CLICKS_SQL = f"""
SELECT msg_offset, make_timestamp(epoch_us(click_time) // 15000000 * 15000000) AS window_start, page, msg_time
FROM (
  SELECT *, MAX(click_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({DECODED_CLICKS_SQL})
) WHERE make_timestamp(epoch_us(click_time) // 15000000 * 15000000 + 15000000) <= seen - INTERVAL 200 MILLISECOND
"""
