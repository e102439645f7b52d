"""Strict decoding of the JSON click feed.

A body is a JSON object with a ``timestamp`` text 'dd-MM-yyyy hh:mm:ss:SSS'
(UTC, 12-hour field with no AM/PM: hour 12 reads as 0) and a ``page`` string
that may be null or missing.  Field order, spacing and unknown fields do not
matter.  A body that is not such an object, or whose timestamp does not parse,
fails the job: the click count is published downstream and must not silently
lose clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formats import CLICK_TIME_PATTERN, computed_once, with_json_object

CLICK_JSON_SCHEMA = "timestamp STRING, page VARIANT"


def decode_clicks(feed: DataFrame, time_pattern: str = CLICK_TIME_PATTERN) -> DataFrame:
    """Feed rows plus ``click_time`` and ``page``; raises on a bad body.

    The JSON is parsed once per message; the checks then read its fields.
    """
    parsed = with_json_object(feed, "body", CLICK_JSON_SCHEMA, "_click")
    timed = computed_once(parsed, F.try_to_timestamp(F.col("_click.timestamp"), F.lit(time_pattern)), "_t")
    page = F.col("_click.page")
    good = F.col("_t").isNotNull() & (page.isNull() | F.schema_of_variant(page).isin("STRING", "VOID"))
    # As a filter the check runs whichever columns a job reads.
    failure = F.raise_error(F.concat(F.lit("undecodable click message at offset "), F.col("msg_offset").cast("string")))
    return timed.where(F.when(good, True).otherwise(failure.cast("boolean"))).select(
        *feed.columns, F.col("_t").cast("timestamp").alias("click_time"), F.try_variant_get(page, "$", "string").alias("page")
    )
