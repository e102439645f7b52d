"""Lenient decoding of the JSON user-behaviour feed.

Null bodies and bodies that are not a JSON object are skipped.  From an
object, ``user_id`` and ``item_id`` are a JSON integer or a string holding one
(surrounding spaces ignored) within 64 bits, else null; ``behavior`` is a
JSON string as its text, a number, object or array as compact JSON text, or
null.  Rows the behaviour table cannot hold (a null id, or a behaviour longer
than ``MAX_BEHAVIOR_CHARS``) are set aside as rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formats import with_json_object

MAX_BEHAVIOR_CHARS = 256

# Every field is read as text so that a wrong type nulls one field, not the row.
BEHAVIOR_JSON_SCHEMA = "user_id STRING, item_id STRING, behavior STRING"


def _json_long(text: Column) -> Column:
    trimmed = F.regexp_replace(text, "^ +| +\\z", "")
    return F.when(trimmed.rlike("^-?[0-9]+\\z"), trimmed.try_cast("bigint"))


def decode_behavior(feed: DataFrame) -> DataFrame:
    """Object messages with decoded user_id, item_id, behavior and a ``storable`` flag."""
    decoded = (
        with_json_object(feed, "body", BEHAVIOR_JSON_SCHEMA, "_j")
        .where(F.col("_j").isNotNull())
        .select(
            *feed.columns,
            _json_long(F.col("_j.user_id")).alias("user_id"),
            _json_long(F.col("_j.item_id")).alias("item_id"),
            F.col("_j.behavior").alias("behavior"),
        )
    )
    storable = (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.coalesce(F.char_length("behavior") <= MAX_BEHAVIOR_CHARS, F.lit(True))
    )
    return decoded.withColumn("storable", storable)


def stored_columns(decoded: DataFrame) -> DataFrame:
    """The table's columns of decoded messages.

    Offsets repeat between the partitions of a topic, so the id has the partition above the offset's 48 bits.
    """
    row_id = F.shiftleft(F.col("msg_partition").cast("long"), 48) + F.col("msg_offset")
    return decoded.select(row_id.alias("id"), "user_id", "item_id", "behavior")


def behavior_rows(feed: DataFrame) -> DataFrame:
    """Rows the behaviour table stores: id, user_id, item_id, behavior."""
    return stored_columns(decode_behavior(feed).where("storable"))


def behavior_rejects(feed: DataFrame) -> DataFrame:
    """Object messages the table cannot hold, with the decoded values."""
    return decode_behavior(feed).where(~F.col("storable")).select("msg_offset", "body", "user_id", "item_id", "behavior")
