"""Decoding the CSV payment feed.

A body is ``account_id, amount, yyyy-MM-dd HH:mm:ss`` (comma and space).  It
parses when, split at commas, it has exactly three fields; leading spaces of a
field are ignored; the first two fields are base-10 64-bit integers (a minus
sign allowed) and the third is a UTC time in the pattern above.  Anything
else, null and empty bodies included, is a reject.  The account always comes
from the body, never from the message key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formats import PAYMENT_TIME_PATTERN

# The whole body: three comma-separated fields, each with optional leading spaces;
# two base-10 integers and a 'yyyy-MM-dd HH:mm:ss' time.  Fields cannot hold commas,
# so this single match is the split-into-three-fields rule.
_BODY = (
    "^ *(-?[0-9]+), *(-?[0-9]+), *([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\\z"
)


def decode_payments(feed: DataFrame) -> DataFrame:
    """Feed rows with a ``parsed`` struct (account_id, amount, payment_time); null for rejects.

    The body is matched once per field group; out-of-range integers and
    impossible dates also make the message a reject.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    fields = feed.select(
        *feed.columns,
        F.regexp_extract(body, _BODY, 1).alias("_a"),
        F.regexp_extract(body, _BODY, 2).alias("_b"),
        F.regexp_extract(body, _BODY, 3).alias("_c"),
    )
    acct = F.when(F.col("_a") != "", F.col("_a").try_cast("bigint"))
    amount = F.when(F.col("_b") != "", F.col("_b").try_cast("bigint"))
    when = F.when(F.col("_c") != "", F.try_to_timestamp(F.col("_c"), F.lit(PAYMENT_TIME_PATTERN)))
    typed = fields.select(*feed.columns, acct.alias("_acct"), amount.alias("_amt"), when.alias("_ts"))
    ok = F.col("_acct").isNotNull() & F.col("_amt").isNotNull() & F.col("_ts").isNotNull()
    parsed = F.when(
        ok,
        F.struct(F.col("_acct").alias("account_id"), F.col("_amt").alias("amount"), F.col("_ts").alias("payment_time")),
    )
    return typed.select(*feed.columns, parsed.alias("parsed"))


def parsed_payments(feed: DataFrame) -> DataFrame:
    """Parsed messages: msg_offset, msg_partition, msg_time, account_id, amount, payment_time."""
    return (
        decode_payments(feed)
        .where(F.col("parsed").isNotNull())
        .select("msg_offset", "msg_partition", "msg_time", "parsed.*")
    )


def rejected_payments(feed: DataFrame) -> DataFrame:
    """Messages whose body does not parse: msg_offset, msg_partition, body."""
    return decode_payments(feed).where(F.col("parsed").isNull()).select("msg_offset", "msg_partition", "body")
