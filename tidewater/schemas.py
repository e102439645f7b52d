"""Declared schemas of the feeds and of the records decoded from them."""

from pyspark.sql import types as T

RIDE_EVENTS = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("is_start", T.BooleanType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("start_lon", T.FloatType()),
        T.StructField("start_lat", T.FloatType()),
        T.StructField("end_lon", T.FloatType()),
        T.StructField("end_lat", T.FloatType()),
        T.StructField("passenger_cnt", T.ShortType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

FARES = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("tip", T.FloatType()),
        T.StructField("tolls", T.FloatType()),
        T.StructField("total_fare", T.FloatType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

# Broker messages: position, partition, optional key, body text, broker time.
MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

PAYMENT_FEED = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("body", T.StringType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

CARD_TXNS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("txn_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

KEYED_WORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

TABLES = {
    "ride_events": RIDE_EVENTS,
    "fares": FARES,
    "payment_feed": PAYMENT_FEED,
    "card_txns": CARD_TXNS,
    "click_feed": MESSAGES,
    "behavior_feed": MESSAGES,
    "text_lines": TEXT_LINES,
    "block_list": KEYED_WORDS,
    "word_feed": KEYED_WORDS,
}

# Rows of the hourly spend report: keyed on (account_id, log_ts).
SPEND_REPORT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("log_ts", T.TimestampType()),
        T.StructField("amount", T.LongType()),
    ]
)
