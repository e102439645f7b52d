"""Reading broker topics into the feed layout the decoders expect.

A feed row is (msg_offset, msg_partition, msg_key, body, msg_time).  Spark's
Kafka source gives (key, value, topic, partition, offset, timestamp, ...);
``kafka_to_feed`` maps one to the other, so files and topics share one
decoding path.  Addresses and credentials are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_to_feed(df: DataFrame) -> DataFrame:
    """Kafka records as feed rows: offset, partition, key bytes, UTF-8 body, broker time."""
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("body"),
        F.col("timestamp").alias("msg_time"),
    )


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream a topic as feed rows.

    On a first start the query begins at ``starting_offsets`` ('latest' or
    'earliest'); afterwards the query checkpoint holds the committed position,
    which is what a restarted job resumes from.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_to_feed(reader.load())
