"""Message outputs: key/value rows to a broker topic or to files.

A message row has ``value`` (text or bytes) and optionally ``key`` and
``timestamp``.  Spark's Kafka sink takes ``key`` and ``value`` and lets the
broker set the time; files keep all three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value: str = "value", key: str | None = None, timestamp: str | None = None) -> DataFrame:
    """Rename columns to the message layout (value, and optionally key and timestamp)."""
    cols = [F.col(value).alias("value")]
    if key:
        cols.append(F.col(key).alias("key"))
    if timestamp:
        cols.append(F.col(timestamp).alias("timestamp"))
    return df.select(*cols)


def write_messages(
    df: DataFrame, target: str, options: dict[str, str] | None = None, mode: str = "errorifexists"
) -> None:
    """Batch write: ``target`` is 'kafka' (topic and servers in ``options``) or a folder for Parquet files."""
    if target == "kafka":
        df.drop("timestamp").write.format("kafka").options(**(options or {})).save()
    else:
        df.write.mode(mode).parquet(target)


def write_text_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Write one text line per row (the column must be a string)."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
