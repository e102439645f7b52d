"""Plain-text line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, stamp_arrival: bool = True) -> DataFrame:
    """Newline-delimited text files as rows of ``line`` (plus ``arrival_time`` stamped at ingest)."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.withColumn("arrival_time", F.current_timestamp()) if stamp_arrival else df


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in a folder, one row per line, stamped with the processing time."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).withColumnRenamed("value", "line").withColumn("arrival_time", F.current_timestamp())
