"""Reading the feeds from a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of one feed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def pin_utc(spark: SparkSession) -> None:
    """Feed times are UTC instants and every report's hours and days are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table with its declared schema (pins the session time zone to UTC)."""
    pin_utc(spark)
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a folder of Parquet files holding one feed (pins the session time zone to UTC)."""
    pin_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name))
