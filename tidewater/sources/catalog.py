"""Named tables: declare the feeds, read them by name, insert results into other tables.

Jobs can be written as SQL over these names as well as with the DataFrame
API; both compile to the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.tables import read_table


def register_feeds(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each feed table in ``data_dir`` as a temporary view under its own name."""
    names = names or list(schemas.TABLES)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


def create_table_like(spark: SparkSession, name: str, like: str, location: str) -> None:
    """Create an empty Parquet table with the schema of another table or view (SQL ``LIKE``)."""
    spark.catalog.createTable(name, path=location, source="parquet", schema=spark.table(like).schema)


def insert_into(result: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert a query's rows into a named table, matching columns by name."""
    columns = result.sparkSession.table(table).columns
    result.select(*columns).write.insertInto(table, overwrite=overwrite)
