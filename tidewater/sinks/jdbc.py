"""JDBC outputs: append, and upsert through a staging table and one MERGE.

Spark's JDBC writer only inserts.  An upsert writes the batch to a staging
table in parallel (one connection per partition), then runs one MERGE on the
database from the driver.  Replaying a batch merges the same rows again, so
the target ends the same.  URL and credentials are always arguments.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Insert rows into a database table in parallel; the database assigns generated ids."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def merge_statement(target: str, staging: str, keys: Sequence[str], values: Sequence[str]) -> str:
    """Standard SQL MERGE of ``staging`` into ``target`` on ``keys``.

    Spark's JDBC writer creates the staging table with quoted column names, so
    staging columns are quoted here; the target's columns are used as given.
    """
    on = " AND ".join(f't.{k} = s."{k}"' for k in keys)
    update = ", ".join(f'{v} = s."{v}"' for v in values)
    cols = [*keys, *values]
    insert_cols = ", ".join(cols)
    insert_vals = ", ".join(f's."{c}"' for c in cols)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})"
    )


def run_statements(spark, url: str, statements: Sequence[str], properties: dict[str, str] | None = None) -> None:
    """Run SQL statements on the database in one connection from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        stmt.close()
    finally:
        conn.close()


def jdbc_upsert(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str] | None = None,
) -> None:
    """Upsert rows into ``table`` keyed on ``keys`` (rows must be unique per key).

    Each call has a staging table of its own, so writers to one table do not meet; it is dropped after the merge.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    values = [c for c in df.columns if c not in keys]
    df.write.jdbc(url, staging, mode="errorifexists", properties=properties or {})
    merge = merge_statement(table, staging, keys, values)
    run_statements(df.sparkSession, url, [merge, f"DROP TABLE {staging}"], properties)
