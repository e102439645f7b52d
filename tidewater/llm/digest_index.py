"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text seen so far.  A new batch is reduced
to one row per digest first, so a text that fills a third of the batch is one row, then matched with the index by
a sort-merge join that does not move the index, and only unseen digests are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import new_folder, read_documents, stage


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 200) -> str:
    """Name of the digest index stored at ``path``, created there when the folder is new.

    ``buckets`` must stay the same for the life of an index; choose it so that one bucket's digests fit a task.
    """
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
    )
    return table


def deduplicate(documents: DataFrame, index: str, buckets: int = 200) -> DataFrame:
    """Match a batch with the index, append its new texts, and say for every row which document stays.

    Returns doc_id, keep_id, group_size (equal texts in the batch), kept and text_sha256.  Texts are equal when
    they are identical; null counts as empty.  A text that the index holds keeps its earlier document; of equal new
    texts the largest doc_id stays.  Running a batch again changes nothing.  Rows that repeat a kept doc_id with
    the same text are all marked kept.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stage(documents.select(F.col("doc_id").cast("long"), F.sha2(text, 256).alias("text_sha256")), "digests")
    groups = rows.groupBy(F.col("text_sha256").alias("digest")).agg(
        F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("group_size")
    )
    seen = spark.table(index).hint("merge")
    fresh = groups.join(seen, "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"), "group_size", F.lit(True).alias("fresh"))
    old = groups.join(seen, "digest").select("digest", "keep_id", "group_size", F.lit(False).alias("fresh"))
    decided = stage(fresh.union(old), "digest-groups")
    decided.where("fresh").select("digest", "keep_id").repartition(buckets, "digest").write.insertInto(index)
    # Both sides are plain shuffles, so adaptive execution can split the partition of a very common text.
    return rows.join(decided, F.col("text_sha256") == F.col("digest")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicate_into_new_index(documents: DataFrame) -> DataFrame:
    """Deduplicate one corpus by itself, through an index of its own in the shared folder."""
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = open_index(spark, f"digest_index_{uuid.uuid4().hex}", new_folder(spark, "digest-index"), buckets)
    return deduplicate(documents, index, buckets)


def unique_documents(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, less those whose text another document keeps.

    Rows without a doc_id stay, and rows that repeat a kept doc_id stay together.
    """
    dropped = deduplicate_into_new_index(documents).where("not kept")
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_text"))
    # A doc_id can have other texts, which stay.
    same_text = F.sha2(F.coalesce(documents["text"].cast("string"), F.lit("")), 256) == F.col("dropped_text")
    return documents.join(dropped, (documents["doc_id"] == F.col("dropped_id")) & same_text, "left_anti")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents of a data folder."""
    return deduplicate_into_new_index(read_documents(spark, data_dir))
