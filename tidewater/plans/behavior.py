"""Jobs over the user-behaviour feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import shop
from tidewater.operators.recommendations import recommendations
from tidewater.operators.topk import top_k_per_group
from tidewater.session import new_folder
from tidewater.sources import behavior as behavior_source
from tidewater.sources.catalog import insert_into
from tidewater.tables import read_table

STANDARD_BEHAVIORS = ["view", "cart", "like", "buy", "share"]


def behavior_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored in the behaviour table: id, user_id, item_id, behavior."""
    return behavior_source.behavior_rows(read_table(spark, data_dir, "behavior_feed"))


def behavior_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object messages the behaviour table cannot hold."""
    return behavior_source.behavior_rejects(read_table(spark, data_dir, "behavior_feed"))


def item_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per (item, behaviour) of the loaded rows."""
    return behavior_load_job(spark, data_dir).groupBy("item_id", "behavior").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def top_items_by_behavior(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with most events for each standard behaviour, ties to the smaller item."""
    counts = item_behavior_counts(spark, data_dir).where(F.col("behavior").isin(STANDARD_BEHAVIORS))
    ranked = top_k_per_group(counts.drop("users"), ["behavior"], [F.col("events").desc(), F.col("item_id").asc()], k)
    return ranked.select("behavior", F.col("rank").cast("int").alias("rank"), "item_id", "events")


def approx_distinct_users_per_item(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users per item with HyperLogLog++ sketches."""
    return behavior_load_job(spark, data_dir).groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def item_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's way from viewers to carts to buyers, by way of two named tables in a database of their own."""
    folder = new_folder(spark, "shop")
    database = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    spark.sql(f"CREATE TABLE {database}.behavior_events (id BIGINT, user_id BIGINT, item_id BIGINT, behavior STRING) USING parquet")
    spark.sql(f"CREATE TABLE {database}.item_funnel (item_id BIGINT, viewers BIGINT, carted BIGINT, bought BIGINT) USING parquet")
    insert_into(behavior_load_job(spark, data_dir), f"{database}.behavior_events")
    insert_into(shop.item_funnel(spark.table(f"{database}.behavior_events")), f"{database}.item_funnel")
    return spark.table(f"{database}.item_funnel")


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the ten others that most of its users also dealt with."""
    return shop.related_items(behavior_load_job(spark, data_dir))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, ten items that are new to them, with an estimate of how likely they are to want each."""
    return recommendations(behavior_load_job(spark, data_dir))


# DuckDB statements of what the behaviour jobs return.

DECODED_BEHAVIOR_SQL = r"""
SELECT msg_offset, msg_partition, body,
  CASE WHEN json_type(u) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(u AS VARCHAR) AS BIGINT)
       WHEN json_type(u) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(u, '$'), ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(json_extract_string(u, '$'), ' ') AS BIGINT) END AS user_id,
  CASE WHEN json_type(i) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(i AS VARCHAR) AS BIGINT)
       WHEN json_type(i) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(i, '$'), ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(json_extract_string(i, '$'), ' ') AS BIGINT) END AS item_id,
  CASE WHEN b IS NULL OR json_type(b) = 'NULL' THEN NULL
       WHEN json_type(b) = 'VARCHAR' THEN json_extract_string(b, '$')
       ELSE CAST(b AS VARCHAR) END AS behavior
FROM (
  SELECT msg_offset, msg_partition, body, json_extract(body, '$.user_id') AS u, json_extract(body, '$.item_id') AS i,
    json_extract(body, '$.behavior') AS b
  FROM behavior_feed WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
)
"""

STORED_BEHAVIOR_SQL = f"""
SELECT (CAST(msg_partition AS BIGINT) << 48) + msg_offset AS id, user_id, item_id, behavior FROM ({DECODED_BEHAVIOR_SQL})
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (behavior IS NULL OR length(behavior) <= 256)
"""

BEHAVIOR_LOAD_JOB_SQL = STORED_BEHAVIOR_SQL

BEHAVIOR_REJECTS_SQL = f"""
SELECT msg_offset, body, user_id, item_id, behavior FROM ({DECODED_BEHAVIOR_SQL})
WHERE user_id IS NULL OR item_id IS NULL OR length(behavior) > 256
"""

ITEM_BEHAVIOR_COUNTS_SQL = f"""
SELECT item_id, behavior, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM ({STORED_BEHAVIOR_SQL}) GROUP BY 1, 2
"""

TOP_ITEMS_BY_BEHAVIOR_SQL = f"""
SELECT behavior, CAST(rank AS INTEGER) AS rank, item_id, events FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY behavior ORDER BY events DESC, item_id ASC) AS rank
  FROM ({ITEM_BEHAVIOR_COUNTS_SQL}) WHERE behavior IN ('view', 'cart', 'like', 'buy', 'share')
) WHERE rank <= 10
"""

APPROX_DISTINCT_USERS_PER_ITEM_SQL = f"""
SELECT item_id, COUNT(DISTINCT user_id) AS users FROM ({STORED_BEHAVIOR_SQL}) GROUP BY 1
"""

ITEM_FUNNEL_JOB_SQL = f"""
SELECT item_id, COUNT(*) AS viewers, COUNT(*) FILTER (WHERE carted) AS carted, COUNT(*) FILTER (WHERE carted AND bought) AS bought
FROM (
  SELECT item_id, user_id, bool_or(behavior = 'view') AS viewed, bool_or(behavior = 'cart') AS carted, bool_or(behavior = 'buy') AS bought
  FROM ({BEHAVIOR_LOAD_JOB_SQL}) WHERE behavior IS NOT NULL GROUP BY 1, 2
) WHERE viewed GROUP BY 1
"""

RELATED_ITEMS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, item_id FROM ({BEHAVIOR_LOAD_JOB_SQL})),
p AS (
  SELECT a.item_id, b.item_id AS related_item_id, COUNT(*) AS shared_users
  FROM d a JOIN d b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
)
SELECT * FROM (
  SELECT item_id, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY shared_users DESC, related_item_id) AS INTEGER) AS rank,
    related_item_id, shared_users
  FROM p
) WHERE rank <= 10
"""
