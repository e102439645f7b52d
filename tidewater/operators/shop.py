"""What shop users do with items: funnels and items that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.topk import top_k_per_group
from tidewater.session import materialize

# About as many items of one user meet as many others in one task.
ITEMS_PER_BLOCK = 1000


def item_funnel(behavior: DataFrame) -> DataFrame:
    """Per item with a viewer: users who viewed it, those of them with it in a cart, and those of these who bought it."""
    did = lambda name: F.max(F.coalesce(F.col("behavior") == name, F.lit(False)))
    per_user = behavior.where(F.col("behavior").isin("view", "cart", "buy")).groupBy("item_id", "user_id").agg(
        did("view").alias("viewed"), did("cart").alias("carted"), did("buy").alias("bought")
    )
    return per_user.where("viewed").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("carted").alias("carted"), F.count_if(F.col("carted") & F.col("bought")).alias("bought")
    )


def shared_users(behavior: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Pairs of items, a below b, with the number of users who dealt with both.

    A very active user's items are dealt into blocks, and every pair of blocks meets on its own, so the user's pairs
    spread over many tasks.  Pairs are added up before they move.
    """
    dealt = materialize(behavior.select("user_id", "item_id").where("user_id is not null and item_id is not null").distinct())
    blocks = dealt.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / items_per_block).alias("blocks")).where("blocks > 1")
    placed = dealt.join(blocks, "user_id", "left").na.fill(1, ["blocks"]).withColumn("own", F.pmod(F.xxhash64("item_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = placed.select("user_id", F.col("own").alias("i"), every.alias("j"), F.col("item_id").alias("a"))
    right = placed.select("user_id", every.alias("i"), F.col("own").alias("j"), F.col("item_id").alias("b"))
    pairs = left.join(right, ["user_id", "i", "j"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_users"))


def related_items(behavior: DataFrame, k: int = 10) -> DataFrame:
    """Per item, the ``k`` other items with the most users in common, ties to the smaller id."""
    pairs = shared_users(behavior)
    both = F.inline(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("related_item_id")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("related_item_id"))
    ))
    ranked = top_k_per_group(pairs.select("shared_users", both), ["item_id"], [F.desc("shared_users"), F.asc("related_item_id")], k)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "related_item_id", "shared_users")
