"""Items that shop users are likely to want next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import in_ranges, running_count
from tidewater.operators.shop import related_items
from tidewater.operators.topk import top_k_per_group
from tidewater.session import materialize


def recommendations(behavior: DataFrame, k: int = 10, neighbours: int = 50, prior: int = 100) -> DataFrame:
    """Per user, the ``k`` items not yet dealt with that have the highest score, ties to the smaller item.

    Each item a user dealt with votes for others with the share of its users who dealt with them too.  The score is the
    mean of these votes.  A vote counts the item's own users, for its ``neighbours`` most related items, and ``prior``
    average users, so items that few people know say little beyond what is popular.

    A user with n items also gets the n + k most popular items as candidates.  At least k of them are new to this user,
    so no item that is merely popular can be missed, and the candidates grow with the rows, not with users times items.
    Rows without a user or an item are ignored.  A user who knows nearly all items gets fewer than ``k``.
    """
    dealt = materialize(behavior.select("user_id", "item_id").where("user_id is not null and item_id is not null").distinct())
    reach = dealt.groupBy("item_id").agg(F.count(F.lit(1)).alias("reach"))
    by_reach = ["less", "item_id"]
    popular = materialize(
        running_count(in_ranges(reach.withColumn("less", -F.col("reach")), by_reach), [], by_reach, F.col("_range"), "place")
    ).select("item_id", "reach", "place")
    users = materialize(
        dealt.join(popular, "item_id").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("items"), F.sum(prior / (F.col("reach") + prior)).alias("prior_votes")
        )
    )
    votes = related_items(dealt, neighbours).join(popular, "item_id").select(
        "item_id", "related_item_id", (F.col("shared_users") / (F.col("reach") + prior)).alias("vote")
    )
    places = users.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("items") + k)).alias("place"))
    candidates = (
        dealt.join(votes, "item_id").select("user_id", F.col("related_item_id").alias("item_id"), "vote", F.lit(False).alias("known"))
        .unionByName(places.join(popular, "place").select("user_id", "item_id", F.lit(0.0).alias("vote"), F.lit(False).alias("known")))
        .unionByName(dealt.select("user_id", "item_id", F.lit(0.0).alias("vote"), F.lit(True).alias("known")))
        .groupBy("user_id", "item_id").agg(F.sum("vote").alias("votes"), F.max("known").alias("known"))
        .where("not known")
    )
    average = F.col("reach") / F.lit(max(users.count(), 1))
    # Rounded, as the order in which votes are added must not decide between equal items.
    score = F.round((F.col("votes") + F.col("prior_votes") * average) / F.col("items"), 9)
    scored = candidates.join(popular, "item_id").join(users, "user_id").select("user_id", "item_id", score.alias("score"))
    ranked = top_k_per_group(scored, ["user_id"], [F.desc("score"), F.asc("item_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")
