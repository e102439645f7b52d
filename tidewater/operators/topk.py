"""Top-k per group without sending a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, salt_buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in column ``rank``.

    ``order`` must be a total order within a group.  Rows are first ranked
    within (group, salt) pieces, keeping at most k per piece, so a group with
    many rows is cut down in parallel; the final ranking then sees at most
    k * salt_buckets rows per group.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
