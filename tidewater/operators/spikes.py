"""Payments that stand out from what an account usually pays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered

DAY_US = 86_400_000_000
TEN_MINUTES_US = 600_000_000


def spend_spikes(txns: DataFrame, times: int = 10, least: int = 10) -> DataFrame:
    """Transactions of more than ``times`` the mean of their account's last 24 hours, if these hold ``least`` others.

    Amounts count in whole cents, and copies of a transaction once; amounts that are null or no number are left out.
    A transaction enters its account's running totals just after its own time and leaves them just after the same time
    on the next day.  So every transaction reads its past from these totals, however many others the day holds.
    """
    once = txns.where("amount is not null and not isnan(amount) and abs(amount) < double('infinity')").dropDuplicates(["txn_id"])
    timed = once.select(
        "txn_id", "account_id", "amount", "txn_time", F.round(F.col("amount") * 100).cast("long").alias("cents"), F.unix_micros("txn_time").alias("us")
    )
    # step: 0 reads the totals, before 1 and -1, which change them at the same time.
    step = lambda at, change: F.struct(at.alias("at"), F.lit(abs(change)).alias("changes"), F.lit(change).alias("step"))
    us = F.col("us")
    steps = timed.withColumn("s", F.explode(F.array(step(us, 0), step(us, 1), step(us + DAY_US, -1)))).select("*", "s.*").drop("s", "us")
    sums = {"others": F.col("step"), "paid": F.col("step") * F.col("cents")}
    seen = ordered.running_sums(steps, ["account_id"], ["at", "changes"], ordered.number_bucket("at", TEN_MINUTES_US), sums).where("step = 0")
    return seen.where((F.col("others") >= least) & (F.col("cents") * F.col("others") > times * F.col("paid"))).select(
        "txn_id", "account_id", "amount", "txn_time", (F.col("paid") / F.col("others") / 100).alias("usual")
    )
