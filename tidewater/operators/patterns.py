"""Pattern alerts over card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered

SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
WINDOW_SECONDS = 60


def fraud_alerts(
    txns: DataFrame,
    small: float = SMALL_AMOUNT,
    large: float = LARGE_AMOUNT,
    within_seconds: float = WINDOW_SECONDS,
    time_col: str = "txn_time",
) -> DataFrame:
    """Transactions over ``large`` immediately preceded on the account by one under ``small``.

    Rows with equal txn_id are copies and count once.  An account's
    transactions are ordered by (txn_time, txn_id); any transaction in between
    (one with a null amount included) breaks the pair.  Both thresholds and
    the time limit are strict.  ``time_col`` picks the clock: the transaction
    time for a repeatable result, or ``arrival_time`` to pair payments as they
    reached the service.  The previous row comes from a bucketed scan,
    so a busy account is spread over many tasks.
    """
    unique = txns.dropDuplicates(["txn_id"]).select(
        "account_id", "txn_id", "amount", F.col(time_col).alias("_clock")
    )
    paired = ordered.previous_row(
        unique,
        keys=["account_id"],
        order=["_clock", "txn_id"],
        bucket=ordered.time_bucket("_clock"),
        cols=["txn_id", "amount", "_clock"],
    )
    gap_us = F.unix_micros("_clock") - F.unix_micros("prev__clock")
    alert = (
        (F.col("prev_amount") < F.lit(small))
        & (F.col("amount") > F.lit(large))
        & (gap_us < F.lit(int(within_seconds * 1_000_000)))
    )
    return paired.where(alert).select(
        "account_id", "txn_id", "amount", F.col("_clock").alias(time_col), F.col("prev_txn_id").alias("small_txn_id")
    )
