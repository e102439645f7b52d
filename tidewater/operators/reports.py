"""Windowed reports: spend per hour, clicks per window, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formats import PAYMENT_TIME_PATTERN
from tidewater.functions.text import split_tokens, words

# Of text whose sliding word counts one task adds up.
CHARACTERS_PER_TASK = 500_000


def spend_report(payments: DataFrame, time_col: str = "payment_time") -> DataFrame:
    """Sum of amounts per account per clock hour [h, h + 1 h), labelled by the hour's start."""
    return (
        payments.groupBy("account_id", F.window(time_col, "1 hour").alias("w"))
        .agg(F.sum("amount").alias("amount"))
        .select("account_id", F.col("w.start").alias("log_ts"), "amount")
    )


def spend_by_hour_floor(payments: DataFrame, time_col: str = "payment_time") -> DataFrame:
    """The same totals keyed on the time floored to the hour (an updating result)."""
    return payments.groupBy("account_id", F.date_trunc("hour", time_col).alias("log_ts")).agg(
        F.sum("amount").alias("amount")
    )


def card_spend(messages: DataFrame) -> DataFrame:
    """Payments and their amount per account and hour, from published messages ``account, amount, time`` in ``value``.

    An empty amount adds 0.
    """
    account, amount, time = (F.split("value", ", ")[i] for i in range(3))
    return (
        messages.groupBy(account.cast("long").alias("account_id"), F.date_trunc("hour", F.to_timestamp(time, PAYMENT_TIME_PATTERN)).alias("log_ts"))
        .agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum(F.when(amount != "", amount).cast("double")), F.lit(0.0)).alias("amount"))
    )


def account_totals(report: DataFrame, as_of=None) -> DataFrame:
    """Dashboard rows (time, metric, value): total per account over the whole report."""
    when = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return report.groupBy("account_id").agg(F.sum("amount").alias("value")).select(
        when.alias("time"), F.col("account_id").cast("string").alias("metric"), "value"
    )


def window_counts(df: DataFrame, time_col: str, key: str, size: str, slide: str | None = None, offset: str | None = None) -> DataFrame:
    """Rows per (window, key): window_start, window_end, key, count."""
    if slide is None and offset is None:
        w = F.window(time_col, size)
    else:
        w = F.window(time_col, size, slide or size, offset or "0 seconds")
    return (
        df.groupBy(w.alias("w"), key)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count")
    )


def click_counts(clicks: DataFrame, time_col: str = "click_time", size: str = "15 seconds") -> DataFrame:
    """Clicks per page per tumbling window (15 s by default) of click or arrival time."""
    return window_counts(clicks, time_col, "page", size)


def top_page_per_window(counts: DataFrame) -> DataFrame:
    """Most-clicked non-null page per window, ties to the smallest page by code points."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("page").alias("page"), F.col("window_end").alias("we")))
    return (
        counts.where(F.col("page").isNotNull())
        .groupBy("window_start")
        .agg(best.alias("_b"))
        .select("window_start", F.col("_b.we").alias("window_end"), F.col("_b.page").alias("page"), (-F.col("_b.neg")).alias("count"))
    )


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token (empty tokens kept as the tokenizer rules say) with the line's arrival time."""
    return lines.select("arrival_time", F.explode(split_tokens("line")).alias("word"))


def word_counts(lines: DataFrame, size: str = "5 seconds", slide: str | None = None, offset: str | None = "1 second") -> DataFrame:
    """Token counts per arrival-time window (default: 5 s tumbling, offset by 1 s)."""
    return window_counts(tokens(lines), "arrival_time", "word", size, slide, offset)


def sliding_word_counts(lines: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Token counts per sliding arrival-time window; ``size`` must be a multiple of ``slide``.

    Tokens are counted per slide first, so only those counts are copied into every window they belong to.  The copies
    are spread over as many tasks as the text needs, since each task holds all of its windows and words in memory.
    """
    steps = window_counts(tokens(lines), "arrival_time", "word", slide)
    characters = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    copies = steps.select(F.window("window_start", size, slide).alias("w"), "word", "count")
    return (
        copies.repartition(2 + characters // CHARACTERS_PER_TASK, "w", "word")
        .groupBy("w", "word")
        .agg(F.sum("count").alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each non-empty token over all lines, unwindowed."""
    return lines.select(F.explode(words("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
