"""Jobs over text lines and the block-list streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins, reports
from tidewater.tables import read_table


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 5 s arrival-time window offset by one second."""
    return reports.word_counts(read_table(spark, data_dir, "text_lines"))


def word_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 5 s arrival-time window sliding by one second."""
    return reports.sliding_word_counts(read_table(spark, data_dir, "text_lines"))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-empty token over all lines."""
    return reports.word_totals(read_table(spark, data_dir, "text_lines"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent non-empty tokens with their counts.

    Counting is exact (a partial and final aggregation per word); the top k is
    a bounded take-ordered, so ties at the cut are the only approximation.
    """
    return word_totals(spark, data_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def word_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count written as the text lines 'word : count', one per (window, word)."""
    return word_count_lines(word_count_job(spark, data_dir))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Word counts as the text lines 'word : count'."""
    return counts.select(F.concat(F.col("word"), F.lit(" : "), F.col("count").cast("string")).alias("value"))


def control_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data words whose key has not yet appeared on the block list, by arrival order."""
    return joins.control_filter(read_table(spark, data_dir, "block_list"), read_table(spark, data_dir, "word_feed"))


def control_filter_fixed_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data words whose key is nowhere on the block list."""
    return joins.fixed_list_filter(read_table(spark, data_dir, "block_list"), read_table(spark, data_dir, "word_feed"))


def blocked_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocked word: when it was first blocked and how many data words it stopped."""
    return joins.blocked_words_report(read_table(spark, data_dir, "block_list"), read_table(spark, data_dir, "word_feed"))


# DuckDB statements of what the text and block-list jobs return.

TOKENS_SQL = r"""
SELECT line_id, arrival_time, UNNEST(toks) AS word FROM (
  SELECT line_id, arrival_time,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS toks
  FROM text_lines
)
"""

WORD_COUNT_JOB_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word, COUNT(*) AS count
FROM (SELECT *, (epoch_us(arrival_time) - 1000000) // 5000000 * 5000000 + 1000000 AS ws FROM ({TOKENS_SQL}))
GROUP BY 1, 2, 3
"""

WORD_COUNT_SLIDING_SQL = f"""
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word, COUNT(*) AS count
FROM (
  SELECT word, epoch_us(arrival_time) // 1000000 * 1000000 - k * 1000000 AS ws
  FROM ({TOKENS_SQL}), (SELECT UNNEST(range(0, 5)) AS k)
) GROUP BY 1, 2, 3
"""

WORD_TOTALS_SQL = f"SELECT word, COUNT(*) AS count FROM ({TOKENS_SQL}) WHERE word <> '' GROUP BY 1"

FIRST_BLOCKS_SQL = """
SELECT key, arg_min(seq, (arrival_time, seq)) AS first_seq, MIN(arrival_time) AS first_blocked
FROM block_list WHERE key IS NOT NULL GROUP BY key
"""

CONTROL_FILTER_JOB_SQL = f"""
SELECT d.seq, d.key, d.arrival_time FROM word_feed d LEFT JOIN ({FIRST_BLOCKS_SQL}) b ON d.key = b.key
WHERE b.key IS NULL OR (d.arrival_time, d.seq) <= (b.first_blocked, b.first_seq)
"""

CONTROL_FILTER_FIXED_LIST_SQL = """
SELECT seq, key, arrival_time FROM word_feed d
WHERE d.key IS NULL OR NOT EXISTS (SELECT 1 FROM block_list b WHERE b.key = d.key)
"""

BLOCKED_WORDS_REPORT_SQL = f"""
SELECT b.key, b.first_seq, b.first_blocked,
  COUNT(d.seq) FILTER (WHERE (d.arrival_time, d.seq) > (b.first_blocked, b.first_seq)) AS dropped
FROM ({FIRST_BLOCKS_SQL}) b LEFT JOIN word_feed d ON d.key = b.key GROUP BY 1, 2, 3
"""

APPROX_TOP_WORDS_SQL = f"SELECT word, count FROM ({WORD_TOTALS_SQL}) ORDER BY count DESC, word ASC LIMIT 100"

WORD_COUNT_TEXT_SQL = f"SELECT word || ' : ' || CAST(count AS VARCHAR) AS value FROM ({WORD_COUNT_JOB_SQL})"
