"""Jobs over the payment feed and card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formats import PAYMENT_TIME_PATTERN, long_be_bytes, shortest_decimal
from tidewater.operators import lateness, patterns, reports
from tidewater.sources import payments as payment_source
from tidewater.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_source.parsed_payments(read_table(spark, data_dir, "payment_feed"))


def spend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spend per account from the CSV payment feed (account_id, log_ts, amount)."""
    return reports.spend_report(_parsed(spark, data_dir))


def spend_by_hour_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spend keyed on the time floored to the hour; every message counts."""
    return reports.spend_by_hour_floor(_parsed(spark, data_dir))


def spend_dashboard_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Dashboard query: total spend per account as (time, metric, value)."""
    return reports.account_totals(spend_report_job(spark, data_dir), as_of)


def payment_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose CSV body does not parse: msg_offset, msg_partition, body."""
    return payment_source.rejected_payments(read_table(spark, data_dir, "payment_feed"))


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed payments a 5 s watermark would leave out of the hourly report."""
    return lateness.late_payments(_parsed(spark, data_dir))


def fraud_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A payment under 1.00 immediately followed on the account by one over 500.00 within 60 s."""
    return patterns.fraud_alerts(read_table(spark, data_dir, "card_txns"))


def fraud_alerts_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same alerts as a stream finds them: payments in the order and at the time they arrive."""
    return patterns.fraud_alerts(read_table(spark, data_dir, "card_txns"), time_col="arrival_time")


def account_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day: parsed spend and payments beside fraud alerts."""
    spend = (
        _parsed(spark, data_dir)
        .groupBy("account_id", F.to_date("payment_time").alias("day"))
        .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("payments"))
    )
    alerts = (
        fraud_alert_job(spark, data_dir)
        .groupBy("account_id", F.to_date("txn_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    return spend.join(alerts, ["account_id", "day"], "full_outer").select(
        "account_id",
        "day",
        F.coalesce("spend", F.lit(0)).cast("bigint").alias("spend"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
    )


def payment_messages(txns: DataFrame) -> DataFrame:
    """Card transactions as keyed CSV messages: msg_key, value, msg_time.

    The key is the account as 8 big-endian bytes; the body is
    'account, amount, yyyy-MM-dd HH:mm:ss' with an empty amount when null.
    """
    value = F.concat_ws(
        ", ",
        F.col("account_id").cast("string"),
        F.coalesce(shortest_decimal("amount"), F.lit("")),
        F.date_format("txn_time", PAYMENT_TIME_PATTERN),
    )
    return txns.select(
        long_be_bytes("account_id").alias("msg_key"), value.alias("value"), F.col("txn_time").alias("msg_time")
    )


def payment_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card transaction as a keyed CSV message stamped with its time."""
    return payment_messages(read_table(spark, data_dir, "card_txns"))


# DuckDB statements of what the payment jobs return.

PARSED_PAYMENTS_SQL = r"""
SELECT msg_offset, msg_partition, msg_time, CAST(a AS BIGINT) AS account_id, CAST(b AS BIGINT) AS amount,
  strptime(c, '%Y-%m-%d %H:%M:%S') AS payment_time
FROM (
  SELECT *, ltrim(p[1], ' ') AS a, ltrim(p[2], ' ') AS b, ltrim(p[3], ' ') AS c
  FROM (SELECT *, string_split(body, ',') AS p FROM payment_feed WHERE body IS NOT NULL)
  WHERE len(p) = 3
)
WHERE regexp_full_match(a, '-?[0-9]+') AND regexp_full_match(b, '-?[0-9]+')
  AND regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND try_strptime(c, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

SPEND_REPORT_JOB_SQL = f"""
SELECT account_id, date_trunc('hour', payment_time) AS log_ts, CAST(SUM(amount) AS BIGINT) AS amount
FROM ({PARSED_PAYMENTS_SQL}) GROUP BY 1, 2
"""

SPEND_BY_HOUR_FLOOR_SQL = SPEND_REPORT_JOB_SQL

PAYMENT_FEED_REJECTS_SQL = f"""
SELECT msg_offset, msg_partition, body FROM payment_feed
WHERE msg_offset NOT IN (SELECT msg_offset FROM ({PARSED_PAYMENTS_SQL}))
"""

LATE_PAYMENTS_SQL = f"""
SELECT msg_offset, account_id, date_trunc('hour', payment_time) AS log_ts, amount FROM (
  SELECT *, MAX(payment_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({PARSED_PAYMENTS_SQL})
) WHERE date_trunc('hour', payment_time) + INTERVAL 1 HOUR <= seen - INTERVAL 5 SECOND
"""

FRAUD_ALERT_JOB_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, account_id, amount, txn_time FROM card_txns),
l AS (
  SELECT *, LAG(amount) OVER w AS prev_amount, LAG(txn_time) OVER w AS prev_time, LAG(txn_id) OVER w AS prev_id
  FROM t WINDOW w AS (PARTITION BY account_id ORDER BY txn_time, txn_id)
)
SELECT account_id, txn_id, amount, txn_time, prev_id AS small_txn_id FROM l
WHERE prev_amount < 1.0e0 AND amount > 500.0e0 AND epoch_us(txn_time) - epoch_us(prev_time) < 60000000
"""

ACCOUNT_DAILY_RISK_SQL = f"""
WITH s AS (
  SELECT account_id, CAST(payment_time AS DATE) AS day, SUM(amount) AS spend, COUNT(*) AS payments
  FROM ({PARSED_PAYMENTS_SQL}) GROUP BY 1, 2
), a AS (
  SELECT account_id, CAST(txn_time AS DATE) AS day, COUNT(*) AS alerts FROM ({FRAUD_ALERT_JOB_SQL}) GROUP BY 1, 2
)
SELECT COALESCE(s.account_id, a.account_id) AS account_id, COALESCE(s.day, a.day) AS day,
  CAST(COALESCE(s.spend, 0) AS BIGINT) AS spend, COALESCE(s.payments, 0) AS payments, COALESCE(a.alerts, 0) AS alerts
FROM s FULL OUTER JOIN a ON s.account_id = a.account_id AND s.day = a.day
"""

PAYMENT_CSV_EXPORT_SQL = """
SELECT unhex(printf('%016x', account_id)) AS msg_key,
  CAST(account_id AS VARCHAR) || ', ' || COALESCE(CAST(amount AS VARCHAR), '') || ', '
    || strftime(txn_time, '%Y-%m-%d %H:%M:%S') AS value,
  txn_time AS msg_time
FROM card_txns
"""

FRAUD_ALERTS_ARRIVAL_ORDER_SQL = """
WITH once AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
paired AS (
    SELECT *, lag(txn_id) OVER w AS small_txn_id, lag(amount) OVER w AS small, lag(arrival_time) OVER w AS before
    FROM once WINDOW w AS (PARTITION BY account_id ORDER BY arrival_time, txn_id)
)
SELECT account_id, txn_id, amount, arrival_time, small_txn_id FROM paired
WHERE small < 1.00 AND amount > 500.00 AND arrival_time - before < INTERVAL 60 SECOND
"""
