"""The golden spend-report case: ten payments of five accounts within one hour."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import reports
from tidewater.sinks.tables import KeyedTable
from tidewater.sources.payments import parsed_payments
from tidewater.streaming import jobs

T0 = datetime(2020, 1, 1)
# Payments made up for the test: (account, amount, minute after 2020-01-01 00:00), two per account.
PAYMENTS = [
    (1, 188, 12), (2, 374, 47), (3, 112, 36), (4, 478, 3), (5, 208, 8),
    (1, 379, 53), (2, 351, 32), (3, 320, 31), (4, 259, 19), (5, 273, 42),
]
EXPECTED = {(1, T0): 567, (2, T0): 725, (3, T0): 432, (4, T0): 737, (5, T0): 481}


def _bodies():
    return [
        (i, 0, None, f"{a}, {amt}, {(T0 + timedelta(minutes=m)).strftime('%Y-%m-%d %H:%M:%S')}", T0 + timedelta(minutes=m))
        for i, (a, amt, m) in enumerate(PAYMENTS)
    ]


def test_golden_batch(spark):
    feed = spark.createDataFrame(_bodies(), schemas.PAYMENT_FEED)
    got = {(r.account_id, r.log_ts): r.amount for r in reports.spend_report(parsed_payments(feed)).collect()}
    assert got == EXPECTED


def test_golden_stream(spark):
    work = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    os.makedirs(f"{work}/in")
    spark.createDataFrame(_bodies(), schemas.PAYMENT_FEED).coalesce(1).write.mode("overwrite").parquet(f"{work}/in/a")
    # A payment two hours later moves the watermark past the hour, as a live feed would.
    later = [(99, 0, None, "9, 1, 2020-01-01 02:00:00", T0 + timedelta(hours=2))]
    spark.createDataFrame(later, schemas.PAYMENT_FEED).write.mode("overwrite").parquet(f"{work}/in/b")
    stream = spark.readStream.schema(schemas.PAYMENT_FEED).parquet(f"{work}/in/*")
    queries = jobs.spend_report_stream(stream, f"{work}/report", f"{work}/rejects", f"{work}/ckpt", trigger={"availableNow": True})
    for q in queries:
        q.awaitTermination(120)
    got = KeyedTable(f"{work}/report", ["account_id", "log_ts"]).read(spark).where(F.col("account_id") != 9)
    assert {(r.account_id, r.log_ts): r.amount for r in got.collect()} == EXPECTED
