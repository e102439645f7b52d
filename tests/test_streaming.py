"""Streams replayed one file per trigger must end where the batch jobs end."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tidewater import schemas
from tidewater.operators import joins, patterns
from tidewater.operators import rides as ride_ops
from tidewater.plans import payments
from tidewater.sinks.tables import KeyedTable
from tidewater.sources.payments import rejected_payments
from tidewater.streaming import jobs
from tidewater.tables import read_table

ONCE = {"availableNow": True}


_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(), "boolean": pa.bool_(),
    "float": pa.float32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def stage(rows, schema, folder: str, cuts: list[int], start: int = 0) -> None:
    """Write row ranges [cuts[i], cuts[i+1]) as separate files with increasing modification times.

    ``rows`` are Spark rows or a pandas frame; from Spark rows NaN and null stay distinct.
    """
    os.makedirs(folder, exist_ok=True)
    if isinstance(rows, pd.DataFrame):
        rows = list(rows.itertuples(index=False, name=None))
    from datetime import timezone

    def fix(v):
        if isinstance(v, datetime) and v.tzinfo is None:
            return v.replace(tzinfo=timezone.utc)
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v

    for i in range(start, len(cuts) - 1):
        part = rows[cuts[i] : cuts[i + 1]]
        arrays = [
            pa.array([fix(r[j]) for r in part], type=_ARROW[f.dataType.simpleString()], from_pandas=False)
            for j, f in enumerate(schema.fields)
        ]
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(pa.Table.from_arrays(arrays, names=schema.fieldNames()), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def cuts_for(n: int, pieces: int) -> list[int]:
    return [round(i * n / pieces) for i in range(pieces + 1)]


def ordered(spark, data_dir: str, name: str, order: list[str]) -> list:
    return read_table(spark, data_dir, name).orderBy(*order).collect()


def rows_of(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def stream_of(spark, name: str, folder: str):
    return spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", "1").parquet(folder)


def stopped_and_resumed(start, *feeds) -> None:
    """Run a stream over the first files of each feed, stop it, add the rest and resume from its checkpoint.

    ``start`` starts the query; a feed is given as the arguments of :func:`stage`.
    """
    for rows, schema, folder, cuts in feeds:
        stage(rows, schema, folder, cuts[:-1])
    start().awaitTermination(180)
    for rows, schema, folder, cuts in feeds:
        stage(rows, schema, folder, cuts, start=len(cuts) - 2)
    start().awaitTermination(180)


def test_spend_report_stream_resumes_and_matches_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-spend-", dir="/tmp")
    feed = ordered(spark, sf0001, "payment_feed", ["msg_offset"])
    cuts = cuts_for(len(feed), 4)
    stage(feed, schemas.PAYMENT_FEED, f"{work}/in", cuts[:3])
    ckpt, table, rejects = f"{work}/ckpt", f"{work}/report", f"{work}/rejects"

    def run():
        queries = jobs.spend_report_stream(
            stream_of(spark, "payment_feed", f"{work}/in"), table, rejects, ckpt, watermark=None, trigger=ONCE
        )
        for q in queries:
            q.awaitTermination(120)
            q.stop()

    run()
    # Stop after two files, add the rest, resume from the same checkpoint.
    stage(feed, schemas.PAYMENT_FEED, f"{work}/in", cuts, start=2)
    run()
    got = KeyedTable(table, ["account_id", "log_ts"]).read(spark)
    assert rows_of(got.select("account_id", "log_ts", "amount")) == rows_of(payments.spend_by_hour_floor(spark, sf0001))
    stored_rejects = spark.read.parquet(rejects).select("msg_offset", "msg_partition", "body")
    assert rows_of(stored_rejects) == rows_of(rejected_payments(read_table(spark, sf0001, "payment_feed")))


def test_keyed_table_replay_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="keyed-", dir="/tmp")
    t = KeyedTable(f"{work}/t", ["account_id", "log_ts"])
    ts = datetime(2020, 1, 1)
    first = spark.createDataFrame([(1, ts, 5)], schemas.SPEND_REPORT)
    second = spark.createDataFrame([(1, ts, 7), (2, ts, 1)], schemas.SPEND_REPORT)
    t.upsert(first, 0)
    t.upsert(second, 1)
    before = rows_of(t.read(spark))
    t.upsert(second, 1)
    assert rows_of(t.read(spark)) == before == [(1, ts, 7), (2, ts, 1)]


def test_ride_count_stream_matches_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-count-", dir="/tmp")
    rides = read_table(spark, sf0001, "ride_events")
    pdf = rides.withColumn("_k", ride_ops.kind_rank()).orderBy("arrival_time", "ride_id", "_k").drop("_k").collect()
    stopped_and_resumed(
        lambda: jobs.ride_count_stream(
            stream_of(spark, "ride_events", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE
        ),
        (pdf, schemas.RIDE_EVENTS, f"{work}/in", cuts_for(len(pdf), 3)),
    )
    got = spark.read.parquet(f"{work}/out")
    want = ride_ops.running_ride_count(rides)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_fraud_stream_takes_payments_whose_time_limit_is_over(spark):
    """In the third batch two accounts have small payments two hours late; the one followed at once still alerts."""
    work = tempfile.mkdtemp(prefix="stream-late-fraud-", dir="/tmp")
    t0 = datetime(2026, 3, 2)
    late = t0 + timedelta(hours=1)
    rows = [
        (1, 1, 20.0, t0, t0), (2, 1, 20.0, t0 + timedelta(hours=3), t0),
        (3, 2, 0.5, late, t0), (4, 3, 0.5, late, t0), (5, 3, 600.0, late + timedelta(seconds=30), t0),
        (6, 2, 700.0, t0 + timedelta(hours=4), t0),
    ]
    stage(rows, schemas.TABLES["card_txns"], f"{work}/in", [0, 1, 2, 5, 6])
    jobs.fraud_alert_stream(stream_of(spark, "card_txns", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE).awaitTermination()
    assert [(r.txn_id, r.small_txn_id) for r in spark.read.parquet(f"{work}/out").collect()] == [(5, 4)]


def test_fraud_stream_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-fraud-", dir="/tmp")
    txns = read_table(spark, sf001, "card_txns")
    pdf = txns.orderBy("txn_time", "txn_id").collect()
    stage(pdf, schemas.CARD_TXNS, f"{work}/in", cuts_for(len(pdf), 3))
    q = jobs.fraud_alert_stream(stream_of(spark, "card_txns", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE)
    q.awaitTermination(180)
    got = spark.read.parquet(f"{work}/out")
    want = patterns.fraud_alerts(txns)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_consume_once_stream_matches_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-pairs-", dir="/tmp")
    rides = read_table(spark, sf0001, "ride_events")
    fares = read_table(spark, sf0001, "fares")
    lo = rides.agg(F.min("arrival_time")).first()[0]
    hi = max(rides.agg(F.max("arrival_time")).first()[0], fares.agg(F.max("arrival_time")).first()[0])
    bounds = [lo + (hi - lo) * i / 3 for i in range(4)]
    feeds = []
    for name, df in (("ride_events", rides), ("fares", fares)):
        got_rows = df.orderBy("arrival_time").collect()
        cuts = [0] + [sum(1 for r in got_rows if r.arrival_time < b) for b in bounds[1:-1]] + [len(got_rows)]
        feeds.append((got_rows, schemas.TABLES[name], f"{work}/{name}", cuts))
    stopped_and_resumed(
        lambda: jobs.consume_once_stream(
            stream_of(spark, "ride_events", f"{work}/ride_events"),
            stream_of(spark, "fares", f"{work}/fares"),
            f"{work}/out",
            f"{work}/ckpt",
            trigger=ONCE,
        ),
        *feeds,
    )
    got = spark.read.parquet(f"{work}/out")
    want = joins.consume_once_pairs(rides, fares)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_control_filter_stream_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-block-", dir="/tmp")
    control = read_table(spark, sf001, "block_list")
    data = read_table(spark, sf001, "word_feed")
    both = control.select("seq").union(data.select("seq")).agg(F.min("seq"), F.max("seq")).first()
    edges = [both[0] + (both[1] + 1 - both[0]) * i // 3 for i in range(4)]
    for name, df in (("block_list", control), ("word_feed", data)):
        got_rows = df.orderBy("seq").collect()
        cuts = [0] + [sum(1 for r in got_rows if r.seq < e) for e in edges[1:-1]] + [len(got_rows)]
        stage(got_rows, schemas.KEYED_WORDS, f"{work}/{name}", cuts)
    q = jobs.control_filter_stream(
        stream_of(spark, "block_list", f"{work}/block_list"),
        stream_of(spark, "word_feed", f"{work}/word_feed"),
        f"{work}/out",
        f"{work}/ckpt",
        trigger=ONCE,
    )
    q.awaitTermination(180)
    assert rows_of(spark.read.parquet(f"{work}/out")) == rows_of(joins.control_filter(control, data))


def test_long_rides_stream_alerts_when_watermark_passes(spark):
    work = tempfile.mkdtemp(prefix="stream-long-", dir="/tmp")
    epoch = datetime(1970, 1, 1)
    t0 = datetime(2020, 1, 1)
    rows = []
    for rid, minutes in [(1, 119), (2, 120), (3, 180), (4, None)]:
        rows.append((rid, True, t0, epoch, 0.0, 0.0, 0.0, 0.0, 1, 1, 9, t0))
        if minutes is not None:
            rows.append((rid, False, t0, t0 + timedelta(minutes=minutes), 0.0, 0.0, 0.0, 0.0, 1, 1, 9, t0))
    # A far-later ride moves the watermark past every deadline.
    late = t0 + timedelta(days=1)
    rows.append((99, True, late, epoch, 0.0, 0.0, 0.0, 0.0, 1, 1, 9, late))
    rows.append((99, False, late, late + timedelta(minutes=5), 0.0, 0.0, 0.0, 0.0, 1, 1, 9, late))
    pdf = pd.DataFrame(rows, columns=schemas.RIDE_EVENTS.fieldNames())
    for c in ("start_time", "end_time", "arrival_time"):
        pdf[c] = pd.to_datetime(pdf[c]).dt.tz_localize("UTC")
    stage(pdf, schemas.RIDE_EVENTS, f"{work}/in", [0, 8, 10])
    q = jobs.long_rides_stream(stream_of(spark, "ride_events", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE)
    q.awaitTermination(180)
    got = sorted(r.ride_id for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [3, 4]


def test_long_rides_stream_alerts_once_per_ride(spark):
    """Repeated STARTs, a later second START, and ENDs stamped long before the START, as in the batch job."""
    work = tempfile.mkdtemp(prefix="stream-long-", dir="/tmp")
    t0, epoch = datetime(2020, 1, 10), datetime(1970, 1, 1)

    def event(ride, hours, is_start=True, driver=9):
        at = t0 + timedelta(hours=hours)
        return (ride, is_start, at if is_start else t0, epoch if is_start else at, 0.0, 0.0, 0.0, 0.0, 1, 1, driver, at)

    batches = [
        [event(1, 0), event(1, 0), event(2, 0), event(3, 0), event(3, -30, False), event(4, 0, driver=8), event(4, 0)],
        [event(1, 0), event(2, 1, False), event(99, 5), event(99, 6, False)],
        [event(1, 5.5), event(2, 5.5), event(5, 5), event(5, -50, False), event(98, 12), event(98, 13, False)],
        [event(1, 12), event(97, 40), event(97, 41, False)],
    ]
    rows = [row for batch in batches for row in batch]
    cuts = [0]
    for batch in batches:
        cuts.append(cuts[-1] + len(batch))
    stage(rows, schemas.RIDE_EVENTS, f"{work}/in", cuts[:3])

    def run():
        feed = stream_of(spark, "ride_events", f"{work}/in")
        jobs.long_rides_stream(feed, f"{work}/out", f"{work}/ckpt", trigger=ONCE).awaitTermination(180)

    run()
    stage(rows, schemas.RIDE_EVENTS, f"{work}/in", cuts, start=2)
    run()
    want = ride_ops.long_ride_alerts(spark.createDataFrame(rows, schemas.RIDE_EVENTS))
    got = rows_of(spark.read.parquet(f"{work}/out"))
    assert got == rows_of(want) and [r[0] for r in got] == [1, 4]


def test_hourly_top_driver_stream_matches_batch(spark, sf0001):
    from tidewater.operators import fares as fare_ops

    work = tempfile.mkdtemp(prefix="stream-top-", dir="/tmp")
    # In order of start time no fare is late; a fare a day later closes every hour.
    fares = ordered(spark, sf0001, "fares", ["start_time", "ride_id", "arrival_time"])
    fares = [r for r in fares if r.start_time is not None]
    last = fares[-1].asDict()
    last["start_time"] += timedelta(days=1)
    stage(fares + [tuple(last.values())], schemas.FARES, f"{work}/in", [*cuts_for(len(fares), 3), len(fares) + 1])
    jobs.hourly_top_driver_stream(
        stream_of(spark, "fares", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE
    ).awaitTermination(180)
    tagged = spark.createDataFrame(fares, schemas.FARES).withColumn("is_late", F.lit(False))
    want = fare_ops.hourly_top_driver(fare_ops.hourly_tips_on_time(tagged))
    assert rows_of(spark.read.parquet(f"{work}/out")) == rows_of(want.select("window_ts", "driver_id", "tip_sum"))


@pytest.mark.parametrize("within", ["10 minutes"])
def test_dedup_stream_matches_distinct(spark, sf0001, within):
    work = tempfile.mkdtemp(prefix="stream-dedup-", dir="/tmp")
    rides = read_table(spark, sf0001, "ride_events")
    pdf = rides.orderBy("arrival_time").collect()
    stage(pdf, schemas.RIDE_EVENTS, f"{work}/in", cuts_for(len(pdf), 3))
    q = jobs.dedup_stream(stream_of(spark, "ride_events", f"{work}/in"), f"{work}/out", f"{work}/ckpt", within, trigger=ONCE)
    q.awaitTermination(180)
    assert rows_of(spark.read.parquet(f"{work}/out").select(*rides.columns)) == rows_of(rides.distinct())


def test_click_count_stream_publishes_closed_windows(spark, sf0001):
    from tidewater.functions.formats import CLICK_TIME_PATTERN
    from tidewater.plans import clicks

    work = tempfile.mkdtemp(prefix="stream-clicks-", dir="/tmp")
    feed = ordered(spark, sf0001, "click_feed", ["msg_offset"])
    stopped_and_resumed(
        lambda: jobs.click_count_stream(
            stream_of(spark, "click_feed", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE
        ),
        (feed, schemas.MESSAGES, f"{work}/in", cuts_for(len(feed), 3)),
    )
    published = (
        spark.read.text(f"{work}/out")
        .select(F.from_json("value", "windowStart string, windowEnd string, page string, count long").alias("m"))
        .select("m.*")
        .collect()
    )
    batch = {
        (r.ws, r.page): r["count"]
        for r in clicks.click_count_job(spark, sf0001)
        .select(F.date_format("window_start", CLICK_TIME_PATTERN).alias("ws"), "page", "count")
        .collect()
    }
    assert published, "no window was closed by the watermark"
    # Each message is a batch window; clicks behind the watermark may be missing, never extra.
    for m in published:
        assert (m.windowStart, m.page) in batch
        assert 1 <= m["count"] <= batch[(m.windowStart, m.page)]
    assert sum(1 for m in published if m["count"] == batch[(m.windowStart, m.page)]) >= 0.9 * len(published)


def test_late_click_stream_routes_rows_aside(spark, sf0001):
    from tidewater.plans import clicks

    work = tempfile.mkdtemp(prefix="stream-lateclicks-", dir="/tmp")
    feed = ordered(spark, sf0001, "click_feed", ["msg_offset"])
    stage(feed, schemas.MESSAGES, f"{work}/in", cuts_for(len(feed), 4))
    q = jobs.late_click_stream(stream_of(spark, "click_feed", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE)
    q.awaitTermination(180)
    routed = {r.msg_offset for r in spark.read.parquet(f"{work}/out").collect()}
    per_message = {r.msg_offset for r in clicks.late_clicks(spark, sf0001).collect()}
    # A stream moves its watermark once per batch, so it routes a subset of the per-message rule.
    assert routed and routed <= per_message


def test_behavior_load_stream_matches_batch(spark, sf0001):
    from tidewater.plans import behavior

    work = tempfile.mkdtemp(prefix="stream-behavior-", dir="/tmp")
    feed = ordered(spark, sf0001, "behavior_feed", ["msg_offset"])
    stopped_and_resumed(
        lambda: jobs.behavior_load_stream(
            stream_of(spark, "behavior_feed", f"{work}/in"), f"{work}/table", f"{work}/rejects", f"{work}/ckpt", trigger=ONCE
        ),
        (feed, schemas.MESSAGES, f"{work}/in", cuts_for(len(feed), 3)),
    )
    stored = spark.read.parquet(f"{work}/table").select("id", "user_id", "item_id", "behavior")
    assert rows_of(stored) == rows_of(behavior.behavior_load_job(spark, sf0001))
    rejects = spark.read.parquet(f"{work}/rejects").select("msg_offset", "body", "user_id", "item_id", "behavior")
    assert rows_of(rejects) == rows_of(behavior.behavior_rejects(spark, sf0001))


def test_word_count_stream_writes_closed_windows_as_lines(spark, sf0001):
    from tidewater.plans import text

    work = tempfile.mkdtemp(prefix="stream-words-", dir="/tmp")
    lines = ordered(spark, sf0001, "text_lines", ["arrival_time", "line_id"])
    stage(lines, schemas.TEXT_LINES, f"{work}/in", cuts_for(len(lines), 3))
    q = jobs.word_count_stream(stream_of(spark, "text_lines", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE)
    q.awaitTermination(180)
    got = sorted(r.value for r in spark.read.text(f"{work}/out").collect())
    last_start = text.word_count_job(spark, sf0001).agg(F.max("window_start")).first()[0]
    want = sorted(
        r.value
        for r in text.word_count_lines(text.word_count_job(spark, sf0001).where(F.col("window_start") < last_start)).collect()
    )
    # Lines in the same window arrive in one file here, so every closed window is complete.
    assert got == want


def test_quarantine_and_cleansing_streams(spark, sf0001):
    from tidewater.plans import rides

    work = tempfile.mkdtemp(prefix="stream-quarantine-", dir="/tmp")
    events = ordered(spark, sf0001, "ride_events", ["arrival_time"])
    stage(events, schemas.RIDE_EVENTS, f"{work}/in", cuts_for(len(events), 2))
    q = jobs.quarantine_stream(
        stream_of(spark, "ride_events", f"{work}/in"), f"{work}/clean", f"{work}/bad", f"{work}/ckpt", trigger=ONCE
    )
    q.awaitTermination(180)
    assert rows_of(spark.read.parquet(f"{work}/bad").select("ride_id", "is_start", "arrival_time", "reason")) == rows_of(
        rides.ride_event_quarantine(spark, sf0001)
    )
    assert spark.read.parquet(f"{work}/clean").count() + spark.read.parquet(f"{work}/bad").count() == len(events)
    q2 = jobs.cleansing_stream(stream_of(spark, "ride_events", f"{work}/in"), f"{work}/city", f"{work}/ckpt2", trigger=ONCE)
    q2.awaitTermination(180)
    assert rows_of(spark.read.parquet(f"{work}/city").select(*schemas.RIDE_EVENTS.fieldNames())) == rows_of(
        rides.ride_cleansing_job(spark, sf0001)
    )


def test_rides_and_fares_stream_matches_batch(spark, sf0001):
    from tidewater.plans import pairing

    work = tempfile.mkdtemp(prefix="stream-join-", dir="/tmp")
    feeds = []
    for name in ("ride_events", "fares"):
        got_rows = ordered(spark, sf0001, name, ["arrival_time"])
        feeds.append((got_rows, schemas.TABLES[name], f"{work}/{name}", cuts_for(len(got_rows), 2)))
    stopped_and_resumed(
        lambda: jobs.rides_and_fares_stream(
            stream_of(spark, "ride_events", f"{work}/ride_events"),
            stream_of(spark, "fares", f"{work}/fares"),
            f"{work}/out",
            f"{work}/ckpt",
            trigger=ONCE,
        ),
        *feeds,
    )
    want = pairing.rides_and_fares_job(spark, sf0001)
    assert rows_of(spark.read.parquet(f"{work}/out").select(*want.columns)) == rows_of(want)


def test_fare_routing_and_hourly_windows(spark, sf0001):
    from tidewater.operators import fares as fare_ops

    work = tempfile.mkdtemp(prefix="stream-tips-", dir="/tmp")
    got_rows = ordered(spark, sf0001, "fares", ["arrival_time", "ride_id", "start_time"])
    stage(got_rows, schemas.FARES, f"{work}/in", cuts_for(len(got_rows), 3))
    q = jobs.route_late_fares_stream(
        stream_of(spark, "fares", f"{work}/in"), f"{work}/on_time", f"{work}/late", f"{work}/ckpt", trigger=ONCE
    )
    q.awaitTermination(180)
    late = {(r.ride_id, r.arrival_time) for r in spark.read.parquet(f"{work}/late").collect()}
    per_row = {(r.ride_id, r.arrival_time) for r in fare_ops.late_fares(read_table(spark, sf0001, "fares")).collect()}
    assert late <= per_row
    on_time = spark.read.parquet(f"{work}/on_time")
    assert on_time.count() + len(late) == len(got_rows)
    q2 = jobs.hourly_tips_window_stream(
        spark.readStream.schema(schemas.FARES).parquet(f"{work}/on_time/batch=*"), f"{work}/hourly", f"{work}/ckpt2",
        trigger=ONCE,
    )
    q2.awaitTermination(180)
    hourly = spark.read.parquet(f"{work}/hourly")
    assert hourly.columns == ["driver_id", "window_ts", "tip_sum"] and hourly.count() > 0


def test_running_max_tips_stream_matches_batch(spark, sf0001):
    from pyspark.sql import types as T

    from tidewater.plans import fares as fare_plans

    work = tempfile.mkdtemp(prefix="stream-best-", dir="/tmp")
    hourly = fare_plans.hourly_tips_per_driver(spark, sf0001)
    schema = T.StructType(
        [T.StructField("driver_id", T.LongType()), T.StructField("window_ts", T.TimestampType()), T.StructField("tip_sum", T.DoubleType())]
    )
    got_rows = hourly.orderBy("window_ts").collect()
    stage(got_rows, schema, f"{work}/in", cuts_for(len(got_rows), 3))
    q = jobs.running_max_tips_stream(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{work}/in"),
        f"{work}/out",
        f"{work}/ckpt",
        trigger=ONCE,
    )
    q.awaitTermination(180)
    want = fare_plans.running_max_tips(spark, sf0001)
    assert rows_of(spark.read.parquet(f"{work}/out").select(*want.columns)) == rows_of(want)


def test_watermarked_spend_stream_misses_only_late_hours(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-spendwm-", dir="/tmp")
    feed = ordered(spark, sf0001, "payment_feed", ["msg_offset"])
    stage(feed, schemas.PAYMENT_FEED, f"{work}/in", cuts_for(len(feed), 4))
    queries = jobs.spend_report_stream(
        stream_of(spark, "payment_feed", f"{work}/in"), f"{work}/report", f"{work}/rejects", f"{work}/ckpt", trigger=ONCE
    )
    for q in queries:
        q.awaitTermination(180)
    got = {(r.account_id, r.log_ts): r.amount for r in KeyedTable(f"{work}/report", ["account_id", "log_ts"]).read(spark).collect()}
    want = {(r.account_id, r.log_ts): r.amount for r in payments.spend_report_job(spark, sf0001).collect()}
    late_keys = {(r.account_id, r.log_ts) for r in payments.late_payments(spark, sf0001).collect()}
    assert set(got) <= set(want)
    for key, amount in want.items():
        if key not in late_keys:
            assert got.get(key) == amount, key


def test_late_payment_stream_routes_a_subset_of_late_messages(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-latepay-", dir="/tmp")
    feed = ordered(spark, sf001, "payment_feed", ["msg_offset"])
    stage(feed, schemas.PAYMENT_FEED, f"{work}/in", cuts_for(len(feed), 8))
    q = jobs.late_payment_stream(stream_of(spark, "payment_feed", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE)
    q.awaitTermination(180)
    routed = {tuple(r) for r in spark.read.parquet(f"{work}/out").collect()}
    per_message = {tuple(r) for r in payments.late_payments(spark, sf001).collect()}
    assert routed <= per_message


def test_late_payment_stream_routes_a_closed_hour(spark):
    work = tempfile.mkdtemp(prefix="stream-latepay2-", dir="/tmp")
    t = datetime(2020, 1, 1)
    # Payment bodies made up for the test: 10:00, then 08:30 (its hour closed) and 09:59:58 (still open).
    first = [(0, 0, None, "1, 5, 2020-01-01 10:00:00", t)]
    second = [(1, 0, None, "1, 7, 2020-01-01 08:30:00", t), (2, 0, None, "2, 9, 2020-01-01 09:59:58", t)]
    stage(first, schemas.PAYMENT_FEED, f"{work}/in", [0, 1])
    stage(first + second, schemas.PAYMENT_FEED, f"{work}/in", [0, 1, 3], start=1)
    q = jobs.late_payment_stream(stream_of(spark, "payment_feed", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE)
    q.awaitTermination(180)
    got = [tuple(r) for r in spark.read.parquet(f"{work}/out").collect()]
    assert got == [(1, 1, datetime(2020, 1, 1, 8), 7)]


def test_click_export_stream_writes_wire_messages(spark, sf0001):
    from tidewater.plans import clicks

    work = tempfile.mkdtemp(prefix="stream-clickexport-", dir="/tmp")
    feed = ordered(spark, sf0001, "click_feed", ["msg_offset"])
    stage(feed, schemas.MESSAGES, f"{work}/in", cuts_for(len(feed), 2))
    q = jobs.click_export_stream(stream_of(spark, "click_feed", f"{work}/in"), f"{work}/out", f"{work}/ckpt", trigger=ONCE)
    q.awaitTermination(180)
    got = sorted(r.value for r in spark.read.text(f"{work}/out").collect())
    assert got == sorted(r.value for r in clicks.click_events_json_export(spark, sf0001).collect())


def test_payment_export_stream_writes_keyed_messages(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-payexport-", dir="/tmp")
    txns = ordered(spark, sf0001, "card_txns", ["txn_id"])
    stage(txns, schemas.CARD_TXNS, f"{work}/in", cuts_for(len(txns), 2))
    feed = stream_of(spark, "card_txns", f"{work}/in")
    jobs.payment_export_stream(feed, f"{work}/out", f"{work}/ckpt", trigger=ONCE).awaitTermination(180)
    want = payments.payment_messages(read_table(spark, sf0001, "card_txns")).select("msg_key", "value", "msg_time")
    assert rows_of(spark.read.parquet(f"{work}/out").select("key", "value", "timestamp")) == rows_of(want)


def test_spend_stream_also_upserts_into_a_database_table(spark, sf0001):
    from tidewater.sinks import jdbc

    url = "jdbc:derby:memory:tidewater_stream;create=true"
    jdbc.run_statements(
        spark,
        url,
        ["CREATE TABLE spend_report (account_id BIGINT NOT NULL, log_ts TIMESTAMP NOT NULL, amount BIGINT, "
         "PRIMARY KEY (account_id, log_ts))"],
    )
    work = tempfile.mkdtemp(prefix="stream-jdbc-", dir="/tmp")
    feed = ordered(spark, sf0001, "payment_feed", ["msg_offset"])
    stage(feed, schemas.PAYMENT_FEED, f"{work}/in", cuts_for(len(feed), 3))
    queries = jobs.spend_report_stream(
        stream_of(spark, "payment_feed", f"{work}/in"), f"{work}/report", f"{work}/rejects", f"{work}/ckpt",
        watermark=None, trigger=ONCE, jdbc_target={"url": url, "table": "spend_report"},
    )
    for q in queries:
        q.awaitTermination(180)
    got = {(r.ACCOUNT_ID, r.LOG_TS): r.AMOUNT for r in spark.read.jdbc(url, "spend_report").collect()}
    want = {(r.account_id, r.log_ts): r.amount for r in payments.spend_by_hour_floor(spark, sf0001).collect()}
    assert got == want


def test_bounded_ride_fare_stream_keeps_close_pairs(spark, sf0001):
    from tidewater.plans import pairing

    work = tempfile.mkdtemp(prefix="stream-bound-", dir="/tmp")
    for name in ("ride_events", "fares"):
        got_rows = ordered(spark, sf0001, name, ["arrival_time"])
        stage(got_rows, schemas.TABLES[name], f"{work}/{name}", cuts_for(len(got_rows), 2))
    q = jobs.rides_and_fares_stream(
        stream_of(spark, "ride_events", f"{work}/ride_events"),
        stream_of(spark, "fares", f"{work}/fares"),
        f"{work}/out",
        f"{work}/ckpt",
        trigger=ONCE,
        within="6 hours",
    )
    q.awaitTermination(180)
    want = pairing.rides_and_fares_job(spark, sf0001)
    got = rows_of(spark.read.parquet(f"{work}/out").select(*want.columns))
    everything = rows_of(want)
    assert got and len(got) <= len(everything)
    assert set(got) <= set(everything)


def test_sliding_word_and_arrival_click_streams(spark, sf0001):
    from tidewater.plans import clicks, text

    work = tempfile.mkdtemp(prefix="stream-slide-", dir="/tmp")
    lines = ordered(spark, sf0001, "text_lines", ["arrival_time", "line_id"])
    stage(lines, schemas.TEXT_LINES, f"{work}/lines", cuts_for(len(lines), 2))
    q = jobs.word_count_stream(
        stream_of(spark, "text_lines", f"{work}/lines"), f"{work}/words", f"{work}/ckpt1", trigger=ONCE, slide="1 second"
    )
    q.awaitTermination(180)
    got = {r.value for r in spark.read.text(f"{work}/words").collect()}
    want = {r.value for r in text.word_count_lines(text.word_count_sliding(spark, sf0001)).collect()}
    assert got and got <= want
    feed = ordered(spark, sf0001, "click_feed", ["msg_offset"])
    stage(feed, schemas.MESSAGES, f"{work}/clicks", cuts_for(len(feed), 2))
    q2 = jobs.click_count_stream(
        stream_of(spark, "click_feed", f"{work}/clicks"), f"{work}/stats", f"{work}/ckpt2", trigger=ONCE, time_col="msg_time"
    )
    q2.awaitTermination(180)
    published = spark.read.text(f"{work}/stats").count()
    assert 0 < published <= clicks.click_counts_arrival(spark, sf0001).count()
