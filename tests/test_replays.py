"""Stored feeds replayed as streams: what they leave behind, also after a stop or a repeated batch."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import joins, reports
from tidewater.operators import fares as fare_ops
from tidewater.operators import rides as ride_ops
from tidewater.plans import payments, replays
from tidewater.sinks.tables import KeyedTable, SummedTable
from tidewater.sources.replay import replay
from tidewater.streaming import jobs
from tidewater.streaming.state import RIDE_GROUPS, one_at_a_time
from tidewater.tables import read_table

T0 = datetime(2026, 3, 2, 8)
ONCE = {"availableNow": True}


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="replay-", dir="/tmp")


def test_replay_gives_one_file_of_consecutive_rows_per_trigger(spark, work):
    feed = spark.range(1000).select((F.col("id") * 7 % 1000).alias("at"))
    stream = replay(feed, ["at"], f"{work}/in", steps=5)
    seen = []
    query = stream.writeStream.foreachBatch(lambda batch, i: seen.append(sorted(r.at for r in batch.collect()))).trigger(**ONCE)
    query.option("checkpointLocation", f"{work}/ckpt").start().awaitTermination()
    assert len(seen) == 5 and [x for batch in seen for x in batch] == list(range(1000))


def test_repeated_batches_and_snapshots_count_once(spark, work):
    table = SummedTable(f"{work}/sums", ["k"])
    rows = spark.createDataFrame([(1, 2.0, 1), (2, 5.0, 1)], "k long, amount double, n long")
    for batch in (0, 1, 1, 0):
        table.upsert(rows, batch)
    expected = {(1, 4.0, 2), (2, 10.0, 2)}
    assert {tuple(r) for r in table.read(spark).collect()} == expected
    table.compact(spark)
    assert {tuple(r) for r in table.read(spark).collect()} == expected
    table.upsert(rows.where("k = 1"), 2)
    assert {tuple(r) for r in table.read(spark).collect()} == {(1, 6.0, 3), (2, 10.0, 2)}


def test_relayed_spend_goes_on_after_a_stop(spark, work):
    """Published in two runs and reported in two runs, every message counts once; a null amount adds nothing."""
    rows = [(i, i % 3, None if i % 5 == 0 else i + 0.25, T0 + timedelta(minutes=i), T0 + timedelta(minutes=i)) for i in range(200)]
    txns = spark.createDataFrame(rows, schemas.TABLES["card_txns"])
    stream = replay(txns, ["arrival_time"], f"{work}/in", steps=6)

    def run(trigger):
        published = jobs.payment_export_stream(stream, f"{work}/messages", f"{work}/a", trigger)
        published.awaitTermination()
        messages = spark.readStream.schema(spark.read.parquet(f"{work}/messages").schema).parquet(f"{work}/messages")
        jobs.card_spend_stream(messages, f"{work}/spend", f"{work}/b", trigger).awaitTermination()

    run({"once": True})
    run(ONCE)
    got = {(r.account_id, r.log_ts): (r.payments, r.amount) for r in SummedTable(f"{work}/spend", ["account_id", "log_ts"]).read(spark).collect()}
    want = defaultdict(lambda: (0, 0.0))
    for _, account, amount, at, _ in rows:
        n, total = want[account, at.replace(minute=0)]
        want[account, at.replace(minute=0)] = (n + 1, total + (amount or 0))
    assert got == dict(want)


def test_an_old_event_changes_no_status(spark, work):
    table = KeyedTable(f"{work}/status", ["driver_id"], newest=ride_ops.LATEST_EVENT)

    def event(ride, is_start, minute, lon=-74.0):
        at = T0 + timedelta(minutes=minute)
        return (ride, is_start, at, at, lon, 40.7, -73.9, 40.8, 1, 5, 1, T0)

    for i, events in enumerate([[event(1, True, 10)], [event(1, False, 30)], [event(1, True, 10), event(2, True, 20)], [event(3, True, 30)]]):
        table.upsert(ride_ops.latest_events(spark.createDataFrame(events, schemas.RIDE_EVENTS)), i)
    status = ride_ops.fleet_status(table.read(spark)).first()
    assert (status.last_event, status.on_ride, status.ride_id) == (T0 + timedelta(minutes=30), False, 1)


def test_final_spend_table_keeps_every_message_in_time(spark, sf001):
    """Late messages may count or not; all others do, once."""
    got = {(r.account_id, r.log_ts): r.amount for r in replays.spend_report_stream_final(spark, sf001).collect()}
    late = defaultdict(list)
    for r in payments.late_payments(spark, sf001).collect():
        late[r.account_id, r.log_ts].append(r.amount)
    full = {(r.account_id, r.log_ts): r.amount for r in payments.spend_report_job(spark, sf001).collect()}
    assert set(got) <= set(full)
    for key, amount in full.items():
        possible = {amount}
        for x in late.get(key, []):
            possible |= {p - x for p in possible}
        assert got.get(key, 0) in possible


def test_hourly_top_driver_is_published_once_per_hour(spark, sf001):
    rows = replays.hourly_top_driver_stream(spark, sf001).collect()
    assert len(rows) == len({r.window_ts for r in rows})
    tagged = fare_ops.tag_late_fares(read_table(spark, sf001, "fares")).select(
        "driver_id", "is_late", F.coalesce(F.col("tip").cast("double"), F.lit(0.0)).alias("tip"),
        (F.window("start_time", "1 hour").end - F.expr("INTERVAL 1 MILLISECOND")).alias("window_ts"),
    )
    low, high = defaultdict(dict), defaultdict(dict)
    for r in tagged.collect():
        for bound, counts in ((low, not r.is_late or r.tip < 0), (high, not r.is_late or r.tip > 0)):
            bound[r.window_ts][r.driver_id] = bound[r.window_ts].get(r.driver_id, 0.0) + (r.tip if counts else 0.0)
    on_time = {r.window_ts for r in tagged.where("not is_late").select("window_ts").distinct().collect()}
    assert len(on_time - {r.window_ts for r in rows}) <= 1
    for r in rows:
        assert low[r.window_ts][r.driver_id] - 0.011 <= r.tip_sum <= high[r.window_ts][r.driver_id] + 0.011
        assert max(low[r.window_ts].values()) <= r.tip_sum + 0.011


def still_waiting(sides):
    """ride_id and driver of START rows pending at the end, one row at a time."""
    pending = {}
    for r in sides:
        held = pending.get(r.ride_id)
        pending[r.ride_id] = None if held is not None and held.side != r.side else r
    return {(r.ride_id, r.driver_id, r.start_time, r.arrival_time) for r in pending.values() if r is not None and r.side == 0}


def test_pending_rides_are_those_without_a_fare_left(spark, sf001):
    sides = joins.merged_sides(read_table(spark, sf001, "ride_events"), read_table(spark, sf001, "fares"))
    expected = still_waiting(sides.orderBy(*joins.PAIR_ORDER).collect())
    assert {tuple(r) for r in replays.pending_rides_report(spark, sf001).collect()} == expected and len(expected) > 100


def test_rows_pair_or_wait_as_one_at_a_time():
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 400):
        ride, side = np.sort(rng.integers(0, 1 + n // 6, n)), rng.integers(0, 2, n)
        pending, paired = {}, set()
        for i in range(n):
            held = pending.pop(ride[i], None)
            if held is None or side[held] == side[i]:
                pending[ride[i]] = i
            else:
                paired.add((held, i))
        waits, pairs = one_at_a_time(ride, side)
        assert {(i - 1, i) for i in np.flatnonzero(pairs)} == paired
        assert set(np.flatnonzero(waits)) == set(pending.values())


def test_odd_rows_pair_alike_however_the_stream_is_cut(spark, work):
    """Rides without an id, repeated and replaced rows, missing values, and rows that arrive after later ones."""
    schema = joins.merged_sides(spark.createDataFrame([], schemas.RIDE_EVENTS), spark.createDataFrame([], schemas.FARES)).schema
    at = lambda minute: T0 + timedelta(minutes=minute)
    start = lambda ride, minute, driver: (ride, at(minute), 0, at(minute), driver, None, None)
    fare = lambda ride, minute, tip: (ride, at(minute), 1, None, 0, tip, 9.0)
    batches = [
        [start(None, 1, 1), start(1, 1, 11), start(1, 2, 12), start(1, 2, 12), start(2, 3, 21), fare(3, 3, None), start(5, 3, 51), fare(5, 3, 5.0)],
        [fare(None, 4, 0.5), fare(1, 5, 1.0), fare(1, 6, 1.5), start(2, 2, 22), start(3, 7, None), start(4, 7, None)],
        [start(1, 8, 13), fare(2, 8, None), start(3, 8, 31)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
        jobs.pairing_stream(spark.readStream.schema(schema).parquet(f"{work}/in"), f"{work}/pairs", f"{work}/ckpt", ONCE).awaitTermination()
    pairs = {(r.ride_id, r.ride_arrival, r.fare_arrival, r.driver_id, r.tip) for r in spark.read.parquet(f"{work}/pairs").collect()}
    assert pairs == {
        (None, at(1), at(4), 1, 0.5), (1, at(2), at(5), 12, 1.0), (1, at(8), at(6), 13, 1.5), (2, at(2), at(8), 22, None),
        (3, at(7), at(3), None, None), (5, at(3), at(3), 51, 5.0),
    }
    assert {tuple(r) for r in replays.pending_rides(spark, f"{work}/ckpt").collect()} == {(3, 31, at(8), at(8)), (4, None, at(7), at(7))}


def test_rides_share_saved_groups_and_keep_large_ids(spark, work):
    """Far more rides than groups: the saved state holds a row per group, and ids beyond the whole numbers of a float."""
    schema = joins.merged_sides(spark.createDataFrame([], schemas.RIDE_EVENTS), spark.createDataFrame([], schemas.FARES)).schema
    n, big = 4 * RIDE_GROUPS, 2**60 + 1
    starts = [(big + i, T0, 0, T0 if i % 3 else None, None if i % 5 == 0 else big + i, None, None) for i in range(n)]
    fares = [(big + i, T0, 1, None, 0, 1.0, None) for i in range(0, n, 2)]
    spark.createDataFrame(starts + fares, schema).write.parquet(f"{work}/in")
    jobs.pairing_stream(spark.readStream.schema(schema).parquet(f"{work}/in"), f"{work}/pairs", f"{work}/ckpt", ONCE).awaitTermination()
    assert spark.read.format("statestore").load(f"{work}/ckpt").count() <= RIDE_GROUPS
    waiting = {(r.ride_id, r.driver_id, r.start_time) for r in replays.pending_rides(spark, f"{work}/ckpt").collect()}
    assert waiting == {(s[0], s[4], s[3]) for s in starts[1::2]}
    pairs = {(r.ride_id, r.driver_id, r.start_time, r.tip, r.total_fare) for r in spark.read.parquet(f"{work}/pairs").collect()}
    assert pairs == {(s[0], s[4], s[3], 1.0, None) for s in starts[::2]}


def test_a_pending_ride_pairs_after_the_report(spark, work):
    schema = joins.merged_sides(spark.createDataFrame([], schemas.RIDE_EVENTS), spark.createDataFrame([], schemas.FARES)).schema
    start = (1, T0, 0, T0, 7, None, None)
    fare = (1, T0 + timedelta(hours=1), 1, None, None, 2.0, 9.0)
    run = lambda: jobs.pairing_stream(spark.readStream.schema(schema).parquet(f"{work}/in"), f"{work}/pairs", f"{work}/ckpt", ONCE).awaitTermination()
    spark.createDataFrame([start], schema).write.parquet(f"{work}/in")
    run()
    for _ in range(2):
        assert [r.ride_id for r in replays.pending_rides(spark, f"{work}/ckpt").collect()] == [1]
    spark.createDataFrame([fare], schema).write.mode("append").parquet(f"{work}/in")
    run()
    assert replays.pending_rides(spark, f"{work}/ckpt").count() == 0
    assert [r.driver_id for r in spark.read.parquet(f"{work}/pairs").collect()] == [7]


def test_messages_without_amount_add_nothing(spark):
    messages = spark.createDataFrame([("1, , 2026-03-02 08:10:00",), ("1, 2.5, 2026-03-02 08:59:59",)], "value string")
    assert [tuple(r) for r in reports.card_spend(messages).collect()] == [(1, T0, 2, 2.5)]
