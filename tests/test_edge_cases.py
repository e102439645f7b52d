"""Hand-built rows for the rules each job must follow, including odd rows."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.grid_walk import walk
from tidewater import schemas
from tidewater.functions import geo
from tidewater.functions.formats import iso_instant, shortest_decimal
from tidewater.functions.text import split_tokens
from tidewater.operators import fares as fare_ops
from tidewater.operators import grid as grid_ops
from tidewater.operators import joins, patterns, reports
from tidewater.operators import rides as ride_ops
from tidewater.sources.behavior import behavior_rejects, behavior_rows
from tidewater.sources.clicks import decode_clicks
from tidewater.sources.payments import parsed_payments, rejected_payments

T0 = datetime(2020, 1, 1, 0, 0, 0)


def ride(spark, rows):
    """Ride events from (ride_id, is_start, start, end, slon, slat, elon, elat, driver, arrival) tuples."""
    full = [
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], 1, 100, r[8], r[9]) for r in rows
    ]
    return spark.createDataFrame(full, schemas.RIDE_EVENTS)


def test_tokenizer_keeps_leading_and_inner_empties(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x y\tz\r",)], "line string")
    got = [r[0] for r in df.select(split_tokens("line")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x y", "z"]]


def test_word_count_windows_are_offset_by_one_second(spark):
    base = datetime(2024, 1, 1)
    # The same word at 0 s, 1 s, 5.999 s and 6 s after midnight.
    times = [base, base + timedelta(seconds=1), base + timedelta(milliseconds=5999), base + timedelta(seconds=6)]
    lines = spark.createDataFrame([(i, "w", t) for i, t in enumerate(times)], schemas.TEXT_LINES)
    rows = reports.word_counts(lines).orderBy("window_start").collect()
    got = [((r.window_start - base).total_seconds(), r["count"]) for r in rows]
    assert got == [(-4.0, 1), (1.0, 2), (6.0, 1)]


def test_spend_report_splits_hours_and_parses_comma_space(spark):
    # Payment bodies made up for the test, including malformed ones.
    bodies = [
        "1, 188, 2020-01-01 00:59:59",
        "1, 12, 2020-01-01 01:00:00",
        "1,5,2020-01-01 01:10:00",
        "1, 7.5, 2020-01-01 01:10:00",
        "1, 7 , 2020-01-01 01:10:00",
        "1; 7; 2020-01-01 01:10:00",
        "1, 7, 2020-01-01T01:10:00Z",
        "1, 7",
        "1, -3, 2020-01-01 01:20:00",
        "",
        None,
        "99999999999999999999, 1, 2020-01-01 01:20:00",
    ]
    feed = spark.createDataFrame(
        [(i, 0, None, b, T0) for i, b in enumerate(bodies)], schemas.PAYMENT_FEED
    )
    report = {(r.account_id, r.log_ts.hour): r.amount for r in reports.spend_report(parsed_payments(feed)).collect()}
    assert report == {(1, 0): 188, (1, 1): 14}
    assert sorted(r.msg_offset for r in rejected_payments(feed).collect()) == [3, 4, 5, 6, 7, 9, 10, 11]


def test_behavior_decoding_is_lenient(spark):
    # Behaviour messages made up for the test.
    bodies = [
        '{"user_id": 1}',
        "{}",
        "{bad",
        '{"user_id": " 12 ", "item_id": "7", "behavior": {"aaa": "aaaaa"}}',
        '{"user_id": 3.0, "item_id": 4, "behavior": "view"}',
        '{"user_id": 5, "item_id": 99999999999999999999, "behavior": "view"}',
        '{"user_id": 6, "item_id": 7, "behavior": "' + "x" * 257 + '"}',
        '{"user_id": 8, "item_id": 9, "behavior": null, "extra": [1]}',
        "1,2,view",
        None,
    ]
    feed = spark.createDataFrame([(i, 0, b, T0) for i, b in enumerate(bodies)], schemas.MESSAGES)
    stored = {r.id: (r.user_id, r.item_id, r.behavior) for r in behavior_rows(feed).collect()}
    assert stored == {3: (12, 7, '{"aaa":"aaaaa"}'), 7: (8, 9, None)}
    rejected = sorted(r.msg_offset for r in behavior_rejects(feed).collect())
    assert rejected == [0, 1, 4, 5, 6]


def test_behavior_ids_differ_between_partitions(spark):
    body = '{"user_id": 1, "item_id": 2, "behavior": "view"}'
    feed = spark.createDataFrame([(offset, partition, body, T0) for offset in (0, 7) for partition in (0, 1, 300)], schemas.MESSAGES)
    assert behavior_rows(feed).select("id").distinct().count() == 6


def test_click_time_reads_twelve_as_zero_and_round_trips(spark):
    # Click messages made up for the test.
    bodies = ['{"timestamp":"02-03-2026 12:05:00:123","page":"/a"}', '{"page":null, "timestamp":"02-03-2026 01:05:00:000"}']
    feed = spark.createDataFrame([(i, 0, b, T0) for i, b in enumerate(bodies)], schemas.MESSAGES)
    clicks = decode_clicks(feed).orderBy("msg_offset").collect()
    assert [c.click_time for c in clicks] == [datetime(2026, 3, 2, 0, 5, 0, 123000), datetime(2026, 3, 2, 1, 5)]
    assert [c.page for c in clicks] == ["/a", None]
    from tidewater.plans.clicks import click_messages

    out = click_messages(decode_clicks(feed)).orderBy("msg_offset").collect()
    assert out[0].value == '{"timestamp":"02-03-2026 12:05:00:123","page":"/a"}'
    assert out[1].value == '{"timestamp":"02-03-2026 01:05:00:000","page":null}'


def test_bad_click_body_fails_the_job(spark):
    # A deliberately corrupted click body, made up for the test.
    feed = spark.createDataFrame([(0, 0, "not json", T0)], schemas.MESSAGES)
    with pytest.raises(Exception):
        decode_clicks(feed).collect()


def test_city_box_edges(spark):
    rows = [
        (1, True, T0, T0, -74.0, 40.5, -74.0, 41.0, 1, T0),
        (2, True, T0, T0, -73.7, 40.7, -74.0, 40.7, 1, T0),
        (3, True, T0, T0, -74.05, 40.7, -74.0, 40.7, 1, T0),
        (4, True, T0, T0, float("nan"), 40.7, -74.0, 40.7, 1, T0),
        (5, True, T0, T0, None, 40.7, -74.0, 40.7, 1, T0),
    ]
    kept = [r.ride_id for r in ride_ops.cleanse(ride(spark, rows)).collect()]
    assert kept == [1]


def test_running_count_counts_start_and_end(spark):
    rows = [(1, True, T0, T0, 0.0, 0.0, 0.0, 0.0, 7, T0), (1, False, T0, T0, 0.0, 0.0, 0.0, 0.0, 7, T0)]
    got = sorted((r.is_start, r.ride_count) for r in ride_ops.running_ride_count(ride(spark, rows)).collect())
    assert got == [(False, 2), (True, 1)]


def test_long_rides_deadline(spark):
    epoch = datetime(1970, 1, 1)
    rows = []
    for rid, minutes in [(1, 119), (2, 120), (3, 180), (4, None)]:
        rows.append((rid, True, T0, epoch, 0.0, 0.0, 0.0, 0.0, 9, T0))
        if minutes is not None:
            rows.append((rid, False, T0, T0 + timedelta(minutes=minutes), 0.0, 0.0, 0.0, 0.0, 9, T0))
    # An END after 180 minutes that arrives before its START still alerts.
    rows.append((5, False, T0, T0 + timedelta(minutes=180), 0.0, 0.0, 0.0, 0.0, 9, T0))
    rows.append((5, True, T0, epoch, 0.0, 0.0, 0.0, 0.0, 9, T0 + timedelta(hours=4)))
    got = sorted(r.ride_id for r in ride_ops.long_ride_alerts(ride(spark, rows)).collect())
    assert got == [3, 4, 5]


def txns(spark, rows):
    return spark.createDataFrame(
        [(i, acct, amt, T0 + timedelta(seconds=s), T0) for i, (acct, amt, s) in enumerate(rows)], schemas.CARD_TXNS
    )


@pytest.mark.parametrize(
    "rows,alerts",
    [
        ([(1, 0.99, 0), (1, 500.01, 59)], [1]),
        ([(1, 0.99, 0), (1, 500.01, 60)], []),
        ([(1, 1.00, 0), (1, 600.0, 1)], []),
        ([(1, 0.5, 0), (1, 500.00, 1)], []),
        ([(1, 0.5, 0), (1, 20.0, 1), (1, 600.0, 2)], []),
        ([(1, 0.5, 0), (1, 0.5, 50), (1, 600.0, 100), (1, 700.0, 101)], [2]),
        ([(1, 0.5, 0), (1, 0.5, 50), (1, 600.0, 55), (1, 700.0, 56)], [2]),
        ([(1, 0.5, 0), (1, None, 1), (1, 600.0, 2)], []),
        ([(1, 0.5, 0), (2, 600.0, 1)], []),
    ],
)
def test_fraud_pairs(spark, rows, alerts):
    got = sorted(r.txn_id for r in patterns.fraud_alerts(txns(spark, rows)).collect())
    assert got == alerts


def test_fraud_counts_repeated_rows_once(spark):
    df = txns(spark, [(1, 0.5, 0), (1, 600.0, 10)])
    got = patterns.fraud_alerts(df.unionByName(df)).collect()
    assert [(r.txn_id, r.small_txn_id) for r in got] == [(1, 0)]


def fare_rows(spark, rows):
    return spark.createDataFrame(
        [(rid, 1, d, st, "CARD", tip, 0.0, 10.0, arr) for rid, d, st, tip, arr in rows], schemas.FARES
    )


def test_late_fares_and_on_time_hours(spark):
    h = datetime(2020, 1, 1, 10)

    def m(x):
        return h + timedelta(minutes=x)

    rows = [(1, 7, m(10), 1.0, m(11)), (2, 7, m(30), 2.0, m(31)), (3, 7, m(20), 4.0, m(32)), (4, 7, m(30), 8.0, m(33))]
    tagged = fare_ops.tag_late_fares(fare_rows(spark, rows))
    assert sorted(r.ride_id for r in tagged.where("is_late").collect()) == [3, 4]
    on_time = fare_ops.hourly_tips_on_time(tagged).collect()
    assert [(r.window_ts, r.tip_sum) for r in on_time] == [(datetime(2020, 1, 1, 10, 59, 59, 999000), 3.0)]
    every = fare_ops.hourly_tips(fare_rows(spark, rows)).collect()
    assert [(r.window_end, r.tip_sum) for r in every] == [(datetime(2020, 1, 1, 11), 15.0)]


def test_hourly_top_driver_ties_to_lowest_id(spark):
    hourly = spark.createDataFrame([(7, T0, 5.0), (3, T0, 5.0), (9, T0, 1.0)], "driver_id long, window_ts timestamp, tip_sum double")
    assert [(r.driver_id, r.tip_sum) for r in fare_ops.hourly_top_driver(hourly).collect()] == [(3, 5.0)]


def test_consume_once_pairs_latest_pending(spark):

    def m(x):
        return T0 + timedelta(minutes=x)

    starts = [(1, True, m(s), m(0), 0.0, 0.0, 0.0, 0.0, d, m(a)) for s, d, a in [(0, 101, 1), (1, 102, 2), (2, 103, 5)]]
    rides_df = ride(spark, starts)
    fares_df = fare_rows(spark, [(1, 7, m(0), 1.0, m(3)), (1, 7, m(0), 2.0, m(4))])
    got = sorted((r.driver_id, r.tip) for r in joins.consume_once_pairs(rides_df, fares_df).collect())
    assert got == [(102, 1.0), (103, 2.0)]


@pytest.mark.parametrize("rows_per_ride", [joins.ROWS_PER_RIDE, 2])
def test_consume_once_pairs_of_odd_rows(spark, monkeypatch, rows_per_ride):
    """Rides without an id, exact copies, rows that arrive at the same time, missing values, and no rows at all."""
    monkeypatch.setattr(joins, "ROWS_PER_RIDE", rows_per_ride)

    def m(x):
        return T0 + timedelta(minutes=x)

    starts = [
        (None, m(0), 1, m(1)), (None, m(0), 2, m(90)), (1, m(0), 11, m(1)), (1, m(0), 11, m(1)), (1, m(5), 12, m(60)),
        (2, m(0), 22, m(3)), (2, None, 21, m(3)), (3, None, 31, m(9)), (4, m(0), 41, m(1)),
    ]
    rides_df = ride(spark, [(i, True, start, m(0), 0.0, 0.0, 0.0, 0.0, driver, at) for i, start, driver, at in starts])
    fares_df = fare_rows(spark, [
        (None, 7, m(0), 0.5, m(2)), (1, 7, m(0), 1.0, m(30)), (1, 7, m(0), 1.0, m(30)), (2, 7, m(0), None, m(3)), (3, 7, m(0), 3.0, m(1)), (5, 7, m(0), 5.0, m(1)),
    ])
    got = {(r.ride_id, r.ride_arrival, r.fare_arrival, r.start_time, r.driver_id, r.tip) for r in joins.consume_once_pairs(rides_df, fares_df).collect()}
    assert got == {
        (None, m(1), m(2), m(0), 1, 0.5), (1, m(1), m(30), m(0), 11, 1.0), (1, m(60), m(30), m(5), 12, 1.0),
        (2, m(3), m(3), m(0), 22, None), (3, m(9), m(1), None, 31, 3.0),
    }
    assert joins.consume_once_pairs(rides_df.limit(0), fares_df).isEmpty()


def keyed(spark, rows):
    return spark.createDataFrame([(s, k, T0 + timedelta(seconds=s)) for s, k in rows], schemas.KEYED_WORDS)


def test_control_filter_is_permanent_and_not_retroactive(spark):
    control = keyed(spark, [(2, "b"), (5, "b")])
    data = keyed(spark, [(1, "b"), (3, "b"), (4, "B"), (6, None), (7, "")])
    got = sorted(r.seq for r in joins.control_filter(control, data).collect())
    assert got == [1, 4, 6, 7]
    report = joins.blocked_words_report(control, data).collect()
    assert [(r.key, r.first_seq, r.dropped) for r in report] == [("b", 2, 1)]
    fixed = sorted(r.seq for r in joins.fixed_list_filter(control, data).collect())
    assert fixed == [4, 6, 7]


def test_grid_cell_and_centre(spark):
    df = spark.createDataFrame([(-73.9857, 40.7484)], "lon float, lat float")
    row = df.select(geo.grid_cell("lon", "lat").alias("c")).collect()[0]
    assert row.c == 50295
    centre = spark.createDataFrame([(50295,)], "cell int").select(
        geo.cell_center_lon("cell").alias("lon"), geo.cell_center_lat("cell").alias("lat")
    ).collect()[0]
    assert abs(centre.lon - -73.9863) < 1e-4 and abs(centre.lat - 40.748125) < 1e-5


@pytest.mark.parametrize(
    "a,b,corrected,cells",
    [
        ((0, 0), (2, 2), False, [0, 251, 502]),
        ((2, 0), (0, 0), False, [0, 1, 2]),
        ((0, 1), (1, 0), False, [250, 2]),
        ((0, 1), (1, 0), True, [250, 1]),
        ((3, 3), (3, 3), False, [753]),
    ],
)
def test_path_walk(a, b, corrected, cells):
    assert walk(*a, *b, corrected) == cells
    assert geo.walk_paths(*np.array([a, b]).reshape(4, 1), corrected)[2].tolist() == cells


def test_distance_and_heading(spark):
    rows = [(1, True, T0, T0, -74.0, 40.5, -74.0, 41.0, 1, T0)]
    d = grid_ops.ride_distances(ride(spark, rows), -74.0, 41.0).collect()[0]
    assert abs(d.trip_km - 55.125) < 1e-6
    pts = [(-73.9, 40.7, -73.8, 40.7), (-73.9, 40.7, -73.9, 40.6), (-73.9, 40.7, -74.0, 40.7), (-73.9, 40.6, -73.9, 40.7), (-73.9, 40.7, -73.9, 40.7), (0.0, 0.0, 0.0, 0.0)]
    df = ride(spark, [(i, True, T0, T0, a, b, c, e, 1, T0) for i, (a, b, c, e) in enumerate(pts)])
    got = [r.heading for r in grid_ops.ride_directions(df).orderBy("ride_id").collect()]
    assert got == [359, 89, 179, 269, 359, 179]


def test_a_word_that_ties_with_its_block_passes(spark):
    control = spark.createDataFrame([(5, "a", T0)], "seq long, key string, arrival_time timestamp")
    data = spark.createDataFrame([(4, "a", T0), (5, "a", T0), (6, "a", T0)], "seq long, key string, arrival_time timestamp")
    assert sorted(r.seq for r in joins.control_filter(control, data).collect()) == [4, 5]
    assert joins.blocked_words_report(control, data).first().dropped == 1


def test_text_formats(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 2, 0, 0, 4, 14000), 12.5), (datetime(1970, 1, 1), 7.0), (datetime(2026, 1, 1, 0, 0, 0, 1), 0.00001)],
        "t timestamp, x double",
    )
    got = [(r[0], r[1]) for r in df.select(iso_instant("t"), shortest_decimal("x")).collect()]
    assert got == [("2026-03-02T00:00:04.014Z", "12.5"), ("1970-01-01T00:00:00Z", "7.0"), ("2026-01-01T00:00:00.000001Z", "0.00001")]


def test_vectorised_walk_matches_the_step_rule():
    import random

    rng = random.Random(11)
    pts = [tuple(rng.randint(0, 40) for _ in range(4)) for _ in range(400)]
    pts += [(5, 5, 5, 5), (0, 9, 9, 0), (9, 0, 0, 9), (0, 0, 30, 1), (0, 1, 30, 0)]
    for corrected in (False, True):
        got = zip(*geo.walk_paths(*np.array(pts).T, corrected), strict=True)
        assert list(got) == [(i, step, cell) for i, p in enumerate(pts) for step, cell in enumerate(walk(*p, corrected))]
    assert [len(a) for a in geo.walk_paths(*np.empty((4, 0), int))] == [0, 0, 0]


def test_corrected_distance_and_compass(spark):
    pts = [(-73.9, 40.7, -73.8, 40.7), (-73.9, 40.7, -73.9, 40.6), (-73.9, 40.7, -74.0, 40.7), (-73.9, 40.6, -73.9, 40.7)]
    df = ride(spark, [(i, True, T0, T0, a, b, c, e, 1, T0) for i, (a, b, c, e) in enumerate(pts)])
    got = [r.heading for r in grid_ops.ride_directions(df, corrected=True).orderBy("ride_id").collect()]
    assert got == [0, 90, 180, 270]
    quirky = grid_ops.ride_distances(df, -73.9, 40.7).orderBy("ride_id").collect()[0].trip_km
    fixed = grid_ops.ride_distances(df, -73.9, 40.7, corrected=True).orderBy("ride_id").collect()[0].trip_km
    # 0.1 degree of longitude at 40.7 N is about 8.4 km; the kept formula overstates it.
    assert abs(fixed - 8.36) < 0.05 and quirky > fixed * 1.2


def test_fraud_on_arrival_time(spark):
    rows = [(1, 0.5, 0), (1, 600.0, 10)]
    df = spark.createDataFrame(
        [(i, a, amt, T0 + timedelta(seconds=s), T0 + timedelta(seconds=s * 10)) for i, (a, amt, s) in enumerate(rows)],
        schemas.CARD_TXNS,
    )
    assert [r.txn_id for r in patterns.fraud_alerts(df).collect()] == [1]
    assert patterns.fraud_alerts(df, time_col="arrival_time").count() == 0


def test_running_best_by_another_key(spark):
    hourly = spark.createDataFrame(
        [(7, T0, 5.0), (3, T0, 6.0), (7, T0 + timedelta(hours=1), 2.0)], "driver_id long, window_ts timestamp, tip_sum double"
    )
    per_driver = {(r.driver_id, r.input_window_ts): r.tip_sum for r in fare_ops.running_max_tips(hourly).collect()}
    assert per_driver[(7, T0 + timedelta(hours=1))] == 5.0
    per_hour = fare_ops.running_max_tips(hourly, key="window_ts", time_col="driver_id").collect()
    assert len(per_hour) == 3


def test_reports_use_utc_whatever_the_session_zone(spark, sf0001):
    from tidewater.plans import fares as fare_plans

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = {r.day for r in fare_plans.driver_daily_summary(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc_days = {r.day for r in fare_plans.driver_daily_summary(spark, sf0001).collect()}
    assert days == utc_days


def _split_rule(line: str) -> list[str]:
    """Split at each single space, tab, LF, VT, FF or CR; drop trailing empties; '' gives ['']."""
    if line == "":
        return [""]
    parts = re.split("[ \t\n\x0b\f\r]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_against_the_split_rule_on_random_lines(spark):
    rng = random.Random(3)
    alphabet = ["a", "B", "é", ".", ",", " ", "😀", " ", "\t", "\n", "\x0b", "\f", "\r"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string")
    got = {r.i: r.t for r in df.select("i", split_tokens("line").alias("t")).collect()}
    assert all(got[i] == _split_rule(s) for i, s in enumerate(lines))


def _payment_rule(body):
    """Three comma-separated fields, leading spaces ignored; two 64-bit integers and a valid time."""
    if body is None:
        return None
    parts = [p.lstrip(" ") for p in body.split(",")]
    if len(parts) != 3 or not all(re.fullmatch("-?[0-9]+", p) for p in parts[:2]):
        return None
    a, b = int(parts[0]), int(parts[1])
    if not all(-(2**63) <= v < 2**63 for v in (a, b)):
        return None
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", parts[2]):
        return None
    try:
        t = datetime.strptime(parts[2], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (a, b, t)


def test_payment_parse_against_the_rule_on_random_bodies(spark):
    rng = random.Random(9)
    # Body fragments made up for the test, valid and malformed.
    accounts = ["10001", " 7", "-3", "12.5", "x", "", "99999999999999999999", "  42"]
    amounts = [" 188", "5", " -20", " 7.50", " n/a", "", " 9223372036854775807", " 9223372036854775808"]
    times = [" 2026-03-02 10:00:00", "2026-03-02 23:59:59", " 2026-02-30 10:00:00", " 2026-03-02T10:00:00Z", " 2026-03-02 10:00", ""]
    bodies = []
    for _ in range(1000):
        parts = [rng.choice(accounts), rng.choice(amounts), rng.choice(times)]
        sep = rng.choice([",", ",", ",", ";"])
        extra = rng.choice(["", "", ", retry"])
        bodies.append(sep.join(parts[: rng.choice([2, 3, 3, 3])]) + extra)
    bodies += [None, "", " ", ",,"]
    feed = spark.createDataFrame([(i, 0, None, b, T0) for i, b in enumerate(bodies)], schemas.PAYMENT_FEED)
    got = {r.msg_offset: (r.account_id, r.amount, r.payment_time) for r in parsed_payments(feed).collect()}
    want = {i: _payment_rule(b) for i, b in enumerate(bodies)}
    assert got == {i: v for i, v in want.items() if v is not None}
    assert 20 < len(got) < len(bodies) - 20
