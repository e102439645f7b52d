"""Shifts, traffic speeds and watermark delays against plain loops over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.grid_walk import walk
from tidewater import schemas
from tidewater.functions import geo
from tidewater.operators import delays, demand, joins, ordered, spikes
from tidewater.operators import rides as ride_ops
from tidewater.operators.grid import cell_speeds, hourly_pickups, ride_distances
from tidewater.plans import operations
from tidewater.tables import read_table

T0 = datetime(2026, 3, 2)


def test_driver_shifts_match_a_walk_over_each_drivers_trips(spark, sf001):
    trips = joins.trip_facts(read_table(spark, sf001, "ride_events"), read_table(spark, sf001, "fares")).where("duration_s >= 0")
    by_driver = defaultdict(list)
    for r in trips.collect():
        by_driver[r.driver_id].append((r.start_time, r.end_time, r.total_fare or 0.0))
    want = {}
    for driver, own in by_driver.items():
        shift = None
        for start, end, fare in sorted(own):
            if shift is None or start > shift[1] + timedelta(hours=2):
                shift = want[driver, start] = [start, start, 0, 0.0, 0.0]
            shift[3] += max(0.0, (end - max(start, shift[1])).total_seconds())
            shift[1], shift[2], shift[4] = max(shift[1], end), shift[2] + 1, shift[4] + fare
    got = operations.driver_shift_report(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        _, end, trips, busy, revenue = want[r.driver_id, r.shift_start]
        assert (r.shift_end, r.trips) == (end, trips)
        assert r.busy_s == pytest.approx(busy) and r.revenue == pytest.approx(revenue, abs=0.011)


def test_cell_speeds_match_a_walk_of_every_trip(spark, sf001):
    ends = ride_ops.cleanse(read_table(spark, sf001, "ride_events")).where("not is_start and start_time is not null and end_time > start_time")
    trips = ends.distinct()
    km = {r.ride_id: r.trip_km for r in ride_distances(trips, 0.0, 0.0).collect()}
    cells = [geo.grid_x("start_lon"), geo.grid_y("start_lat"), geo.grid_x("end_lon"), geo.grid_y("end_lat")]
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    rows = trips.select("ride_id", "start_time", "end_time", *[c.cast("int").alias(n) for c, n in zip(cells, "abcd", strict=True)]).collect()
    assert len({r.ride_id for r in rows}) == len(rows)
    for r in rows:
        for cell in walk(r.a, r.b, r.c, r.d):
            entry = sums[cell, r.start_time.hour]
            entry[0] += 1
            entry[1] += km[r.ride_id]
            entry[2] += (r.end_time - r.start_time).total_seconds() / 3600
    got = {(r.cell, r.hour_of_day): (r.trips, r.kmh) for r in operations.traffic_speed_map(spark, sf001).collect()}
    assert got == {k: (n, pytest.approx(km / hours)) for k, (n, km, hours) in sums.items()}


def test_cell_speeds_of_odd_rides(spark):
    """Exact copies count once, rows that share only their ride_id count each; rows without a time or place don't count."""
    at = lambda minute: T0 + timedelta(minutes=minute)
    place = dict(start_lon=-73.9493, start_lat=40.7506, end_lon=-73.9493, end_lat=40.7506)

    def end(ride, start, stop, **other):
        p = place | other
        return (ride, False, start, stop, p["start_lon"], p["start_lat"], p["end_lon"], p["end_lat"], 1, 5, 1, T0)

    rows = [
        end(1, at(0), at(30)), end(1, at(0), at(30)), end(1, at(0), at(45), end_lat=40.7507), end(2, at(70), at(80)),
        end(3, None, at(30)), end(4, at(30), at(30)), end(5, at(0), at(30), start_lon=None), end(6, at(0), at(30), end_lat=float("nan")),
    ]
    got = {(r.cell, r.hour_of_day): (r.trips, r.kmh) for r in cell_speeds(spark.createDataFrame(rows, schemas.RIDE_EVENTS)).collect()}
    cell = 71 + 250 * 199
    assert got == {(cell, 0): (2, pytest.approx(110.25 * 0.0001 / 1.25, rel=0.05)), (cell, 1): (1, 0.0)}
    assert cell_speeds(spark.createDataFrame([], schemas.RIDE_EVENTS)).count() == 0


def test_walked_cells_are_summed_where_they_are_walked(spark, sf0001):
    """A path has far more cells than a trip has rows, so the cells are neither joined nor shuffled one by one."""
    plan = operations.traffic_speed_map(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("MapInPandas")]
    assert "Join" not in plan and above.count("Exchange") == 1 and "partial_sum" in above[above.index("Exchange") :]


def test_delays_are_the_smallest_that_do(spark):
    behind = [None, -5, 0, 0, 3, 3, 3, 70_000, 999, *[-1] * 191]
    df = spark.createDataFrame([("a", b) for b in behind] + [("b", None)], "feed string, behind_ms long")
    got = {(r.feed, r.one_in): (r.total_rows, r.delay_ms, r.late_rows) for r in delays.watermark_delays(df, (10, 50, 100, 1000)).collect()}
    for one_in in (10, 50, 100, 1000):
        late = lambda d: sum(b is not None and b >= d for b in behind)
        delay = next(d for d in range(70_002) if late(d) * one_in <= len(behind))
        assert got["a", one_in] == (len(behind), delay, late(delay))
        assert got["b", one_in] == (1, 0, 0)


def test_no_task_gets_all_lateness_counts_of_a_feed(spark):
    """A join by feed alone would sort every count of a feed in one task."""
    df = spark.range(1000).select(F.lit("a").alias("feed"), F.col("id").alias("behind_ms"))
    plan = delays.watermark_delays(df)._jdf.queryExecution().optimizedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join" in line and "one_in" not in line]
    assert joined and all("strategy=broadcast" in line for line in joined)


def test_late_row_scans_have_ranges_of_bounded_size(spark):
    rows = spark.range(3 * ordered.ROWS_PER_RANGE).select((F.col("id") * 7 % 1001).alias("at"), "id")
    sizes = [r["count"] for r in ordered.in_ranges(rows, ["at", "id"]).groupBy("_range").count().collect()]
    assert len(sizes) >= 3 and max(sizes) < 1.5 * ordered.ROWS_PER_RANGE


def test_spikes_of_a_busy_account_match_a_loop(spark):
    """One made-up account with many payments, some at the same instant and some exactly a day apart."""
    day = 86_400
    seconds = [i * 97 % (3 * day) // 50 * 50 for i in range(3000)]
    rows = [(i, i % 40 == 0, T0 + timedelta(seconds=s), 500.0 if i % 37 == 0 else 1.0 + i % 5) for i, s in enumerate(seconds)]
    txns = spark.createDataFrame([(i, 2 if other else 1, a, t, t) for i, other, t, a in rows], schemas.TABLES["card_txns"])
    want = {}
    for i, other, t, amount in rows:
        past = [round(a * 100) for _, o, u, a in rows if o == other and t - timedelta(days=1) <= u < t]
        if len(past) >= 10 and round(amount * 100) * len(past) > 10 * sum(past):
            want[i] = pytest.approx(sum(past) / len(past) / 100)
    assert {r.txn_id: r.usual for r in spikes.spend_spikes(txns).collect()} == want and want


def test_spikes_take_no_window_that_slides_over_payments(spark):
    """A sliding frame adds up a busy account's whole day again for every payment."""
    txns = spark.createDataFrame([], schemas.TABLES["card_txns"])
    plan = spikes.spend_spikes(txns)._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame" in plan and "RangeFrame" not in plan


def test_every_feed_has_delays(spark, sf001):
    rows = operations.watermark_delays(spark, sf001).collect()
    assert len(rows) == 12 and all(r.late_rows * r.one_in <= r.total_rows for r in rows)
    fares = [(r.arrival_time, r.ride_id, r.start_time) for r in read_table(spark, sf001, "fares").collect()]
    newest, behind = None, []
    for _, _, start in sorted(fares):
        if newest is not None:
            behind.append((newest - start) // timedelta(milliseconds=1))
        newest = start if newest is None else max(newest, start)
    for r in rows:
        if r.feed == "fares":
            assert sum(b >= r.delay_ms for b in behind) == r.late_rows
            assert r.delay_ms == 0 or sum(b >= r.delay_ms - 1 for b in behind) * r.one_in > r.total_rows


def test_forecast_beats_yesterday_on_a_day_not_learned(spark, sf01):
    """Squared error over all cells and hours of the last whole day, against the same hour of the day before."""
    pickups = hourly_pickups(read_table(spark, sf01, "ride_events")).persist()
    day = demand.next_day(pickups) - timedelta(days=1)
    forecast = demand.forecast_day(pickups, day)
    counts = pickups.withColumnRenamed("pickups", "rides")
    before = counts.select("cell", (F.col("hour_start") + F.expr("INTERVAL 1 DAY")).alias("hour_start"), F.col("rides").alias("yesterday"))
    judged = forecast.join(counts, ["cell", "hour_start"], "left").join(before, ["cell", "hour_start"], "left").na.fill(0)
    errors = judged.agg(
        F.sum(F.pow(F.col("forecast") - F.col("rides"), 2)).alias("own"), F.sum(F.pow(F.col("yesterday") - F.col("rides"), 2)).alias("yesterday"),
        F.sum(F.pow(F.col("rides"), 2)).alias("zero"), F.sum("forecast").alias("total"), F.sum("rides").alias("rides"), F.count(F.lit(1)).alias("rows"),
    ).first()
    assert errors.rows == 24 * forecast.select("cell").distinct().count()
    assert errors.own < 0.7 * errors.yesterday and errors.own < errors.zero
    assert errors.total == pytest.approx(errors.rides, rel=0.3)


def test_no_rides_give_no_forecast(spark):
    nothing = spark.createDataFrame([], "cell int, hour_start timestamp, pickups long")
    assert demand.forecast_day(nothing, demand.next_day(nothing)).collect() == []
