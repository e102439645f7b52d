"""Queries whose result is approximate, iterative or learned, checked by their allowed error."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_root
from tidewater.operators import graph
from tidewater.plans import behavior, grid, models, rides, text


def _within(estimates: dict, exact: dict, rel: float = 0.10, share: float = 0.95) -> None:
    assert set(estimates) == set(exact)
    close = sum(1 for k, v in exact.items() if abs(estimates[k] - v) <= rel * v)
    assert close >= share * len(exact)
    assert all(v >= 1 for v in estimates.values())


def test_approx_distinct_drivers(spark, sf001):
    est = {(r.cell, r.hour_start.replace(tzinfo=None)): r.drivers for r in grid.approx_distinct_drivers_per_cell_hour(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, grid.APPROX_DISTINCT_DRIVERS_PER_CELL_HOUR_SQL)
    exact = {(c, h.replace(tzinfo=None) if h.tzinfo is None else h.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)): n for c, h, n in rows}
    _within(est, exact)


def test_approx_distinct_users(spark, sf001):
    est = {r.item_id: r.users for r in behavior.approx_distinct_users_per_item(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, behavior.APPROX_DISTINCT_USERS_PER_ITEM_SQL)
    _within(est, dict(rows))


def test_duration_quantiles_positions(spark, sf001):
    got = {r.hour_of_day: r for r in rides.ride_duration_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"SELECT hour(start_time), duration_s FROM ({rides.COMPLETED_RIDES_SQL})")
    by_hour: dict[int, list[float]] = {}
    for h, d in rows:
        by_hour.setdefault(h, []).append(d)
    assert set(got) == set(by_hour)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        assert got[h].rides == n
        for q, v in ((0.5, got[h].p50_s), (0.9, got[h].p90_s)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_top_words(spark, sf001):
    got = {r.word: r["count"] for r in text.approx_top_words(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, text.WORD_TOTALS_SQL)
    exact = dict(rows)
    total = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    assert len(got) == min(100, len(exact))
    slack = 0.001 * total
    for w, n in exact.items():
        if n > c + slack:
            assert w in got
    for w, n in got.items():
        assert exact[w] >= c - slack and abs(exact[w] - n) <= slack


def test_pagerank_matches_power_iteration(spark, sf001):
    od = grid.origin_destination_counts(spark, sf001)
    got = {r.node: r.rank for r in graph.pagerank_of_cells(od, "start_cell", "end_cell", "rides", cells=250 * 401).collect()}
    edges = [(r.start_cell, r.end_cell, r.rides) for r in od.collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, _, _ in edges])
    dst = np.array([idx[b] for _, b, _ in edges])
    w = np.array([float(x) for _, _, x in edges])
    out = np.zeros(n)
    np.add.at(out, src, w)
    p = w / out[src]
    dangling = out == 0
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.zeros(n)
        np.add.at(nxt, dst, x[src] * p)
        nxt = 0.15 / n + 0.85 * (nxt + x[dangling].sum() / n)
        if np.abs(nxt - x).max() < 1e-15:
            x = nxt
            break
        x = nxt
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - x[idx[v]]) / x[idx[v]] for v in nodes) < 1e-8


def test_fare_linear_model_matches_least_squares(spark, sf001):
    fit = models.fare_linear_model(spark, sf001).collect()[0]
    from tidewater.plans.pairing import TRIP_FACTS_SQL

    _, rows = duckdb_rows(
        sf001,
        f"SELECT duration_s / 60.0, CAST(tolls AS DOUBLE), CAST(total_fare AS DOUBLE) FROM ({TRIP_FACTS_SQL}) "
        "WHERE total_fare IS NOT NULL AND tolls IS NOT NULL AND duration_s BETWEEN 0 AND 36000",
    )
    a = np.array(rows, dtype=float)
    x = np.column_stack([np.ones(len(a)), a[:, 0], a[:, 1]])
    beta, *_ = np.linalg.lstsq(x, a[:, 2], rcond=None)
    resid = a[:, 2] - x @ beta
    r2 = 1 - (resid @ resid) / ((a[:, 2] - a[:, 2].mean()) @ (a[:, 2] - a[:, 2].mean()))
    assert fit.n == len(a)
    assert np.allclose([fit.intercept, fit.coef_duration_min, fit.coef_tolls], beta, rtol=1e-6, atol=1e-6)
    assert abs(fit.r2 - r2) < 1e-6


def test_tip_model_beats_base_rate_on_held_out_rides(spark, sf001):
    scored = models.tip_likelihood_model(spark, sf001).where("split = 'test'").select("tipped", "p_tip").toPandas()
    assert len(scored) > 100
    assert scored.p_tip.between(0, 1).all()
    base = scored.tipped.mean()
    base_loss = -np.mean(scored.tipped * np.log(base) + (1 - scored.tipped) * np.log(1 - base))
    p = scored.p_tip.clip(1e-6, 1 - 1e-6)
    loss = -np.mean(scored.tipped * np.log(p) + (1 - scored.tipped) * np.log(1 - p))
    assert loss < base_loss


def test_duration_model_beats_the_mean_on_held_out_rides(spark, sf001):
    df = models.trip_duration_model(spark, sf001).toPandas()
    train = df[(df.split == "train") & df.actual_s.between(0, 36000)]
    test = df[(df.split == "test") & df.actual_s.between(0, 36000)]
    assert len(test) > 100 and df.predicted_s.notna().all()
    mean_err = np.mean((test.actual_s - train.actual_s.mean()) ** 2)
    model_err = np.mean((test.actual_s - test.predicted_s) ** 2)
    assert model_err <= mean_err * 1.02


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_models_score_every_ride(spark, folder):
    """Rides outside the city box and rides of any duration get a score, too."""
    data_dir = str(data_root() / folder)
    if not (data_root() / folder).exists():
        pytest.skip("no such test tables")
    timed = "SELECT DISTINCT ride_id FROM ride_events WHERE is_start AND start_time IS NOT NULL"
    _, started = duckdb_rows(data_dir, timed)
    _, paid = duckdb_rows(
        data_dir,
        f"{timed} AND ride_id IN (SELECT ride_id FROM ride_events WHERE NOT is_start AND ride_id IS NOT NULL) "
        "AND ride_id IN (SELECT ride_id FROM fares WHERE ride_id IS NOT NULL)",
    )
    durations = models.trip_duration_model(spark, data_dir).where("predicted_s IS NOT NULL")
    tips = models.tip_likelihood_model(spark, data_dir).where("p_tip BETWEEN 0 AND 1")
    for scores, rides in ((durations, started), (tips, paid)):
        ids = [r.ride_id for r in scores.select("ride_id").collect()]
        assert len(ids) == len(rides) and set(ids) == {r[0] for r in rides}


def test_hotspot_clusters_cover_every_city_pickup(spark, sf001):
    clusters = models.pickup_hotspot_clusters(spark, sf001).collect()
    _, rows = duckdb_rows(sf001, f"SELECT COUNT(*) FROM ({grid.CITY_ROWS_SQL}) WHERE is_start")
    assert sum(c.pickups for c in clusters) == rows[0][0]
    assert all(-74.05 <= c.center_lon <= -73.7 and 40.5 <= c.center_lat <= 41.0 for c in clusters)


def test_driver_taxi_groups_on_a_long_chain(spark):
    # Driver i and driver i + 1 share taxi i: one component of 300 drivers and 299 taxis.
    pairs = spark.range(300).selectExpr("id + 1000 AS driver_id", "id AS taxi_id").union(
        spark.range(299).selectExpr("id + 1001 AS driver_id", "id AS taxi_id")
    )
    pairs = pairs.union(spark.createDataFrame([(5, 9999)], "driver_id long, taxi_id long"))
    got = {r.driver_id: (r.group_id, r.group_drivers, r.group_taxis) for r in graph.driver_taxi_groups(pairs).collect()}
    assert got[5] == (5, 1, 1)
    assert all(got[1000 + i] == (1000, 300, 300) for i in range(300))


def test_unfinished_graph_results_are_errors(spark):
    edges = spark.createDataFrame([(0, 1, 1), (1, 0, 1), (1, 2, 1)], "a int, b int, w int")
    with pytest.raises(RuntimeError, match="did not converge"):
        graph.pagerank_of_cells(edges, "a", "b", "w", cells=3, max_iter=1)
    with pytest.raises(ValueError, match="node 2"):
        graph.pagerank_of_cells(edges, "a", "b", "w", cells=2)
    chain = spark.range(50).selectExpr("id AS driver_id", "id AS taxi_id")
    chain = chain.union(spark.range(49).selectExpr("id + 1 AS driver_id", "id AS taxi_id"))
    with pytest.raises(RuntimeError, match="still change"):
        graph.driver_taxi_groups(chain, max_rounds=1)
