"""Plan shape and skew: what must hold for the jobs to scale out."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import joins, ordered, reports
from tidewater.plans import behavior, clicks, fares, grid, pairing, payments, rides, text
from tidewater.tables import read_table

# Jobs whose batch plans are checked; models and PageRank run Spark ML or a bounded dense vector.
BATCH_JOBS = {
    **{n: getattr(rides, n) for n in [
        "ride_count_job", "driver_ride_totals", "ride_cleansing_job", "long_rides_job", "long_ride_alerts_daily",
        "completed_rides", "ride_event_order", "ride_events_dedup", "duplicate_ride_events", "ride_event_quarantine",
        "late_ride_events", "driver_hourly_activity", "ride_duration_quantiles", "ride_text_export"]},
    **{n: getattr(fares, n) for n in [
        "hourly_tips_by_window_end", "late_fares", "hourly_tips_per_driver", "hourly_tips_job", "running_max_tips",
        "fare_corrections", "driver_daily_summary", "payment_type_hourly_revenue", "fare_text_export"]},
    **{n: getattr(pairing, n) for n in [
        "rides_and_fares_job", "rides_fares_consume_once", "ride_fare_mismatch", "fares_without_rides",
        "rides_without_fares", "trip_facts"]},
    **{n: getattr(grid, n) for n in [
        "ride_grid_cells", "grid_cell_centers", "ride_path_cells", "ride_distances", "ride_directions",
        "hourly_pickups_by_cell", "top_pickup_cells_daily", "approx_distinct_drivers_per_cell_hour",
        "origin_destination_counts"]},
    **{n: getattr(payments, n) for n in [
        "spend_report_job", "spend_by_hour_floor", "payment_feed_rejects", "late_payments", "fraud_alert_job",
        "account_daily_risk", "payment_csv_export"]},
    **{n: getattr(clicks, n) for n in [
        "click_count_job", "click_counts_arrival", "top_page_per_window", "late_clicks", "click_events_json_export"]},
    **{n: getattr(behavior, n) for n in [
        "behavior_load_job", "behavior_rejects", "item_behavior_counts", "top_items_by_behavior",
        "approx_distinct_users_per_item"]},
    **{n: getattr(text, n) for n in [
        "word_count_job", "word_count_sliding", "word_totals", "approx_top_words", "control_filter_job",
        "control_filter_fixed_list", "blocked_words_report"]},
}

PYTHON_NODES = re.compile(r"EvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_stays_in_the_jvm_and_never_funnels_rows(spark, sf0001, name):
    plan = BATCH_JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    if name == "ride_path_cells":
        assert "MapInPandas" in plan
    else:
        assert not PYTHON_NODES.search(plan), name
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-bucket summary of an ordered scan (one row per bucket) may meet in one task.
            assert "HashAggregate(keys=[_scan_bucket" in lines[i + 1], (name, lines[i + 1])


def test_hot_key_is_spread_over_buckets_and_counted_exactly(spark):
    # One driver holds a third of the rows.
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("driver_id"),
        (F.col("id") * 7919 % 10_007).alias("t"),
        F.col("id").alias("seq"),
    )
    bucket = ordered.number_bucket("t", 600)
    largest = df.where("driver_id = 1").groupBy(bucket).count().agg(F.max("count")).first()[0]
    assert largest < 20_000 / 10
    got = ordered.running_count(df, ["driver_id"], ["t", "seq"], bucket, "n")
    want = df.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("driver_id").orderBy("t", "seq")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_key_previous_row_and_prior_max(spark):
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 11).alias("k"),
        (F.col("id") * 104_729 % 30_011).alias("t"),
        F.col("id").alias("v"),
    )
    w = Window.partitionBy("k").orderBy("t", "v")
    prev = ordered.previous_row(df, ["k"], ["t", "v"], ordered.number_bucket("t", 2500), ["v"])
    assert prev.exceptAll(df.withColumn("prev_v", F.lag("v").over(w))).count() == 0
    pm = ordered.prior_max(df, ["t", "v"], ordered.number_bucket("t", 2500), "v", "m")
    expected = df.withColumn("m", F.max("v").over(Window.orderBy("t", "v").rowsBetween(Window.unboundedPreceding, -1)))
    assert pm.exceptAll(expected).count() == 0


def test_rows_that_all_arrive_at_once_spread_over_tasks(spark):
    """A scan without a key over one arrival time gives what a loop gives, in ranges of about the same size."""
    n = 1_000_000
    df = spark.range(n).select(F.lit(0).alias("t"), (F.col("id") * 7919 % n).alias("ride"), (F.col("id") * 104_729 % 1_000_003).alias("v"))
    ranges = ordered.in_ranges(df, ["t", "ride"])
    sizes = [r["count"] for r in ranges.groupBy("_range").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 2 * n / len(sizes)
    newest, got = None, ordered.prior_max(ranges, ["t", "ride"], F.col("_range"), "v", "seen").select("ride", "v", "seen").collect()
    for r in sorted(got):
        assert r.seen == newest
        newest = r.v if newest is None else max(newest, r.v)


def test_materialize_without_a_checkpoint_folder_persists(spark, monkeypatch):
    from tidewater import session

    monkeypatch.setattr(session, "checkpoint_dir", lambda s: None)
    df = session.materialize(spark.range(10))
    assert df.is_cached and df.count() == 10
    df.unpersist()


@pytest.mark.parametrize("rows_per_ride", [joins.ROWS_PER_RIDE, 60])
def test_consume_once_on_a_hot_ride_matches_the_state_machine(spark, monkeypatch, rows_per_ride):
    monkeypatch.setattr(joins, "ROWS_PER_RIDE", rows_per_ride)
    import random
    from datetime import datetime, timedelta

    from tidewater import schemas

    rng = random.Random(5)
    t0 = datetime(2024, 1, 1)
    ride_rows, fare_rows, events = [], [], []
    # Ride 1 gets thousands of STARTs and fares in random order; rides 2-40 get a few each.
    for i in range(4000):
        ride = 1 if i < 3000 else rng.randint(2, 40)
        at = t0 + timedelta(seconds=i)
        if rng.random() < 0.5:
            ride_rows.append((ride, True, at, t0, 0.0, 0.0, 0.0, 0.0, 1, 1, 1000 + i, at))
            events.append((ride, at, 0, 1000 + i, None))
        else:
            fare_rows.append((ride, 1, 1, at, "CARD", float(i), 0.0, 1.0, at))
            events.append((ride, at, 1, None, float(i)))
    pending, want = {}, []
    for ride, at, side, driver, tip in events:
        p = pending.get(ride)
        if p is not None and p[0] != side:
            r, f = (p, (side, at, driver, tip)) if side == 1 else ((side, at, driver, tip), p)
            want.append((ride, r[1], f[1], r[2], f[3]))
            pending[ride] = None
        else:
            pending[ride] = (side, at, driver, tip)
    rides = spark.createDataFrame(ride_rows, schemas.RIDE_EVENTS)
    fares = spark.createDataFrame(fare_rows, schemas.FARES)
    got = joins.consume_once_pairs(rides, fares).select(
        "ride_id", "ride_arrival", "fare_arrival", "driver_id", "tip"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_consume_once_shuffles_the_rows_of_small_rides_once(spark, sf0001, monkeypatch):
    scanned, runs = [], joins._runs
    monkeypatch.setattr(joins, "_runs", lambda merged: scanned.append(merged.count()) or runs(merged))
    assert not pairing.rides_fares_consume_once(spark, sf0001).isEmpty()
    assert scanned == [0]
    merged = joins.merged_sides(read_table(spark, sf0001, "ride_events"), read_table(spark, sf0001, "fares"))
    plan = joins._pairs_in_one_task(merged)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


@pytest.mark.parametrize("name", ["ride_count_job", "ride_event_order"])
def test_ordered_scan_shuffles_the_rows_once(spark, sf0001, name):
    """Besides the rows, only per-bucket summaries move; nothing is stored in between."""
    plan = BATCH_JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "rangepartitioning" not in plan
    lines = plan.splitlines()
    exchanges = [lines[i + 1] for i, line in enumerate(lines) if "Exchange " in line]
    assert sum("HashAggregate" not in below for below in exchanges) == 1, exchanges


def test_sliding_word_counts_use_more_tasks_for_more_text(spark):
    """A task holds all windows and words that it adds up, so its share of the text is bounded."""
    lines = spark.range(8000).selectExpr("timestamp_seconds(id) AS arrival_time", "repeat(concat('w', id, ' '), 50) AS line")
    characters = lines.agg(F.sum(F.length("line"))).first()[0]
    counts = reports.sliding_word_counts(lines)
    assert counts.rdd.getNumPartitions() > characters // reports.CHARACTERS_PER_TASK >= 3
    assert counts.count() == 5 * 8000 and counts.where("count != 50").isEmpty()
