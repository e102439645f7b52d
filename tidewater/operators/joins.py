"""Pairing rides with fares, block lists, and reconciliation between the feeds.

Joins are declared as plain equi-joins.  Adaptive execution measures the
smaller side at run time and broadcasts it only when it fits the threshold;
otherwise it keeps the shuffle join and splits skewed partitions.  Only the
ids of very busy rides are always broadcast (:func:`consume_once_pairs`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators import rides as ride_ops
from tidewater.operators.fares import current_fares
from tidewater.session import materialize


def start_events(rides: DataFrame) -> DataFrame:
    """START rows of the ride feed."""
    return rides.where(F.col("is_start"))


def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Every (START row, fare row) pair with equal ride_id, all values as stored."""
    starts = start_events(rides).select("ride_id", "start_time", "driver_id", "taxi_id")
    f = fares.select("ride_id", "payment_type", "tip", "tolls", "total_fare")
    return starts.join(f, "ride_id", "inner").select(
        "ride_id", "start_time", "driver_id", "taxi_id", "payment_type", "tip", "tolls", "total_fare"
    )


PAIR_ORDER = ["arrival_time", "side", "start_time", "driver_id", "tip", "total_fare"]
# A ride with more STARTs and fares than this is spread over tasks when they are paired one at a time.
ROWS_PER_RIDE = 100_000


def merged_sides(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START rows (side 0) and fares (side 1) as one table; fares have driver 0, so that ids stay whole in pandas."""
    starts = start_events(rides).select(
        "ride_id", "arrival_time", F.lit(0).alias("side"), "start_time", "driver_id",
        F.lit(None).cast("float").alias("tip"), F.lit(None).cast("float").alias("total_fare"),
    )
    fare_rows = fares.select(
        "ride_id", "arrival_time", F.lit(1).alias("side"), F.lit(None).cast("timestamp").alias("start_time"),
        F.lit(0).cast("bigint").alias("driver_id"), "tip", "total_fare",
    )
    return starts.unionByName(fare_rows)


def _runs(merged: DataFrame) -> DataFrame:
    """Runs of one side per ride: their number (from 1), length, first and last row."""
    span = ordered.time_bucket("arrival_time")
    with_prev = ordered.previous_row(merged, ["ride_id"], PAIR_ORDER, span, ["side"])
    new_run = F.when(F.col("prev_side").isNull() | (F.col("prev_side") != F.col("side")), 1).otherwise(0)
    numbered = ordered.running_sum(with_prev, ["ride_id"], PAIR_ORDER, span, new_run, "run")
    row = F.struct(*PAIR_ORDER)
    return numbered.groupBy("ride_id", "run").agg(
        F.count(F.lit(1)).alias("len"), F.min(row).alias("first_row"), F.max(row).alias("last_row")
    )


def _pairs(paired: DataFrame, earlier: str, later: str) -> DataFrame:
    """The pairs of two rows in the struct columns ``earlier`` and ``later``, one of each side."""
    ride_first = F.col(f"{earlier}.side") == 0
    ride = F.when(ride_first, F.col(earlier)).otherwise(F.col(later))
    fare = F.when(ride_first, F.col(later)).otherwise(F.col(earlier))
    return paired.select(
        "ride_id",
        ride["arrival_time"].alias("ride_arrival"),
        fare["arrival_time"].alias("fare_arrival"),
        ride["start_time"].alias("start_time"),
        ride["driver_id"].alias("driver_id"),
        fare["tip"].alias("tip"),
        fare["total_fare"].alias("total_fare"),
    )


def _pairs_in_one_task(merged: DataFrame) -> DataFrame:
    """Pairs of rides that are small enough to be sorted whole.

    A ride's first row waits, and so does a row that follows one of its own side.  From there on the sides alternate, so
    every second row meets a waiting one, which is the row before it.
    """
    ride = Window.partitionBy("ride_id").orderBy(*PAIR_ORDER)
    row = F.struct(*PAIR_ORDER)
    rows = merged.withColumns({"before": F.lag(row).over(ride), "at": F.row_number().over(ride)})
    waits = F.when(F.col("before").isNull() | (F.col("before.side") == F.col("side")), F.col("at"))
    last_wait = F.max(waits).over(ride.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    paired = rows.withColumn("last_wait", last_wait).where((F.col("at") - F.col("last_wait")) % 2 == 1)
    return _pairs(paired.select("ride_id", "before", row.alias("row")), "before", "row")


def _pairs_over_tasks(merged: DataFrame) -> DataFrame:
    """Pairs of rides with any number of rows.

    The merged sequence splits into runs of one side.  Runs k and
    k+1 pair (last of k with first of k+1) exactly when p(k) holds, where
    p(k) is true for a run of two or more rows and otherwise the negation of
    p(k-1), with p(0) false.  So p(k) only depends on the distance to the last
    long run.

    All steps are bucketed scans (:mod:`tidewater.operators.ordered`), so a
    ride with a huge number of rows is spread over many tasks.
    """
    runs = materialize(_runs(merged))
    runs = runs.withColumn("_long", F.when(F.col("len") >= 2, F.col("run"))).withColumn("_back", -F.col("run"))
    runs = ordered.prior_max(runs, ["run"], ordered.number_bucket("run"), "_long", "_seen_long", keys=["ride_id"])
    runs = ordered.previous_row(
        runs, ["ride_id"], ["_back"], ordered.number_bucket("_back"), ["first_row"], prefix="next_"
    ).withColumn("_last_long", F.greatest("_long", "_seen_long"))
    pairs_here = F.when(F.col("_last_long").isNull(), F.col("run") % 2 == 1).otherwise(
        (F.col("run") - F.col("_last_long")) % 2 == 0
    )
    return _pairs(runs.where(pairs_here & F.col("next_first_row").isNotNull()), "last_row", "next_first_row")


def consume_once_pairs(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair STARTs and fares one at a time per ride_id in arrival order.

    Each side holds one pending row; a new row replaces its side's pending row,
    and a row meeting a pending row of the other side forms a pair and clears
    it.  So START r1, r2, fare f1, f2, START r3 give (r2, f1) and (r3, f2).

    Nearly all rides have few rows and are each sorted in one task, which
    shuffles the rows once.  Only the rides with more than ``ROWS_PER_RIDE``
    rows take several scans.  There can only be one such ride in so many rows,
    so their ids are few and can be broadcast.
    """
    merged = merged_sides(rides, fares)
    counts = merged.groupBy(F.col("ride_id").alias("busy_ride")).count()
    busy = F.broadcast(materialize(counts.where(F.col("count") > ROWS_PER_RIDE).select("busy_ride")))
    is_busy = F.col("ride_id").eqNullSafe(F.col("busy_ride"))
    spread = _pairs_over_tasks(merged.join(busy, is_busy, "left_semi"))
    return _pairs_in_one_task(merged.join(busy, is_busy, "left_anti")).unionByName(spread)


def first_blocks(control: DataFrame) -> DataFrame:
    """Per key, the first control row in (arrival_time, seq) order."""
    first = F.min(F.struct(F.col("arrival_time").alias("arrival_time"), F.col("seq").alias("seq")))
    return control.where(F.col("key").isNotNull()).groupBy("key").agg(first.alias("_first"))


def _position(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}arrival_time").alias("arrival_time"), F.col(f"{prefix}seq").alias("seq"))


def control_filter(control: DataFrame, data: DataFrame) -> DataFrame:
    """Data rows whose key has not yet appeared on the control stream.

    Blocking is permanent and not retroactive; keys match as exact strings;
    a null key is never blocked.  A row that ties with its key's first block
    passes.
    """
    blocks = first_blocks(control)
    joined = data.join(blocks, "key", "left")
    passing = F.col("_first").isNull() | (_position() <= F.col("_first"))
    return joined.where(passing).select("seq", "key", "arrival_time")


def blocked_words_report(control: DataFrame, data: DataFrame) -> DataFrame:
    """Per blocked key: first block seq and time, and how many data rows it stopped."""
    blocks = first_blocks(control)
    stopped = (
        data.where(F.col("key").isNotNull())
        .join(blocks, "key", "inner")
        .where(_position() > F.col("_first"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    return blocks.join(stopped, "key", "left").select(
        "key",
        F.col("_first.seq").alias("first_seq"),
        F.col("_first.arrival_time").alias("first_blocked"),
        F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
    )


def fixed_list_filter(control: DataFrame, data: DataFrame) -> DataFrame:
    """Data rows whose key equals no key of the list, whatever its times."""
    keys = control.select("key").where(F.col("key").isNotNull()).distinct()
    return data.join(keys, "key", "left_anti").select("seq", "key", "arrival_time")


def ride_fare_mismatch(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Distinct (START, fare) pairs that disagree on driver, taxi or start time.

    A null value disagrees with everything.  Both sides are reduced to distinct
    value combinations before the join, so repeats do not multiply.
    """
    starts = start_events(rides).select(
        "ride_id",
        F.col("driver_id").alias("ride_driver_id"),
        F.col("taxi_id").alias("ride_taxi_id"),
        F.col("start_time").alias("ride_start"),
    ).distinct()
    f = fares.select(
        "ride_id",
        F.col("driver_id").alias("fare_driver_id"),
        F.col("taxi_id").alias("fare_taxi_id"),
        F.col("start_time").alias("fare_start"),
    ).distinct()
    agree = (
        F.coalesce(F.col("ride_driver_id") == F.col("fare_driver_id"), F.lit(False))
        & F.coalesce(F.col("ride_taxi_id") == F.col("fare_taxi_id"), F.lit(False))
        & F.coalesce(F.col("ride_start") == F.col("fare_start"), F.lit(False))
    )
    return starts.join(f, "ride_id", "inner").where(~agree).select(
        "ride_id", "ride_driver_id", "fare_driver_id", "ride_taxi_id", "fare_taxi_id", "ride_start", "fare_start"
    )


def fares_without_rides(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fares whose ride_id never appears among ride events."""
    per_ride = fares.groupBy("ride_id").agg(
        F.min("driver_id").alias("driver_id"),
        F.count(F.lit(1)).alias("fare_rows"),
        F.min("arrival_time").alias("first_arrival"),
    )
    known = rides.select("ride_id").distinct()
    return per_ride.join(known, "ride_id", "left_anti")


def rides_without_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Rides with at least one END and no fare row."""
    summary = ride_ops.ride_summary(rides).where(F.col("has_end"))
    paid = fares.select("ride_id").distinct()
    return summary.join(paid, "ride_id", "left_anti").select(
        "ride_id", F.col("min_driver_id").alias("driver_id"), F.col("last_end").alias("end_time")
    )


def trip_facts(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per completed ride with its latest fare (nulls when it has none)."""
    done = ride_ops.completed_rides(rides)
    cur = current_fares(fares).select("ride_id", "payment_type", "tip", "tolls", "total_fare")
    return done.join(cur, "ride_id", "left").select(
        "ride_id", "driver_id", "start_time", "end_time", "duration_s",
        F.col("start_passenger_cnt").alias("passenger_cnt"),
        "payment_type", "tip", "tolls", "total_fare",
    )
