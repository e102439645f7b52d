"""Custom stateful steps for Structured Streaming, built on ``applyInPandasWithState``.

Each step keeps a small state per key (a count, one pending row, a flag) in
Spark's state store, so it survives restarts through the query checkpoint.
Within a micro-batch the rows of a key are sorted by the job's order before
the state machine runs; across batches rows are taken in arrival order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import PySparkValueError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Executors get this module's code with each function; nothing needs installing there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def running_counts(df: DataFrame, key: str, order: list[str], out: str, output_schema: str) -> DataFrame:
    """Per-key running row count in ``order``, one output row per input row, kept across batches."""

    def count(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        rows[out] = range(seen + 1, seen + 1 + len(rows))
        state.update((seen + len(rows),))
        yield rows

    return df.groupBy(key).applyInPandasWithState(
        count, output_schema, "n long", "append", GroupStateTimeout.NoTimeout
    )


def running_best(df: DataFrame, output_schema: str) -> DataFrame:
    """Per driver, the best hourly tip result so far, one output per hourly result in hour order.

    Input rows: driver_id, window_ts, tip_sum.  State holds the best (tip_sum,
    window_ts); on a tie the earlier hour stays the best.
    """

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = state.get if state.exists else None
        rows = pd.concat(list(batches), ignore_index=True).sort_values("window_ts", kind="stable")
        out = []
        for r in rows.itertuples(index=False):
            if best is None or r.tip_sum > best[0]:
                best = (float(r.tip_sum), r.window_ts)
            out.append((key_value[0], r.window_ts, best[1], best[0]))
        state.update(best)
        yield pd.DataFrame(out, columns=["driver_id", "input_window_ts", "window_ts", "tip_sum"])

    return df.groupBy("driver_id").applyInPandasWithState(
        step, output_schema, "tip_sum double, window_ts timestamp", "append", GroupStateTimeout.NoTimeout
    )


def small_then_large(
    df: DataFrame, small: float, large: float, within_ms: int, output_schema: str
) -> DataFrame:
    """Fraud pairs per account: a payment under ``small`` immediately followed by one over ``large``.

    Only a small payment is kept as state, and only until ``within_ms`` after
    it (an event-time timeout on the account's watermark); any later payment
    replaces or clears it.  Input columns: account_id, txn_id, amount, txn_time.
    """

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        prev = state.get if state.exists else None
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["txn_time", "txn_id"], kind="stable")
        out = []
        for r in rows.itertuples(index=False):
            t_ms = int(pd.Timestamp(r.txn_time).value // 1_000_000)
            if prev is not None and r.amount is not None and r.amount > large and t_ms - prev[2] < within_ms:
                out.append((r.account_id, r.txn_id, r.amount, r.txn_time, prev[0]))
            small_now = r.amount is not None and not pd.isna(r.amount) and r.amount < small
            prev = (int(r.txn_id), float(r.amount), t_ms) if small_now else None
        # A payment can arrive so late that its time limit is over already.
        if prev is None or prev[2] + within_ms <= state.getCurrentWatermarkMs():
            if state.exists:
                state.remove()
        else:
            state.update(prev)
            state.setTimeoutTimestamp(prev[2] + within_ms)
        if out:
            yield pd.DataFrame(out, columns=["account_id", "txn_id", "amount", "txn_time", "small_txn_id"])

    return df.groupBy("account_id").applyInPandasWithState(
        step, output_schema, "txn_id long, amount double, t_ms long", "append", GroupStateTimeout.EventTimeTimeout
    )


def overdue_rides(df: DataFrame, timeout_ms: int, remember_ms: int, output_schema: str) -> DataFrame:
    """One alert per ride without an END at or before its first START plus ``timeout_ms``.

    Input columns: ride_id, is_start, driver_id and event_us; rows without
    ``event_us`` only move the watermark.  A timer decides when the watermark
    passes the deadline.  The ride is then remembered for ``remember_ms``, so
    repeated or later STARTs raise no second alert.
    """

    def smallest(*values) -> int | None:
        return min((int(v) for v in values if not pd.isna(v)), default=None)

    def set_timer(state: GroupState, time_us: int, after_ms: int) -> bool:
        """False when the watermark has already passed that time."""
        try:
            state.setTimeoutTimestamp(time_us // 1000 + after_ms)
        except PySparkValueError:
            return False
        return True

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, driver, end, decided = state.get if state.exists else (None, None, None, False)
        if state.hasTimedOut:
            if decided or start is None:
                state.remove()
                return
        else:
            for rows in batches:
                rows = rows[rows.event_us.notna()]
                starts, ends = rows[rows.is_start], rows[~rows.is_start]
                end = smallest(end, ends.event_us.min())
                first = smallest(start, starts.event_us.min())
                if first is not None and not decided:
                    drivers = starts.driver_id[starts.event_us == first]
                    driver = smallest(driver if first == start else None, drivers.min())
                    start = first
        if start is None and end is None:
            return
        known = True
        if start is None:
            set_timer(state, end, remember_ms)
        elif decided or state.hasTimedOut or not set_timer(state, start, timeout_ms):
            if not decided and (end is None or end > start + timeout_ms * 1000):
                yield pd.DataFrame({"ride_id": [key_value[0]], "start_us": [start], "driver_id": [driver]})
            decided = True
            known = set_timer(state, start, timeout_ms + remember_ms)
        if known:
            state.update((start, driver, end, decided))
        elif state.exists:
            state.remove()

    return df.groupBy("ride_id").applyInPandasWithState(
        step, output_schema, "start_us long, driver_id long, end_us long, decided boolean", "append",
        GroupStateTimeout.EventTimeTimeout,
    )


# Calling Python for one ride costs far more than pairing it, so each call takes all rides of a group.  The saved state is
# kept by group, so a stream can't go on with a checkpoint that has another number of groups.
RIDE_GROUPS = 512
# Stands for null in columns of longs, which pandas would turn into floats; it sorts first.
NO_LONG = -(1 << 63)


def _or_null(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(NO_LONG))


def one_at_a_time(ride: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by ride and then by arrival: which are left waiting at the end, and which pair with the row before them.

    The first row of a ride waits, and so does one that follows a row of its own side, replacing it if it still waits.  From there on
    the sides alternate, so every second row meets a waiting one.
    """
    at = np.arange(len(ride))
    same_ride = ride[1:] == ride[:-1]
    waits_anyway = np.append(True, ~same_ride | (side[1:] == side[:-1]))
    pairs = (at - np.maximum.accumulate(np.where(waits_anyway, at, 0))) % 2 == 1
    return ~pairs & np.append(~same_ride, True), pairs


def pair_one_at_a_time(df: DataFrame) -> DataFrame:
    """Rides and fares paired one at a time per ride_id, each side holding one pending row.

    Input rows are tagged with ``side`` (0 START, 1 fare) and carry ride_id,
    arrival_time, start_time, driver_id, tip and total_fare.  Pending rows
    stay in state across batches and restarts (see :func:`pending_rows`).
    """
    longs = {"ride_id": "ride_id", "arrival_us": F.unix_micros("arrival_time"), "start_us": F.unix_micros("start_time"), "driver_id": "driver_id"}
    known = {name: F.coalesce(column, F.lit(NO_LONG)).alias(name) for name, column in longs.items()}
    cols = ["ride_id", "arrival_us", "side", "start_us", "driver_id", "tip", "total_fare"]
    rows = df.select(F.pmod(F.xxhash64("ride_id"), F.lit(RIDE_GROUPS)).cast("int").alias("ride_group"), *[known.get(c, c) for c in cols])

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [[frame[c].to_numpy() for c in cols] for frame in batches]
        waiting = 0
        if state.exists:
            held = [np.array(values, like.dtype) for values, like in zip(state.get, parts[0], strict=True)]
            waiting = len(held[0])
            parts.insert(0, held)
        ride, arrival, side, start, driver, tip, total = (np.concatenate(x) for x in zip(*parts, strict=True))
        arrived = np.arange(len(ride)) >= waiting
        order = np.lexsort((driver, start, side, arrival, arrived, ride))
        waits, pairs = one_at_a_time(ride[order], side[order])
        if waits.any():
            state.update(tuple(column[order[waits]].tolist() for column in (ride, arrival, side, start, driver, tip, total)))
        elif state.exists:
            state.remove()
        if pairs.any():
            later, earlier = order[pairs], order[np.flatnonzero(pairs) - 1]
            fare_last = side[later] == 1
            starts, fares = np.where(fare_last, earlier, later), np.where(fare_last, later, earlier)
            yield pd.DataFrame({
                "ride_id": ride[starts], "ride_us": arrival[starts], "fare_us": arrival[fares],
                "start_us": start[starts], "driver_id": driver[starts], "tip": tip[fares], "total_fare": total[fares],
            })

    output_schema = "ride_id long, ride_us long, fare_us long, start_us long, driver_id long, tip float, total_fare float"
    state_schema = (
        "ride_id array<long>, arrival_us array<long>, side array<int>, start_us array<long>, driver_id array<long>, "
        "tip array<float>, total_fare array<float>"
    )
    pairs = rows.groupBy("ride_group").applyInPandasWithState(step, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
    return pairs.select(
        _or_null("ride_id").alias("ride_id"), F.timestamp_micros(_or_null("ride_us")).alias("ride_arrival"),
        F.timestamp_micros(_or_null("fare_us")).alias("fare_arrival"), F.timestamp_micros(_or_null("start_us")).alias("start_time"),
        _or_null("driver_id").alias("driver_id"), "tip", "total_fare",
    )


def pending_rows(saved: DataFrame) -> DataFrame:
    """ride_id, side, arrival_time, start_time and driver_id of the rows that ``pair_one_at_a_time`` has in its saved state."""
    held = saved.select("value.groupState.*")
    return held.select(F.explode(F.arrays_zip("ride_id", "side", "arrival_us", "start_us", "driver_id")).alias("row")).select("row.*").select(
        _or_null("ride_id").alias("ride_id"), "side", F.timestamp_micros(_or_null("arrival_us")).alias("arrival_time"),
        F.timestamp_micros(_or_null("start_us")).alias("start_time"), _or_null("driver_id").alias("driver_id"),
    )


def block_list_filter(df: DataFrame, output_schema: str) -> DataFrame:
    """Data rows whose key has not been blocked yet; control rows block their key for good.

    Input rows are tagged with ``is_control`` and carry seq, key, arrival_time.
    A data row that ties with a block comes before it.
    """

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        blocked = state.exists
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_time", "seq", "is_control"], kind="stable")
        keep = []
        for r in rows.itertuples(index=False):
            if r.is_control:
                blocked = True
            elif not blocked:
                keep.append((r.seq, r.key, r.arrival_time))
        if blocked and not state.exists:
            state.update((True,))
        if keep:
            yield pd.DataFrame(keep, columns=["seq", "key", "arrival_time"])

    return df.groupBy("key").applyInPandasWithState(
        step, output_schema, "blocked boolean", "append", GroupStateTimeout.NoTimeout
    )


def tag_behind_watermark(df: DataFrame, key: str, time_col: str, output_schema: str, window_ms: int | None = None) -> DataFrame:
    """Tag each row ``is_late`` against the stream's current watermark.

    A row is late when its event time (or, with ``window_ms``, the end of its
    tumbling window) is at or before the watermark.  Late rows reach this step
    because it uses no event-time timeout, so they can be routed aside instead
    of being dropped silently.
    """

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        for rows in batches:
            t_ms = rows[time_col].astype("datetime64[ns]").astype("int64") // 1_000_000
            if window_ms:
                t_ms = (t_ms // window_ms) * window_ms + window_ms
            rows = rows.copy()
            rows["is_late"] = (t_ms <= wm) & (wm > 0)
            yield rows

    return df.groupBy(key).applyInPandasWithState(
        step, output_schema, "unused int", "append", GroupStateTimeout.NoTimeout
    )
