"""Wire-format exports: exact text against values rebuilt in Python, and round trips."""

from __future__ import annotations

from datetime import timezone

import numpy as np

from tidewater.plans import clicks, fares, rides
from tidewater.sources.clicks import decode_clicks
from tidewater.tables import read_table


def _num(x, kind):
    if x is None:
        return "null"
    if np.isnan(x):
        return "NaN"
    s = np.format_float_positional(kind(x), unique=True, trim="0")
    return s + "0" if s.endswith(".") else s


def _iso(t):
    if t is None:
        return "null"
    t = t.astimezone(timezone.utc) if t.tzinfo else t
    frac = t.microsecond
    text = t.strftime("%Y-%m-%dT%H:%M:%S")
    if frac == 0:
        return text + "Z"
    if frac % 1000 == 0:
        return f"{text}.{frac // 1000:03d}Z"
    return f"{text}.{frac:06d}Z"


def _s(v):
    return "null" if v is None else str(v)


def test_ride_lines(spark, sf001):
    raw = read_table(spark, sf001, "ride_events").collect()
    want = sorted(
        ",".join(
            [
                _s(r.ride_id),
                "null" if r.is_start is None else ("START" if r.is_start else "END"),
                _iso(r.start_time),
                _iso(r.end_time),
                *[_num(getattr(r, c), np.float32) for c in ("start_lon", "start_lat", "end_lon", "end_lat")],
                _s(r.passenger_cnt),
                _s(r.taxi_id),
                _s(r.driver_id),
            ]
        )
        for r in raw
    )
    got = sorted(r.value for r in rides.ride_text_export(spark, sf001).collect())
    assert got == want


def test_fare_lines(spark, sf001):
    raw = read_table(spark, sf001, "fares").collect()
    want = sorted(
        ",".join(
            [_s(r.ride_id), _s(r.taxi_id), _s(r.driver_id), _iso(r.start_time), _s(r.payment_type)]
            + [_num(getattr(r, c), np.float32) for c in ("tip", "tolls", "total_fare")]
        )
        for r in raw
    )
    got = sorted(r.value for r in fares.fare_text_export(spark, sf001).collect())
    assert got == want


def test_click_export_round_trips(spark, sf001):
    exported = clicks.click_events_json_export(spark, sf001)
    as_feed = exported.selectExpr("msg_offset", "0 AS msg_partition", "value AS body", "current_timestamp() AS msg_time")
    again = {r.msg_offset: (r.click_time, r.page) for r in decode_clicks(as_feed).collect()}
    first = {
        r.msg_offset: (r.click_time, r.page)
        for r in decode_clicks(read_table(spark, sf001, "click_feed")).collect()
    }
    assert again == first
    assert all(v.value.startswith('{"timestamp":"') for v in exported.limit(20).collect())
