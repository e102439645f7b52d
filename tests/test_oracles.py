"""Each query against an independent DuckDB statement of its result, at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tidewater.plans import behavior, clicks, fares, grid, operations, pairing, payments, replays, rides, text

CASES = {
    "long_rides_job": (rides.long_rides_job, rides.LONG_RIDES_JOB_SQL),
    "long_ride_alerts_daily": (rides.long_ride_alerts_daily, rides.LONG_RIDE_ALERTS_DAILY_SQL),
    "ride_count_job": (rides.ride_count_job, rides.RIDE_COUNT_JOB_SQL),
    "driver_ride_totals": (rides.driver_ride_totals, rides.DRIVER_RIDE_TOTALS_SQL),
    "ride_cleansing_job": (rides.ride_cleansing_job, rides.RIDE_CLEANSING_JOB_SQL),
    "completed_rides": (rides.completed_rides, rides.COMPLETED_RIDES_SQL),
    "ride_event_order": (rides.ride_event_order, rides.RIDE_EVENT_ORDER_SQL),
    "ride_events_dedup": (rides.ride_events_dedup, rides.RIDE_EVENTS_DEDUP_SQL),
    "duplicate_ride_events": (rides.duplicate_ride_events, rides.DUPLICATE_RIDE_EVENTS_SQL),
    "ride_event_quarantine": (rides.ride_event_quarantine, rides.RIDE_EVENT_QUARANTINE_SQL),
    "late_ride_events": (rides.late_ride_events, rides.LATE_RIDE_EVENTS_SQL),
    "driver_hourly_activity": (rides.driver_hourly_activity, rides.DRIVER_HOURLY_ACTIVITY_SQL),
    "hourly_tips_by_window_end": (fares.hourly_tips_by_window_end, fares.HOURLY_TIPS_BY_WINDOW_END_SQL),
    "late_fares": (fares.late_fares, fares.LATE_FARES_SQL),
    "hourly_tips_per_driver": (fares.hourly_tips_per_driver, fares.HOURLY_TIPS_PER_DRIVER_SQL),
    "hourly_tips_job": (fares.hourly_tips_job, fares.HOURLY_TIPS_JOB_SQL),
    "running_max_tips": (fares.running_max_tips, fares.RUNNING_MAX_TIPS_SQL),
    "fare_corrections": (fares.fare_corrections, fares.FARE_CORRECTIONS_SQL),
    "driver_daily_summary": (fares.driver_daily_summary, fares.DRIVER_DAILY_SUMMARY_SQL),
    "payment_type_hourly_revenue": (fares.payment_type_hourly_revenue, fares.PAYMENT_TYPE_HOURLY_REVENUE_SQL),
    "rides_and_fares_job": (pairing.rides_and_fares_job, pairing.RIDES_AND_FARES_JOB_SQL),
    "ride_fare_mismatch": (pairing.ride_fare_mismatch, pairing.RIDE_FARE_MISMATCH_SQL),
    "fares_without_rides": (pairing.fares_without_rides, pairing.FARES_WITHOUT_RIDES_SQL),
    "rides_without_fares": (pairing.rides_without_fares, pairing.RIDES_WITHOUT_FARES_SQL),
    "trip_facts": (pairing.trip_facts, pairing.TRIP_FACTS_SQL),
    "rides_fares_consume_once": (pairing.rides_fares_consume_once, pairing.RIDES_FARES_CONSUME_ONCE_SQL),
    "ride_grid_cells": (grid.ride_grid_cells, grid.RIDE_GRID_CELLS_SQL),
    "grid_cell_centers": (grid.grid_cell_centers, grid.GRID_CELL_CENTERS_SQL),
    "hourly_pickups_by_cell": (grid.hourly_pickups_by_cell, grid.HOURLY_PICKUPS_BY_CELL_SQL),
    "top_pickup_cells_daily": (grid.top_pickup_cells_daily, grid.TOP_PICKUP_CELLS_DAILY_SQL),
    "origin_destination_counts": (grid.origin_destination_counts, grid.ORIGIN_DESTINATION_COUNTS_SQL),
    "ride_distances": (grid.ride_distances, grid.RIDE_DISTANCES_SQL),
    "ride_path_cells": (grid.ride_path_cells, grid.RIDE_PATH_CELLS_SQL),
    "ride_directions": (grid.ride_directions, grid.RIDE_DIRECTIONS_SQL),
    "shared_taxi_groups": (grid.shared_taxi_groups, grid.SHARED_TAXI_GROUPS_SQL),
    "spend_report_job": (payments.spend_report_job, payments.SPEND_REPORT_JOB_SQL),
    "spend_by_hour_floor": (payments.spend_by_hour_floor, payments.SPEND_BY_HOUR_FLOOR_SQL),
    "payment_feed_rejects": (payments.payment_feed_rejects, payments.PAYMENT_FEED_REJECTS_SQL),
    "late_payments": (payments.late_payments, payments.LATE_PAYMENTS_SQL),
    "fraud_alert_job": (payments.fraud_alert_job, payments.FRAUD_ALERT_JOB_SQL),
    "account_daily_risk": (payments.account_daily_risk, payments.ACCOUNT_DAILY_RISK_SQL),
    "payment_csv_export": (payments.payment_csv_export, payments.PAYMENT_CSV_EXPORT_SQL),
    "click_count_job": (clicks.click_count_job, clicks.CLICK_COUNT_JOB_SQL),
    "click_counts_arrival": (clicks.click_counts_arrival, clicks.CLICK_COUNTS_ARRIVAL_SQL),
    "top_page_per_window": (clicks.top_page_per_window, clicks.TOP_PAGE_PER_WINDOW_SQL),
    "late_clicks": (clicks.late_clicks, clicks.LATE_CLICKS_SQL),
    "behavior_load_job": (behavior.behavior_load_job, behavior.BEHAVIOR_LOAD_JOB_SQL),
    "behavior_rejects": (behavior.behavior_rejects, behavior.BEHAVIOR_REJECTS_SQL),
    "item_behavior_counts": (behavior.item_behavior_counts, behavior.ITEM_BEHAVIOR_COUNTS_SQL),
    "top_items_by_behavior": (behavior.top_items_by_behavior, behavior.TOP_ITEMS_BY_BEHAVIOR_SQL),
    "item_funnel_job": (behavior.item_funnel_job, behavior.ITEM_FUNNEL_JOB_SQL),
    "related_items": (behavior.related_items, behavior.RELATED_ITEMS_SQL),
    "peak_rides_in_progress": (rides.peak_rides_in_progress, rides.PEAK_RIDES_IN_PROGRESS_SQL),
    "taxi_driver_history": (rides.taxi_driver_history, rides.TAXI_DRIVER_HISTORY_SQL),
    "card_spend_relay_job": (replays.card_spend_relay_job, replays.CARD_SPEND_RELAY_JOB_SQL),
    "fleet_status_job": (replays.fleet_status_job, replays.FLEET_STATUS_JOB_SQL),
    "spend_spike_alerts": (operations.spend_spike_alerts, operations.SPEND_SPIKE_ALERTS_SQL),
    "shareable_rides": (operations.shareable_rides, operations.SHAREABLE_RIDES_SQL),
    "word_count_job": (text.word_count_job, text.WORD_COUNT_JOB_SQL),
    "word_count_sliding": (text.word_count_sliding, text.WORD_COUNT_SLIDING_SQL),
    "word_totals": (text.word_totals, text.WORD_TOTALS_SQL),
    "approx_top_words": (text.approx_top_words, text.APPROX_TOP_WORDS_SQL),
    "word_count_text": (text.word_count_text, text.WORD_COUNT_TEXT_SQL),
    "control_filter_job": (text.control_filter_job, text.CONTROL_FILTER_JOB_SQL),
    "control_filter_fixed_list": (text.control_filter_fixed_list, text.CONTROL_FILTER_FIXED_LIST_SQL),
    "blocked_words_report": (text.blocked_words_report, text.BLOCKED_WORDS_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, sf001, name):
    fn, sql = CASES[name]
    n = assert_same(fn(spark, sf001), sf001, sql)
    assert n >= 0


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_on_odd_rows(spark, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables")
    fn, sql = CASES[name]
    assert_same(fn(spark, str(odd)), str(odd), sql)
