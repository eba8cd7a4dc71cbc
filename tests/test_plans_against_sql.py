"""Check that each plan with a SQL equivalent returns the same rows as that query in DuckDB."""

import pytest

from minutebook.plans import (
    end_to_end,
    event_reports,
    event_tables,
    ingest,
    interval_tables,
    publishing,
    quality,
    rollups,
    series,
    series_reports,
    serving,
)
from tests.support.frames import assert_same_rows, query_duckdb

PLANS = [
    (end_to_end.import_activity_series, end_to_end.ACTIVITY_DAYS_SQL),
    (ingest.dedup_messages, ingest.MESSAGE_REPEATS_SQL),
    (publishing.publish_then_ingest, publishing.DRAFT_OUTCOMES_SQL),
    (publishing.build_typed_attributes, publishing.TYPED_ATTRIBUTES_SQL),
    (publishing.filtered_subscriptions, publishing.SUBSCRIPTION_DELIVERIES_SQL),
    (quality.invalid_message_report, quality.QUARANTINE_REPORT_SQL),
    (event_tables.load_event_table, event_tables.PARTITION_SUMMARY_SQL),
    (event_tables.scan_event_range, event_tables.NOVEMBER_ORDER_ATTRIBUTES_SQL),
    (event_tables.apply_retention, event_tables.RETAINED_DAYS_SQL),
    (event_tables.self_expiring_tables, event_tables.UNEXPIRED_DAYS_SQL),
    (rollups.rollup_backfill, rollups.BACKFILLED_MINUTES_SQL),
    (rollups.rollup_added_rules, rollups.ADDED_RULE_MINUTES_SQL),
    (rollups.minute_counts, rollups.MINUTE_COUNTS_SQL),
    (rollups.parse_rollup_specs, rollups.PARSED_SPECS_SQL),
    (rollups.rollup_rule_coverage, rollups.RULE_COVERAGE_SQL),
    (rollups.series_name_collisions, rollups.NAME_COLLISIONS_SQL),
    (interval_tables.upsert_minute_values, interval_tables.MINUTE_CHANGES_SQL),
    (interval_tables.rebuild_count_range, interval_tables.REPAIRED_DAYS_SQL),
    (interval_tables.stream_hourly_view, interval_tables.HOURLY_VIEW_SQL),
    (interval_tables.series_directory, interval_tables.LISTING_SUMMARIES_SQL),
    (serving.check_requests, serving.VALIDATED_REQUESTS_SQL),
    (serving.interval_values, serving.INTERVAL_VALUES_SQL),
    (serving.interval_values_half_open, serving.HALF_OPEN_VALUES_SQL),
    (serving.client_zoned_values, serving.ZONED_VALUES_SQL),
    (serving.serve_request_stream, serving.PACKED_RESPONSES_SQL),
    (serving.cached_interval_values, serving.CACHED_VALUES_SQL),
    (serving.stream_cache_outcomes, serving.CACHE_OUTCOMES_SQL),
    (serving.answer_store_report, serving.DAILY_OUTCOMES_SQL),
    (serving.stale_cached_answers, serving.STALE_HITS_SQL),
    (serving.list_series, serving.LISTED_SERIES_SQL),
    (series.series_snapshot, series.SNAPSHOT_SQL),
    (series.series_hourly, series.LOCAL_HOURS_SQL),
    (series.series_daily, series.LOCAL_DAYS_SQL),
    (series.series_weekly, series.LOCAL_WEEKS_SQL),
    (series.series_month_quarter, series.LOCAL_MONTHS_AND_QUARTERS_SQL),
    (series.series_yearly, series.LOCAL_YEARS_SQL),
    (series.daily_minute_statistics, series.DAILY_MINUTE_STATISTICS_SQL),
    (series.series_catalog, series.SERIES_CATALOG_SQL),
    (series.late_revisions, series.REVISED_DAYS_SQL),
    (event_reports.event_lateness, event_reports.LATENESS_SQL),
    (event_reports.attribute_catalog, event_reports.ATTRIBUTE_KINDS_SQL),
    (event_reports.pivot_order_events, event_reports.WIDE_ORDERS_SQL),
    (event_reports.traffic_totals, event_reports.MONTHLY_TRAFFIC_SQL),
    (event_reports.top_customers, event_reports.TOP_CUSTOMERS_SQL),
    (event_reports.customer_sessions, event_reports.SESSIONS_SQL),
    (event_reports.order_funnel, event_reports.ORDER_FUNNEL_SQL),
    (event_reports.customer_cohorts, event_reports.WEEKLY_COHORTS_SQL),
    (series_reports.mean_from_rollups, series_reports.DAILY_MEANS_SQL),
    (series_reports.api_error_ratio, series_reports.ERROR_RATIO_SQL),
    (series_reports.dense_daily_counts, series_reports.GAP_FILLED_COUNTS_SQL),
    (series_reports.series_silences, series_reports.INACTIVITY_GAPS_SQL),
    (series_reports.smooth_daily_counts, series_reports.SMOOTHED_COUNTS_SQL),
    (series_reports.clipped_baselines, series_reports.CLIPPED_BASELINES_SQL),
    (series_reports.count_anomalies, series_reports.COUNT_SPIKES_SQL),
    (series_reports.fit_series_trends, series_reports.LINEAR_TRENDS_SQL),
]


@pytest.mark.parametrize(
    ("plan", "statement"), PLANS, ids=[plan.__name__ for plan, _ in PLANS]
)
def test_plan_matches_reference_sql(spark, data_dir, plan, statement):
    expected = query_duckdb(data_dir, statement)
    assert expected, "the dataset doesn't exercise this plan"
    assert_same_rows(plan(spark, data_dir), expected)
