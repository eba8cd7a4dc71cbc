"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from minutebook import schemas
from minutebook.operators import intervals, lookup
from minutebook.operators.ingest import judge, to_republished_messages, to_valid_events
from minutebook.operators.rollup import rollup
from minutebook.operators.rollup_audits import reconcile_counts
from minutebook.plans import (
    event_reports,
    ingest,
    rollups,
    series,
    series_reports,
    serving,
)
from minutebook.session import default_settings, shuffle_partition_count
from minutebook.sources.dataset import read_input
from tests.support.frames import parse_utc, make_df, collect_sorted_tuples


@pytest.fixture(autouse=True)
def as_for_many_requests(monkeypatch):
    monkeypatch.setattr(intervals, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.validate_messages,
        event_reports.customer_sessions,
        event_reports.top_customers,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    limited_shuffles = re.findall(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert len(limited_shuffles) == plan.count("Window [row_number")


@pytest.mark.parametrize(
    "query",
    [
        rollups.minute_counts,
        series.series_hourly,
        series.series_snapshot,
        series.late_revisions,
    ],
)
def test_single_scan_and_single_shuffle_after_partial_aggregation(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", plan)


def test_reconciliation_repartitions_minute_rows_before_union_with_events(
    spark, plan_of
):
    event_ts = parse_utc("2024-12-02 10:00:30")
    events_df = make_df(
        spark,
        [("twice", "view", "web", "c", event_ts, [], event_ts)] * 2,
        schemas.LOGGED_EVENT,
    ).repartition(2)
    mismatches_df = reconcile_counts(rollup(events_df), events_df)
    above_union, _, below_union = plan_of(mismatches_df).partition("Union")
    after_rollup = below_union.partition("HashAggregate")[0]
    assert re.search(
        rf"\(name#\d+, interval_ts#\d+, {shuffle_partition_count(spark)}\), REPARTITION_BY_NUM",
        after_rollup,
    )
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", above_union)
    assert collect_sorted_tuples(mismatches_df) == [
        ("view.c.count", parse_utc("2024-12-02 10:00"), 2, 1, "excess", -1)
    ]


@pytest.mark.parametrize(
    "query",
    [rollups.minute_counts, event_reports.top_customers, event_reports.traffic_totals],
)
def test_unused_attributes_column_is_pruned(spark, sample_dir, plan_of, query):
    assert "attributes" not in plan_of(query(spark, sample_dir), "formatted")


@pytest.mark.parametrize(
    "query",
    [
        serving.interval_values,
        serving.list_series,
        serving.stale_cached_answers,
        event_reports.order_funnel,
        series_reports.count_anomalies,
    ],
)
def test_queries_use_equi_joins_without_python_udfs(spark, sample_dir, plan_of, query):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python", plan_of(query(spark, sample_dir))
    )


def test_request_join_codegen_stays_under_jit_method_size_limit(
    spark, sample_dir, plan_of
):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            plan_of(serving.interval_values(spark, sample_dir), "codegen"),
        )
    assert max(map(int, method_sizes)) < 8000


def test_payload_decoding_uses_single_arrow_udf_pass(spark, sample_dir, plan_of):
    plan = plan_of(
        to_valid_events(judge(read_input(spark, sample_dir, "raw_messages")))
    )
    assert (plan.count("ArrowEvalPython"), plan.count("BatchEvalPython")) == (1, 0)


def test_only_json_payloads_are_reencoded(spark, sample_dir, plan_of):
    plan = plan_of(
        to_republished_messages(judge(read_input(spark, sample_dir, "raw_messages")))
    )
    assert plan.count("ArrowEvalPython [encode_events") == 1
    assert re.search(
        r"(?s)ArrowEvalPython \[encode_events.*Filter .*form#\d+ = json", plan
    )


def test_single_request_filters_are_pushed_down(spark, sample_dir, workspace, plan_of):
    table = workspace.table("intervals_minutes")
    table.append(
        read_input(spark, sample_dir, "intervals_minutes").filter(
            "interval_ts > '2024-11-20'"
        )
    )
    queries = {
        aggregation: lookup.get_series_values(
            table,
            lookup.SeriesRequest(
                "a.count",
                parse_utc("2024-12-01"),
                parse_utc("2024-12-02"),
                "UTC",
                "HOUR",
                aggregation,
            ),
        )
        for aggregation in ("SUM", "AVG")
    }
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of(queries["SUM"], "formatted")
    )[0]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(name,a.count)",
            "LessThan(interval_ts",
            "LessThanOrEqual(insert_ts",
        )
    )
    assert len(queries["SUM"].inputFiles()) == 2
    assert [
        plan_of(df).count("Exchange hashpartitioning") for df in queries.values()
    ] == [1, 2]
    listing_df = lookup.list_series_with_prefix(
        workspace.table("series_names"), table, "api_"
    )
    assert "StringStartsWith(name,api_)" in plan_of(listing_df, "formatted")
