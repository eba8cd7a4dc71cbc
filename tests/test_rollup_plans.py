"""Compare rollups of payloads and streams against a row-by-row reference model."""

import shutil
from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import pytest

from minutebook.plans import end_to_end, rollups, serving
from minutebook.plans.common import MIDWEEK
from tests.support import model
from tests.support.awkward_data import write_table
from tests.support.frames import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    query_duckdb,
)


def topic_messages(data_dir):
    return [
        message
        for message in model.kept_messages(data_dir, "topic_messages")
        if message.form == "binary"
    ]


def test_streaming_rollup_counts_duplicate_messages_once(spark, data_dir):
    expected = model.rollup(
        (message.event for message in topic_messages(data_dir)),
        model.parse_rollup_rules(data_dir, "live"),
    )
    assert_same_rows(rollups.rollup_stream(spark, data_dir), expected)


def test_restart_applies_new_spec_only_to_new_messages(spark, data_dir):
    messages_by_run = model.group_by(
        topic_messages(data_dir),
        lambda m: (1, "live") if m.publish_time < MIDWEEK else (2, "next"),
    )
    expected = (
        {"run": run, **row}
        for (run, spec_name), messages in messages_by_run.items()
        for row in model.rollup(
            (message.event for message in messages),
            model.parse_rollup_rules(data_dir, spec_name),
        )
    )
    assert_same_rows(rollups.rollup_restart(spark, data_dir), expected)


def test_rollup_emits_partial_aggregates_per_arrival_minute(spark, data_dir):
    rows = collect_rows(rollups.rollup_by_arrival_minute(spark, data_dir))
    rules = model.parse_rollup_rules(data_dir, "live")
    assert len(
        {(row["name"], row["interval_ts"], row.pop("insert_id")) for row in rows}
    ) == len(rows)
    events_by_window = model.group_by(
        read_input_rows(data_dir, "event_log"),
        lambda e: e["arrived_at"].replace(second=0, microsecond=0),
    )
    expected = (
        {"window_start": window_start, **row}
        for window_start, events in events_by_window.items()
        for row in model.rollup(map(model.in_flight, events), rules)
    )
    assert_same_rows(rows, expected)


def test_messages_are_aggregated_by_local_day(spark, data_dir):
    def truncate_to_local_day(minute):
        return (
            minute.astimezone(ZoneInfo("America/Denver"))
            .replace(hour=0, minute=0)
            .astimezone(UTC)
        )

    expected = model.rollup(
        model.valid_events(data_dir),
        model.parse_rollup_rules(data_dir, "live"),
        "day_start",
        truncate_to_local_day,
    )
    assert_same_rows(end_to_end.messages_to_daily_series(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("plan", "dataset", "request_log"),
    [
        (end_to_end.live_event_system, "awkward_dir", "interval_requests"),
        (end_to_end.live_event_system, "sample_dir", "interval_requests"),
        (end_to_end.live_dashboards, "sample_dir", "live_requests"),
    ],
)
def test_live_responses_reflect_data_as_of_request_time(
    spark, request, tmp_path, plan, dataset, request_log
):
    data_dir = request.getfixturevalue(dataset)
    rules = model.parse_rollup_rules(data_dir, "live")
    series_rows = [
        (
            name,
            minute,
            0,
            value,
            message.publish_time.replace(second=0, microsecond=0)
            + timedelta(minutes=1),
        )
        for message in model.kept_messages(data_dir)
        if message.error is None
        for name, minute, value in model.extract_measurements(message.event, rules)
    ]
    write_table(tmp_path, "intervals_minutes", series_rows)
    shutil.copyfile(
        f"{data_dir}/{request_log}.parquet", tmp_path / "interval_requests.parquet"
    )
    responses_by_id = {
        row["request_id"]: row
        for row in query_duckdb(tmp_path, serving.PACKED_RESPONSES_SQL)
    }
    outcomes = query_duckdb(tmp_path, serving.CACHE_OUTCOMES_SQL)
    cache_source_ids = {
        row["request_id"]: row["stored_by"]
        for row in outcomes
        if row["outcome"] == "hit"
    }
    expected = [
        {
            **responses_by_id[cache_source_ids.get(request_id, request_id)],
            "request_id": request_id,
        }
        for request_id in responses_by_id
    ]
    assert cache_source_ids and any(response["timestamps"] for response in expected)
    assert_same_rows(plan(spark, data_dir), expected)
    assert not spark.streams.active
