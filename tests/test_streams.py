"""Streaming jobs across batch boundaries, restarts and crashes."""

import os
import re
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from minutebook import schemas
from minutebook.operators.ingest import IngestOutputs
from minutebook.operators.series import merge_minutes
from minutebook.operators.series_upkeep import compact_in_place, merged_values
from minutebook.operators.serve import ServingOutputs
from minutebook.plans import interval_tables, publishing, quality, serving
from minutebook.plans.common import read_configured_rules
from minutebook.sources.dataset import read_input
from minutebook.sources.topic import FolderTopic, SubscriberFolders
from minutebook.streaming import monitors
from minutebook.streaming.dedup import start_deduplicated
from minutebook.streaming.ingest import run_ingest
from minutebook.streaming.replay import replay as replay_backlog
from minutebook.streaming.rollup import run_rollup
from minutebook.streaming.runner import Run, collect_committed_loads, start
from minutebook.streaming.serve import run_outcome_tracking, run_serving
from minutebook.streaming.subscriptions import run_fan_out
from minutebook.streaming.system import LiveSystem
from tests.support import model, protos
from tests.support.awkward_data import message
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    make_df,
    read_input_rows,
    query_duckdb,
    collect_sorted_tuples,
)


@pytest.fixture
def replay(spark, workspace, awkward_dir, monkeypatch):
    """Feed a table to a job in three parts, restarting it for each.

    In the second part the job crashes just after ``fragile`` has written, and is started again.
    """

    def run_in_parts(table, order, job, fragile):
        schema = read_input(spark, awkward_dir, table).schema
        queue = workspace.topic("queue", schema)
        run = Run(workspace.checkpoint("job"))
        rows = sorted(
            read_input_rows(awkward_dir, table),
            key=lambda row: [row[name] for name in order],
        )

        def write_then_crash(*arguments, **options):
            fragile(*arguments, **options)
            raise OSError("crashed after writing")

        for part in range(3):
            queue.send(
                make_df(
                    spark,
                    rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3],
                    schema,
                )
            )
            if part == 1:
                with monkeypatch.context() as patched, pytest.raises(
                    StreamingQueryException, match="crashed after"
                ):
                    patched.setattr(
                        fragile.__self__, fragile.__name__, write_then_crash
                    )
                    job(queue.read_stream(), run)
            job(queue.read_stream(), run)

    return run_in_parts


QUEUE_ORDER = ("publish_time", "message_id")
REQUEST_ORDER = ("requested_at", "request_id")


def test_ingest_writes_each_message_once(workspace, awkward_dir, replay):
    outputs = IngestOutputs.of(workspace)
    replay(
        "raw_messages",
        order=QUEUE_ORDER,
        job=lambda stream, run: run_ingest(stream, outputs, run),
        fragile=outputs.topic.send,
    )

    invalid = sorted(
        (m.message_id,) for m in model.kept_messages(awkward_dir) if m.error
    )
    valid = sorted(
        (m.message_id,) for m in model.kept_messages(awkward_dir) if not m.error
    )
    kept = (m for m in model.kept_messages(awkward_dir) if not m.error)
    events = ({**model.stored(m.event), "arrived_at": m.publish_time} for m in kept)
    assert_same_rows(outputs.events.full_scan().drop("day"), events)
    assert collect_sorted_tuples(outputs.invalid.full_scan(), "message_id") == invalid
    assert collect_sorted_tuples(outputs.topic.read(), "message_id") == valid


def test_rollup_adds_partial_rows_that_merge_to_the_batch_result(
    spark, workspace, awkward_dir, replay
):
    intervals = workspace.table("intervals_minutes")
    rules = read_configured_rules(spark, awkward_dir)
    replay(
        "topic_messages",
        QUEUE_ORDER,
        lambda stream, run: run_rollup(stream, rules, intervals, run),
        intervals.append,
    )

    events = (
        m.event
        for m in model.kept_messages(awkward_dir, "topic_messages")
        if m.form == "binary"
    )
    expected = model.rollup(events, rules)
    keys = collect_sorted_tuples(
        intervals.full_scan(), "name", "interval_ts", "insert_id"
    )
    assert len(set(keys)) == len(keys) > len(expected)
    assert_same_rows(
        merge_minutes(intervals.full_scan()).select("name", "interval_ts", "value"),
        expected,
    )


def test_fan_out_gives_each_subscription_a_topic_of_its_own(
    spark, workspace, awkward_dir, replay
):
    folders = SubscriberFolders(spark, workspace.path("subscribers"))
    subscriptions = read_input(spark, awkward_dir, "subscriptions")
    replay(
        "topic_messages",
        order=QUEUE_ORDER,
        job=lambda stream, run: run_fan_out(stream, subscriptions, folders, run),
        fragile=folders.send,
    )

    expected = query_duckdb(awkward_dir, publishing.SUBSCRIPTION_DELIVERIES_SQL)
    assert collect_sorted_tuples(
        folders.read(), "subscription", "message_id"
    ) == collect_sorted_tuples(expected, "subscription", "message_id")
    everything = model.deduplicate_by(
        read_input_rows(awkward_dir, "topic_messages"), lambda row: row["message_id"]
    )
    assert_same_rows(
        FolderTopic(spark, workspace.path("subscribers/subscription=all")).read(),
        everything,
    )


def test_serving_answers_each_request_once_from_a_store_that_outlives_batches(
    spark, workspace, awkward_dir, replay
):
    outputs = ServingOutputs.of(workspace)
    rows = read_input(spark, awkward_dir, "intervals_minutes")
    replay(
        "interval_requests",
        order=REQUEST_ORDER,
        job=lambda stream, run: run_serving(stream, rows, outputs, run),
        fragile=outputs.store.append,
    )

    checked = model.group_by(
        query_duckdb(awkward_dir, serving.VALIDATED_REQUESTS_SQL),
        lambda row: row["error"] is None,
    )
    assert collect_sorted_tuples(
        outputs.responses.full_scan(), "request_id"
    ) == collect_sorted_tuples(checked[True], "request_id")
    rejected = collect_sorted_tuples(
        outputs.rejected.full_scan(), "request_id", "error"
    )
    assert rejected == collect_sorted_tuples(checked[False], "request_id", "error")
    points = (
        "inline(arrays_zip(timestamps, interval_values)) AS (interval_start, value)"
    )
    expected = query_duckdb(
        awkward_dir, f"SELECT * EXCLUDE (outcome) FROM ({serving.CACHED_VALUES_SQL})"
    )
    assert_same_rows(
        outputs.responses.full_scan().selectExpr("request_id", "read_ts", points),
        expected,
    )


def test_outcome_tracking_remembers_live_keys_and_forgets_expired_ones(
    workspace, awkward_dir, replay, caplog
):
    keys = workspace.table("stored_keys")
    outcomes = workspace.table("request_outcomes")
    caplog.set_level("INFO", "minutebook")
    replay(
        "interval_requests",
        order=REQUEST_ORDER,
        job=lambda stream, run: run_outcome_tracking(stream, keys, outcomes, run),
        fragile=keys.append,
    )

    assert_same_rows(
        outcomes.full_scan().drop("requested_at", "day"),
        query_duckdb(awkward_dir, serving.CACHE_OUTCOMES_SQL),
    )
    assert keys.snapshot().days[0] > outcomes.snapshot().days[0] + timedelta(days=3)
    assert "'bypass': " in caplog.text


def test_hourly_view_revises_old_hours_without_adding_a_row_twice(
    workspace, awkward_dir, replay
):
    view = workspace.table("hourly_values")
    replay(
        "intervals_minutes",
        order=["insert_ts"],
        job=lambda stream, run: monitors.run_hourly_view(stream, view, run),
        fragile=view.append,
    )
    stored = merged_values(view.full_scan()).withColumnsRenamed(
        {"interval_ts": "hour_start", "insert_ts": "last_insert_ts"}
    )
    assert_same_rows(stored, query_duckdb(awkward_dir, interval_tables.HOURLY_VIEW_SQL))


def test_alerts_follow_the_windows_across_batches(
    spark, workspace, awkward_dir, replay
):
    windows = workspace.table("invalid_windows")
    alerts = workspace.table("invalid_alerts")
    replay(
        "raw_messages",
        order=QUEUE_ORDER,
        job=lambda stream, run: monitors.run_invalid_rate(stream, windows, alerts, run),
        fragile=windows.rewrite,
    )

    in_one_batch = quality.stream_invalid_rate(spark, awkward_dir)
    assert_same_rows(
        monitors.with_alerts(windows.full_scan().drop("day")), in_one_batch
    )
    assert_same_rows(
        alerts.full_scan().drop("day"), in_one_batch.filter("alert").drop("alert")
    )


def test_series_summary_stays_small_and_within_its_error(
    workspace, awkward_dir, replay
):
    summary = workspace.table("series_summary")
    capacity = 20
    replay(
        "event_log",
        order=["type"],
        job=lambda stream, run: monitors.run_series_summary(
            stream, summary, run, capacity
        ),
        fragile=summary.rewrite,
    )

    events = read_input_rows(awkward_dir, "event_log")
    exact = model.group_by(
        events,
        lambda row: next(model.extract_measurements(model.in_flight(row), []))[0],
    )
    counters = dict(collect_sorted_tuples(summary.full_scan(), "name", "events"))
    assert counters.pop(None) == len(events)
    assert 0 < len(counters) <= capacity < len(exact)
    assert all(
        0 <= len(rows) - counters.get(name, 0) < len(events) / capacity
        for name, rows in exact.items()
    )


def test_bounded_dedup_forgets_old_identities_and_loses_no_late_message(
    spark, workspace
):
    queue = workspace.topic("queue")
    passed = workspace.topic("passed")
    run = Run(workspace.checkpoint("dedup"))
    batches = [
        [
            ("second", "10:09:30", "a"),
            ("first", "10:09", "a"),
            *((f"other{n}", "10:05", f"o{n}") for n in range(50)),
        ],
        [("repeat", "10:18:59", "a")],
        [("ahead", "12:00", "b")],
        [("again", "12:01", "a"), ("straggler", "08:00", "c")],
    ]
    for batch in batches:
        rows = [
            message(name, parse_utc(f"2025-01-01T{time}"), b"", identity)
            for name, time, identity in batch
        ]
        queue.send(make_df(spark, rows, schemas.MESSAGE))
        query = start_deduplicated(
            queue.read_stream(), passed.send, run, memory=timedelta(minutes=10)
        )

    names = [
        name
        for (name,) in collect_sorted_tuples(passed.read(), "message_id")
        if not name.startswith("other")
    ]
    assert names == ["again", "ahead", "first", "straggler"]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4


@pytest.mark.parametrize("memory", [None, timedelta(minutes=10)])
def test_dedup_reads_the_payloads_of_a_folder_once(spark, workspace, capsys, memory):
    queue = workspace.topic("queue")
    passed = workspace.topic("passed")
    run = Run(workspace.checkpoint("dedup"))
    queue.send(
        make_df(spark, [message("m", parse_utc("2025-01-01"), b"")], schemas.MESSAGE)
    )
    start_deduplicated(queue.read_stream(), passed.send, run, memory=memory).explain()
    scanned_columns = re.findall(r"FileScan parquet \[(.*?)\]", capsys.readouterr().out)
    assert sum("payload" in columns for columns in scanned_columns) == 1


def test_a_new_checkpoint_is_not_mistaken_for_a_repeat(spark, workspace):
    queue = workspace.topic("queue")
    passed = workspace.topic("passed")
    queue.send(
        make_df(spark, [message("m", parse_utc("2025-01-01"), b"")], schemas.MESSAGE)
    )
    for job in ("one", "another"):
        start_deduplicated(
            queue.read_stream(), passed.send, Run(workspace.checkpoint(job))
        )
    assert passed.read().count() == 2


def test_a_replay_comes_in_ordered_bounded_batches_and_forgets_as_it_goes(
    spark, awkward_dir
):
    backlog = read_input(spark, awkward_dir, "raw_messages")
    batches = []

    def record(first, load):
        batches.append(
            [time for (time,) in collect_sorted_tuples(first, "publish_time")]
        )

    def job(messages, run):
        return start_deduplicated(messages, record, run, memory=timedelta(minutes=10))

    query = replay_backlog(
        backlog, "publish_time", job, batch_rows=backlog.count() // 4 + 1
    )
    times = [time for batch in batches for time in batch]
    assert (
        len(batches) == 4
        and times == sorted(times)
        and len(times) >= len(model.kept_messages(awkward_dir))
    )
    assert sum(
        progress.stateOperators[0].numRowsRemoved
        for progress in query.recentProgress
        if progress.numInputRows
    )


def test_a_file_is_read_however_old_it_is(spark, workspace):
    queue = workspace.topic("queue")
    passed = workspace.topic("passed")
    run = Run(workspace.checkpoint("copy"))
    for name in ("recent", "old"):
        queue.send(
            make_df(
                spark, [message(name, parse_utc("2025-01-01"), b"")], schemas.MESSAGE
            )
        )
        if name == "old":
            for file in Path(queue.root.path).rglob("*.parquet"):
                os.utime(file, (1e6, 1e6))
        start(queue.read_stream(), passed.send, run)
    assert collect_sorted_tuples(passed.read(), "message_id") == [("old",), ("recent",)]


def test_a_run_reports_more_loads_than_spark_remembers(spark, workspace, tmp_path):
    (tmp_path / "lines").mkdir()
    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(
        str(tmp_path / "lines")
    )
    for numbers in (range(103), range(103, 105), range(0)):
        for number in numbers:
            (tmp_path / f"lines/{number}").write_text("line")
        loads = collect_committed_loads(
            spark,
            Run(workspace.checkpoint("job")),
            partial(start, stream, lambda batch, load: None),
        )
        assert [load.number for load in loads] == list(numbers)


def test_the_live_system_tidies_its_tables_while_it_runs(spark, workspace):
    with LiveSystem(
        workspace, [], every=timedelta(milliseconds=50), memory=timedelta(hours=1)
    ) as system:
        for name in ("one", "two"):
            sent = message(
                name,
                parse_utc("2025-01-01"),
                protos.to_binary(protos.event(id=name)),
                name,
            )
            system.messages.send(make_df(spark, [sent], schemas.MESSAGE))
            system.catch_up()
        system.tidy()
    assert (
        system.ingested.events.snapshot().fragmented_days
        == system.intervals.snapshot().fragmented_days
        == []
    )
    assert collect_sorted_tuples(system.intervals.full_scan(), "value") == [(2.0,)]
    assert workspace.table("series_names").full_scan().count() == 1
