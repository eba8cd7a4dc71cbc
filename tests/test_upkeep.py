"""Reruns, repairs, erasure and restores, and how they propagate to derived tables."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from minutebook import schemas
from minutebook.functions.instants import HOUR
from minutebook.operators import lookup
from minutebook.operators.directory import refresh_directory
from minutebook.operators.erasure import erase
from minutebook.operators.event_upkeep import compact_events, restore_export
from minutebook.operators.ingest import IngestOutputs, ingest_backlog
from minutebook.operators.rollup import append_rollup, backfill
from minutebook.operators.series_upkeep import (
    catch_up,
    compact_in_place,
    compacted,
    merged_values,
    rebuild_counts,
)
from minutebook.operators.specs import parse_spec
from minutebook.plans import event_tables
from minutebook.sources.dataset import read_input
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.sources.workspace import Workspace
from tests.support import model, protos
from tests.support.awkward_data import message
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    make_df,
    read_input_rows,
    collect_sorted_tuples,
)

VALUE_COLUMNS = ("name", "interval_ts", "value")
FUTURE = parse_utc("2100-01-01")


def points(spark, *rows):
    """Build a DataFrame of interval rows from (name, interval_ts, value, insert_ts) tuples."""
    records = [
        (name, parse_utc(ts), i, value, parse_utc(insert_ts))
        for i, (name, ts, value, insert_ts) in enumerate(rows)
    ]
    return make_df(spark, records, schemas.INTERVAL_ROW)


def make_stored_events(spark, *rows):
    """Build a DataFrame of stored events from (type, customer, event_ts) tuples."""
    records = [
        (f"e{i}", event_type, "web", customer, parse_utc(ts), [], parse_utc(ts))
        for i, (event_type, customer, ts) in enumerate(rows)
    ]
    return make_df(spark, records, schemas.LOGGED_EVENT)


def list_series_names(workspace):
    tables = map(workspace.table, ("series_names", "intervals_minutes"))
    return [
        name
        for (name,) in collect_sorted_tuples(
            lookup.list_series_with_prefix(*tables, "", FUTURE), "name"
        )
    ]


def test_backfill_reruns_with_new_events_new_rules_or_overlap_match_fresh_backfill(
    spark, workspace, awkward_dir
):
    log_df = read_input(spark, awkward_dir, "event_log")
    rules = parse_spec("order_paid:sum:amount,order_paid:max:amount")
    table = workspace.table("intervals_minutes")
    fresh_table = Workspace(spark).table("intervals_minutes")
    for intervals in (table, fresh_table):
        intervals.append(
            points(spark, ("order_paid.count", "2020-01-01", 5.0, "2020-01-01"))
        )
    backfill(log_df, rules, fresh_table)
    backfill(log_df.filter("source = 'web'"), rules[:1], table)
    backfill(log_df, rules, table)
    backfill(log_df, rules[1:], table, counts=False)
    backfill(
        log_df,
        rules,
        table,
        start=parse_utc("2024-11-01T06:00"),
        end=parse_utc("2024-11-08T01:00"),
    )
    assert_same_rows(
        table.full_scan().select(*VALUE_COLUMNS),
        fresh_table.full_scan().select(*VALUE_COLUMNS),
    )
    assert ("order_paid.count", parse_utc("2020-01-01"), 5.0) in collect_sorted_tuples(
        table.full_scan(), *VALUE_COLUMNS
    )


def test_append_rollup_uses_commit_time_and_supplied_insert_id(spark, workspace):
    table = workspace.table("intervals_minutes")
    append_rollup(
        table,
        make_stored_events(spark, ("t", None, "2024-01-01")),
        [],
        Load("job"),
        insert_id=F.lit(42),
    )
    ((insert_id, insert_ts),) = collect_sorted_tuples(
        table.full_scan(), "insert_id", "insert_ts"
    )
    raw_df = spark.read.parquet(*table.full_scan().inputFiles())
    ((write_start_ts, write_end_ts),) = collect_sorted_tuples(
        raw_df.select("insert_ts", "_metadata.file_modification_time")
    )
    assert insert_id == 42 and write_start_ts < write_end_ts <= insert_ts


def test_upserts_are_incremental_and_include_out_of_order_commits(spark, workspace):
    intervals = workspace.table("intervals_minutes")
    view = workspace.table("minute_values")
    unrelated_rows = [
        (f"s{i}.count", "2024-01-01T09:00", 1.0, "2024-01-01T09:01") for i in range(200)
    ]
    intervals.append(
        points(
            spark, ("t.count", "2024-01-01T10:00", 4.0, "2024-01-05"), *unrelated_rows
        )
    )
    catch_up(view, intervals)
    intervals.append(points(spark, ("t.count", "2024-01-01T10:00", 3.0, "2024-01-02")))
    for _ in range(2):
        catch_up(view, intervals)
    assert collect_sorted_tuples(
        merged_values(view.full_scan()).filter("name = 't.count'"),
        "value",
        "partial_rows",
    ) == [(7.0, 2)]
    assert spark.read.parquet(view.data.path).count() == 201 + 1


def test_concurrent_catch_up_applies_each_row_exactly_once(
    spark, workspace, monkeypatch
):
    intervals = workspace.table("intervals_minutes")
    view = workspace.table("minute_values")
    intervals.append(points(spark, ("t.count", "2024-01-01", 4.0, "2024-01-02")))
    concurrent_changes = intervals.news_for(view)
    intervals.append(points(spark, ("t.count", "2024-01-01", 3.0, "2024-01-02")))

    def rewrite_after_concurrent_commit(*args):
        Table.rewrite(
            view,
            [],
            lambda _: merged_values(concurrent_changes.rows),
            concurrent_changes.load,
        )
        Table.rewrite(view, *args)

    monkeypatch.setattr(view, "rewrite", rewrite_after_concurrent_commit)
    catch_up(view, intervals)
    assert collect_sorted_tuples(merged_values(view.full_scan()), "value") == [(7.0,)]


def test_partition_is_compacted_when_increments_exceed_threshold(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("minutebook.operators.series_upkeep.FOLD_ABOVE", 2)
    intervals = workspace.table("intervals_minutes")
    view = workspace.table("hourly_values")
    for minute in range(3):
        intervals.append(
            points(spark, ("t.count", f"2024-01-01T10:0{minute}", 1.0, "2024-01-02"))
        )
        catch_up(view, intervals, HOUR)
    assert collect_sorted_tuples(view.full_scan(), "value", "partial_rows") == [
        (3.0, 3)
    ]


def test_rebuilt_counts_propagate_to_hourly_view_and_series_directory(spark, workspace):
    intervals, view, directory = map(
        workspace.table, ("intervals_minutes", "hourly_values", "series_names")
    )
    intervals.append(
        points(
            spark,
            *(
                (name, "2024-01-01T10:00", 9.0, "2024-01-02")
                for name in ("t.count", "x.count")
            ),
        )
    )
    catch_up(view, intervals, HOUR)
    refresh_directory(directory, intervals)
    assert all(
        "series_names" in file
        for file in lookup.list_series_with_prefix(
            directory, intervals, ""
        ).inputFiles()
    )
    rebuild_counts(
        intervals,
        make_stored_events(spark, ("t", None, "2024-01-01T10:30")),
        parse_utc("2024-01-01"),
        parse_utc("2024-01-02"),
    )
    assert list_series_names(workspace) == ["t.count"]
    catch_up(view, intervals, HOUR)
    refresh_directory(directory, intervals)
    assert collect_sorted_tuples(merged_values(view.full_scan()), "name", "value") == [
        ("t.count", 1.0)
    ]
    assert collect_sorted_tuples(directory.full_scan(), "name") == [("t.count",)]


def test_repeated_compaction_preserves_partial_row_count(spark, workspace):
    table = workspace.table("intervals_minutes")
    row = ("t.count", "2024-01-01", 1.0, "2024-01-01")
    assert collect_sorted_tuples(
        compacted(compacted(points(spark, row, row))), "value", "partial_rows"
    ) == [(2.0, 2)]
    for _ in range(2):
        table.append(points(spark, row, row))
        compact_in_place(table, parse_utc("2024-02-01"))
    assert collect_sorted_tuples(table.full_scan(), "value", "partial_rows") == [
        (4.0, 4)
    ]


def test_compaction_deduplicates_events_by_earliest_arrival(spark, workspace):
    events = workspace.table("events")
    for publish_time, seconds in (("2024-01-01", 2000), ("2024-01-02", 1000)):
        fields = protos.event(id="same", timestamp=protos.parts(seconds))
        message_row = message(
            publish_time, parse_utc(publish_time), protos.to_binary(fields), "same"
        )
        ingest_backlog(
            make_df(spark, [message_row], schemas.MESSAGE), IngestOutputs(events)
        )
    compact_events(events)
    assert collect_sorted_tuples(events.full_scan(), "event_ts", "arrived_at") == [
        (parse_utc("1970-01-01T00:33:20"), parse_utc("2024-01-01"))
    ]


def test_erasure_preserves_shared_series_and_completes_on_retry(
    spark, workspace, monkeypatch
):
    events, intervals, view = map(
        workspace.table, ("events", "intervals_minutes", "hourly_values")
    )
    event_rows = [
        ("api", "v2", "2024-01-01"),
        ("api.v2", None, "2024-01-01"),
        ("web", "v2", "2024-01-01"),
    ]
    events.append(make_stored_events(spark, *event_rows, ("web", "V2", "2024-01-02")))
    append_rollup(intervals, events.full_scan(), [], Load("history"))
    catch_up(view, intervals, HOUR)
    original_rewrite = Table.rewrite

    def fail_on_events_rewrite(table, *args, **kwargs):
        if table.root.path == events.root.path:
            raise OSError("lost the connection")
        original_rewrite(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Table, "rewrite", fail_on_events_rewrite)
        erase(workspace, ["v2"])
    for _ in range(2):
        erase(workspace, ["v2"])
    assert collect_sorted_tuples(events.full_scan(), "customer") == [(None,), ("V2",)]
    for table in (intervals, view):
        assert collect_sorted_tuples(table.full_scan(), "name", "value") == [
            ("api.v2.count", 1.0),
            ("web.V2.count", 1.0),
        ]
    assert list_series_names(workspace) == ["api.v2.count", "web.V2.count"]
    assert {
        path[-10:]
        for table in (events, intervals, view)
        for path in table.retired_since()
    } == {"2024-01-01"}


def test_erasure_row_counts_match_reference_model(spark, data_dir):
    customers = ["", *event_tables.CUSTOMERS_TO_ERASE]
    records = [
        (table_name, row["event_ts"].date(), row["customer"])
        for row in read_input_rows(data_dir, "event_log")
        for table_name in ("events", "minutes", "hours")
    ]
    for row in read_input_rows(data_dir, "invalid_messages"):
        decoded = (
            protos.from_binary(row["message_data"])
            or protos.from_json(row["message_data"])
            or {}
        )
        records.append(("invalid", row["received_at"].date(), decoded.get("customer")))
    counts_before = Counter(record[:2] for record in records)
    counts_after = Counter(
        record[:2] for record in records if record[2] not in customers
    )
    expected = sorted(
        (*key, total, counts_after[key]) for key, total in counts_before.items()
    )
    assert (
        counts_before != counts_after
        and collect_sorted_tuples(
            event_tables.erase_customers(spark, data_dir, customers)
        )
        == expected
    )


def test_valid_events_round_trip_through_export_and_restore(spark, data_dir):
    def build_expected_row(row):
        error, *_ = [*model.find_violations(model.in_flight(row), row["id"]), None]
        fields = {
            name: None if error else row[name] for name in schemas.STORED_EVENT.names
        }
        return {**fields, "id": row["id"], "error": error}

    expected = map(build_expected_row, model.first_arrivals(data_dir))
    assert_same_rows(event_tables.restore_exported_events(spark, data_dir), expected)


def test_restore_export_is_idempotent(workspace, tmp_path):
    # The second line is deliberately corrupted.
    (tmp_path / "lines").mkdir()
    valid_line = b"".join(protos.to_json(protos.event()).splitlines())
    (tmp_path / "lines/events.jsonl").write_bytes(valid_line + b'\n{"id\xff\n')
    events = workspace.table("events")
    invalid_messages = workspace.table("invalid_messages")
    for day in ("2024-01-01", "2024-01-02"):
        restore_export(
            str(tmp_path / "lines"), events, invalid_messages, parse_utc(day)
        )
    assert events.full_scan().count() == 1
    quarantined = collect_sorted_tuples(
        invalid_messages.full_scan(), "message_data", "error", "day"
    )
    assert quarantined == [(b'{"id\xff', "invalid protobuf", date(2024, 1, 1))]
