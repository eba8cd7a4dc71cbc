"""Day-partitioned tables: layout, schema evolution, idempotent loads, failures and concurrent writers."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from minutebook.schemas import (
    LONG,
    STORED_ATTRIBUTE,
    STORED_EVENT,
    STRING,
    optional,
    record,
    required,
)
from minutebook.session import run_concurrently
from minutebook.sources.evolution import SchemaError, validate_schema_evolution
from minutebook.sources.folders import Folder
from minutebook.sources.loads import Load
from minutebook.sources.scratch import materialize_to_scratch, scratch_scope
from minutebook.sources.workspace import Workspace
from minutebook.streaming.tables import ReplayClock
from tests.support.frames import parse_utc, make_df, collect_sorted_tuples


def make_events_df(spark, *timestamps, source="web"):
    rows = [
        (f"e{i}", f"type{i * 7 % 5}", source, None, parse_utc(ts), [])
        for i, ts in enumerate(timestamps)
    ]
    return make_df(spark, rows, STORED_EVENT)


def event_schema_with_field(new_field):
    return record(
        *(field for field in STORED_EVENT if field.name != new_field.name), new_field
    )


@pytest.fixture
def table(workspace):
    return workspace.table("events")


def test_new_table_is_empty(table):
    assert table.full_scan().columns == [*STORED_EVENT.names, "day"]
    assert table.full_scan().isEmpty()


def test_rejects_unknown_table_name(workspace):
    with pytest.raises(ValueError, match="unknown table"):
        workspace.table("evnets")


def test_read_requires_time_range_and_prunes_partitions(spark, table):
    table.append(
        make_events_df(
            spark,
            "2024-01-01T23:59:59",
            "2024-01-02T06:00",
            "2024-01-02T12:00",
            "2024-01-03",
        )
    )
    with pytest.raises(ValueError, match="needs a time range"):
        table.read(start=parse_utc("2024-01-02"))
    result_df = table.read(parse_utc("2024-01-02T12:00"), parse_utc("2024-01-03"))
    assert collect_sorted_tuples(result_df, "id") == [("e2",)]
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "day=2024-01-02"
    }


def test_boundary_dates_round_trip(spark, table):
    table.append(
        make_events_df(spark, "0001-01-01", "1582-10-10", "9999-12-31T23:59:59.999999")
    )
    assert collect_sorted_tuples(table.full_scan(), "day") == [
        (date.min,),
        (date(1582, 10, 10),),
        (date.max,),
    ]


def test_files_are_clustered_and_have_timestamp_statistics(spark, table):
    table.append(make_events_df(spark, *["2024-01-01"] * 40))
    (file,) = Path(table.data.path).rglob("*.parquet")
    event_types = pq.ParquetFile(file).read()["type"].to_pylist()
    assert event_types == sorted(event_types)
    assert (
        pq.read_metadata(file)
        .row_group(0)
        .column(STORED_EVENT.names.index("event_ts"))
        .statistics.has_min_max
    )


def test_sharding_splits_partition_into_multiple_files(spark, tmp_path):
    table = Workspace(spark, str(tmp_path), shards=4).table("events")
    table.append(
        make_events_df(spark, *["2024-01-01"] * 200).withColumn("type", F.lit("same"))
    )
    assert (len(table.full_scan().inputFiles()), table.full_scan().count()) == (4, 200)


def test_load_is_idempotent_even_after_rewrite(spark, table):
    events_df = make_events_df(spark, "2024-01-01")
    table.append(events_df, Load("stream", 0))
    table.rewrite(table.snapshot().days, lambda df: df)
    table.append(events_df, Load("stream", 0))
    assert table.full_scan().count() == 1
    table.append(events_df, Load("stream", 1))
    assert table.full_scan().count() == 2


def test_send_retry_recovers_from_partial_directory_rename(
    spark, workspace, monkeypatch
):
    original_rename = Folder._rename
    topic = workspace.topic("events", STORED_EVENT)

    def move_one_file_and_fail(folder, target):
        if target.path.endswith(".receipt"):
            return original_rename(folder, target)
        name = min(name for name in folder.names() if name.startswith("part-"))
        original_rename(folder / name, target / name)
        raise OSError("lost the connection")

    events_df = make_events_df(spark, "2024-01-01", "2024-01-02").repartitionByRange(
        2, "id"
    )
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "_rename", move_one_file_and_fail)
        topic.send(events_df, Load("stream", 0))
    topic.send(events_df, Load("stream", 0))
    assert collect_sorted_tuples(topic.read(), "id") == [("e0",), ("e1",)]


def test_stored_retention_applies_to_reads_and_writes_when_clock_is_set(
    spark, tmp_path
):
    clock = ReplayClock(parse_utc("2024-01-11T23:59:59"))
    workspace = Workspace(spark, str(tmp_path), clock=clock)
    workspace.table("events").keep_for(timedelta(days=10))
    workspace.table("events").append(
        make_events_df(spark, "2023-12-31", "2024-01-01", "2024-01-02"), Load("first")
    )
    table = workspace.table("events")
    assert collect_sorted_tuples(table.full_scan(), "id") == [("e1",), ("e2",)]
    clock.advance(parse_utc("2024-01-12"))
    for df in (
        table.full_scan(),
        table.read_loads([Load("first")]),
        table.read_appended([2]),
    ):
        assert collect_sorted_tuples(df, "id") == [("e2",)]
    table.append(make_events_df(spark, "2024-01-12"))
    assert [Path(path).name for path in workspace.table("events").retired_since()] == [
        "day=2024-01-01"
    ]


def test_failed_rewrite_preserves_existing_rows(spark, table):
    table.append(make_events_df(spark, "2024-01-01", "2024-01-02"))
    with pytest.raises(PySparkException, match="required field source is null"):
        table.rewrite(
            table.snapshot().days,
            lambda df: df.withColumn("source", F.when(F.col("id") == "e0", "app")),
        )
    assert collect_sorted_tuples(table.full_scan(), "id", "source") == [
        ("e0", "web"),
        ("e1", "web"),
    ]


def test_rewrite_preserves_reader_snapshots_and_concurrent_appends(spark, table):
    table.append(make_events_df(spark, "2024-01-01", source="old"))
    snapshot_df = table.full_scan()

    def update_with_concurrent_append(df):
        table.append(make_events_df(spark, "2024-01-01", source="meanwhile"))
        return df.withColumn("source", F.lit("new"))

    table.rewrite([date(2024, 1, 1)], update_with_concurrent_append)
    assert collect_sorted_tuples(snapshot_df, "source") == [("old",)]
    assert collect_sorted_tuples(table.full_scan(), "source") == [
        ("meanwhile",),
        ("new",),
    ]


def test_concurrent_appends_all_commit(spark, workspace):
    run_concurrently(
        spark,
        *(
            partial(
                workspace.table("events").append, make_events_df(spark, "2024-01-01")
            )
            for _ in range(6)
        ),
    )
    assert workspace.table("events").full_scan().count() == 6
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_partition_expires_once_entire_day_is_past_retention(spark, table):
    table.append(
        make_events_df(spark, "2023-01-06T23:59:59", "2023-01-07", "2036-01-01")
    )
    initial_snapshot = table.snapshot()
    assert table.expire(parse_utc("2025-01-05T23:59:59")) == []
    assert table.expire(parse_utc("2025-01-06")) == [date(2023, 1, 6)]
    assert table.expire(parse_utc("2025-01-06")) == []
    assert [Path(path).name for path in table.retired_since(initial_snapshot)] == [
        "day=2023-01-06"
    ]
    table.expire(parse_utc("2025-01-06"), timedelta(0))
    assert collect_sorted_tuples(table.full_scan(), "id") == [("e2",)]


def test_added_and_relaxed_fields_persist_without_breaking_old_writers(
    spark, workspace, table
):
    events_df = make_events_df(spark, "2024-01-01")
    table.append(
        make_events_df(spark, "2024-01-01", source=None),
        schema=event_schema_with_field(optional("source", STRING)),
    )
    table.append(events_df.withColumn("region", F.lit("north")))
    table.append(events_df)
    reopened_table = workspace.table("events")
    assert collect_sorted_tuples(reopened_table.full_scan(), "source", "region") == [
        (None, None),
        ("web", None),
        ("web", "north"),
    ]


def test_append_rejects_incompatible_schema_before_writing(spark, table):
    events_df = make_events_df(spark, "2024-01-01")
    for incompatible_df in (
        events_df.drop("source"),
        events_df.withColumn("event_ts", F.lit("2024-01-01")),
    ):
        with pytest.raises(SchemaError):
            table.append(incompatible_df)
    assert not table.root.exists()


@pytest.mark.parametrize(
    ("proposed", "reason"),
    [
        (
            event_schema_with_field(required("event_ts", STRING)),
            "event_ts changes from timestamp to string",
        ),
        (
            event_schema_with_field(required("customer", STRING)),
            "customer becomes required",
        ),
        (
            event_schema_with_field(required("region", STRING)),
            "region becomes required",
        ),
        (record(*STORED_EVENT[:3], *STORED_EVENT[4:]), "customer is dropped"),
        (
            event_schema_with_field(
                required("attributes", ArrayType(STORED_ATTRIBUTE[:7]))
            ),
            "attributes.duration_value is dropped",
        ),
    ],
)
def test_schema_evolution_rejects_breaking_changes(proposed, reason):
    with pytest.raises(SchemaError, match=reason):
        validate_schema_evolution(STORED_EVENT, proposed)


def test_schema_evolution_allows_adding_nested_field():
    extended_type = ArrayType(record(*STORED_ATTRIBUTE, optional("enum_value", LONG)))
    validate_schema_evolution(
        STORED_EVENT, event_schema_with_field(required("attributes", extended_type))
    )


@pytest.fixture
def share(spark, monkeypatch):
    """Return a function that mocks the shared checkpoint directory (None to unset); a running session can't change it."""

    def mock_checkpoint_dir(path):
        original_get = spark.conf.get
        key = "spark.checkpoint.dir"
        monkeypatch.setattr(
            spark.conf,
            "get",
            lambda name, *default: (
                path if name == key else original_get(name, *default)
            ),
        )
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)

    return mock_checkpoint_dir


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(
    spark, tmp_path, share
):
    share(tmp_path.as_uri())
    unscoped_df = materialize_to_scratch(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize_to_scratch(spark.range(3))
        )
        file = Folder(spark, scoped_df.inputFiles()[0])
        assert file.exists() and Path(urlsplit(file.path).path).is_relative_to(tmp_path)
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_scratch_works_in_local_mode_without_setting_checkpoint_dir(
    spark, monkeypatch, share
):
    share(None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert materialize_to_scratch(spark.range(3)).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch, share, master):
    share(None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        materialize_to_scratch(spark.range(3))
