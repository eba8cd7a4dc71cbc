"""End-to-end CLI tests covering the lifecycle of a small deployment."""

import json
from pathlib import Path

import pytest

from minutebook import schemas
from minutebook.cli import main
from minutebook.sources.dataset import read_input
from minutebook.sources.topic import FolderTopic, SubscriberFolders
from tests.support import model
from tests.support.awkward_data import write_table
from tests.support.frames import parse_utc, collect_sorted_tuples

ALL_TIME_ARGS = ("--start", "1960-01-01", "--end", "2100-01-01")
FUTURE_NOW_ARGS = ("--now", "2100-01-01")


@pytest.fixture
def run(workspace, capsys):
    def run_command(command, *options):
        main(
            [command, "--workspace", workspace.root, "--no-expiry", *map(str, options)]
        )
        return capsys.readouterr().out.split("\n")[:-1]

    return run_command


def test_publish_query_and_maintenance_end_to_end(spark, workspace, tmp_path, run):
    def query_daily_values(name):
        lines = run(
            "query",
            "--name",
            name,
            *ALL_TIME_ARGS,
            "--zone",
            "America/Denver",
            "--granularity",
            "DAY",
            *FUTURE_NOW_ARGS,
        )
        return [(row["local_start"], row["value"]) for row in map(json.loads, lines)]

    draft = {
        "publisher": "till",
        "submitted_at": parse_utc("2020-01-01"),
        "type": "sale",
    }
    drafts = [
        {**draft, "draft_id": n, "amount": amount}
        for n, amount in enumerate([2.0, 5.0, None])
    ]
    write_table(tmp_path, "event_drafts", drafts)
    for publish_time in ("2024-03-01T05:00", "2024-03-01T08:00"):
        run(
            "publish",
            "--input",
            tmp_path / "event_drafts.parquet",
            "--now",
            publish_time,
        )
        run("ingest", "--drain")
        run("rollup", "--spec", "sale:sum:amount", "--drain")
    days = ["2024-02-29T00:00:00-07:00", "2024-03-01T00:00:00-07:00"]
    assert query_daily_values("sale.amount.sum") == [(day, 7.0) for day in days]

    run("hourly-view", "--drain")
    assert workspace.table("hourly_values").full_scan().count() == 4

    run("backfill", *ALL_TIME_ARGS, "--spec", "sale:max:amount", "--no-counts")
    listed_series = map(json.loads, run("list", "--prefix", "sale.a", *FUTURE_NOW_ARGS))
    assert collect_sorted_tuples(listed_series, "name", "aggregate_function") == [
        ("sale.amount.max", "MAX"),
        ("sale.amount.sum", "SUM"),
    ]

    assert len(run("compact")) == 2 + 2 + 3
    run("rebuild-counts", *ALL_TIME_ARGS)
    assert query_daily_values("sale.count") == [(day, 2.0) for day in days]

    run("export", *ALL_TIME_ARGS, "--to", tmp_path / "export")
    run("republish", *ALL_TIME_ARGS, "--topic", tmp_path / "replayed")
    assert spark.read.text(str(tmp_path / "export")).count() == 4
    assert FolderTopic(spark, tmp_path / "replayed").read().count() == 4

    run(
        "restore",
        "--input",
        tmp_path / "export",
        "--events-table",
        tmp_path / "restored",
    )
    assert spark.read.parquet(str(tmp_path / "restored/data")).count() == 4
    assert run("erase", "--customer", "nobody") == []

    retired_paths = run("expire", "--now", "2024-06-01")
    assert [Path(path).parents[2].name for path in retired_paths] == [
        "invalid_messages"
    ]
    assert set(retired_paths) < set(run("retired"))

    main(
        [
            "export",
            "--workspace",
            workspace.root,
            *ALL_TIME_ARGS,
            *FUTURE_NOW_ARGS,
            "--to",
            str(tmp_path / "expired"),
        ]
    )
    assert not list((tmp_path / "expired").glob("day=*"))


def test_backlog_processing_commands(spark, workspace, awkward_dir, tmp_path, run):
    backlog_path = f"{awkward_dir}/raw_messages.parquet"
    valid_count = len(model.valid_events(awkward_dir))
    load_args = ("--input", backlog_path, "--load", "first week")
    for _ in range(2):
        assert (
            sum(json.loads(line)["value"] for line in run("daily-series", *load_args))
            == valid_count
        )
    run("merge", *load_args)
    assert workspace.table("events").full_scan().count() == valid_count

    resent = [
        row for row in map(json.loads, run("replay", *ALL_TIME_ARGS)) if row["resent"]
    ]
    assert workspace.topic("raw_messages").read().count() == len(resent) > 0

    run(
        "fan-out",
        "--input",
        f"{awkward_dir}/subscriptions.parquet",
        "--to",
        tmp_path / "out",
        "--drain",
    )
    assert (
        SubscriberFolders(spark, tmp_path / "out")
        .read()
        .filter("subscription = 'all'")
        .count()
        == valid_count
    )

    workspace.topic("watched").send(read_input(spark, awkward_dir, "raw_messages"))
    run(
        "watch-invalid",
        "--source",
        workspace.path("topics/watched"),
        "--memory",
        "10m",
        "--drain",
    )
    assert not workspace.table("invalid_alerts").full_scan().isEmpty()


def test_answers_requests_in_batch_and_streaming_modes(
    spark, workspace, awkward_dir, run
):
    batch_responses = run(
        "answer", "--input", f"{awkward_dir}/interval_requests.parquet"
    )
    requests_df = read_input(spark, awkward_dir, "interval_requests")
    workspace.topic("interval_requests", schemas.INTERVAL_REQUEST).send(requests_df)
    run("serve", "--no-answer-store", "--drain")
    assert (
        workspace.table("responses").full_scan().count() == 2 * len(batch_responses) > 0
    )


def test_report_can_be_written_as_parquet(spark, awkward_dir, tmp_path):
    main(
        [
            "report",
            "series.series_catalog",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "catalog"),
        ]
    )
    assert "flat.count" in [
        row["name"] for row in spark.read.parquet(str(tmp_path / "catalog")).collect()
    ]


def test_malformed_request_exits_with_error(spark, run):
    with pytest.raises(SystemExit, match="start must be before end"):
        run(
            "query",
            "--name",
            "sale.count",
            "--start",
            "2024-01-02",
            "--end",
            "2024-01-01",
        )


def test_malformed_spec_exits_before_job_starts(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["rollup", "--workspace", str(tmp_path), "--spec", "sale:SUM:amount"])
    assert "invalid rollup: sale:SUM:amount" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
