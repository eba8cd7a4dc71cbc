"""Query and reporting subcommands."""

from __future__ import annotations

from argparse import Namespace

from minutebook import schemas
from minutebook.cli.options import write_result
from minutebook.operators.lookup import (
    SeriesRequest,
    get_series_values,
    list_series_with_prefix,
)
from minutebook.operators.series import aggregate_local_days
from minutebook.operators.serve import ServingOutputs, serve
from minutebook.operators.stages import load_backlog
from minutebook.sources.loads import Load
from minutebook.sources.workspace import Workspace


def query_command(workspace: Workspace, args: Namespace) -> None:
    """Query the values of one series."""
    try:
        request = SeriesRequest(
            args.name,
            args.start,
            args.end,
            args.zone,
            args.granularity,
            args.function,
            not args.exclude_end,
        )
    except ValueError as error:
        raise SystemExit(f"malformed request: {error}") from error
    write_result(
        get_series_values(workspace.table("intervals_minutes"), request, args.now), args
    )


def answer_command(workspace: Workspace, args: Namespace) -> None:
    """Serve a table of series requests, quarantining malformed ones."""
    requests = workspace.spark.read.schema(schemas.INTERVAL_REQUEST).parquet(args.input)
    outputs = ServingOutputs.of(workspace, store_answers=not args.no_answer_store)
    load = args.load or Load.fresh()
    serve(
        workspace.table("intervals_minutes"), requests, outputs, load, args.settled_age
    )
    write_result(outputs.responses.read_loads([load]).drop("day"), args)


def list_command(workspace: Workspace, args: Namespace) -> None:
    """List series by name prefix."""
    series_names = workspace.table("series_names")
    intervals = workspace.table("intervals_minutes")
    write_result(
        list_series_with_prefix(series_names, intervals, args.prefix, args.now), args
    )


def daily_series_command(workspace: Workspace, args: Namespace) -> None:
    """Ingest and roll up a backlog of messages, then aggregate all series by local day."""
    messages = workspace.spark.read.schema(schemas.MESSAGE).parquet(args.input)
    intervals = load_backlog(messages, args.spec, workspace, args.load)
    write_result(aggregate_local_days(intervals.full_scan(), args.zone), args)


def report_command(workspace: Workspace, args: Namespace) -> None:
    """Run a predefined plan on a dataset folder."""
    write_result(args.plan(workspace.spark, args.input), args)


COMMANDS = {
    query_command: "--workspace --store --name --start --end --zone --granularity --function --exclude-end --output",
    answer_command: "--workspace --input --store --settled-age --no-answer-store --load --output",
    list_command: "--workspace --store --prefix --output",
    daily_series_command: "--workspace --input --events-table --invalid-table --store --spec --zone --load --output",
    report_command: "plan --input --output",
}
