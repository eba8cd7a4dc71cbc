"""Subcommands for loading, repairing and republishing data, and for table maintenance."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook import schemas
from minutebook.cli.options import write_result, present
from minutebook.operators.erasure import erase
from minutebook.operators.event_upkeep import merge_backlog, restore_export
from minutebook.operators.publish import publish, republish_events
from minutebook.operators.quarantine import replay
from minutebook.operators.rollup import backfill
from minutebook.operators.series_upkeep import rebuild_counts
from minutebook.operators.upkeep import tidy
from minutebook.sources.catalog import LAYOUTS
from minutebook.sources.json_lines import write_json_lines
from minutebook.sources.workspace import Workspace


def publish_command(workspace: Workspace, args: Namespace) -> None:
    """Add publisher metadata to a table of event drafts, then encode and publish them."""
    drafts = workspace.spark.read.schema(schemas.EVENT_DRAFT).parquet(args.input)
    workspace.topic("raw_messages").send(
        publish(drafts, F.col("publisher"), clock=args.now), args.load
    )


def merge_command(workspace: Workspace, args: Namespace) -> None:
    """Ingest a backlog of messages, inserting only events with new ids."""
    messages = workspace.spark.read.schema(schemas.MESSAGE).parquet(args.input)
    merge_backlog(
        messages,
        workspace.table("events"),
        workspace.table("invalid_messages"),
        args.load,
    )


def backfill_command(workspace: Workspace, args: Namespace) -> None:
    """Roll up the stored events in a time range, overwriting existing rows for the same series and minute."""
    intervals = workspace.table("intervals_minutes")
    backfill(
        _read_stored_events(workspace, args),
        args.spec,
        intervals,
        not args.no_counts,
        args.start,
        args.end,
    )


def rebuild_counts_command(workspace: Workspace, args: Namespace) -> None:
    """Overwrite the counts in a time range with counts recomputed from the stored events."""
    rebuild_counts(
        workspace.table("intervals_minutes"),
        workspace.table("events").full_scan(),
        args.start,
        args.end,
    )


def replay_command(workspace: Workspace, args: Namespace) -> None:
    """Repair and replay quarantined messages whose id attribute was missing or incorrect."""
    quarantine = workspace.table("invalid_messages")
    write_result(
        replay(
            quarantine.read(args.start, args.end),
            workspace.topic("raw_messages"),
            quarantine,
            args.load,
        ),
        args,
    )


def republish_command(workspace: Workspace, args: Namespace) -> None:
    """Republish the stored events in a time range to a topic."""
    workspace.topic("events").send(
        republish_events(_read_stored_events(workspace, args)), args.load
    )


def export_command(workspace: Workspace, args: Namespace) -> None:
    """Export the stored events in a time range as JSON lines."""
    write_json_lines(_read_stored_events(workspace, args), args.to)


def restore_command(workspace: Workspace, args: Namespace) -> None:
    """Ingest a folder of exported JSON lines, inserting only events with new ids."""
    restore_export(
        args.input,
        workspace.table("events"),
        workspace.table("invalid_messages"),
        present(args),
    )


def compact_command(workspace: Workspace, args: Namespace) -> None:
    """Deduplicate events, merge settled minute intervals and compact all tables; print the retired folders."""
    with _report_retired_folders(workspace):
        tidy(workspace, present(args) - args.settled_age, args.since)


def expire_command(workspace: Workspace, args: Namespace) -> None:
    """Apply any retention changes, then drop expired day partitions from all tables; print the retired folders."""
    for name, retention in {
        "events": args.event_lifetime,
        "invalid_messages": args.invalid_lifetime,
    }.items():
        if retention is not None:
            workspace.table(name).keep_for(retention)
    with _report_retired_folders(workspace):
        for name in (name for name, layout in LAYOUTS.items() if layout.lifetime):
            workspace.table(name).expire(present(args))


def erase_command(workspace: Workspace, args: Namespace) -> None:
    """Erase customer data from events, quarantine and series; print the retired folders, which still contain it."""
    with _report_retired_folders(workspace):
        erase(workspace, args.customer, args.spec)


def retired_command(workspace: Workspace, args: Namespace) -> None:
    """Print all folders that tables no longer reference, so that their storage can be reclaimed."""
    for path in (
        path for name in LAYOUTS for path in workspace.table(name).retired_since()
    ):
        print(path)


def _read_stored_events(workspace: Workspace, args: Namespace) -> DataFrame:
    return workspace.table("events").read(args.start, args.end)


@contextmanager
def _report_retired_folders(workspace: Workspace) -> Iterator[None]:
    initial_snapshots = [
        (table, table.snapshot()) for table in map(workspace.table, LAYOUTS)
    ]
    yield
    for path in (
        path
        for table, snapshot in initial_snapshots
        for path in table.retired_since(snapshot)
    ):
        print(path)


_STORED_EVENTS_OPTIONS = "--workspace --events-table --start --end"

COMMANDS = {
    publish_command: "--workspace --input --source --load",
    merge_command: "--workspace --input --events-table --invalid-table --load",
    backfill_command: f"{_STORED_EVENTS_OPTIONS} --store --spec --no-counts",
    rebuild_counts_command: f"{_STORED_EVENTS_OPTIONS} --store",
    replay_command: "--workspace --invalid-table --start --end --source --load --output",
    republish_command: f"{_STORED_EVENTS_OPTIONS} --topic --load",
    export_command: f"{_STORED_EVENTS_OPTIONS} --to",
    restore_command: "--workspace --input --events-table --invalid-table",
    compact_command: "--workspace --events-table --invalid-table --store --since --settled-age",
    expire_command: "--workspace --events-table --invalid-table --event-lifetime --invalid-lifetime",
    erase_command: "--workspace --events-table --invalid-table --store --customer --spec",
    retired_command: "--workspace --events-table --invalid-table --store",
}
