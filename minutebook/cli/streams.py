"""Subcommands that run streaming queries."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame

from minutebook import schemas
from minutebook.operators.ingest import IngestOutputs
from minutebook.operators.serve import ServingOutputs
from minutebook.sources.topic import SubscriberFolders, Topic
from minutebook.sources.workspace import Workspace
from minutebook.streaming.ingest import LOAD_INTERVAL, run_ingest
from minutebook.streaming.monitors import follow_intervals, run_invalid_rate
from minutebook.streaming.rollup import ROLLUP_INTERVAL, run_rollup
from minutebook.streaming.runner import Run
from minutebook.streaming.serve import SERVING_INTERVAL, run_serving
from minutebook.streaming.subscriptions import run_fan_out
from minutebook.streaming.system import LiveSystem


def ingest_command(workspace: Workspace, args: Namespace) -> None:
    """Stream raw messages into the event table, the quarantine table and the events topic."""
    messages = _read_stream(workspace.topic("raw_messages"), args)
    config = _run(workspace, args, LOAD_INTERVAL)
    run_ingest(
        messages, IngestOutputs.of(workspace), config, args.memory
    ).awaitTermination()


def rollup_command(workspace: Workspace, args: Namespace) -> None:
    """Aggregate the stream of republished events into per-minute series."""
    messages = _read_stream(workspace.topic("events"), args)
    config = _run(workspace, args, ROLLUP_INTERVAL)
    run_rollup(
        messages,
        args.spec,
        workspace.table("intervals_minutes"),
        config,
        memory=args.memory,
    ).awaitTermination()


def serve_command(workspace: Workspace, args: Namespace) -> None:
    """Serve a stream of series requests, writing the results to the response table."""
    requests = _read_stream(
        workspace.topic("interval_requests", schemas.INTERVAL_REQUEST), args
    )
    outputs = ServingOutputs.of(workspace, store_answers=not args.no_answer_store)
    config = _run(workspace, args, SERVING_INTERVAL)
    run_serving(
        requests,
        workspace.table("intervals_minutes"),
        outputs,
        config,
        args.settled_age,
    ).awaitTermination()


def live_command(workspace: Workspace, args: Namespace) -> None:
    """Run ingest, rollup and serving concurrently, with periodic table maintenance, until stopped."""
    options = {
        "store_answers": not args.no_answer_store,
        "memory": args.memory,
        "settled_age": args.settled_age,
    }
    with LiveSystem(workspace, args.spec, args.every, **options) as system:
        system.wait(args.upkeep_every)


def fan_out_command(workspace: Workspace, args: Namespace) -> None:
    """Fan out the events topic to one folder per row of a subscription table."""
    messages = _read_stream(workspace.topic("events"), args)
    subscriptions = workspace.spark.read.schema(schemas.SUBSCRIPTION).parquet(
        args.input
    )
    folders = SubscriberFolders(workspace.spark, args.to)
    config = _run(workspace, args, SERVING_INTERVAL)
    run_fan_out(
        messages, subscriptions, folders, config, args.memory
    ).awaitTermination()


def watch_invalid_command(workspace: Workspace, args: Namespace) -> None:
    """Maintain an alert table of one-hour sliding windows whose invalid message rate is too high."""
    messages = _read_stream(workspace.topic("raw_messages"), args)
    windows = workspace.table("invalid_windows")
    alerts = workspace.table("invalid_alerts")
    run_invalid_rate(
        messages, windows, alerts, _run(workspace, args, LOAD_INTERVAL), args.memory
    ).awaitTermination()


def hourly_view_command(workspace: Workspace, args: Namespace) -> None:
    """Keep the hourly aggregates and the series name index in sync with the interval table."""
    tables = map(
        workspace.table, ("intervals_minutes", "hourly_values", "series_names")
    )
    follow_intervals(*tables, _run(workspace, args, ROLLUP_INTERVAL)).awaitTermination()


def _read_stream(topic: Topic, args: Namespace) -> DataFrame:
    return topic.read_stream(**dict(args.read_option or ()))


def _run(workspace: Workspace, args: Namespace, default_interval: timedelta) -> Run:
    trigger_interval = default_interval if args.every is None else args.every
    return Run(
        workspace.checkpoint(args.command), None if args.drain else trigger_interval
    )


_STREAMING_OPTIONS = "--every --drain --read-option"
_INGEST_LOCATION_OPTIONS = "--source --topic --events-table --invalid-table"
_SERVING_OPTIONS = "--requests --store --settled-age --no-answer-store"

COMMANDS = {
    ingest_command: f"--workspace {_INGEST_LOCATION_OPTIONS} --shards --memory {_STREAMING_OPTIONS}",
    rollup_command: f"--workspace --topic --store --spec --memory {_STREAMING_OPTIONS}",
    serve_command: f"--workspace {_SERVING_OPTIONS} {_STREAMING_OPTIONS}",
    live_command: f"--workspace {_INGEST_LOCATION_OPTIONS} {_SERVING_OPTIONS} --spec --shards --memory --every --upkeep-every",
    fan_out_command: f"--workspace --topic --input --to --memory {_STREAMING_OPTIONS}",
    watch_invalid_command: f"--workspace --source --memory {_STREAMING_OPTIONS}",
    hourly_view_command: "--workspace --store --every --drain",
}
