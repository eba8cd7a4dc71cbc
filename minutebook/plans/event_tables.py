"""Loading, reading and maintaining the event table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.attributes import get_entry_by_key
from minutebook.functions.instants import HOUR, as_timestamp_column
from minutebook.operators.dedup import first_arrivals
from minutebook.operators.erasure import erase
from minutebook.operators.event_reports import summarize_partitions
from minutebook.operators.event_upkeep import (
    expire_and_report,
    merge_backlog,
    restore_export,
    count_rows_per_day,
)
from minutebook.operators.rollup import append_rollup
from minutebook.operators.series_upkeep import catch_up
from minutebook.operators.spans import split_at
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import REFERENCE_TIME, event_log
from minutebook.schemas import ID_ATTRIBUTE, STORED_EVENT
from minutebook.session import run_concurrently
from minutebook.sources.catalog import EVENT_TTL, INVALID_MESSAGE_TTL
from minutebook.sources.dataset import MAX_BATCH_BYTES, read_input
from minutebook.sources.json_lines import write_json_lines
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.sources.workspace import Workspace
from minutebook.streaming.runner import Run
from minutebook.streaming.tables import ReplayClock, run_replayed_load

READ_TIMES = tuple(
    datetime(*day, tzinfo=UTC)
    for day in ((2024, 11, 1), (2024, 12, 15), (2025, 1, 6), (2026, 11, 15))
)
CUSTOMERS_TO_ERASE = ("org-zeltanvo", "v2")


def load_event_table(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2024, 11, 15, tzinfo=UTC),
    shards: int | None = None,
) -> DataFrame:
    """Bulk-load the event log in two batches split by arrival time, and summarize each day partition by type."""
    events = Workspace(spark, shards=shards).table("events")
    batches = split_at(event_log(spark, data_dir), "arrived_at", second_load_from)
    run_concurrently(spark, *(partial(events.append, batch) for batch in batches))
    return summarize_partitions(events.full_scan())


PARTITION_SUMMARY_SQL = f"""
    SELECT {sql.utc_date("event_ts")} AS day, type, count(*) AS row_count, count(customer) AS with_customer,
        sum(len(attributes))::BIGINT AS attribute_total, min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM event_log GROUP BY 1, 2
"""


def scan_event_range(
    spark: SparkSession,
    data_dir: str,
    event_type: str = "order_paid",
    start: datetime = datetime(2024, 11, 1, 6, tzinfo=UTC),
    end: datetime = datetime(2024, 12, 1, 7, tzinfo=UTC),
) -> DataFrame:
    """Store the event log, read one type over a time range with partition pruning, and flatten the attributes."""
    events = (
        _load_event_log_table(Workspace(spark), data_dir)
        .read(start, end)
        .filter(F.col("type") == event_type)
    )
    return events.select("id", "source", "customer", "event_ts", F.inline("attributes"))


NOVEMBER_ORDER_ATTRIBUTES_SQL = """
    SELECT id, source, customer, event_ts, unnest(attributes, recursive := true) FROM event_log
    WHERE type = 'order_paid' AND event_ts >= '2024-11-01 06:00:00+00' AND event_ts < '2024-12-01 07:00:00+00'
"""


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REFERENCE_TIME,
    event_lifetime: timedelta = EVENT_TTL,
    invalid_lifetime: timedelta = INVALID_MESSAGE_TTL,
) -> DataFrame:
    """Store events and invalid messages, drop expired partitions, and count each day's rows before and after."""
    events, invalid = _load_event_and_invalid_tables(Workspace(spark), data_dir)
    event_report = expire_and_report(events, now, event_lifetime).select(
        F.lit("events").alias("table_name"), "*"
    )
    return event_report.union(
        expire_and_report(invalid, now, invalid_lifetime).select(F.lit("invalid"), "*")
    )


RETAINED_DAYS_SQL = f"""
    SELECT table_name, day, count(*) AS rows_before, day + 1 + lifetime <= DATE '2025-01-06' AS expired,
        if(expired, 0, rows_before) AS rows_after
    FROM (SELECT 'events' AS table_name, {sql.utc_date("event_ts")} AS day, 730 AS lifetime FROM event_log
          UNION ALL SELECT 'invalid', {sql.utc_date("received_at")}, 60 FROM invalid_messages)
    GROUP BY table_name, day, lifetime
"""


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the message backlog into the event table, and count inserted and skipped rows per day."""
    workspace = Workspace(spark)
    events = _load_event_log_table(workspace, data_dir)
    existing_events = events.full_scan()
    messages = read_input(spark, data_dir, "raw_messages")
    candidates = merge_backlog(
        messages, events, workspace.table("invalid_messages"), Load("backlog")
    )

    inserted = F.col("rows_after") - F.col("rows_before")
    skipped = F.col("candidates") - inserted
    daily_counts = count_rows_per_day(
        rows_before=existing_events,
        candidates=candidates,
        rows_after=events.full_scan(),
    )
    return daily_counts.select(
        "day",
        "rows_before",
        inserted.alias("inserted"),
        skipped.alias("skipped"),
        "rows_after",
    )


def self_expiring_tables(
    spark: SparkSession,
    data_dir: str,
    read_times: Sequence[datetime] = READ_TIMES,
    event_lifetime: timedelta = EVENT_TTL,
    invalid_lifetime: timedelta = INVALID_MESSAGE_TTL,
) -> DataFrame:
    """Stream events and invalid messages into tables with a TTL, and count rows per day at each read time.

    No separate retention job runs, and readers don't need to know the TTLs.
    """

    def replay_snapshots(
        label: str, name: str, pending: DataFrame, arrival_col: str, ttl: timedelta
    ) -> list[DataFrame]:
        clock, snapshots = ReplayClock(), []
        workspace = Workspace(spark, clock=clock)
        topic = workspace.topic(name, pending.schema)
        table = workspace.table(name)
        config = Run(workspace.checkpoint(name))
        table.keep_for(ttl)
        for read_at in sorted(read_times):
            batch, pending = split_at(pending, arrival_col, read_at)
            topic.send(batch)
            run_replayed_load(
                topic.read_stream(maxBytesPerTrigger=MAX_BATCH_BYTES),
                table,
                config,
                clock,
                arrival_col,
            )
            clock.advance(read_at)
            columns = (
                F.lit(label).alias("table_name"),
                as_timestamp_column(read_at).alias("read_at"),
                "day",
            )
            snapshots.append(workspace.table(name).full_scan().select(*columns))
        return snapshots

    invalid = read_input(spark, data_dir, "invalid_messages")
    event_snapshots, invalid_snapshots = run_concurrently(
        spark,
        partial(
            replay_snapshots,
            "events",
            "events",
            event_log(spark, data_dir),
            "arrived_at",
            event_lifetime,
        ),
        partial(
            replay_snapshots,
            "invalid",
            "invalid_messages",
            invalid,
            "received_at",
            invalid_lifetime,
        ),
    )
    all_snapshots = reduce(DataFrame.union, event_snapshots + invalid_snapshots)
    return all_snapshots.groupBy(all_snapshots.columns).agg(
        F.count("*").alias("row_count")
    )


UNEXPIRED_DAYS_SQL = f"""
    SELECT table_name, read_at, day, count(*) AS row_count
    FROM (SELECT 'events' AS table_name, {sql.utc_date("event_ts")} AS day, arrived_at, 730 AS lifetime FROM event_log
          UNION ALL SELECT 'invalid', {sql.utc_date("received_at")}, received_at, 60 FROM invalid_messages),
        (SELECT timezone('UTC', unnest(['2024-11-01', '2024-12-15', '2025-01-06', '2026-11-15'])::TIMESTAMP) AS read_at)
    WHERE arrived_at < read_at AND day + 1 + lifetime > {sql.utc_date("read_at")}
    GROUP BY 1, 2, 3
"""


def restore_exported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events deduplicated by id, ingest the files into empty tables, and return each event or its error."""
    workspace = Workspace(spark)
    events = workspace.table("events")
    invalid = workspace.table("invalid_messages")
    write_json_lines(
        first_arrivals(event_log(spark, data_dir)), workspace.path("export")
    )
    restore_export(workspace.path("export"), events, invalid, REFERENCE_TIME)
    event_id = get_entry_by_key(F.col("message_attributes"), ID_ATTRIBUTE)["value"]
    rejected = invalid.full_scan().select(event_id.alias("id"), "error")
    return (
        events.full_scan()
        .select(STORED_EVENT.names)
        .unionByName(rejected, allowMissingColumns=True)
    )


def erase_customers(
    spark: SparkSession, data_dir: str, customers: Collection[str] = CUSTOMERS_TO_ERASE
) -> DataFrame:
    """Load the event, quarantine and rollup tables, erase ``customers``, and return daily totals before and after."""
    workspace = Workspace(spark)
    minute_table = workspace.table("intervals_minutes")
    hourly_table = workspace.table("hourly_values")

    def build_rollups() -> None:
        append_rollup(minute_table, event_log(spark, data_dir), [], Load("history"))
        catch_up(hourly_table, minute_table, HOUR)

    (events, invalid), _ = run_concurrently(
        spark,
        partial(_load_event_and_invalid_tables, workspace, data_dir),
        build_rollups,
    )
    tables = {
        "events": events,
        "invalid": invalid,
        "minutes": minute_table,
        "hours": hourly_table,
    }

    def compute_daily_totals(output_col: str) -> DataFrame:
        scans = (
            table.full_scan().withColumn("table_name", F.lit(label))
            for label, table in tables.items()
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), scans
        )
        return combined.groupBy("table_name", "day").agg(
            F.sum(F.coalesce("value", F.lit(1))).cast("long").alias(output_col)
        )

    totals_before = compute_daily_totals("total_before")
    erase(workspace, customers)
    return totals_before.join(
        compute_daily_totals("total_after"), ["table_name", "day"], "left"
    ).fillna(0)


def _load_event_and_invalid_tables(
    workspace: Workspace, data_dir: str
) -> tuple[Table, Table]:
    invalid = workspace.table("invalid_messages")
    events, _ = run_concurrently(
        workspace.spark,
        lambda: _load_event_log_table(workspace, data_dir),
        lambda: invalid.append(
            read_input(workspace.spark, data_dir, "invalid_messages")
        ),
    )
    return events, invalid


def _load_event_log_table(workspace: Workspace, data_dir: str) -> Table:
    events = workspace.table("events")
    events.append(event_log(workspace.spark, data_dir))
    return events
