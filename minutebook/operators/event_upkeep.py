"""Maintenance jobs for the event table."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.instants import as_timestamp_column, utc_date
from minutebook.functions.messages import message_attributes
from minutebook.operators.dedup import first_arrivals, deduplicate_by_identity
from minutebook.operators.ingest import judge, to_quarantine_rows, to_valid_events
from minutebook.schemas import ID_ATTRIBUTE
from minutebook.session import run_concurrently, persisted
from minutebook.sources.json_lines import read_json_lines
from minutebook.sources.loads import Load
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.table import Table

ROWS_PER_FILE = 2_000_000


def merge_backlog(
    messages: DataFrame, events: Table, quarantine: Table, load: Load | None = None
) -> DataFrame:
    """Ingest ``messages``, inserting only events whose id doesn't already exist in any partition.

    Returns the ``id`` and ``day`` of all valid events, inserted or not. Reruns are safe: existing
    ids are skipped, and the quarantine table commits each ``load`` only once.
    """
    with persisted(judge(deduplicate_by_identity(messages))) as validated:
        candidates = to_valid_events(validated)
        incoming_ids = materialize_to_scratch(
            candidates.select("id", utc_date("event_ts").alias("day"))
        )
        # Semi-join the stored ids to the backlog first, which avoids shuffling them when the backlog is small.
        existing_ids = (
            events.full_scan()
            .select("id")
            .join(incoming_ids, "id", "left_semi")
            .distinct()
        )
        run_concurrently(
            messages.sparkSession,
            lambda: events.append(candidates.join(existing_ids, "id", "left_anti")),
            lambda: quarantine.append(to_quarantine_rows(validated), load),
        )
    return incoming_ids


def restore_export(
    path: str, events: Table, quarantine: Table, now: datetime | None = None
) -> None:
    """Ingest the JSON Lines files under ``path``, treating each line as a message published at ``now``.

    A line's hash is its message id. Existing ids and quarantined lines are skipped, so the restore is idempotent.
    """
    line = F.col("line")
    messages = read_json_lines(events.spark, path).select(
        F.sha2(line, 256).alias("message_id"),
        as_timestamp_column(now).alias("publish_time"),
        message_attributes({ID_ATTRIBUTE: F.from_json(line, "id string")["id"]}).alias(
            "attributes"
        ),
        line.cast("binary").alias("payload"),
    )
    merge_backlog(
        messages.join(
            quarantine.full_scan().select("message_id"), "message_id", "left_anti"
        ),
        events,
        quarantine,
    )


def compact_events(
    events: Table, since: datetime | None = None, rows_per_file: int = ROWS_PER_FILE
) -> list[date]:
    """Compact fragmented day partitions into clustered files, deduplicate by id, and return the rewritten days.

    An id-only first pass finds the partitions with duplicates, so unfragmented partitions without
    any aren't read in full. If ``since`` is set, that pass skips earlier unfragmented partitions.
    A partition's file count never increases.
    """
    snapshot = events.snapshot()
    fragmented_days = snapshot.fragmented_days
    stored_events = events.read_days(
        {*fragmented_days, *snapshot.days_between(since, None)}
    )
    by_id = stored_events.groupBy("id").agg(
        F.count("*").alias("copies"), F.collect_set("day").alias("days")
    )
    duplicate_days_df = (
        by_id.filter(F.col("copies") > 1).select(F.explode("days")).distinct()
    )
    duplicate_days, partition_sizes = run_concurrently(
        events.spark,
        duplicate_days_df.collect,
        partition_stats(stored_events).drop("attributes").collect,
    )

    days = sorted({*fragmented_days, *(day for (day,) in duplicate_days)})
    if days:
        target_file_counts = {
            day: min(files, math.ceil(rows / rows_per_file))
            for day, rows, files in partition_sizes
            if day in days
        }
        events.rewrite(days, first_arrivals, files=target_file_counts)
    return days


def expire_and_report(
    table: Table, now: datetime, retention: timedelta | None = None
) -> DataFrame:
    """Expire a table's old partitions and report ``rows_before``, ``expired`` and ``rows_after`` per day."""
    before = table.full_scan()
    table.expire(now, retention)
    daily_stats = count_rows_per_day(rows_before=before, rows_after=table.full_scan())
    return daily_stats.select(
        "day", "rows_before", (F.col("rows_after") == 0).alias("expired"), "rows_after"
    )


def compact_and_report(events: Table) -> DataFrame:
    """Compact the event table and report each day's row and file counts before and after, and remaining attributes."""
    before = partition_stats(events.full_scan()).toDF(
        "day", "rows_before", "files_before", "attributes_before"
    )
    compact_events(events)
    after = partition_stats(events.full_scan()).toDF(
        "day", "rows_after", "files_after", "attributes_after"
    )
    daily_stats = before.join(after, "day", "left").fillna(0)
    return daily_stats.select(
        "day",
        "rows_before",
        "rows_after",
        "attributes_after",
        "files_before",
        "files_after",
    )


def count_rows_per_day(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per ``day``, in a column named after its keyword argument."""
    labelled_dfs = [
        df.select("day", F.lit(name).alias("table")) for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, labelled_dfs).groupBy("day").agg(*counts)


def partition_stats(events: DataFrame) -> DataFrame:
    """Count the ``rows``, data ``files`` and ``attributes`` per ``day`` in a scan of the event table."""
    by_file = events.groupBy("day", F.input_file_name()).agg(
        F.count("*").alias("rows"), F.sum(F.size("attributes.key")).alias("attributes")
    )
    return by_file.groupBy("day").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("files"),
        F.sum("attributes").alias("attributes"),
    )
