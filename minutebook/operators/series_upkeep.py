"""Maintenance jobs for the interval table and the merged tables derived from it."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.instants import MINUTE, as_utc
from minutebook.functions.series import is_count_series
from minutebook.operators.dedup import first_arrivals
from minutebook.operators.rollup import partial_rows
from minutebook.operators.series import merge_minutes, merge_periods
from minutebook.operators.spans import in_minute_range
from minutebook.sources.loads import Load
from minutebook.sources.table import FOLD_ABOVE, PendingChanges, Table

# Compaction checkpoints its progress as its load number: the ordinal of the first unmerged day.
_COMPACTED_BEFORE_KEY = "compacted before"


def compacted(df: DataFrame) -> DataFrame:
    """Compact partial rows to one row per series and minute, preserving query results.

    A merged row takes the latest ``insert_ts`` of its inputs, so only compact days that no longer
    need earlier point-in-time reads.
    """
    return merge_minutes(df).withColumn(
        "insert_id", F.xxhash64("name", "interval_ts", "insert_ts")
    )


def compact_in_place(intervals: Table, settled_before: datetime) -> None:
    """Merge partial rows for days that ended by ``settled_before``; for later days, only compact the files.

    Previously merged days are rewritten only if they have since received late rows.
    """
    snapshot = intervals.snapshot()
    first_unmerged = date.fromordinal(snapshot.progress.get(_COMPACTED_BEFORE_KEY, 1))
    first_unsettled = max(as_utc(settled_before).date(), first_unmerged)
    days = {
        *snapshot.fragmented_days,
        *(day for day in snapshot.days if first_unmerged <= day < first_unsettled),
    }

    def compact_settled_days(df: DataFrame) -> DataFrame:
        is_settled = F.col("day") < first_unsettled
        return compacted(df.filter(is_settled)).unionByName(
            df.filter(~is_settled), allowMissingColumns=True
        )

    if days:
        checkpoint = (
            Load(_COMPACTED_BEFORE_KEY, first_unsettled.toordinal())
            if first_unmerged < first_unsettled
            else None
        )
        intervals.rewrite(days, compact_settled_days, checkpoint, revises=False)


def merge_into(table: Table, df: DataFrame, period: timedelta, load: Load) -> None:
    """Upsert partial rows into a table of merged values per UTC ``period``. Idempotent per ``load``.

    Only the aggregated delta is written, and :func:`merged_values` merges it on read, so a late row appends one row
    instead of rewriting its day partition. A partition is compacted once it has accumulated many deltas.
    """
    table.append(merge_periods(df, period), load)
    table.compact(merged_values, above=FOLD_ABOVE)


def merged_values(stored: DataFrame) -> DataFrame:
    """Combine the deltas read from a merged table into one value per series and period."""
    return merge_minutes(stored)


def catch_up(table: Table, intervals: Table, period: timedelta = MINUTE) -> None:
    """Upsert the changes committed to the interval table since the merged table's last refresh.

    Progress is tracked by commit rather than ``insert_ts``, so a slow writer's rows are never skipped. Repaired or
    compacted days are recomputed. The checkpoint is committed with the data, so reruns are idempotent.
    """

    def upsert(changes: PendingChanges) -> None:
        table.rewrite(
            changes.rewritten_days,
            lambda _: merge_periods(changes.rows, period),
            changes.load,
        )
        table.compact(merged_values, above=FOLD_ABOVE)

    intervals.pass_news(table, upsert)


def diff_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of a merged table as ``inserted``, ``updated`` or ``kept`` relative to an earlier version."""
    join_keys = ["name", "interval_ts"]
    old_df = before.select(
        *join_keys,
        F.col("value").alias("old_value"),
        F.col("partial_rows").alias("old_rows"),
    )
    change_type = (
        F.when(F.isnull("old_rows"), "inserted")
        .when(F.col("old_rows") < F.col("partial_rows"), "updated")
        .otherwise("kept")
    )
    return after.join(old_df, join_keys, "left").select(
        *join_keys, change_type.alias("change"), "old_value", "value"
    )


def rebuild_counts(
    intervals: Table, event_log: DataFrame, start: datetime, end: datetime
) -> None:
    """Rebuild the count rows from ``start`` (inclusive) to ``end`` (exclusive) using the event log.

    Only the day partitions in the range are rewritten. The rewrite is atomic, so readers never see
    a mix of old and new counts.
    """
    # Deduplicate before filtering, because an id's first arrival may have an event time outside the range.
    counts_df = partial_rows(
        first_arrivals(event_log).filter(in_minute_range("event_ts", start, end)),
        [],
        Load.fresh(),
    )

    def replace_counts(existing_df: DataFrame) -> DataFrame:
        retained_df = existing_df.filter(
            ~(in_minute_range("interval_ts", start, end) & is_count_series())
        )
        return retained_df.unionByName(counts_df, allowMissingColumns=True)

    intervals.rewrite(intervals.snapshot().days_between(start, end), replace_counts)
