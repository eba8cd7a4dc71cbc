"""Compacting and repairing the interval table, and incrementally refreshing aggregate tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.instants import MINUTE, floor_timestamp
from minutebook.functions.series import merged
from minutebook.operators.directory import entries_of, summarize_listings
from minutebook.operators.series_upkeep import (
    catch_up,
    diff_versions,
    compacted,
    merged_values,
    rebuild_counts,
)
from minutebook.operators.spans import split_at
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import event_log, read_series_rows
from minutebook.sources.dataset import read_input, stream_input
from minutebook.sources.workspace import Workspace
from minutebook.streaming.monitors import run_directory, run_hourly_view
from minutebook.streaming.replay import replay
from minutebook.streaming.runner import Run


def compact_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an interval table with one merged row per series and minute, and return its rows."""
    intervals = Workspace(spark).table("intervals_minutes")
    intervals.append(compacted(read_series_rows(spark, data_dir)))
    return intervals.full_scan().drop("day")


def upsert_minute_values(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 12, 23, tzinfo=UTC),
) -> DataFrame:
    """Build a table of minute aggregates as of ``first_run_at``, upsert the rows written since, and return the diff."""
    workspace = Workspace(spark)
    intervals = workspace.table("intervals_minutes")
    minute_table = workspace.table("minute_values")

    def upsert_and_read(batch: DataFrame) -> DataFrame:
        intervals.append(batch)
        catch_up(minute_table, intervals)
        return merged_values(minute_table.full_scan())

    return diff_versions(
        *map(
            upsert_and_read,
            split_at(read_series_rows(spark, data_dir), "insert_ts", first_run_at),
        )
    )


MINUTE_CHANGES_SQL = f"""
    SELECT name, {sql.floored("interval_ts")} AS interval_ts,
        CASE WHEN bool_and(earlier) THEN 'kept' WHEN bool_or(earlier) THEN 'updated' ELSE 'inserted' END AS change,
        {sql.merged("if(earlier, value, NULL)")} AS old_value, {sql.merged()} AS value
    FROM (SELECT *, insert_ts < '2024-12-23 00:00:00+00' AS earlier FROM intervals_minutes) GROUP BY 1, 2
"""


def rebuild_count_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 11, 1, tzinfo=UTC),
    end: datetime = datetime(2024, 11, 8, tzinfo=UTC),
) -> DataFrame:
    """Recompute the interval counts for a time range from the event log, and aggregate the repaired table by day."""
    intervals = Workspace(spark).table("intervals_minutes")
    intervals.append(read_series_rows(spark, data_dir))
    rebuild_counts(intervals, event_log(spark, data_dir), start, end)
    minute_count = F.count_distinct(floor_timestamp("interval_ts", MINUTE))
    return (
        intervals.full_scan()
        .groupBy("name", "day")
        .agg(merged().alias("value"), minute_count.alias("minutes"))
    )


REPAIRED_DAYS_SQL = f"""
    WITH repaired AS (
        SELECT name, interval_ts, value FROM intervals_minutes
        WHERE NOT (suffix(name, '.count') AND {sql.utc_date("interval_ts")} BETWEEN '2024-11-01' AND '2024-11-07')
        UNION ALL
        SELECT {sql.COUNT_SERIES_NAME}, event_ts, 1 FROM {sql.FIRST_ARRIVALS}
        WHERE {sql.utc_date("event_ts")} BETWEEN '2024-11-01' AND '2024-11-07')
    SELECT name, {sql.utc_date("interval_ts")} AS day, {sql.merged()} AS value,
        count(DISTINCT {sql.floored("interval_ts")}) AS minutes
    FROM repaired GROUP BY 1, 2
"""


def stream_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized view of all series by UTC hour from the stream of partial aggregates, and return it."""
    view = Workspace(spark).table("hourly_values")
    replay(
        read_series_rows(spark, data_dir),
        "insert_ts",
        lambda stream, config: run_hourly_view(stream, view, config),
    )
    return merged_values(view.full_scan()).selectExpr(
        "name",
        "interval_ts AS hour_start",
        "value",
        "partial_rows",
        "insert_ts AS last_insert_ts",
    )


HOURLY_VIEW_SQL = f"""
    SELECT name, {sql.floored("interval_ts", "hour")} AS hour_start, {sql.merged()} AS value,
        count(*) AS partial_rows, max(insert_ts) AS last_insert_ts
    FROM intervals_minutes GROUP BY 1, 2
"""


def series_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a series directory from streamed partial aggregates, and summarize each listing request from it alone."""
    workspace = Workspace(spark)
    directory = workspace.table("series_names")
    run_directory(
        stream_input(spark, data_dir, "intervals_minutes"),
        directory,
        Run(workspace.checkpoint("directory")),
    )
    return summarize_listings(
        entries_of(directory.full_scan()),
        read_input(spark, data_dir, "listing_requests"),
    )


LISTING_SUMMARIES_SQL = f"""
    SELECT request_id, requested_at - INTERVAL 1 MINUTE AS read_ts,
        count(*) FILTER (own = 'SUM') AS sum_series, count(*) FILTER (own = 'MIN') AS min_series,
        count(*) FILTER (own = 'MAX') AS max_series,
        min(name) AS first_name, max(name) AS last_name, max(added) AS last_added_ts
    FROM listing_requests
    LEFT JOIN (SELECT name, {sql.SERIES_FUNCTION} AS own, min(insert_ts) AS added FROM intervals_minutes GROUP BY 1)
        ON prefix(name, name_prefix) AND added <= requested_at - INTERVAL 1 MINUTE
    GROUP BY 1, 2
"""
