"""Streaming jobs that maintain small tables: hourly values, series names, the invalid rate and heavy-hitter series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.instants import HOUR
from minutebook.operators.directory import add_series, refresh_directory
from minutebook.operators.ingest import judge
from minutebook.operators.series_upkeep import catch_up, merge_into
from minutebook.operators.sketches import SERIES_COUNTERS, add_to_counters
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.streaming.dedup import start_deduplicated
from minutebook.streaming.runner import Run, start

# A window alerts when its invalid count reaches the minimum and its invalid rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_MIN_INVALID = 3
ALERT_RATE_DENOMINATOR = 10


def run_hourly_view(df: DataFrame, view: Table, config: Run) -> StreamingQuery:
    """Merge a stream of partial aggregates into a table of values per UTC hour, no matter how late they arrive."""
    return start(
        df, lambda batch_df, load: merge_into(view, batch_df, HOUR, load), config
    )


def run_directory(df: DataFrame, directory: Table, config: Run) -> StreamingQuery:
    """Register the series from a stream of partial aggregates in the directory, regardless of arrival order."""
    return start(
        df, lambda batch_df, load: add_series(directory, batch_df, load), config
    )


def follow_intervals(
    intervals: Table, view: Table, directory: Table, config: Run
) -> StreamingQuery:
    """Refresh the hourly view and the directory on each new version of the interval table, including repairs."""

    def refresh(versions: DataFrame, load: Load) -> None:
        catch_up(view, intervals, HOUR)
        refresh_directory(directory, intervals)

    return start(intervals.read_versions(), refresh, config)


def run_invalid_rate(
    messages: DataFrame,
    windows: Table,
    alerts: Table,
    config: Run,
    state_ttl: timedelta | None = None,
) -> StreamingQuery:
    """Count invalid messages in sliding windows of publish time, and write the alerting windows to ``alerts``.

    Open windows are included, so an alert fires immediately and clears if the window recovers.
    """

    def upsert_counts(counts: DataFrame, load: Load) -> None:
        days = windows.days_of(counts)
        windows.rewrite(
            days,
            lambda existing_df: _sum_counts_by_window(
                existing_df.drop("day").unionByName(counts)
            ),
            load,
        )
        alerts_df = with_alerts(windows.read_days(days)).filter("alert").drop("alert")
        alerts.rewrite(days, lambda _: alerts_df, load)

    return start_deduplicated(
        messages,
        upsert_counts,
        config,
        prepare=_count_by_sliding_window,
        memory=state_ttl,
    )


def with_alerts(window_counts: DataFrame) -> DataFrame:
    """Add the ``invalid_share`` and ``alert`` columns to window counts."""
    invalid_count = F.col("invalid")
    message_count = F.col("messages")
    is_alerting = (invalid_count >= ALERT_MIN_INVALID) & (
        invalid_count * ALERT_RATE_DENOMINATOR > message_count
    )
    return window_counts.withColumns(
        {"invalid_share": invalid_count / message_count, "alert": is_alerting}
    )


def run_series_summary(
    events: DataFrame, summary: Table, config: Run, capacity: int = SERIES_COUNTERS
) -> StreamingQuery:
    """Maintain at most ``capacity`` heavy-hitter counters for the count series of an event stream."""

    def update_summary(batch_df: DataFrame, load: Load) -> None:
        summary.rewrite(
            summary.snapshot().days,
            lambda counters: add_to_counters(counters, batch_df, capacity).withColumn(
                "updated_at", F.current_timestamp()
            ),
            load,
        )

    return start(events.select("type", "customer"), update_summary, config)


def _count_by_sliding_window(messages: DataFrame) -> DataFrame:
    validation_flags = judge(messages).select(
        "publish_time",
        F.lit(1).alias("messages"),
        F.col("error").isNotNull().cast("int").alias("invalid"),
        F.col("event").isNull().cast("int").alias("undecodable"),
    )
    # Pre-aggregate into 15-minute tumbling windows, so only their counts are expanded into four sliding windows each.
    tumbling_counts = _sum_counts_by_window(
        validation_flags.withColumn(
            "window_start", F.window("publish_time", "15 minutes")["start"]
        )
    )
    return _sum_counts_by_window(
        tumbling_counts.withColumn(
            "window_start", F.window("window_start", "1 hour", "15 minutes")["start"]
        )
    )


def _sum_counts_by_window(counts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("messages", "invalid", "undecodable")
    ]
    return counts.groupBy("window_start").agg(*sum_exprs)
