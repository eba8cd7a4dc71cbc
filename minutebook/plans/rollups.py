"""Streaming and backfill rollups of events into per-minute series, plus rollup spec validation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.instants import shift_timestamp
from minutebook.functions.series import merged
from minutebook.operators.rollup import backfill, rollup
from minutebook.operators.rollup_audits import find_name_collisions, rule_coverage
from minutebook.operators.series import merge_minutes
from minutebook.operators.spans import split_at
from minutebook.operators.specs import Rule, parse_spec_table
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import MIDWEEK, read_configured_rules, event_log
from minutebook.sources.dataset import read_input, stream_input
from minutebook.sources.workspace import Workspace
from minutebook.streaming.replay import replay
from minutebook.streaming.rollup import (
    ROLLUP_INTERVAL,
    end_of_arrival_minute,
    run_event_rollup,
    run_rollup,
)
from minutebook.streaming.runner import Run, collect_committed_loads

_MINUTE_VALUE_COLUMNS = ("name", "interval_ts", "value")


def rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming rollup over the topic with the live spec and merge the resulting partial aggregates."""
    rules = read_configured_rules(spark, data_dir)
    backlog = read_input(spark, data_dir, "topic_messages")
    intervals = Workspace(spark).table("intervals_minutes")
    replay(
        backlog,
        "publish_time",
        lambda messages, config: run_rollup(messages, rules, intervals, config),
    )
    return merge_minutes(intervals.full_scan()).select(*_MINUTE_VALUE_COLUMNS)


def rollup_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = MIDWEEK
) -> DataFrame:
    """Roll up with the live spec until ``stop_at``, restart with the next spec, and merge the rows of each run."""
    workspace = Workspace(spark)
    topic = workspace.topic("events")
    intervals = workspace.table("intervals_minutes")
    config = Run(workspace.checkpoint("rollup"))

    def run_with_spec(
        run_number: int, spec_name: str, messages: DataFrame
    ) -> DataFrame:
        rules = read_configured_rules(spark, data_dir, spec_name)
        topic.send(messages)
        loads = collect_committed_loads(
            spark, config, partial(run_rollup, topic.read_stream(), rules, intervals)
        )
        return merge_minutes(intervals.read_loads(loads)).select(
            F.lit(run_number).alias("run"), *_MINUTE_VALUE_COLUMNS
        )

    before, after = split_at(
        read_input(spark, data_dir, "topic_messages"), "publish_time", stop_at
    )
    return run_with_spec(1, "live", before).union(run_with_spec(2, "next", after))


def rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all series in the live spec from the event history, deduplicating events by ID."""
    return _run_backfill(
        spark, data_dir, read_configured_rules(spark, data_dir), counts=True
    )


BACKFILLED_MINUTES_SQL = f"""
    SELECT name, {sql.floored("event_ts")} AS interval_ts, {sql.merged()} AS value
    FROM {sql.live_measurements(sql.FIRST_ARRIVALS)} GROUP BY 1, 2
"""


def rollup_added_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the rules that the next spec adds to the live spec, leaving existing series unchanged."""
    added_rules = set(read_configured_rules(spark, data_dir, "next")) - set(
        read_configured_rules(spark, data_dir, "live")
    )
    return _run_backfill(spark, data_dir, sorted(added_rules), counts=False)


ADDED_RULE_MINUTES_SQL = f"""
    SELECT name, {sql.floored("event_ts")} AS interval_ts, {sql.merged()} AS value
    FROM {sql.rule_measurements(sql.FIRST_ARRIVALS, f"({sql.rules('next')} EXCEPT {sql.rules('live')})")} GROUP BY 1, 2
"""


def minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup without rules to count events per type, customer and minute, keyed by series name."""
    return rollup(event_log(spark, data_dir))


MINUTE_COUNTS_SQL = f"""
    SELECT {sql.COUNT_SERIES_NAME} AS name, {sql.floored("event_ts")} AS interval_ts, count(*)::DOUBLE AS value
    FROM event_log GROUP BY 1, 2
"""


def rollup_by_arrival_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the event stream in one-minute arrival-time windows, so late events produce extra partial aggregates."""
    rules = read_configured_rules(spark, data_dir)
    workspace = Workspace(spark)
    events = stream_input(spark, data_dir, "event_log")
    intervals = workspace.table("intervals_minutes")
    run_event_rollup(
        events,
        rules,
        intervals,
        Run(workspace.checkpoint("rollup")),
        end_of_arrival_minute("arrived_at"),
    )
    # A window that spans two micro-batches has one row per batch, so aggregate again.
    window_start = shift_timestamp("insert_ts", -ROLLUP_INTERVAL).alias("window_start")
    windows = intervals.full_scan().groupBy("name", "interval_ts", window_start)
    return windows.agg(F.min("insert_id").alias("insert_id"), merged().alias("value"))


def parse_rollup_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all rollup specs into a table of rules. A malformed spec yields the error that would fail the job."""
    return parse_spec_table(read_input(spark, data_dir, "rollup_specs"))


PARSED_SPECS_SQL = f"""
    WITH items AS {sql.SPEC_ITEMS}
    SELECT spec_name, min(position) AS position, type, function, attribute, NULL AS error
    FROM items WHERE spec_name NOT IN (SELECT spec_name FROM items WHERE bad) GROUP BY ALL
    UNION ALL
    SELECT spec_name, min(position), NULL, NULL, NULL, 'invalid rollup: ' || arg_min(item, position)
    FROM items WHERE bad GROUP BY spec_name
"""


def rollup_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that each configured rule aggregates and those it silently skips."""
    return rule_coverage(
        event_log(spark, data_dir), read_input(spark, data_dir, "rollup_specs")
    )


RULE_COVERAGE_SQL = f"""
    WITH rules AS (
        SELECT DISTINCT spec_name, type, function, attribute FROM {sql.SPEC_ITEMS}
        QUALIFY NOT bool_or(bad) OVER (PARTITION BY spec_name)),
    matched AS (
        SELECT rules.*, id, customer, list_filter(attributes, lambda each: each.key = attribute)[1] AS entry
        FROM rules LEFT JOIN event_log USING (type))
    SELECT spec_name, type, function, attribute, count(id) AS events, count(id) - count(entry.key) AS missing,
        count(entry.key) - count({sql.NUMERIC_VALUE}) AS non_numeric, count({sql.NUMERIC_VALUE}) AS used,
        count(DISTINCT [customer]) FILTER ({sql.NUMERIC_VALUE} NOTNULL) AS series
    FROM matched GROUP BY ALL
"""


def series_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series names that collide because their types, customers or attributes contain dots."""
    return find_name_collisions(
        event_log(spark, data_dir), read_configured_rules(spark, data_dir)
    )


NAME_COLLISIONS_SQL = f"""
    SELECT name, type, measure, customer, count(*) AS events, count(*) OVER (PARTITION BY name) AS origins
    FROM {sql.live_measurements("event_log")} GROUP BY name, type, measure, customer QUALIFY origins > 1
"""


def _run_backfill(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule], counts: bool
) -> DataFrame:
    intervals = Workspace(spark).table("intervals_minutes")
    backfill(event_log(spark, data_dir), rules, intervals, counts=counts)
    return intervals.full_scan().select(*_MINUTE_VALUE_COLUMNS)
