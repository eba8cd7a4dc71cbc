"""End-to-end pipelines, from raw messages or an existing table to query results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators.activity import activity_to_events
from minutebook.operators.rollup import append_rollup
from minutebook.operators.series import aggregate_local_days
from minutebook.operators.spans import split_at
from minutebook.operators.specs import parse_spec
from minutebook.operators.stages import load_backlog
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import HOME_ZONE, MIDWEEK, read_configured_rules
from minutebook.session import run_concurrently
from minutebook.sources.dataset import read_input
from minutebook.sources.loads import Load
from minutebook.sources.workspace import Workspace
from minutebook.streaming.rollup import end_of_arrival_minute
from minutebook.streaming.system import LiveSystem

ACTIVITY_SPEC = (
    "purchase:sum:value,purchase:min:value,purchase:max:value,view:max:k,error:sum:k"
)


def messages_to_daily_series(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Ingest the raw messages, roll up the republished events, and aggregate every series by local day."""
    workspace = Workspace(spark)
    intervals = load_backlog(
        read_input(spark, data_dir, "raw_messages"),
        read_configured_rules(spark, data_dir),
        workspace,
    )
    return aggregate_local_days(intervals.full_scan(), zone)


def live_event_system(
    spark: SparkSession, data_dir: str, request_log: str = "interval_requests"
) -> DataFrame:
    """Replay messages and requests through concurrent ingest, rollup and serving streams.

    The write time of a series row is the end of the minute in which its messages were published, so
    each response reflects the data that had arrived by its read time. A cached response keeps the
    read time of the earlier request. Requests from the first half of the replay are served while
    messages from the second half are being written.
    """
    early_messages, late_messages = split_at(
        read_input(spark, data_dir, "raw_messages"), "publish_time", MIDWEEK
    )
    early_requests, late_requests = split_at(
        read_input(spark, data_dir, request_log), "requested_at", MIDWEEK
    )
    system = LiveSystem(
        Workspace(spark),
        read_configured_rules(spark, data_dir),
        every=timedelta(milliseconds=50),
        rollup_clock=end_of_arrival_minute("publish_time"),
    )
    with system:
        system.messages.send(early_messages)
        system.catch_up()
        run_concurrently(
            spark,
            lambda: system.messages.send(late_messages),
            lambda: system.requests.send(early_requests),
        )
        system.catch_up()
        system.requests.send(late_requests)
        system.catch_up()
    return system.served.responses.full_scan().select(
        "request_id", "timestamps", "interval_values", "read_ts"
    )


def live_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live system with dashboard requests, which query the minutes that are still being written."""
    return live_event_system(spark, data_dir, "live_requests")


def import_activity_series(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Map an existing activity table to events, store their minute rollups, and aggregate them by local day."""
    events = activity_to_events(
        read_input(spark, data_dir, "events"), integer_properties=["k"]
    )
    intervals = Workspace(spark).table("intervals_minutes")
    append_rollup(intervals, events, parse_spec(ACTIVITY_SPEC), Load("activity import"))
    return aggregate_local_days(intervals.full_scan(), zone)


ACTIVITY_DAYS_SQL = f"""
    WITH activity AS (
        SELECT event_type AS type, user_id AS customer, value,
            timezone('{HOME_ZONE}', timezone('{HOME_ZONE}', timezone('UTC', ts))::DATE::TIMESTAMP) AS day_start,
            CASE WHEN json_valid(props) THEN
                CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN try_cast(props ->> '$.k' AS BIGINT) END
            END AS k
        FROM events WHERE ts NOTNULL AND NOT regexp_full_match(event_type, {sql.BLANK_PATTERN})),
    measured AS (
        SELECT {sql.COUNT_SERIES_NAME} AS name, day_start, 1::DOUBLE AS value FROM activity
        UNION ALL
        SELECT concat_ws('.', type, customer, attribute, function), day_start, if(attribute = 'k', k, value)
        FROM activity JOIN (VALUES
            ('purchase', 'sum', 'value'), ('purchase', 'min', 'value'), ('purchase', 'max', 'value'),
            ('view', 'max', 'k'), ('error', 'sum', 'k')) AS rules(type, function, attribute) USING (type))
    SELECT name, day_start, {sql.merged()} AS value FROM measured WHERE value NOTNULL GROUP BY 1, 2
"""
