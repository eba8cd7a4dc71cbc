"""Monitoring the data quality of incoming messages, and recovering those that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import quarantine
from minutebook.operators.quarantine import (
    count_delivery_outcomes,
    find_shadowed_events,
    quarantine_report,
)
from minutebook.plans import sql_parts as sql
from minutebook.schemas import STORED_EVENT
from minutebook.sources.dataset import read_input
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.workspace import Workspace
from minutebook.streaming.monitors import run_invalid_rate, with_alerts
from minutebook.streaming.replay import replay


def invalid_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined messages by day and reason, to identify faulty senders."""
    return quarantine_report(read_input(spark, data_dir, "invalid_messages"))


QUARANTINE_REPORT_SQL = rf"""
    SELECT {sql.utc_date("received_at")} AS day,
        regexp_replace(error, '(?s)^((?:blank|invalid timestamp) value for attribute) .*', '\1') AS reason,
        count(*) AS row_count, count(DISTINCT message_id) AS messages, count(DISTINCT error) AS distinct_errors,
        count(event) AS with_event, sum(octet_length(message_data))::BIGINT AS data_bytes,
        first(message_id ORDER BY received_at, message_id) AS first_message_id,
        count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM invalid_messages GROUP BY 1, 2
"""


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, valid and invalid message deliveries per source and day."""
    return count_delivery_outcomes(read_input(spark, data_dir, "raw_messages"))


def shadowed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the valid events that ingest drops because an invalid message with the same id arrived first."""
    shadowed = materialize_to_scratch(
        find_shadowed_events(read_input(spark, data_dir, "raw_messages"))
    )
    Workspace(spark).table("events").append(shadowed.select(STORED_EVENT.names))
    return shadowed.select(
        "identity",
        "blocking_message_id",
        "error",
        "message_id",
        "type",
        "event_ts",
        "delay_us",
    )


def replay_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages with a missing or incorrect id attribute, and republish those that are now valid."""
    workspace = Workspace(spark)
    invalid = read_input(spark, data_dir, "invalid_messages")
    return quarantine.replay(
        invalid, workspace.topic("raw_messages"), workspace.table("invalid_messages")
    )


def stream_invalid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the stream's invalid message rate over one-hour sliding windows, and store those that trigger alerts."""
    workspace = Workspace(spark)
    windows = workspace.table("invalid_windows")
    alerts = workspace.table("invalid_alerts")
    backlog = read_input(spark, data_dir, "raw_messages")
    replay(
        backlog,
        "publish_time",
        lambda messages, config: run_invalid_rate(messages, windows, alerts, config),
    )
    return with_alerts(windows.full_scan().drop("day"))
