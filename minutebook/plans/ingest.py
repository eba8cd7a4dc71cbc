"""Ingesting the raw message backlog: the full pipeline and its individual stages."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.attributes import flatten_attribute
from minutebook.functions.messages import identity
from minutebook.operators.dedup import (
    classify_duplicates,
    deduplicate_deliveries,
    deduplicate_by_identity,
)
from minutebook.operators.ingest import (
    IngestOutputs,
    decode,
    judge,
    to_quarantine_rows,
    to_republished_messages,
    to_valid_events,
)
from minutebook.operators.publish import flatten_messages
from minutebook.operators.quarantine import find_rule_violations
from minutebook.operators.spans import split_at
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import MIDWEEK
from minutebook.session import persisted
from minutebook.sources.dataset import read_input
from minutebook.sources.workspace import Workspace
from minutebook.streaming.dedup import start_deduplicated
from minutebook.streaming.ingest import run_ingest
from minutebook.streaming.replay import replay
from minutebook.streaming.runner import Run, collect_committed_loads


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest job, and report which output table each message identity was written to."""
    backlog = read_input(spark, data_dir, "raw_messages")
    outputs = IngestOutputs.of(Workspace(spark))
    replay(
        backlog,
        "publish_time",
        lambda messages, config: run_ingest(messages, outputs, config),
    )

    accepted = outputs.events.full_scan().selectExpr(
        "id AS identity", "'events' AS destination", "day"
    )
    invalid = outputs.invalid.full_scan().withColumnRenamed(
        "message_attributes", "attributes"
    )
    rejected = invalid.select(
        identity().alias("identity"),
        F.lit("invalid").alias("destination"),
        "day",
        "error",
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def ingest_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = MIDWEEK
) -> DataFrame:
    """Run ingest three times with the same checkpoint, and count the rows added per run, output and day.

    The first run reads the messages published before ``stop_at``, the second reads the rest, and the
    third has no new input.
    """
    workspace = Workspace(spark)
    topic = workspace.topic("raw_messages")
    outputs = IngestOutputs.of(workspace)
    config = Run(workspace.checkpoint("ingest"))

    def run_once(run_number: int, new_messages: DataFrame | None) -> DataFrame:
        if new_messages is not None:
            topic.send(new_messages)
        loads = collect_committed_loads(
            spark, config, partial(run_ingest, topic.read_stream(), outputs)
        )
        return outputs.rows_added(loads).select(F.lit(run_number).alias("run"), "*")

    first_batch, second_batch = split_at(
        read_input(spark, data_dir, "raw_messages"), "publish_time", stop_at
    )
    return (
        run_once(1, first_batch)
        .union(run_once(2, second_batch))
        .union(run_once(3, None))
    )


def ingest_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the backlog's valid events, with typed attributes, and return the table's rows."""
    events = Workspace(spark).table("events")
    events.append(to_valid_events(_read_validated_backlog(spark, data_dir)))
    return events.full_scan().drop("arrived_at", "day")


def ingest_invalid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the backlog's invalid messages with their error, raw payload and decoded event, and return them."""
    invalid = Workspace(spark).table("invalid_messages")
    invalid.append(to_quarantine_rows(_read_validated_backlog(spark, data_dir)))
    return invalid.full_scan().drop("day")


def ingest_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the backlog's valid events to a topic, and return each message's attributes and payload."""
    topic = Workspace(spark).topic("events")
    with persisted(_read_validated_backlog(spark, data_dir)) as validated:
        topic.send(to_republished_messages(validated))
    return flatten_messages(topic.read())


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first message of each identity, and classify duplicates as redeliveries, retries or conflicts."""
    messages = read_input(spark, data_dir, "raw_messages")
    Workspace(spark).topic("kept_messages").send(deduplicate_by_identity(messages))
    return classify_duplicates(messages)


MESSAGE_REPEATS_SQL = f"""
    SELECT coalesce(nullif({sql.message_attribute("event.id")}, ''), message_id) AS identity,
        first(message_id ORDER BY publish_time, message_id) AS message_id, min(publish_time) AS publish_time,
        count(*) AS deliveries, count(DISTINCT message_id) AS messages, count(DISTINCT payload) AS payloads,
        CASE WHEN payloads > 1 THEN 'conflict' WHEN messages > 1 THEN 'retry'
             WHEN deliveries > 1 THEN 'redelivery' ELSE 'single' END AS kind
    FROM raw_messages GROUP BY 1
"""


def dedup_message_stream(
    spark: SparkSession, data_dir: str, state_ttl: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Deduplicate the message stream with bounded state, and return the emitted messages."""
    backlog = read_input(spark, data_dir, "raw_messages")
    output_topic = Workspace(spark).topic("kept_messages")

    def start_dedup_query(messages: DataFrame, config: Run) -> StreamingQuery:
        return start_deduplicated(messages, output_topic.send, config, memory=state_ttl)

    # Each micro-batch evicts the state of identities that expired as of the previous batch.
    replay(backlog, "publish_time", start_dedup_query, min_batches=6)
    return output_topic.read().select(
        "message_id", identity().alias("identity"), "publish_time"
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload format and raw event header fields, without validation."""
    return decode(_read_distinct_messages(spark, data_dir)).select(
        "message_id",
        "form",
        *(f"event.{name}" for name in ("id", "type", "source", "customer")),
        F.col("event.timestamp.seconds").alias("ts_seconds"),
        F.col("event.timestamp.nanos").alias("ts_nanos"),
        F.array_size("event.attributes").alias("attribute_count"),
    )


def decode_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the attributes of every decodable message into rows, in payload order and at full precision."""
    decoded = decode(_read_distinct_messages(spark, data_dir))
    entries = decoded.select(
        "message_id", F.posexplode("event.attributes").alias("index", "attribute")
    )
    return entries.select(
        "message_id",
        (F.col("index") + 1).alias("position"),
        *flatten_attribute(F.col("attribute")),
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run validation: return each message's first error, without deduplicating by identity or writing output."""
    return judge(_read_distinct_messages(spark, data_dir)).select(
        "message_id", F.col("error").isNull().alias("valid"), "error"
    )


def all_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ingest rule that each message violates, so its sender can fix all errors at once."""
    return find_rule_violations(_read_distinct_messages(spark, data_dir))


def _read_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_deliveries(read_input(spark, data_dir, "raw_messages"))


def _read_validated_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge(deduplicate_by_identity(read_input(spark, data_dir, "raw_messages")))
