"""Publishing events from application drafts or the stored history, and fanning them out to subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook import schemas
from minutebook.functions.attributes import attributes_from_columns, flatten_attribute
from minutebook.functions.instants import parts_to_timestamp
from minutebook.functions.messages import message_attribute
from minutebook.operators.dedup import first_arrivals, deduplicate_by_identity
from minutebook.operators.ingest import IngestOutputs, decode, judge
from minutebook.operators.publish import (
    DRAFT_ATTRIBUTE_KINDS,
    flatten_messages,
    publish,
    republish_events,
)
from minutebook.operators.quarantine import outcomes_by_sender
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import event_log
from minutebook.session import persisted
from minutebook.sources.dataset import read_input, stream_input
from minutebook.sources.json_lines import read_json_lines, write_json_lines
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.topic import SubscriberFolders
from minutebook.sources.workspace import Workspace
from minutebook.streaming.runner import Run
from minutebook.streaming.subscriptions import run_fan_out

# Ingest reads the message columns and ignores the draft id, which only traces a message to its draft.
_TRACED_MESSAGE = schemas.record(*schemas.MESSAGE, schemas.EVENT_DRAFT["draft_id"])


def publish_events(
    spark: SparkSession,
    data_dir: str,
    timestamp_expr: Column | None = None,
    id_expr: Column | None = None,
) -> DataFrame:
    """Assign each draft an id and timestamp, encode and publish it, and return the decoded messages.

    By default the timestamp is the draft's submission time, and ids are random UUIDs.
    """
    topic = Workspace(spark).topic("raw_messages", _TRACED_MESSAGE)
    topic.send(_publish_drafts(spark, data_dir, timestamp_expr, id_expr))
    return decode(topic.read()).select(
        "draft_id",
        message_attribute(schemas.ID_ATTRIBUTE).alias("event_id"),
        "event.source",
        parts_to_timestamp(F.col("event.timestamp")).alias("event_ts"),
        message_attribute(schemas.TIMESTAMP_ATTRIBUTE).alias("attr_timestamp"),
        F.array_size("event.attributes").alias("attribute_count"),
        "payload",
    )


def publish_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the drafts, and count validation outcomes per source and type."""
    workspace = Workspace(spark)
    topic = workspace.topic("raw_messages")
    topic.send(_publish_drafts(spark, data_dir))
    with persisted(judge(deduplicate_by_identity(topic.read()))) as validated:
        outcomes = materialize_to_scratch(outcomes_by_sender(validated))
        IngestOutputs(
            workspace.table("events"), workspace.table("invalid_messages")
        ).write(validated)
    return outcomes


DRAFT_OUTCOMES_SQL = f"""
    SELECT source, type,
        CASE WHEN regexp_full_match(type, {sql.BLANK_PATTERN}) THEN 'blank event type'
             WHEN regexp_full_match(source, {sql.BLANK_PATTERN}) THEN 'blank event source'
             WHEN attributes = 0 THEN 'no event attributes' ELSE 'valid' END AS outcome,
        count(*) AS events, sum(attributes)::BIGINT AS attribute_total,
        {sql.floored("max(submitted_at)", "millisecond")} AS last_event_ts
    FROM (SELECT publisher AS source, coalesce(type, '') AS type, submitted_at,
              {" + ".join(f"({column} NOTNULL)::INT" for column in DRAFT_ATTRIBUTE_KINDS)} AS attributes
          FROM event_drafts)
    GROUP BY 1, 2, 3
"""


def build_typed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each draft's value columns to typed attribute rows, covering all seven value types."""
    drafts = read_input(spark, data_dir, "event_drafts")
    entries = drafts.select(
        "draft_id",
        F.explode(attributes_from_columns(DRAFT_ATTRIBUTE_KINDS)).alias("attribute"),
    )
    return entries.select("draft_id", *flatten_attribute(F.col("attribute")))


TYPED_ATTRIBUTES_SQL = """
    SELECT draft_id, 'flag' AS key, 'bool' AS kind, flag AS bool_value FROM event_drafts WHERE flag NOTNULL
    UNION ALL BY NAME
    SELECT draft_id, 'quantity' AS key, 'int' AS kind, quantity AS int_value FROM event_drafts WHERE quantity NOTNULL
    UNION ALL BY NAME
    SELECT draft_id, 'amount' AS key, 'float' AS kind, amount AS float_value FROM event_drafts WHERE amount NOTNULL
    UNION ALL BY NAME
    SELECT draft_id, 'note' AS key, 'string' AS kind, note AS string_value FROM event_drafts WHERE note NOTNULL
    UNION ALL BY NAME
    SELECT draft_id, 'digest' AS key, 'bytes' AS kind, digest AS bytes_value FROM event_drafts WHERE digest NOTNULL
    UNION ALL BY NAME
    SELECT draft_id, 'due_at' AS key, 'timestamp' AS kind, (epoch_us(due_at) - rest) // 1000000 AS seconds,
        (rest * 1000)::INT AS nanos
    FROM (SELECT *, (epoch_us(due_at) % 1000000 + 1000000) % 1000000 AS rest FROM event_drafts) WHERE due_at NOTNULL
    UNION ALL BY NAME
    SELECT draft_id, 'elapsed_us' AS key, 'duration' AS kind, elapsed_us // 1000000 AS seconds,
        (elapsed_us % 1000000 * 1000)::INT AS nanos
    FROM event_drafts WHERE elapsed_us NOTNULL
"""


def republish_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored events, deduplicated by id, to a topic from which a new consumer can backfill."""
    topic = Workspace(spark).topic("events")
    topic.send(republish_events(first_arrivals(event_log(spark, data_dir))))
    return flatten_messages(topic.read())


def filtered_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the topic out to one folder per subscription, and return the messages delivered to each."""
    workspace = Workspace(spark)
    folders = SubscriberFolders(spark, workspace.path("subscribers"))
    messages = stream_input(spark, data_dir, "topic_messages")
    subscriptions = read_input(spark, data_dir, "subscriptions")
    run_fan_out(messages, subscriptions, folders, Run(workspace.checkpoint("fan_out")))
    event_id = message_attribute(schemas.ID_ATTRIBUTE).alias("event_id")
    return folders.read().select("subscription", "message_id", event_id, "publish_time")


SUBSCRIPTION_DELIVERIES_SQL = f"""
    SELECT DISTINCT subscription, message_id, {sql.message_attribute("event.id")} AS event_id, publish_time
    FROM topic_messages JOIN subscriptions
        ON (type_prefix ISNULL OR starts_with({sql.message_attribute("event.type")}, type_prefix))
        AND (source ISNULL OR source = {sql.message_attribute("event.source")})
        AND (customer ISNULL OR customer = {sql.message_attribute("event.customer")})
        AND (has_customer ISNULL OR has_customer = ({sql.message_attribute("event.customer")} NOTNULL))
"""


def export_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored events, deduplicated by id, as JSON lines that ingest accepts, and read the lines back."""
    path = Workspace(spark).path("export")
    write_json_lines(first_arrivals(event_log(spark, data_dir)), path)
    parsed_json = F.from_json(
        "line", "id string, attributes map<string, struct<boolValue: boolean>>"
    )
    lines = read_json_lines(spark, path).withColumn("members", parsed_json)
    return lines.select(
        "members.id",
        "day",
        F.size("members.attributes").alias("attribute_count"),
        "line",
    )


def _publish_drafts(
    spark: SparkSession,
    data_dir: str,
    timestamp_expr: Column | None = None,
    id_expr: Column | None = None,
) -> DataFrame:
    timestamp_expr = F.col("submitted_at") if timestamp_expr is None else timestamp_expr
    return publish(
        read_input(spark, data_dir, "event_drafts"),
        F.col("publisher"),
        clock=timestamp_expr,
        new_id=id_expr,
    )
