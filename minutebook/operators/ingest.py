"""Ingest raw messages: store and republish valid events, and quarantine invalid messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.event_text import event_to_text
from minutebook.functions.events import filterable_attributes, event_to_columns
from minutebook.functions.instants import as_timestamp_column
from minutebook.functions.messages import message_attribute
from minutebook.functions.payloads import decode_payload, encode_event
from minutebook.functions.rules import first_violation
from minutebook.operators.dedup import deduplicate_by_identity
from minutebook.schemas import ID_ATTRIBUTE, TIMESTAMP_ATTRIBUTE
from minutebook.session import run_concurrently, persisted
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.sources.topic import Topic
from minutebook.sources.workspace import Workspace


def decode(messages: DataFrame) -> DataFrame:
    """Add ``event``, decoded as binary with a JSON fallback, and ``form`` (binary, json or undecodable)."""
    # Wrap the UDF in a generator so it runs once; in a plain projection Spark would inline it into later filters.
    return messages.select("*", F.inline(F.array(decode_payload("payload"))))


def validate(decoded: DataFrame) -> DataFrame:
    """Add an ``error`` column with the first ingest rule the message violates, or null if it is valid."""
    return decoded.withColumn("error", _first_validation_error())


def judge(messages: DataFrame) -> DataFrame:
    """Decode and validate messages."""
    return validate(decode(messages))


def to_valid_events(validated: DataFrame) -> DataFrame:
    """Convert valid messages to event table rows, using the publish time as ``arrived_at``."""
    return validated.filter(F.col("error").isNull()).select(
        *_stored_columns(), F.col("publish_time").alias("arrived_at")
    )


def to_quarantine_rows(
    validated: DataFrame, received_at: datetime | Column | None = None
) -> DataFrame:
    """Convert invalid messages to quarantine table rows. ``received_at`` defaults to the publish time."""
    return validated.filter(F.col("error").isNotNull()).select(
        "message_id",
        F.col("payload").alias("message_data"),
        F.sort_array(F.coalesce("attributes", F.array())).alias("message_attributes"),
        (
            F.col("publish_time")
            if received_at is None
            else as_timestamp_column(received_at)
        ).alias("received_at"),
        "error",
        _event_as_text().alias("event"),
    )


def to_republished_messages(validated: DataFrame) -> DataFrame:
    """Convert valid events to binary messages with filterable attributes, preserving their publish order.

    Only JSON events are re-encoded; binary payloads pass through unchanged, which also preserves
    fields unknown to this version. ``validated`` is read twice, so it should be persisted.
    """
    valid = validated.filter(F.col("error").isNull())
    is_json = F.col("form") == "json"
    binary_messages = valid.filter(~is_json).union(
        valid.filter(is_json).withColumn("payload", encode_event("event"))
    )
    attributes = filterable_attributes(F.col("event")).alias("attributes")
    return binary_messages.select("message_id", "publish_time", attributes, "payload")


def events_in(messages: DataFrame) -> DataFrame:
    """Decode republished messages into events, keeping their ``publish_time``.

    The messages were validated at ingest and aren't revalidated. Only those that aren't binary events
    or have no event timestamp are dropped.
    """
    events = (
        decode(messages)
        .filter(F.col("form") == "binary")
        .select(*_stored_columns(), "publish_time")
    )
    return events.filter(F.col("event_ts").isNotNull())


@dataclass(frozen=True)
class IngestOutputs:
    """Output sinks for ingestion. Outputs left unset are skipped."""

    events: Table | None = None
    invalid: Table | None = None
    topic: Topic | None = None
    received_at: datetime | Column | None = None

    @staticmethod
    def of(workspace: Workspace) -> IngestOutputs:
        """Return all three outputs at their default locations in a workspace."""
        return IngestOutputs(
            workspace.table("events"),
            workspace.table("invalid_messages"),
            workspace.topic("events"),
        )

    def write(self, validated: DataFrame, load: Load | None = None) -> None:
        """Write ``validated``, which should be persisted. Each output commits ``load`` at most once."""
        writes = []
        if self.events:
            writes.append(partial(self.events.append, to_valid_events(validated), load))
        if self.invalid:
            writes.append(
                partial(
                    self.invalid.append,
                    to_quarantine_rows(validated, self.received_at),
                    load,
                )
            )
        if self.topic:
            writes.append(
                partial(self.topic.send, to_republished_messages(validated), load)
            )
        run_concurrently(validated.sparkSession, *writes)

    def rows_added(self, loads: Sequence[Load]) -> DataFrame:
        """Return the ``row_count`` added by ``loads`` per ``output`` and ``day``. Requires all three outputs."""
        event_day = F.substring(message_attribute(TIMESTAMP_ATTRIBUTE), 1, 10).cast(
            "date"
        )
        output_dfs = {
            "events": self.events.read_loads(loads),
            "invalid": self.invalid.read_loads(loads),
            "topic": self.topic.read_loads(loads).withColumn("day", event_day),
        }
        labelled_dfs = [
            df.select(F.lit(output).alias("output"), "day")
            for output, df in output_dfs.items()
        ]
        return (
            reduce(DataFrame.union, labelled_dfs)
            .groupBy("output", "day")
            .agg(F.count("*").alias("row_count"))
        )


def ingest_backlog(
    messages: DataFrame, outputs: IngestOutputs, load: Load | None = None
) -> None:
    """Ingest a bounded set of messages as one load, decoding each deduplicated message once."""
    with persisted(judge(deduplicate_by_identity(messages))) as validated:
        outputs.write(validated, load)


# Cached because building these expressions takes hundreds of JVM calls, and streams need them for every micro-batch.
@cache
def _first_validation_error() -> Column:
    return first_violation(F.col("event"), message_attribute(ID_ATTRIBUTE))


@cache
def _stored_columns() -> list[Column]:
    return event_to_columns(F.col("event"))


@cache
def _event_as_text() -> Column:
    return event_to_text(F.col("event"))
