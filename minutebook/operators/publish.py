"""Convert application rows and stored events into messages."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.attributes import attributes_from_columns
from minutebook.functions.events import (
    event_from_columns,
    filterable_attributes,
    publisher_attributes,
)
from minutebook.functions.instants import (
    MILLISECOND,
    floor_timestamp,
    as_timestamp_column,
    timestamp_to_parts,
)
from minutebook.functions.messages import message_attribute
from minutebook.functions.payloads import encode_event

# Maps each value column of a draft to its attribute kind.
DRAFT_ATTRIBUTE_KINDS = {
    "flag": "bool",
    "quantity": "int",
    "amount": "float",
    "note": "string",
    "digest": "bytes",
    "due_at": "timestamp",
    "elapsed_us": "duration",
}


def publish(
    drafts: DataFrame,
    source: Column | str,
    attribute_kinds: Mapping[str, str] = DRAFT_ATTRIBUTE_KINDS,
    clock: datetime | Column | None = None,
    new_id: Column | None = None,
) -> DataFrame:
    """Build an event from each draft, with an id, a millisecond timestamp and ``source``, and add its message columns.

    Drafts must have the columns ``type`` and ``customer`` and those in ``attribute_kinds``. Ids are random
    UUIDs unless ``new_id`` is given, so write the result once and read the ids back from the output.
    Validation is left to ingest, which quarantines the messages it rejects.
    """
    now = as_timestamp_column(clock)
    event = F.struct(
        (F.uuid() if new_id is None else new_id).alias("id"),
        F.coalesce("type", F.lit("")).alias("type"),
        F.lit(source).alias("source"),
        "customer",
        timestamp_to_parts(floor_timestamp(now, MILLISECOND)).alias("timestamp"),
        attributes_from_columns(attribute_kinds).alias("attributes"),
    )
    return _with_message_columns(
        drafts.withColumn("event", event), publisher_attributes(F.col("event")), now
    )


def republish_events(
    events: DataFrame, clock: datetime | Column | None = None
) -> DataFrame:
    """Convert stored events into the messages that ingest would have republished for them."""
    with_event_struct = events.withColumn("event", event_from_columns())
    return _with_message_columns(
        with_event_struct,
        filterable_attributes(F.col("event")),
        as_timestamp_column(clock),
    )


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Flatten republished messages into one ``attr_*`` column per filterable attribute, plus the payload."""
    names = ("id", "type", "source", "customer", "timestamp")
    return messages.select(
        *(message_attribute(f"event.{name}").alias(f"attr_{name}") for name in names),
        "payload",
    )


def _with_message_columns(
    rows: DataFrame, attributes: Column, publish_time: Column
) -> DataFrame:
    message_columns = {
        "message_id": F.uuid(),
        "publish_time": publish_time,
        "attributes": attributes,
        "payload": encode_event("event"),
    }
    return rows.withColumns(message_columns).drop("event")
