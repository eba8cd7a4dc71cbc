"""Conversions between the three event representations: struct, table row and message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook import schemas
from minutebook.functions.attributes import from_stored, to_stored
from minutebook.functions.instants import (
    parts_to_timestamp,
    rfc3339,
    timestamp_to_parts,
)
from minutebook.functions.messages import message_attributes

_TEXT_FIELDS = ("id", "type", "source", "customer")


def event_to_columns(event: Column) -> list[Column]:
    """Convert an event struct to event table columns."""
    return [
        *(event[name].alias(name) for name in _TEXT_FIELDS),
        parts_to_timestamp(event["timestamp"]).alias("event_ts"),
        to_stored(event["attributes"]).alias("attributes"),
    ]


def event_from_columns() -> Column:
    """Build an event struct from event table columns."""
    return F.struct(
        *_TEXT_FIELDS,
        timestamp_to_parts(F.col("event_ts")).alias("timestamp"),
        from_stored(F.col("attributes")).alias("attributes"),
    )


def publisher_attributes(event: Column) -> Column:
    """Build the message attributes that a publisher sets: the event id and timestamp."""
    return message_attributes(_id_and_timestamp_attributes(event))


def filterable_attributes(event: Column) -> Column:
    """Build a republished event's message attributes, which let consumers filter without decoding the payload."""
    return message_attributes(
        {
            **_id_and_timestamp_attributes(event),
            schemas.TYPE_ATTRIBUTE: event["type"],
            schemas.SOURCE_ATTRIBUTE: event["source"],
            schemas.CUSTOMER_ATTRIBUTE: event["customer"],
        }
    )


def _id_and_timestamp_attributes(event: Column) -> dict[str, Column]:
    return {
        schemas.ID_ATTRIBUTE: event["id"],
        schemas.TIMESTAMP_ATTRIBUTE: rfc3339(event["timestamp"]),
    }
