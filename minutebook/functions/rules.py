"""Ingest validation rules that a decoded event must pass before it is stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.attributes import get_attribute_kind
from minutebook.functions.instants import is_valid_timestamp

# Error messages, in rule evaluation order. The attribute key is appended to the last two.
UNDECODABLE = "invalid protobuf"
BLANK_ID = "blank event id"
ID_MISMATCH = "event id/attribute mismatch"
BLANK_TYPE = "blank event type"
BLANK_SOURCE = "blank event source"
INVALID_TIMESTAMP = "invalid event timestamp"
NO_ATTRIBUTES = "no event attributes"
BLANK_KEY = "blank attribute key"
BLANK_VALUE = "blank value for attribute"
INVALID_TIMESTAMP_VALUE = "invalid timestamp value for attribute"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or all whitespace. Tabs and em spaces count, but no-break spaces don't."""
    return ~text.rlike(r"\P{javaWhitespace}")


def first_violation(event: Column, id_attribute: Column) -> Column:
    """Return the first validation error for ``event``, or null if it is valid."""
    attribute_errors = F.transform(
        event["attributes"], lambda attribute: F.coalesce(*_attribute_errors(attribute))
    )
    errors = [
        *_event_errors(event, id_attribute),
        F.get(F.array_compact(attribute_errors), 0),
    ]
    return F.when(event.isNull(), UNDECODABLE).otherwise(F.coalesce(*errors))


def all_violations(event: Column, id_attribute: Column) -> Column:
    """Return all validation errors for ``event``: event-level errors first, then those of each attribute."""
    attribute_errors = F.transform(
        event["attributes"], lambda attribute: F.array(*_attribute_errors(attribute))
    )
    errors = F.concat(
        F.array(*_event_errors(event, id_attribute)), F.flatten(attribute_errors)
    )
    return F.when(event.isNull(), F.array(F.lit(UNDECODABLE))).otherwise(
        F.array_compact(errors)
    )


def extract_error_reason(error: Column) -> Column:
    """Strip the trailing attribute key, if any, from an error message."""
    prefix_matches = (
        F.when(error.startswith(f"{reason} "), reason)
        for reason in (BLANK_VALUE, INVALID_TIMESTAMP_VALUE)
    )
    return F.coalesce(*prefix_matches, error)


def _event_errors(event: Column, id_attribute: Column) -> list[Column]:
    timestamp = event["timestamp"]
    return [
        F.when(is_blank(event["id"]), BLANK_ID),
        F.when(~event["id"].eqNullSafe(id_attribute), ID_MISMATCH),
        F.when(is_blank(event["type"]), BLANK_TYPE),
        F.when(is_blank(event["source"]), BLANK_SOURCE),
        F.when(timestamp.isNull() | ~is_valid_timestamp(timestamp), INVALID_TIMESTAMP),
        F.when(F.size(event["attributes"]) == 0, NO_ATTRIBUTES),
    ]


def _attribute_errors(attribute: Column) -> list[Column]:
    key = attribute["key"]
    return [
        F.when(is_blank(key), BLANK_KEY),
        F.when(
            get_attribute_kind(attribute) == "unset",
            F.concat(F.lit(f"{BLANK_VALUE} "), key),
        ),
        F.when(
            ~is_valid_timestamp(attribute["timestamp_value"]),
            F.concat(F.lit(f"{INVALID_TIMESTAMP_VALUE} "), key),
        ),
    ]
