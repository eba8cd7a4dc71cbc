"""Ingest an existing activity table whose rows contain a user, a value and JSON properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from minutebook.functions.attributes import build_stored_attribute
from minutebook.functions.instants import ntz_to_utc
from minutebook.functions.rules import is_blank
from minutebook.schemas import LONG, optional, record

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def activity_to_events(
    activity: DataFrame, integer_properties: Sequence[str]
) -> DataFrame:
    """Convert rows of ``event_id``, ``ts``, ``user_id``, ``event_type``, ``value`` and ``props`` to stored events.

    ``value`` becomes a float attribute. Each of ``integer_properties`` becomes an int attribute if
    ``props`` contains it as a 64-bit integer. Rows with a missing timestamp or event type are dropped.
    """
    event_ts = F.col("ts")
    if isinstance(activity.schema["ts"].dataType, TimestampNTZType):
        event_ts = ntz_to_utc(event_ts)

    props_schema = record(*(optional(name, LONG) for name in integer_properties))
    parsed_props = F.when(
        _is_single_json_value(F.col("props")),
        F.from_json("props", props_schema, _STRICT_JSON),
    )
    attributes = F.array(
        build_stored_attribute("value", "float", F.col("value")),
        *(
            build_stored_attribute(name, "int", F.col("parsed")[name])
            for name in integer_properties
        ),
    )
    valid_rows = activity.filter(
        F.col("ts").isNotNull() & ~is_blank(F.col("event_type"))
    )
    return valid_rows.withColumn("parsed", parsed_props).select(
        F.col("event_id").cast("string").alias("id"),
        F.col("event_type").alias("type"),
        F.lit("activity").alias("source"),
        F.col("user_id").cast("string").alias("customer"),
        event_ts.alias("event_ts"),
        F.array_compact(attributes).alias("attributes"),
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value.

    ``from_json`` ignores trailing content, so the text is parsed as the first element of a two-element array. The
    second is a sentinel: the text's own hash, which the text cannot contain and so cannot use to close the array early.
    """
    sentinel = F.md5(text)
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return (F.size(items) == 2) & (F.get(items, 1) == sentinel)
