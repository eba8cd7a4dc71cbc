"""Typed event attributes: a key and seven value fields, of which at most one is set."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.functions import instants
from minutebook.schemas import ATTRIBUTE, STORED_ATTRIBUTE

PRIMITIVE_KINDS = ("bool", "int", "float", "string", "bytes")
KINDS = (*PRIMITIVE_KINDS, "timestamp", "duration")


def slot(kind: str) -> str:
    """Return the name of the value field for ``kind``."""
    return f"{kind}_value"


def build_attribute(key: str, kind: str, value: Column) -> Column:
    """Build an attribute of ``kind`` in the message schema, or null if ``value`` is null.

    Pass a timestamp column for a timestamp, microseconds for a duration, and a binary or
    string column (encoded as UTF-8) for bytes.
    """
    if kind == "timestamp":
        value = instants.timestamp_to_parts(value)
    elif kind == "duration":
        value = instants.micros_to_parts(value.cast("long"))
    return _build_attribute_struct(ATTRIBUTE, key, kind, value)


def build_stored_attribute(key: str, kind: str, value: Column) -> Column:
    """Like :func:`build_attribute`, but using the storage schema."""
    return _build_attribute_struct(STORED_ATTRIBUTE, key, kind, value)


def attributes_from_columns(kinds: Mapping[str, str]) -> Column:
    """Build one message-schema attribute per non-null column in ``kinds``, keyed by column name."""
    return F.array_compact(
        F.array(
            *(build_attribute(name, kind, F.col(name)) for name, kind in kinds.items())
        )
    )


def get_attribute_kind(attribute: Column) -> Column:
    """Return the kind of the non-null value field, or ``unset``. False, zero and empty values count as set."""
    return F.coalesce(
        *(F.when(attribute[slot(kind)].isNotNull(), kind) for kind in KINDS),
        F.lit("unset"),
    )


def get_entry_by_key(entries: Column, key: Column | str) -> Column:
    """Return the first struct in ``entries`` whose ``key`` field equals ``key``, or null."""
    return F.get(entries, F.array_position(entries["key"], key).cast("int") - 1)


def numeric_value(attribute: Column) -> Column:
    """Return a stored int, float or duration (in microseconds) as a double, or null for other kinds."""
    return F.coalesce(
        attribute["int_value"].cast("double"),
        attribute["float_value"],
        attribute["duration_value"].cast("double"),
    )


def to_stored(attributes: Column) -> Column:
    """Convert attributes from the message schema to the storage schema, at microsecond precision."""
    return _convert_times(
        attributes, instants.parts_to_timestamp, instants.parts_to_micros
    )


def from_stored(attributes: Column) -> Column:
    """Convert attributes from the storage schema to the message schema."""
    return _convert_times(
        attributes, instants.timestamp_to_parts, instants.micros_to_parts
    )


def flatten_attribute(attribute: Column) -> list[Column]:
    """Flatten a message-schema attribute into key, kind, the five primitive values, ``seconds`` and ``nanos``."""
    time_parts = F.coalesce(attribute["timestamp_value"], attribute["duration_value"])
    return [
        attribute["key"].alias("key"),
        get_attribute_kind(attribute).alias("kind"),
        *_primitive_value_columns(attribute),
        time_parts["seconds"].alias("seconds"),
        time_parts["nanos"].alias("nanos"),
    ]


def _build_attribute_struct(
    schema: StructType, key: str, kind: str, value: Column
) -> Column:
    if kind not in KINDS:
        raise ValueError(f"unknown attribute kind: {kind}")
    field_values = {"key": F.lit(key), slot(kind): value}
    attribute = F.struct(
        *(field_values.get(name, F.lit(None)) for name in schema.names)
    ).cast(schema)
    return F.when(value.isNotNull(), attribute)


def _primitive_value_columns(attribute: Column) -> list[Column]:
    return [attribute[slot(kind)].alias(slot(kind)) for kind in PRIMITIVE_KINDS]


def _convert_times(
    attributes: Column,
    convert_timestamp: Callable[[Column], Column],
    convert_duration: Callable[[Column], Column],
) -> Column:
    return F.transform(
        attributes,
        lambda attribute: F.struct(
            attribute["key"].alias("key"),
            *_primitive_value_columns(attribute),
            convert_timestamp(attribute["timestamp_value"]).alias("timestamp_value"),
            convert_duration(attribute["duration_value"]).alias("duration_value"),
        ),
    )
