"""Helpers for reading and building message attributes, the string metadata sent with a payload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.attributes import get_entry_by_key
from minutebook.schemas import ID_ATTRIBUTE


def message_attribute(key: str) -> Column:
    """Return the value of a message attribute, or null if it is missing."""
    return get_entry_by_key(F.col("attributes"), key)["value"]


def identity() -> Column:
    """Return the deduplication key: the event id attribute if non-empty, otherwise the message id."""
    return F.coalesce(
        F.nullif(message_attribute(ID_ATTRIBUTE), F.lit("")), "message_id"
    )


def publish_order() -> Column:
    """Return the sort key for queue order: publish time, then message id."""
    return F.struct("publish_time", "message_id")


def message_attributes(values: Mapping[str, Column]) -> Column:
    """Build message attributes from columns, omitting null values."""
    entries = (
        F.struct(F.lit(key).alias("key"), value.alias("value"))
        for key, value in values.items()
    )
    return F.filter(F.array(*entries), lambda entry: entry["value"].isNotNull())


def with_message_attribute(key: str, value: Column) -> Column:
    """Return the message attributes with ``key`` set to ``value``, or unchanged if ``value`` is null."""
    other_entries = F.filter("attributes", lambda entry: entry["key"] != key)
    return F.when(value.isNull(), F.col("attributes")).otherwise(
        F.concat(other_entries, message_attributes({key: value}))
    )
