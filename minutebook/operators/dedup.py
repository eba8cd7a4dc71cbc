"""Deduplication operators. All of them reduce hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.literals import is_in_values
from minutebook.functions.messages import identity, publish_order


def keep_first(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the first row per ``key``, sorted by ``order_by``. Rows that tie on both must be exact duplicates.

    Spark plans this filter as a group limit on both sides of the shuffle: each map task sends at
    most one row per key, so no task ever receives all the rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Drop queue redeliveries, keeping one row per ``message_id``."""
    return keep_first(messages, "message_id", "publish_time")


def deduplicate_by_identity(messages: DataFrame) -> DataFrame:
    """Add an ``identity`` column and keep the earliest message per identity, whether or not it is valid."""
    return keep_first(
        messages.withColumn("identity", identity()), "identity", publish_order()
    )


def first_arrivals(
    events: DataFrame, attributes_of: Iterable[str] | None = None
) -> DataFrame:
    """Keep the earliest arrival per event id. Rows without ``arrived_at`` sort first, ordered by event time.

    Attributes make up most of an event's size. Pass event types in ``attributes_of`` to keep attributes
    for those types only; the rest are set to null before the shuffle.
    """
    if attributes_of is not None:
        events = events.withColumn(
            "attributes",
            F.when(is_in_values("type", set(attributes_of)), F.col("attributes")),
        )
    return keep_first(
        events,
        "id",
        *(ts_col for ts_col in ("arrived_at", "event_ts") if ts_col in events.columns),
    )


def classify_duplicates(messages: DataFrame) -> DataFrame:
    """Return the retained message for each identity, with its duplicate counts and classification.

    A ``redelivery`` is the same message delivered again, a ``retry`` is the same payload in a new message,
    and a ``conflict`` is a different payload with the same identity. Payloads are compared by SHA-256
    to avoid shuffling them.
    """
    by_payload = messages.groupBy(
        identity().alias("identity"), F.unhex(F.sha2("payload", 256))
    ).agg(
        F.min(publish_order()).alias("first"),
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
    )
    by_identity = by_payload.groupBy("identity").agg(
        F.min("first").alias("first"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("messages").alias("messages"),
        F.count("*").alias("payloads"),
    )
    kind = (
        F.when(F.col("payloads") > 1, "conflict")
        .when(F.col("messages") > 1, "retry")
        .when(F.col("deliveries") > 1, "redelivery")
        .otherwise("single")
    )
    return by_identity.select(
        "identity",
        "first.message_id",
        "first.publish_time",
        "deliveries",
        "messages",
        "payloads",
        kind.alias("kind"),
    )
