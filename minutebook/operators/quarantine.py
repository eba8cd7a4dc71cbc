"""Inspect and recover the messages that ingest rejected or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.events import event_to_columns
from minutebook.functions.instants import parts_to_timestamp, utc_date
from minutebook.functions.messages import (
    identity,
    message_attribute,
    publish_order,
    with_message_attribute,
)
from minutebook.functions.rules import (
    ID_MISMATCH,
    all_violations,
    is_blank,
    extract_error_reason,
)
from minutebook.operators.dedup import keep_first
from minutebook.operators.ingest import decode, judge, to_quarantine_rows, validate
from minutebook.operators.skew import SaltedGroups
from minutebook.schemas import ID_ATTRIBUTE
from minutebook.session import run_concurrently
from minutebook.sources.loads import Load
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.table import Table
from minutebook.sources.topic import Topic


def find_rule_violations(messages: DataFrame) -> DataFrame:
    """Return one row per rule violation of each message; position 1 is the one that ingest would record."""
    violations = all_violations(F.col("event"), message_attribute(ID_ATTRIBUTE))
    exploded = decode(messages).select(
        "message_id", F.posexplode(violations).alias("position", "error")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def quarantine_report(invalid: DataFrame) -> DataFrame:
    """Aggregate quarantined messages by UTC day and reason, with each reason's share of the daily total."""
    reasons = invalid.groupBy(
        utc_date("received_at").alias("day"),
        extract_error_reason(F.col("error")).alias("reason"),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("error").alias("distinct_errors"),
        F.count_if(F.col("event").isNotNull()).alias("with_event"),
        F.sum(F.length("message_data")).alias("data_bytes"),
        F.min(F.struct("received_at", "message_id"))["message_id"].alias(
            "first_message_id"
        ),
    )
    return reasons.withColumn(
        "share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy("day"))
    )


def outcomes_by_sender(validated: DataFrame) -> DataFrame:
    """Aggregate validated messages by event source, type and ``outcome`` (valid, or the first rule violated)."""
    return validated.groupBy(
        "event.source",
        "event.type",
        F.coalesce("error", F.lit("valid")).alias("outcome"),
    ).agg(
        F.count("*").alias("events"),
        F.sum(F.array_size("event.attributes")).alias("attribute_total"),
        F.max(parts_to_timestamp(F.col("event.timestamp"))).alias("last_event_ts"),
    )


def count_delivery_outcomes(messages: DataFrame) -> DataFrame:
    """Count duplicate, valid and invalid deliveries per source and UTC day."""
    source = F.col("event.source")
    outcome = F.struct(
        publish_order(),
        F.isnull("error").alias("valid"),
        (F.col("form") == "json").alias("json"),
    )
    deliveries = judge(messages).select(
        identity().alias("identity"),
        F.when(~is_blank(source), source).otherwise("").alias("source"),
        utc_date("publish_time").alias("day"),
        outcome.alias("verdict"),
    )
    by_identity = deliveries.groupBy("identity", "source", "day").agg(
        F.count("*").alias("deliveries"),
        F.min("verdict").alias("first"),
    )

    # Each identity now has one row per source and day, regardless of how often it was delivered.
    is_first = F.row_number().over(Window.partitionBy("identity").orderBy("first")) == 1
    first_outcome = F.col("kept")
    flagged = by_identity.withColumn("kept", F.when(is_first, F.col("first")))
    return flagged.groupBy("source", "day").agg(
        F.sum("deliveries").alias("deliveries"),
        (F.sum("deliveries") - F.count(first_outcome)).alias("repeats"),
        F.count_if(first_outcome["valid"]).alias("valid"),
        F.count_if(~first_outcome["valid"]).alias("invalid"),
        F.count_if(first_outcome["json"]).alias("json_form"),
        F.try_divide(F.count_if(~first_outcome["valid"]), F.count(first_outcome)).alias(
            "invalid_share"
        ),
    )


def find_shadowed_events(messages: DataFrame) -> DataFrame:
    """Return the earliest valid event of each identity whose first message was invalid.

    Rows have the event table's columns, plus details of the valid message and the one that blocked it.
    """
    is_valid = F.col("error").isNull()
    # Only an identity with multiple messages can qualify, so skip decoding the rest.
    identity_groups = SaltedGroups(
        messages.withColumn("identity", identity()), "identity", "message_id"
    )
    validated = judge(
        identity_groups.join(
            materialize_to_scratch(
                identity_groups.agg(F.count("*").alias("sent")).filter(
                    F.col("sent") > 1
                )
            )
        )
    )
    # Payloads are smaller than decoded events, so shuffle the payloads and decode the few results again.
    by_identity = validated.groupBy("identity").agg(
        F.min(F.struct("publish_time", "message_id", "error")).alias("first"),
        F.min(
            F.when(is_valid, F.struct("publish_time", "message_id", "payload"))
        ).alias("valid"),
    )
    shadowed = by_identity.filter(
        "first.error IS NOT NULL AND valid IS NOT NULL"
    ).select("identity", "first", "valid.*")
    return decode(shadowed).select(
        "identity",
        F.col("first.message_id").alias("blocking_message_id"),
        "first.error",
        "message_id",
        (F.unix_micros("publish_time") - F.unix_micros("first.publish_time")).alias(
            "delay_us"
        ),
        *event_to_columns(F.col("event")),
    )


def repair_id_attributes(invalid: DataFrame) -> DataFrame:
    """Set missing or mismatched id attributes of quarantined messages to the event id, then revalidate them."""
    earliest = keep_first(invalid.drop("event"), "message_id", "received_at").filter(
        F.col("error") == ID_MISMATCH
    )
    messages = earliest.select(
        "message_id",
        F.col("received_at").alias("publish_time"),
        F.col("message_attributes").alias("attributes"),
        F.col("message_data").alias("payload"),
    )
    repair_columns = {
        "old_id_attribute": message_attribute(ID_ATTRIBUTE),
        "event_id": F.col("event.id"),
        "attributes": with_message_attribute(ID_ATTRIBUTE, F.col("event.id")),
    }
    return validate(decode(messages).withColumns(repair_columns))


def replay(
    invalid: DataFrame, topic: Topic, quarantine_table: Table, load: Load | None = None
) -> DataFrame:
    """Repair id attributes, resend each event's first valid message, quarantine invalid ones and return a report."""
    validated = materialize_to_scratch(repair_id_attributes(invalid))
    to_resend = keep_first(
        validated.filter(F.col("error").isNull()), "event_id", publish_order()
    )
    run_concurrently(
        invalid.sparkSession,
        lambda: topic.send(to_resend, load),
        lambda: quarantine_table.append(to_quarantine_rows(validated), load),
    )
    flagged = validated.join(
        to_resend.select("message_id", F.lit(True).alias("resent")),
        "message_id",
        "left",
    )
    return flagged.select(
        "message_id", "old_id_attribute", "event_id", "error", "resent"
    ).fillna({"resent": False})
