"""Data profiling and arrival latency reports for stored events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.attributes import get_entry_by_key, get_attribute_kind, slot
from minutebook.functions.instants import DAY, HOUR, MINUTE, to_micros, utc_date
from minutebook.operators.selection import value_at_rank
from minutebook.sources.scratch import materialize_to_scratch

# Exclusive upper bounds on delay. An event goes in the first matching bucket, or in "later" if none match.
LATENESS_BUCKETS = {
    "early": timedelta(0),
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}


def lateness_report(events: DataFrame) -> DataFrame:
    """Report the event count, share, exact median delay and maximum delay per source and lateness bucket."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("event_ts")
    bucket = F.coalesce(
        *(
            F.when(delay < to_micros(limit), name)
            for name, limit in LATENESS_BUCKETS.items()
        ),
        F.lit("later"),
    )
    delays = materialize_to_scratch(
        events.select("source", bucket.alias("band"), delay.alias("delay"))
    )
    bucket_stats = delays.groupBy("source", "band").agg(
        F.count("*").alias("events"),
        F.max("delay").alias("max_delay_us"),
        F.count("*").alias("size"),
        F.min("delay").alias("low"),
        F.max("delay").alias("high"),
        F.expr("(count(*) + 1) div 2").alias("rank"),
    )
    return value_at_rank(delays, bucket_stats, ["source", "band"], "delay").select(
        "source",
        "band",
        "events",
        (F.col("events") / F.sum("events").over(Window.partitionBy("source"))).alias(
            "share"
        ),
        F.col("ranked_value").alias("median_delay_us"),
        "max_delay_us",
    )


def profile_attribute_kinds(events: DataFrame) -> DataFrame:
    """Profile each event type's attribute keys: value kinds, frequency, and first and last seen times."""
    entries = events.select(
        "type", "arrived_at", F.explode("attributes").alias("entry")
    )
    kind_stats = entries.groupBy(
        "type", "entry.key", get_attribute_kind(F.col("entry")).alias("kind")
    ).agg(
        F.count("*").alias("entries"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    key_window = Window.partitionBy("type", "key")
    return kind_stats.join(events.groupBy("type").count(), "type").select(
        "type",
        "key",
        "kind",
        "entries",
        (F.col("entries") / F.col("count")).alias("coverage"),
        "first_seen",
        "last_seen",
        (F.count("*").over(key_window) > 1).alias("drifting"),
        (F.row_number().over(key_window.orderBy(F.desc("entries"), "kind")) == 1).alias(
            "dominant"
        ),
    )


def pivot_attributes(events: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Pivot ``attributes`` into one typed column per key in ``kinds``, listing the remaining keys in ``other_keys``.

    An attribute that doesn't match the requested kind yields null, except that ints are cast for float columns.
    """

    def extract_value(entry: Column, kind: str) -> Column:
        if kind == "float":
            return F.coalesce(entry["float_value"], entry["int_value"].cast("double"))
        return entry[slot(kind)]

    pivoted_columns = {
        key: extract_value(get_entry_by_key(F.col("attributes"), key), kind)
        for key, kind in kinds.items()
    }
    used_keys = F.array(
        *(F.when(column.isNotNull(), key) for key, column in pivoted_columns.items())
    )
    # Selecting attributes.key alongside these lookups breaks Spark's nested schema pruning.
    other_keys = F.sort_array(
        F.array_except(F.transform("attributes", lambda entry: entry["key"]), used_keys)
    )
    return events.withColumns({**pivoted_columns, "other_keys": other_keys}).drop(
        "attributes"
    )


def monthly_traffic(events: DataFrame) -> DataFrame:
    """Count rows, distinct ids and distinct customers exactly, by month, type, source and customer, with subtotals.

    Two distinct counts in one rollup would shuffle every event twelve times. Instead, rows and customers
    are counted from the small finest-grain aggregate, and ids are compared only for candidate duplicates.
    """
    dimensions = ["type", "source", "customer"]
    month = F.trunc(utc_date("event_ts"), "month").alias("month")
    monthly_events = events.select(
        month, *dimensions, "id", F.xxhash64("id").alias("id_hash")
    )

    def aggregate_with_subtotals(df: DataFrame, *measures: Column) -> DataFrame:
        grouping_sets = [
            ["month", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
        ]
        level = len(dimensions) - F.bit_count(F.grouping_id())
        return df.groupingSets(grouping_sets, "month", *dimensions).agg(
            level.alias("level"), *measures
        )

    base_counts = (
        monthly_events.groupBy("month", *dimensions)
        .count()
        .withColumn("member", F.col("customer"))
    )
    totals = aggregate_with_subtotals(
        base_counts,
        F.sum("count").alias("events"),
        F.count_distinct("member").alias("customers"),
    )

    # Hashes are only used to select candidate duplicates, so collisions don't affect the counts.
    duplicate_hashes = (
        monthly_events.groupBy("id_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("id_hash")
    )
    candidates = monthly_events.join(
        materialize_to_scratch(duplicate_hashes), "id_hash", "left_semi"
    )
    duplicate_counts = aggregate_with_subtotals(
        candidates, (F.count("*") - F.count_distinct("id")).alias("repeats")
    )
    return (
        totals.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("month", "level", *dimensions)
        .agg(
            F.sum("events").alias("events"),
            (F.sum("events") - F.zeroifnull(F.sum("repeats"))).alias("distinct_events"),
            F.sum("customers").alias("customers"),
        )
    )


def summarize_partitions(events: DataFrame) -> DataFrame:
    """Summarize each partition of the event table by event type."""
    return events.groupBy("day", "type").agg(
        F.count("*").alias("row_count"),
        F.count("customer").alias("with_customer"),
        F.sum(F.size("attributes.key")).alias("attribute_total"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def optional_field_null_counts(events: DataFrame) -> DataFrame:
    """Count nulls per type after schema evolution, in the added ``arrived_at`` and the now-nullable ``source``."""
    return events.groupBy("type").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("arrived_at")).alias("null_arrivals"),
        F.count_if(F.isnull("source")).alias("null_sources"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
