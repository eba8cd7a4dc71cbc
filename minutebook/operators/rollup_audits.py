"""Data quality checks for the rollup of stored events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.attributes import get_entry_by_key, numeric_value
from minutebook.functions.instants import (
    DAY,
    MINUTE,
    floor_timestamp,
    shift_timestamp,
    utc_date,
)
from minutebook.functions.series import is_count_series, merged, series_name
from minutebook.operators.dedup import first_arrivals
from minutebook.operators.requests import SETTLED_AGE
from minutebook.operators.rollup import extract_measurements
from minutebook.operators.specs import Rule, parse_spec_table
from minutebook.session import repartition_for_fanout
from minutebook.sources.scratch import materialize_to_scratch


def rule_coverage(events: DataFrame, specs: DataFrame) -> DataFrame:
    """For each rule of each valid spec, count the events of its type with a used, missing or non-numeric attribute."""
    rules = materialize_to_scratch(
        parse_spec_table(specs)
        .filter(F.col("error").isNull())
        .select("spec_name", *Rule._fields)
    )
    key_cols = ["type", "attribute"]
    entry = get_entry_by_key(F.col("attributes"), F.col("attribute"))
    customer_counts = (
        events.join(rules.select(key_cols).distinct(), "type")
        .groupBy(*key_cols, "customer")
        .agg(
            F.count("*").alias("events"),
            F.count(entry).alias("present"),
            F.count(numeric_value(entry)).alias("used"),
        )
    )
    totals = customer_counts.groupBy(key_cols).agg(
        F.sum("events").alias("events"),
        F.sum(F.col("events") - F.col("present")).alias("missing"),
        F.sum(F.col("present") - F.col("used")).alias("non_numeric"),
        F.sum("used").alias("used"),
        F.count_if(F.col("used") > 0).alias("series"),
    )
    return (
        rules.join(totals, key_cols, "left")
        .select(*rules.columns, *totals.drop(*key_cols).columns)
        .fillna(0)
    )


def find_name_collisions(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the (type, customer, measure) combinations that share a series name with another combination."""
    event_counts = (
        extract_measurements(events, rules)
        .groupBy("type", "measure", "customer")
        .agg(F.count("*").alias("events"))
    )
    named_df = event_counts.select(series_name(F.col("measure")).alias("name"), "*")
    return named_df.withColumn(
        "origins", F.count("*").over(Window.partitionBy("name"))
    ).filter(F.col("origins") > 1)


def reconcile_counts(df: DataFrame, event_log: DataFrame) -> DataFrame:
    """Return the minutes whose stored count differs from the event log after deduplication by id.

    Appending ``correction`` as a partial row fixes the mismatch. Both sides are unioned and
    aggregated once to avoid a full outer join.
    """
    key_cols = ["name", "interval_ts"]
    stored_df = df.filter(is_count_series()).select(
        "name",
        floor_timestamp("interval_ts", MINUTE).alias("interval_ts"),
        F.col("value").alias("stored"),
    )
    expected_df = first_arrivals(event_log).select(
        series_name().alias("name"),
        floor_timestamp("event_ts", MINUTE).alias("interval_ts"),
        F.lit(1).alias("expected"),
    )
    # Repartition because Spark sizes a union's tasks by compressed bytes. Minute rows compress so well that a few
    # tasks would hold them all, in addition to the hash table of any upstream aggregation.
    counts_df = (
        repartition_for_fanout(stored_df, *key_cols)
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(
            *(
                F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(column)
                for column in ("stored", "expected")
            )
        )
    )
    correction = F.col("expected") - F.col("stored")
    status = (
        F.when(F.col("stored") == 0, "missing")
        .when(F.col("expected") == 0, "orphan")
        .when(correction > 0, "short")
        .otherwise("excess")
    )
    return counts_df.filter(correction != 0).withColumns(
        {"status": status, "correction": correction}
    )


def find_revised_days(df: DataFrame, settled_age: timedelta = SETTLED_AGE) -> DataFrame:
    """Return each series and UTC day that received late rows after settling, with its settled and final values."""
    is_late = F.col("insert_ts") > shift_timestamp(
        floor_timestamp("interval_ts", DAY), DAY + settled_age
    )
    daily_df = df.groupBy("name", utc_date("interval_ts").alias("day")).agg(
        merged(F.when(~is_late, F.col("value"))).alias("settled_value"),
        merged().alias("final_value"),
        F.count_if(is_late).alias("late_rows"),
        F.max("insert_ts").alias("last_insert_ts"),
    )
    return daily_df.filter(F.col("late_rows") > 0)
