"""Roll up events into per-minute counts, sums, minima and maxima."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.attributes import get_entry_by_key, numeric_value
from minutebook.functions.instants import MINUTE, floor_timestamp, as_timestamp_column
from minutebook.functions.literals import typed_literal
from minutebook.functions.series import COUNT_MEASURE, merged, series_name
from minutebook.operators.dedup import first_arrivals
from minutebook.operators.spans import in_minute_range
from minutebook.operators.specs import Rule
from minutebook.sources.loads import Load
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.table import Table

_MEASURES_TYPE = "array<struct<measure: string, attribute: string>>"


def extract_measurements(
    events: DataFrame, rules: Sequence[Rule], counts: bool = True
) -> DataFrame:
    """Explode events into one row per event and target series, adding ``measure`` and ``value`` columns.

    Each event contributes 1 to its count series. A rule matching the event type emits the attribute
    value if it is an int, float or duration, and no row otherwise. Rules are embedded in the query
    plan as a literal, so the events are scanned once and no join is needed.
    """
    if not rules:
        return events.withColumns(
            {"measure": F.lit(COUNT_MEASURE), "value": F.lit(1.0)}
        ).filter(F.lit(counts))
    base_measures = [{"measure": COUNT_MEASURE}] if counts else []
    measures_by_type = {rule.type: list(base_measures) for rule in rules}
    for rule in rules:
        measures_by_type[rule.type].append(
            {"measure": rule.measure, "attribute": rule.attribute}
        )
    measures = F.coalesce(
        typed_literal(measures_by_type, f"map<string, {_MEASURES_TYPE}>")[
            F.col("type")
        ],
        typed_literal(base_measures, _MEASURES_TYPE),
    )
    key = F.col("attribute")
    value = F.when(key.isNull(), 1.0).otherwise(
        numeric_value(get_entry_by_key(F.col("attributes"), key))
    )
    measurements = (
        events.select("*", F.inline(measures))
        .withColumn("value", value)
        .drop("attribute")
    )
    return measurements.filter(F.col("value").isNotNull())


def rollup(
    events: DataFrame,
    rules: Sequence[Rule] = (),
    counts: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into one ``value`` per series ``name``, minute ``interval_ts`` and any ``by`` columns.

    With map-side aggregation, a hot series shuffles at most one row per minute and map task.
    """
    return (
        extract_measurements(events, rules, counts)
        .groupBy(*_series_minute_key(), *by)
        .agg(merged().alias("value"))
    )


def partial_rows(
    events: DataFrame,
    rules: Sequence[Rule],
    load: Load,
    insert_ts: datetime | Column | None = None,
    insert_id: Column | None = None,
) -> DataFrame:
    """Aggregate ``events`` into partial rows for the interval table, with the given ``insert_ts``.

    ``insert_ts`` may be a column of ``events``. The default ``insert_id`` varies by load and insert
    timestamp, but is stable across task retries.
    """
    if insert_id is None:
        insert_id = F.xxhash64(F.lit(load.name)).bitwiseXOR(F.unix_micros("insert_ts"))
    minutes_df = rollup(
        events.withColumn("insert_ts", as_timestamp_column(insert_ts)),
        rules,
        by=["insert_ts"],
    )
    return minutes_df.withColumn("insert_id", insert_id.cast("long"))


def append_rollup(
    intervals: Table,
    events: DataFrame,
    rules: Sequence[Rule],
    load: Load,
    insert_ts: datetime | Column | None = None,
    insert_id: Column | None = None,
) -> None:
    """Roll up ``events`` and append the partial rows. Idempotent per ``load``.

    If ``insert_ts`` is omitted, rows are timestamped when they become visible, so a slow write cannot
    change the result of a point-in-time read that has already been served.
    """
    intervals.append(
        partial_rows(events, rules, load, insert_ts, insert_id),
        load,
        stamp=insert_ts is None,
    )


def backfill(
    event_log: DataFrame,
    rules: Sequence[Rule],
    intervals: Table,
    counts: bool = True,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Deduplicate stored events by id and roll up the minutes from ``start`` (inclusive) to ``end`` (exclusive).

    The result atomically replaces existing rows for the same series and minutes, and all rows that earlier backfills
    wrote for these rules in the range. A rerun with more events, more rules or an overlapping range is therefore
    equivalent to a single fresh backfill. Other series and minutes are unchanged.
    """
    events = first_arrivals(event_log, attributes_of=(rule.type for rule in rules))
    measurements = extract_measurements(
        events.filter(in_minute_range("event_ts", start, end)), rules, counts
    )
    insert_id = F.min(_backfill_insert_id(F.col("type"), F.col("measure"))).alias(
        "insert_id"
    )
    minutes_df = measurements.groupBy(*_series_minute_key()).agg(
        insert_id, merged().alias("value")
    )
    backfill_df = minutes_df.withColumn("insert_ts", as_timestamp_column())
    if not (days := intervals.snapshot().days_between(start, end)):
        intervals.append(backfill_df, stamp=True)
        return
    backfill_df = materialize_to_scratch(backfill_df)
    rule_keys = [
        *((rule.type, rule.measure) for rule in rules),
        *[("", COUNT_MEASURE)] * counts,
    ]
    is_prior_backfill = F.col("insert_id").isin(
        [
            _backfill_insert_id(F.lit(event_type), F.lit(measure))
            for event_type, measure in rule_keys
        ]
    )

    def apply_backfill(existing_df: DataFrame) -> DataFrame:
        retained_df = existing_df.filter(
            ~(is_prior_backfill & in_minute_range("interval_ts", start, end))
        )
        return exclude_minutes(retained_df, backfill_df).unionByName(
            backfill_df, allowMissingColumns=True
        )

    intervals.rewrite(days, apply_backfill)


def exclude_minutes(df: DataFrame, minutes_df: DataFrame) -> DataFrame:
    """Anti-join interval rows against ``minutes_df`` on series name and minute."""
    keys_df = minutes_df.select("name", F.col("interval_ts").alias("minute"))
    keyed_df = df.withColumn("minute", floor_timestamp("interval_ts", MINUTE))
    return keyed_df.join(keys_df, keys_df.columns, "left_anti").drop("minute")


def _series_minute_key() -> list[Column]:
    return [
        series_name(F.col("measure")).alias("name"),
        floor_timestamp("event_ts", MINUTE).alias("interval_ts"),
    ]


def _backfill_insert_id(event_type: Column, measure: Column) -> Column:
    """Return an ``insert_id`` identifying a backfilled row's rule, since series names with dots are ambiguous."""
    return F.xxhash64(F.when(measure != COUNT_MEASURE, event_type), measure)
