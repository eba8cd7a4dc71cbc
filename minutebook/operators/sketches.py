"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.attributes import numeric_value
from minutebook.functions.calendar import truncate_date
from minutebook.functions.instants import utc_date
from minutebook.functions.series import series_name

# 2**14 registers give a standard error of 0.8% in about 16 KB.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Series counts are underestimated by at most total events / SERIES_COUNTERS.
SERIES_COUNTERS = 4000


def daily_customer_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customers per event ``type`` and UTC ``day``."""
    # Hash first: the sketch ignores empty strings, but an empty customer must still be counted.
    sketch = F.hll_sketch_agg(F.xxhash64("customer"), HLL_PRECISION).alias("sketch")
    return (
        events.filter(F.col("customer").isNotNull())
        .groupBy("type", utc_date("event_ts").alias("day"))
        .agg(sketch)
    )


def estimate_distinct_customers(
    sketches: DataFrame, granularities: tuple[str, ...] = ("DAY", "ISOWEEK", "MONTH")
) -> DataFrame:
    """Estimate distinct customers per type and calendar period by merging the daily sketches."""
    periods = (
        F.struct(
            F.lit(unit).alias("granularity"),
            truncate_date(F.col("day"), unit).alias("period_start"),
        )
        for unit in granularities
    )
    return (
        sketches.select("type", "sketch", F.inline(F.array(*periods)))
        .groupBy("type", "granularity", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )


def monthly_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate p50, p95 and p99 per type, numeric attribute and month."""
    month = truncate_date(utc_date("event_ts"), "MONTH").alias("month")
    entries = events.select("type", month, F.explode("attributes").alias("entry"))
    numeric_df = entries.withColumn("number", numeric_value(F.col("entry")))
    numeric_df = numeric_df.filter(F.isnotnull("number") & ~F.isnan("number"))
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "number", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return numeric_df.groupBy("type", "entry.key", "month").agg(
        F.count("*").alias("n"),
        F.min("number").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("number").alias("max_value"),
    )


def add_to_counters(
    counters: DataFrame, events: DataFrame, capacity: int = SERIES_COUNTERS
) -> DataFrame:
    """Merge events into a Misra-Gries summary: rows of ``name`` and ``events``, with the total under a null name.

    At most ``capacity`` counters are retained, each decremented by the largest evicted count. Regardless
    of merge order, a count is underestimated by less than total / capacity (Agarwal et al., "Mergeable
    Summaries", 2012).
    """
    increments = events.select(
        F.explode(F.array(series_name(), F.lit(None))).alias("name"),
        F.lit(1).alias("events"),
    )
    merged_counts = (
        increments.unionByName(counters.select("name", "events"))
        .groupBy("name")
        .agg(F.sum("events").alias("events"))
    )
    top_counts = merged_counts.orderBy(
        F.desc("events"), F.asc_nulls_first("name")
    ).limit(capacity + 2)
    window = Window.partitionBy(F.isnull("name"))
    decrement = F.when(
        F.count("name").over(window) > capacity, F.min("events").over(window)
    ).otherwise(0)
    return top_counts.withColumn("events", F.col("events") - decrement).filter(
        F.col("events") > 0
    )


def find_heavy_hitters(counters: DataFrame, min_share: float) -> DataFrame:
    """Return the series whose counter is at least ``min_share`` of the ``total`` event count."""
    total = counters.filter(F.col("name").isNull()).agg(F.sum("events")).scalar()
    series_counts = counters.filter(F.col("name").isNotNull()).select(
        "name", "events", total.alias("total")
    )
    return series_counts.filter(F.col("events") >= min_share * F.col("total"))
