"""Aggregations over all series: merged minutes, calendar intervals and a catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.calendar import interval_start
from minutebook.functions.instants import MINUTE, floor_timestamp, utc_date
from minutebook.functions.series import is_count_series, merged, aggregation_name_column
from minutebook.operators.requests import read_time


def merge_minutes(df: DataFrame) -> DataFrame:
    """Merge to one row per series and UTC minute, with ``value``, latest ``insert_ts`` and ``partial_rows`` count."""
    return merge_periods(df, MINUTE)


def merge_periods(df: DataFrame, period: timedelta) -> DataFrame:
    """Like :func:`merge_minutes` for any UTC ``period``. Already merged rows contribute their ``partial_rows`` count."""
    partial_count = (
        F.sum(F.coalesce("partial_rows", F.lit(1)))
        if "partial_rows" in df.columns
        else F.count("*")
    )
    return df.groupBy(
        "name", floor_timestamp("interval_ts", period).alias("interval_ts")
    ).agg(
        merged().alias("value"),
        F.max("insert_ts").alias("insert_ts"),
        partial_count.alias("partial_rows"),
    )


def snapshot(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the merged minutes visible at ``as_of``. Rows inserted later don't affect the result."""
    read_ts = read_time(as_of)
    minutes_df = merge_minutes(df.filter(F.col("insert_ts") <= read_ts))
    return minutes_df.select("name", "interval_ts", "value", read_ts.alias("read_ts"))


def downsample(
    df: DataFrame, zones: Sequence[str], granularities: Sequence[str]
) -> DataFrame:
    """Downsample each series to every given time zone and granularity in one scan and one shuffle.

    Each series uses its own aggregate function. These are associative, so partial rows need not be merged first.
    """
    intervals = (
        F.struct(
            F.lit(zone).alias("time_zone"),
            F.lit(granularity).alias("granularity"),
            interval_start("interval_ts", zone, granularity).alias("interval_start"),
        )
        for zone, granularity in product(zones, granularities)
    )
    exploded_df = df.select("name", "value", F.inline(F.array(*intervals)))
    return exploded_df.groupBy(
        "time_zone", "granularity", "name", "interval_start"
    ).agg(merged().alias("value"))


def aggregate_local_days(df: DataFrame, zone: str) -> DataFrame:
    """Aggregate each series' ``value`` per calendar day in ``zone``, keyed by the ``day_start`` timestamp."""
    daily_df = downsample(df, [zone], ["DAY"])
    return daily_df.select("name", F.col("interval_start").alias("day_start"), "value")


def minute_statistics(df: DataFrame, zone: str, granularity: str) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum of the merged minutes per series and interval."""
    start = interval_start("interval_ts", zone, granularity).alias("interval_start")
    agg_funcs = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}
    statistics = (
        agg_func("value").alias(f"{name}_value") for name, agg_func in agg_funcs.items()
    )
    return (
        merge_minutes(df)
        .groupBy("name", start)
        .agg(F.count("*").alias("minutes"), *statistics)
    )


def daily_totals(df: DataFrame) -> DataFrame:
    """Return the ``total`` per series and UTC ``day``. Days without rows are omitted."""
    return df.groupBy("name", utc_date("interval_ts").alias("day")).agg(
        F.sum("value").alias("total")
    )


def daily_counts(df: DataFrame) -> DataFrame:
    """Return the daily totals of count series: at most one row per series and day, regardless of event volume."""
    return daily_totals(df.filter(is_count_series()))


def catalog(df: DataFrame) -> DataFrame:
    """Return one row per series with its aggregate function, time span, size, overall value and latest minute."""
    minutes_df = merge_minutes(df)
    return minutes_df.groupBy("name").agg(
        aggregation_name_column().alias("aggregate_function"),
        F.min("interval_ts").alias("first_minute"),
        F.max("interval_ts").alias("last_minute"),
        F.count("*").alias("minutes"),
        F.sum("partial_rows").alias("partial_rows"),
        merged().alias("overall_value"),
        F.max_by("value", "interval_ts").alias("last_value"),
        F.max("insert_ts").alias("last_insert_ts"),
    )
