"""Derived time series for dashboards.

All window functions here run over daily aggregates, so even the largest series has only one row per day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.calendar import truncate_date
from minutebook.functions.instants import (
    MINUTE,
    floor_timestamp,
    as_timestamp_column,
    periods_since_epoch,
    shift_timestamp,
    utc_date,
)
from minutebook.functions.series import COUNT_MEASURE, is_count_series
from minutebook.operators.series import daily_counts, daily_totals


def daily_means(intervals: DataFrame) -> DataFrame:
    """Compute the daily mean per event by dividing each sum series' total by that of its count series."""
    # A name with fewer than two dots has an empty prefix, and therefore no matching count series.
    prefix = F.left(
        "name", F.length("name") - F.length(F.substring_index("name", ".", -2))
    )
    sums = daily_totals(
        intervals.filter(F.col("name").endswith(".sum") & (prefix != ""))
    )
    counts = daily_counts(intervals).toDF("count_name", "day", "events")
    return (
        sums.withColumn("count_name", F.concat(prefix, F.lit(COUNT_MEASURE)))
        .join(counts, ["count_name", "day"], "left")
        .select(
            "name",
            "day",
            "count_name",
            "total",
            "events",
            F.try_divide("total", "events").alias("mean"),
        )
    )


def weekly_error_ratio(
    intervals: DataFrame, call_type: str, error_type: str
) -> DataFrame:
    """Compute errors / (calls + errors) per ISO week and ``scope`` (the series name without type and measure)."""
    name = F.col("name")
    is_call = name.startswith(f"{call_type}.")
    is_error = name.startswith(f"{error_type}.")
    prefix_length = F.when(is_call, len(call_type)).otherwise(len(error_type)) + 1
    scope = F.substr(
        name, prefix_length + 1, F.length(name) - prefix_length - len(COUNT_MEASURE)
    )

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("value")).otherwise(0.0))

    weekly_stats = (
        intervals.filter(is_count_series() & (is_call | is_error))
        .groupBy(
            scope.alias("scope"),
            truncate_date(utc_date("interval_ts"), "ISOWEEK").alias("week"),
        )
        .agg(sum_if(is_call).alias("calls"), sum_if(is_error).alias("errors"))
    )
    return weekly_stats.withColumn(
        "error_ratio", F.try_divide("errors", F.col("calls") + F.col("errors"))
    )


def gap_filled_counts(intervals: DataFrame) -> DataFrame:
    """Return zero-filled daily counts with a trailing 7-day mean, a 7-day lag and a month-to-date total."""
    series_window = Window.partitionBy("name").orderBy("day")
    # Explode each day with data into itself plus the missing days that follow it.
    empty_days = F.coalesce(
        F.datediff(F.lead("day").over(series_window), "day") - 1, F.lit(0)
    )
    is_filled = F.col("step") > 0
    daily_values = (
        daily_counts(intervals)
        .withColumn("empty_days", empty_days)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            "name",
            F.date_add("day", "step").alias("day"),
            F.when(is_filled, 0.0).otherwise(F.col("total")).alias("value"),
            is_filled.alias("filled"),
        )
    )
    month_window = Window.partitionBy("name", F.trunc("day", "month")).orderBy("day")
    return daily_values.withColumns(
        {
            "mean_7d": F.avg("value").over(series_window.rowsBetween(-6, 0)),
            "week_ago": F.lag("value", 7).over(series_window),
            "month_to_date": F.sum("value").over(month_window),
        }
    )


def find_inactivity_gaps(
    intervals: DataFrame, now: datetime, longer_than: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Find gaps exceeding ``longer_than`` in each count series. Gaps still open at ``now`` have a null ``next_active``.

    Such a gap cannot fit inside a period of that length, so only each period's first and last activity are compared.
    """
    minute = floor_timestamp("interval_ts", MINUTE)
    now_ts = as_timestamp_column(now)
    periods = (
        intervals.filter(is_count_series() & (minute < now_ts))
        .groupBy("name", periods_since_epoch(minute, longer_than))
        .agg(F.min(minute).alias("first_active"), F.max(minute).alias("last_active"))
    )
    next_active = F.lead("first_active").over(
        Window.partitionBy("name").orderBy("first_active")
    )
    gap_end = F.coalesce("next_active", now_ts)
    return (
        periods.select("name", "last_active", next_active.alias("next_active"))
        .filter(gap_end > shift_timestamp("last_active", longer_than))
        .withColumn(
            "gap_minutes",
            periods_since_epoch(gap_end, MINUTE)
            - periods_since_epoch("last_active", MINUTE),
        )
    )
