"""Smoothing, trend lines and forecasts for the daily totals of count series."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.numbers import is_finite
from minutebook.operators.series import daily_counts

TRAINING_WEEKS = 4
# Shrinkage weight that pulls the day-of-week mean toward the pooled workday or weekend mean.
POOLING = 1 / 3


def holt_smooth(
    df: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's double exponential smoothing, returning a ``level`` and ``trend`` for each day with data.

    Missing days are treated as zero. The recurrence is computed as a fold over one array of days per series.
    """

    def update_state(state: Column, total: Column) -> Column:
        level = level_weight * total + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return _smoothing_state(state["day"] + 1, total, level, trend)

    def append_state(states: Column, current: Column) -> Column:
        previous = F.element_at(states, -1)
        totals = F.array_append(
            F.array_repeat(F.lit(0.0), F.datediff(current["day"], previous["day"]) - 1),
            current["total"],
        )
        return F.concat(states, F.array(F.aggregate(totals, previous, update_state)))

    sorted_days = F.sort_array(F.collect_list(F.struct("day", "total")))
    series_df = daily_counts(df).groupBy("name").agg(sorted_days.alias("days"))
    first = F.col("days")[0]
    initial_states = F.array(
        _smoothing_state(first["day"], first["total"], first["total"], F.lit(0.0))
    )
    initial_states = initial_states.cast(
        "array<struct<day: date, total: double, level: double, trend: double>>"
    )
    return series_df.select(
        "name",
        F.inline(
            F.aggregate(
                F.slice("days", 2, F.size("days")), initial_states, append_state
            )
        ),
    )


def fit_linear_trends(df: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares line to each series' finite daily totals, with time measured from its first day."""
    x = F.unix_date("day")
    has_variance = F.min("total") < F.max("total")
    slope = F.when(has_variance, F.regr_slope("total", x)).otherwise(0.0)
    mean_days_since_first = (F.sum(x) - F.count("*") * F.min(x)) / F.count("*")
    totals = daily_counts(df).filter(is_finite("total"))
    fits = totals.groupBy("name").agg(
        F.count("*").alias("days"),
        (F.avg("total") - slope * mean_days_since_first).alias("intercept"),
        slope.alias("slope"),
        F.when(has_variance, F.regr_r2("total", x)).alias("r_squared"),
    )
    return fits.filter(F.col("days") >= min_days)


def forecast(df: DataFrame, start_date: date, horizon_days: int = 14) -> DataFrame:
    """Forecast ``horizon_days`` daily totals from ``start_date`` using only earlier data, and include the actuals.

    ``baseline`` is the mean for the same day of the week over the last four weeks. A mean of four samples
    is noisy, so ``forecast`` shrinks it toward the pooled mean for its day type (workday or weekend).
    """
    offset = F.col("offset")
    totals = daily_counts(df.filter(is_finite("value"))).withColumn(
        "offset", F.datediff("day", F.lit(start_date))
    )
    entry_in_range = F.when(
        offset.between(-7 * TRAINING_WEEKS, horizon_days - 1),
        F.struct("offset", "total"),
    )
    series_df = totals.groupBy("name").agg(
        F.min(offset).alias("since"),
        F.map_from_entries(F.collect_list(entry_in_range)).alias("totals"),
    )

    def is_weekend(day: Column) -> Column:
        return F.pmod(day + start_date.weekday(), 7) >= 5

    def sum_history(predicate: Callable[[Column], Column]) -> Column:
        matching_totals = F.map_filter(
            "totals", lambda day, _: (day < 0) & predicate(day)
        )
        return F.aggregate(
            F.sort_array(F.map_values(matching_totals)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    baseline = sum_history(lambda day: F.pmod(day - offset, 7) == 0) / TRAINING_WEEKS
    pooled_day_count = TRAINING_WEEKS * F.when(is_weekend(offset), 2).otherwise(5)
    pooled_mean = (
        sum_history(lambda day: is_weekend(day) == is_weekend(offset))
        / pooled_day_count
    )
    horizon_df = series_df.filter(F.col("since") < 0).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    return horizon_df.withColumn("baseline", baseline).select(
        "name",
        F.date_add(F.lit(start_date), offset).alias("day"),
        F.coalesce(F.col("totals")[offset], F.lit(0.0)).alias("actual"),
        "baseline",
        F.greatest(
            (1 - POOLING) * F.col("baseline") + POOLING * pooled_mean, F.lit(0.0)
        ).alias("forecast"),
    )


def _smoothing_state(
    day: Column, total: Column, level: Column, trend: Column
) -> Column:
    return F.struct(
        day.alias("day"),
        total.alias("total"),
        level.alias("level"),
        trend.alias("trend"),
    )
