"""Helpers for naming series and selecting their aggregate functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURE = "count"


def series_name(measure: Column | str = COUNT_MEASURE) -> Column:
    """Build the name ``type[.customer].measure`` from event columns. An empty customer yields an empty segment."""
    return F.concat_ws(".", "type", "customer", F.lit(measure))


def is_count_series() -> Column:
    """Check whether the ``name`` column identifies an event count series."""
    return F.col("name").endswith(f".{COUNT_MEASURE}")


def select_by_aggregation(
    sum_value: Column | str, min_value: Column | str, max_value: Column | str
) -> Column:
    """Select a value by the suffix of the ``name`` column, the only place a series' aggregation is recorded."""
    name = F.col("name")
    return (
        F.when(name.endswith(".min"), min_value)
        .when(name.endswith(".max"), max_value)
        .otherwise(sum_value)
    )


def get_aggregation_name(name: str) -> str:
    """Return the aggregation (``SUM``, ``MIN`` or ``MAX``) for a literal series name."""
    return {".min": "MIN", ".max": "MAX"}.get(name[-4:], "SUM")


def aggregation_name_column() -> Column:
    """Return the aggregation (``SUM``, ``MIN`` or ``MAX``) for the series in the ``name`` column."""
    return select_by_aggregation("SUM", "MIN", "MAX")


def merged(value: Column | str = "value") -> Column:
    """Aggregate ``value`` with each series' aggregate function. The grouping keys must include ``name``.

    NaN compares greater than any number and propagates through sums.
    """
    return select_by_aggregation(F.sum(value), F.min(value), F.max(value))
