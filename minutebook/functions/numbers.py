"""Helpers for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    return value - F.pmod(value, step)
