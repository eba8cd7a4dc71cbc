"""Helpers to compute a DataFrame's time range and to split or filter it by time."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.instants import EPOCH, MINUTE, as_utc, as_timestamp_column


class TimeSpan(NamedTuple):
    """A UTC time range with inclusive bounds."""

    first: datetime
    last: datetime


def time_span(df: DataFrame, column: str) -> TimeSpan | None:
    """Return the minimum and maximum of a timestamp column, or ``None`` if it has no non-null values."""
    bounds = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return (
        None
        if bounds[0] is None
        else TimeSpan(*(EPOCH + timedelta(microseconds=micros) for micros in bounds))
    )


def split_at(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``cutoff`` and rows at or after it."""
    return df.filter(F.col(column) < as_timestamp_column(cutoff)), df.filter(
        F.col(column) >= as_timestamp_column(cutoff)
    )


def in_minute_range(
    column: str, start: datetime | None, end: datetime | None
) -> Column:
    """Build the predicate ``start <= column < end``. Raise ``ValueError`` if a bound isn't minute-aligned."""
    if any(bound and (as_utc(bound) - EPOCH) % MINUTE for bound in (start, end)):
        raise ValueError("the range must start and end on whole minutes")
    start_filter = F.col(column) >= as_timestamp_column(start) if start else F.lit(True)
    return (
        start_filter & (F.col(column) < as_timestamp_column(end))
        if end
        else start_filter
    )
