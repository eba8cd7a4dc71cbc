"""Single-request lookups. Name, range and read time are literals, so all are pushed down to the Parquet scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.calendar import (
    GRANULARITIES,
    interval_start,
    zone_names,
    format_local_timestamp,
)
from minutebook.functions.instants import MINUTE, as_utc, floor_timestamp
from minutebook.functions.series import get_aggregation_name
from minutebook.operators import requests
from minutebook.operators.directory import current_entries
from minutebook.operators.requests import read_time
from minutebook.operators.series import merge_minutes
from minutebook.sources.table import Table


@dataclass(frozen=True)
class SeriesRequest:
    """A request for the values of one series. Invalid arguments raise ``ValueError`` with the reason."""

    name: str
    start: datetime
    end: datetime
    time_zone: str = "UTC"
    granularity: str = "MINUTE"
    aggregate_function: str = "NONE"
    end_inclusive: bool = True

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError(requests.MISSING_BOUND)
        if as_utc(self.start) >= as_utc(self.end):
            raise ValueError(requests.EMPTY_RANGE)
        if self.time_zone not in zone_names():
            raise ValueError(requests.UNKNOWN_ZONE)
        if self.granularity not in GRANULARITIES:
            raise ValueError(requests.UNKNOWN_GRANULARITY)
        if self.aggregate_function not in requests.AGGREGATE_FUNCTIONS:
            raise ValueError(requests.UNKNOWN_FUNCTION)


def get_series_values(
    intervals: Table, request: SeriesRequest, now: datetime | None = None
) -> DataFrame:
    """Return the request's non-empty intervals in time order.

    Each row has ``interval_start`` in epoch seconds, the same time formatted as ``local_start``, the
    ``value`` and the ``read_ts`` as of which the series was read.
    """
    read_ts = read_time(now)
    end = as_utc(request.end) + timedelta(
        microseconds=1 if request.end_inclusive else 0
    )
    rows = intervals.read(request.start, end).filter(
        (F.col("name") == request.name) & (F.col("insert_ts") <= read_ts)
    )

    series_function = get_aggregation_name(request.name)
    query_function = (
        series_function
        if request.aggregate_function == "NONE"
        else request.aggregate_function
    )
    # A sum of sums or a minimum of minima can skip the per-minute merge, which saves a shuffle.
    values = rows if query_function == series_function else merge_minutes(rows)
    start = F.unix_seconds(
        interval_start(
            floor_timestamp("interval_ts", MINUTE),
            request.time_zone,
            request.granularity,
        )
    )
    local_start = format_local_timestamp(F.col("interval_start"), request.time_zone)
    return (
        values.groupBy(start.alias("interval_start"))
        .agg(F.call_function(query_function, "value").alias("value"))
        .select(
            "interval_start",
            local_start.alias("local_start"),
            "value",
            read_ts.alias("read_ts"),
        )
        .orderBy("interval_start")
    )


def list_series_with_prefix(
    directory: Table, intervals: Table, prefix: str, now: datetime | None = None
) -> DataFrame:
    """Return the ``name`` and ``aggregate_function`` of each series that starts with the literal ``prefix``.

    The interval table is scanned only for data that the directory hasn't indexed yet.
    """
    is_match = F.col("name").startswith(prefix) & (F.col("insert_ts") <= read_time(now))
    matches = current_entries(directory, intervals).filter(is_match)
    return matches.select("name", "aggregate_function", read_time(now).alias("read_ts"))
