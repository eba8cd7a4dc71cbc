"""Validate series requests and prepare them to be answered."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.calendar import GRANULARITIES, zone_names
from minutebook.functions.instants import (
    MILLISECOND,
    floor_timestamp,
    as_timestamp_column,
    shift_timestamp,
)
from minutebook.functions.literals import is_in_values
from minutebook.functions.series import aggregation_name_column
from minutebook.schemas import REJECTED_REQUEST

AGGREGATE_FUNCTIONS = ("NONE", "SUM", "MIN", "MAX", "AVG")

# Reads lag the clock so that they don't depend on in-flight writes.
STALENESS = timedelta(minutes=1)
# Few late events arrive after this long, so answers are worth caching.
SETTLED_AGE = timedelta(hours=168)

# Error messages, in the order in which the checks are applied.
MISSING_BOUND = "missing bound"
EMPTY_RANGE = "start must be before end"
UNKNOWN_ZONE = "unknown time zone"
UNKNOWN_GRANULARITY = "unrecognized granularity"
UNKNOWN_FUNCTION = "unrecognized aggregate function"


def validate_requests(
    requests: DataFrame, settled_age: timedelta = SETTLED_AGE
) -> DataFrame:
    """Add ``error``, ``series_function``, ``query_function``, ``settled`` and ``read_ts`` to requests.

    A valid request is ``settled`` (cacheable) if it allows caching and its range ended more than
    ``settled_age`` before it was made.
    """
    start = F.col("start_ts")
    end = F.col("end_ts")
    function = F.col("aggregate_function")
    error = (
        F.when(start.isNull() | end.isNull(), MISSING_BOUND)
        .when(start >= end, EMPTY_RANGE)
        .when(~is_in_values("time_zone", zone_names()), UNKNOWN_ZONE)
        .when(~is_in_values("granularity", GRANULARITIES), UNKNOWN_GRANULARITY)
        .when(
            ~is_in_values("aggregate_function", AGGREGATE_FUNCTIONS), UNKNOWN_FUNCTION
        )
    )
    is_valid = F.col("error").isNull()
    is_before_cutoff = floor_timestamp(end, MILLISECOND) < floor_timestamp(
        shift_timestamp("requested_at", -settled_age), MILLISECOND
    )
    return requests.withColumn("error", error).withColumns(
        {
            "series_function": aggregation_name_column(),
            "query_function": F.when(
                is_valid,
                F.when(function == "NONE", aggregation_name_column()).otherwise(
                    function
                ),
            ),
            "settled": is_valid & ~F.col("no_cache") & is_before_cutoff,
            "read_ts": read_time(F.col("requested_at")),
        }
    )


def read_time(clock: datetime | Column | None = None) -> Column:
    """Return the as-of timestamp for a read made at ``clock``."""
    return shift_timestamp(as_timestamp_column(clock), -STALENESS)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.col("error").isNull()).drop("error")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, in the ``REJECTED_REQUEST`` schema."""
    return validated.filter(F.col("error").isNotNull()).select(REJECTED_REQUEST.names)
