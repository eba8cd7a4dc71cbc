"""Answer a table of series requests from the interval table.

Aggregation has two stages: rows are merged per minute with the series' own function, and the merged
minutes are then aggregated with the request's function. Each request also has its own read time.

With few requests per series, as in a streaming micro-batch, the requests are broadcast-joined to the
rows. With more, that join would pair every request for a hot series with every row of that series.
Instead, each request is exploded into one *probe* row per UTC day, which is joined to the coarsest
pre-aggregated pieces (see :mod:`minutebook.operators.pieces`) that give an exact result. This spreads
a high-volume series over as many tasks as it has days, and a fully covered day costs one piece, or 96
if an interval ends within it, regardless of its row count. Requests for a hot series are also salted
(the ``lane`` column), with the pieces replicated per salt, so that no single task receives all
requests for one day.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.calendar import (
    CALENDAR_UNITS,
    truncate_date,
    format_local_timestamp,
)
from minutebook.functions.instants import (
    EPOCH,
    SECOND,
    floor_timestamp,
    to_micros,
    utc_date,
    utc_midnight,
)
from minutebook.functions.literals import typed_literal, is_in_values
from minutebook.functions.numbers import floor_to_multiple
from minutebook.functions.series import select_by_aggregation, merged
from minutebook.operators import pieces
from minutebook.operators.pieces import (
    DAY,
    HOUR,
    MINUTE,
    ReadTimeBuckets,
    combine_stats,
    split_into_pieces,
    single_minute_stats,
)
from minutebook.session import repartition_for_fanout
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.table import Table

# Since this date, all time zone offsets and transitions have been aligned to UTC quarter hours.
QUARTERS_ALIGN_SINCE = datetime(2012, 1, 1, tzinfo=UTC)
# Maximum number of series names pushed down to the Parquet scan; above this, a semi join is used.
MAX_PUSHED_NAMES = 2000
# Requests are broadcast only if both the count per series and the total size are within these limits.
MAX_BROADCAST_PER_SERIES = 128
MAX_BROADCAST_BYTES = 16 * 2**20
_REQUEST_OVERHEAD_BYTES = 160
# A series with more requests than this is rolled up per read-time bucket: one per day, up to MAX_ERAS.
POPULAR_FROM = 10_000
MAX_ERAS = 16
REQUESTS_PER_LANE = 2500
# If the requests span more than this, it is cheaper to look up which days have rows first.
_LONG_RANGE_THRESHOLD = 1500 * DAY
_MAX_TIME_MICROS = 2**62


class _ScanScope(NamedTuple):
    """The combined scan bounds of all requests. Like all times here, these are in epoch microseconds."""

    first: int
    last: int
    earliest_read: int
    latest_read: int
    names: list[str] | None
    popular: dict[str, int]
    fits_broadcast: bool


def answer_requests(
    intervals: Table | DataFrame, requests: DataFrame, end_inclusive: bool = True
) -> DataFrame:
    """Return ``interval_start``, ``minutes`` and ``value`` for each ``request_id`` and non-empty interval.

    ``requests`` must be validated and accepted, with unique ids. Each reads the rows written up to its
    ``read_ts``, or all rows if that is null. ``interval_start`` is in epoch seconds.
    """
    ranges = requests.select(
        "request_id",
        "name",
        "time_zone",
        "granularity",
        "query_function",
        F.unix_micros("start_ts").alias("first"),
        (F.unix_micros("end_ts") - (0 if end_inclusive else 1)).alias("last"),
        F.coalesce(F.unix_micros("read_ts"), F.lit(_MAX_TIME_MICROS)).alias("read"),
    )
    scope = _compute_scan_scope(ranges)
    rows = _scan_rows_in_scope(intervals, ranges, scope)
    partial_stats = (
        _partial_stats_from_rows(rows, ranges)
        if scope.fits_broadcast
        else _partial_stats_from_pieces(rows, ranges, scope)
    )
    stats = partial_stats.groupBy(
        "request_id", "time_zone", "granularity", "query_function", "interval"
    ).agg(*combine_stats())

    start = F.timestamp_micros("interval")
    is_local = is_in_values("granularity", CALENDAR_UNITS)
    start = F.unix_seconds(
        F.when(is_local, F.to_utc_timestamp(start, F.col("time_zone"))).otherwise(start)
    )
    value = F.expr(
        "CASE query_function WHEN 'SUM' THEN total WHEN 'MIN' THEN lowest WHEN 'MAX' THEN highest"
        " WHEN 'AVG' THEN total / minutes END"
    )
    return stats.select(
        "request_id", start.alias("interval_start"), "minutes", value.alias("value")
    )


def answer_for_clients(intervals: Table | DataFrame, requests: DataFrame) -> DataFrame:
    """Answer requests in the :func:`unpack_responses` format, truncating bounds to seconds as clients do."""
    truncated = requests.withColumns(
        {bound: floor_timestamp(bound, SECOND) for bound in ("start_ts", "end_ts")}
    )
    answers = answer_requests(intervals, truncated).join(
        truncated.select("request_id", "time_zone"), "request_id"
    )
    position = F.row_number().over(
        Window.partitionBy("request_id").orderBy("interval_start")
    )
    local_start = format_local_timestamp(F.col("interval_start"), F.col("time_zone"))
    return answers.select(
        "request_id",
        position.alias("position"),
        local_start.alias("local_start"),
        "value",
    )


def pack_responses(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Attach each request's answer as the parallel arrays ``timestamps`` and ``interval_values``."""
    points = F.sort_array(F.collect_list(F.struct("interval_start", "value")))
    packed = requests.join(
        answers.groupBy("request_id").agg(points.alias("points")), "request_id", "left"
    )
    arrays = {"timestamps": "points.interval_start", "interval_values": "points.value"}
    return packed.withColumns(
        {name: F.coalesce(field, F.array()) for name, field in arrays.items()}
    ).drop("points")


def unpack_responses(responses: DataFrame) -> DataFrame:
    """Explode packed responses into rows numbered in time order, with start times in the request's time zone."""
    points = F.posexplode(F.arrays_zip("timestamps", "interval_values")).alias(
        "index", "point"
    )
    return responses.select("request_id", "time_zone", points).select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        format_local_timestamp(F.col("point.timestamps"), F.col("time_zone")).alias(
            "local_start"
        ),
        F.col("point.interval_values").alias("value"),
    )


def _compute_scan_scope(ranges: DataFrame) -> _ScanScope:
    """Run a small job to collect the scan bounds and, if there are few enough, the series names."""
    bounds = (F.min("first"), F.max("last"), F.min("read"), F.max("read"))
    by_name = ranges.groupBy("name").agg(F.count("*").alias("requests"), *bounds)
    top_series = by_name.orderBy(F.desc("requests")).take(MAX_PUSHED_NAMES + 1)
    hot_series = {
        name: request_count
        for name, request_count, *_ in top_series
        if request_count > POPULAR_FROM
    }
    if len(top_series) > MAX_PUSHED_NAMES:
        return _ScanScope(
            *ranges.agg(*bounds).first(),
            names=None,
            popular=hot_series,
            fits_broadcast=False,
        )
    if not top_series:
        return _ScanScope(0, 0, 0, 0, names=[], popular={}, fits_broadcast=True)
    names, counts, starts, ends, earliest_reads, latest_reads = zip(
        *top_series, strict=True
    )
    size_bytes = sum(
        request_count * (len(name.encode()) + _REQUEST_OVERHEAD_BYTES)
        for name, request_count, *_ in top_series
    )
    fits_broadcast = (
        max(counts) <= MAX_BROADCAST_PER_SERIES and size_bytes <= MAX_BROADCAST_BYTES
    )
    return _ScanScope(
        min(starts),
        max(ends),
        min(earliest_reads),
        max(latest_reads),
        list(names),
        hot_series,
        fits_broadcast,
    )


def _scan_rows_in_scope(
    intervals: Table | DataFrame, ranges: DataFrame, scope: _ScanScope
) -> DataFrame:
    """Read only the day partitions in scope, filtering on plain columns so that the scan can skip row groups."""
    rows = intervals
    if isinstance(intervals, Table):
        epoch_days = range(scope.first // DAY, scope.last // DAY + 1)
        rows = intervals.read_days(
            day
            for day in intervals.snapshot().days
            if (day - EPOCH.date()).days in epoch_days
        )

    start_ts, end_ts, read_ts = (
        F.timestamp_micros(F.lit(time))
        for time in (scope.first, scope.last, scope.latest_read)
    )
    rows = rows.filter(F.col("interval_ts").between(start_ts, end_ts))
    if scope.latest_read < _MAX_TIME_MICROS:
        rows = rows.filter(F.col("insert_ts") <= read_ts)
    if scope.names is None:
        return rows.join(
            materialize_to_scratch(ranges.select("name").distinct()),
            "name",
            "left_semi",
        )
    return rows.filter(is_in_values("name", scope.names))


def _partial_stats_from_rows(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the statistics and ``interval`` of every minute visible to each request, using a broadcast join."""
    time = F.unix_micros("interval_ts")
    minute = F.col("minute")
    return (
        rows.join(F.broadcast(ranges), "name")
        .filter(
            time.between(F.col("first"), F.col("last"))
            & (F.unix_micros("insert_ts") <= F.col("read"))
        )
        .withColumn("minute", floor_to_multiple(time, MINUTE))
        .groupBy(
            "request_id", "name", "time_zone", "granularity", "query_function", "minute"
        )
        .agg(*single_minute_stats(merged()))
        .withColumn("offset", _utc_offset_at(minute))
        .withColumn("interval", _interval_start_at(minute, F.col("offset")))
    )


def _partial_stats_from_pieces(
    rows: DataFrame, ranges: DataFrame, scope: _ScanScope
) -> DataFrame:
    """Compute statistics per request and ``interval``, with a separate row for each partially covered minute."""
    time = F.col("minute")
    interval = F.coalesce(
        "interval", _interval_start_at(time, F.coalesce("offset", _utc_offset_at(time)))
    ).alias("interval")
    partial_minute = F.when(F.isnotnull("row_time"), time).alias("cut_minute")
    minute_stats = F.struct(
        *single_minute_stats(
            select_by_aggregation(F.col("total"), F.col("lowest"), F.col("highest"))
        )
    )
    stats = F.when(
        F.isnull("cut_minute"), F.struct("minutes", "total", "lowest", "highest")
    ).otherwise(minute_stats)
    # This aggregation processes every joined row, so group on numeric keys only and rejoin the strings afterwards.
    return (
        _join_visible_pieces(rows, ranges, scope)
        .withColumn("minute", floor_to_multiple(F.col("begin"), MINUTE))
        .groupBy("request_id", interval, partial_minute)
        .agg(*combine_stats())
        .join(ranges, "request_id")
        .withColumn("closed", stats)
        .select(*ranges.columns, "interval", "closed.*")
    )


def _join_visible_pieces(
    rows: DataFrame, ranges: DataFrame, scope: _ScanScope
) -> DataFrame:
    """Join each probe to the pieces that are within its range and valid at its read time."""
    bucket_count = min(MAX_ERAS, (scope.latest_read - scope.earliest_read) // DAY + 1)
    read_buckets = ReadTimeBuckets(
        scope.earliest_read, scope.latest_read, list(scope.popular), bucket_count
    )
    salts_per_series = {
        name: math.ceil(request_count / REQUESTS_PER_LANE)
        for name, request_count in scope.popular.items()
    }
    salt_count = F.coalesce(
        typed_literal(salts_per_series, "map<string, long>")[F.col("name")], F.lit(1)
    )
    salted_ranges = ranges.withColumn(
        "lane", F.zeroifnull(F.pmod(F.xxhash64("request_id"), salt_count))
    )
    replicated_pieces = split_into_pieces(rows, read_buckets).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    # Force a sort-merge join: Spark would estimate the probes' size from the requests and might broadcast them.
    probes = _build_probes(
        salted_ranges, _utc_days_to_probe(rows, scope), read_buckets
    ).hint("merge")
    joined = probes.join(replicated_pieces, ["name", "shelf", "slot", "era", "lane"])
    is_current = F.expr("written <= read AND (superseded IS NULL OR read < superseded)")
    is_in_range = F.expr("first <= begin AND end <= last")
    is_in_partial_minute = ~is_in_range & F.expr("row_time BETWEEN first AND last")
    return joined.filter(
        is_current
        & F.when(F.isnull("row_time"), is_in_range).otherwise(is_in_partial_minute)
    )


def _utc_days_to_probe(rows: DataFrame, scope: _ScanScope) -> Column:
    """Return the UTC days in a request's range.

    A range such as "all time" spans millions of days, so long ranges include only the days that have rows.
    """
    first_day = floor_to_multiple(F.col("first"), DAY)
    range_end = F.col("last")
    if scope.last - scope.first <= _LONG_RANGE_THRESHOLD:
        return F.sequence(first_day, range_end, F.lit(DAY))
    days = (
        rows.select(floor_to_multiple(F.unix_micros("interval_ts"), DAY))
        .distinct()
        .collect()
    )
    return F.filter(
        typed_literal([day_start for (day_start,) in days], "array<long>"),
        lambda day: day.between(first_day, range_end),
    )


def _build_probes(
    ranges: DataFrame, day_starts: Column, read_buckets: ReadTimeBuckets
) -> DataFrame:
    """Explode each request into one probe per UTC day, plus one for short-lived versions.

    Time zone conversion is slow, so a probe precomputes the UTC ``offset`` if it is constant all day,
    and the ``interval`` if the whole day falls within one.
    """
    day_start = F.col("midnight")
    day_end = F.col("midnight") + (DAY - 1)
    offset = F.col("offset")
    is_quarter_aligned = day_start >= to_micros(QUARTERS_ALIGN_SINCE - EPOCH)
    covers_full_day = (
        (F.col("first") <= day_start)
        & (day_end <= F.col("last"))
        & (day_end <= F.col("read"))
    )
    tier = (
        F.when(day_start.isNull(), pieces.FLEETING)
        .when(
            ~(covers_full_day & is_quarter_aligned)
            | (F.col("granularity") == "MINUTE"),
            pieces.MINUTES,
        )
        .when(F.isnull("interval"), pieces.QUARTERS)
        .otherwise(pieces.DAYS)
    )
    # For a nullable join key, Spark would infer a not-null filter that recomputes all of the above.
    bucket_start = F.zeroifnull(
        F.when(
            F.col("shelf").isin(pieces.QUARTERS, pieces.DAYS),
            read_buckets.start_of(F.col("read")),
        )
    )
    return (
        repartition_for_fanout(ranges, "request_id")
        .withColumn("midnight", F.explode(F.array_append(day_starts, F.lit(None))))
        .withColumn("offset", _utc_offset_at(day_start))
        .withColumn(
            "offset",
            F.when(is_quarter_aligned & (offset == _utc_offset_at(day_end)), offset),
        )
        .withColumn("interval", _interval_start_at(day_end, offset))
        .withColumn(
            "interval",
            F.when(F.col("interval") <= day_start + offset, F.col("interval")),
        )
        .withColumns(
            {
                "shelf": tier,
                "slot": F.coalesce(day_start, floor_to_multiple(F.col("read"), HOUR)),
            }
        )
        .withColumn("era", bucket_start)
    )


def _utc_offset_at(time: Column) -> Column:
    return (
        F.unix_micros(
            F.from_utc_timestamp(F.timestamp_micros(time), F.col("time_zone"))
        )
        - time
    )


def _interval_start_at(time: Column, offset: Column) -> Column:
    """Return the start of the interval containing ``time``: in UTC for minutes and hours, otherwise in local time."""
    granularity = F.col("granularity")
    local_time = time + offset
    step = F.when(granularity == "MINUTE", MINUTE).when(granularity == "HOUR", HOUR)
    local_start = utc_midnight(
        truncate_date(utc_date(F.timestamp_micros(local_time)), granularity)
    )
    return F.coalesce(time - F.pmod(local_time, step), F.unix_micros(local_start))
