"""Split series into partial aggregates (*pieces*) that are combined to answer requests.

A piece holds the count, sum, minimum and maximum of a set of merged minutes. A request can use it if
its range covers ``begin`` to ``end`` and its read time is in the validity period from ``written`` to
``superseded``. The join keys are the series ``name``, the tier (``shelf``), the time partition
(``slot``) and the read-time bucket (``era``):

- The ``MINUTES``, ``QUARTERS`` and ``DAYS`` tiers each hold the whole series at that granularity, with
  one slot per UTC day. A minute has one piece per *version*, valid from one write to the next.
- Quarter-hour and daily rollups are computed once per read-time bucket. If a minute changes within
  the bucket, after its day has ended, its value depends on the request's read time. It is excluded
  from the rollups, and its versions are stored alongside them.
- Versions valid for under an hour are stored only in the ``FLEETING`` tier, with one slot per hour of
  read time, so that a frequently updated minute isn't compared with every request for its day.
- Manually loaded rows have sub-minute timestamps, so a range may cover only part of their minute.
  Such rows are also emitted as individual pieces, marked by their ``row_time``.

All times are in epoch microseconds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions import instants
from minutebook.functions.literals import is_in_values
from minutebook.functions.numbers import floor_to_multiple
from minutebook.functions.series import select_by_aggregation, merged
from minutebook.session import repartition_for_fanout

MINUTE = instants.to_micros(instants.MINUTE)
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 1440 * MINUTE

FLEETING, MINUTES, QUARTERS, DAYS = range(4)


@dataclass(frozen=True)
class ReadTimeBuckets:
    """Request read times, split into ``count`` buckets for ``popular`` series and a single bucket for the rest.

    More buckets require more rollups, but leave fewer changing minutes for each request to aggregate.
    """

    earliest: int
    latest: int
    popular: list[str]
    count: int

    def length(self) -> Column:
        """Return the bucket length for the series in the ``name`` column."""
        span = self.latest - self.earliest
        return (
            F.when(is_in_values("name", self.popular), span // self.count + 1)
            .otherwise(span + 1)
            .cast("long")
        )

    def start_of(self, read_time: Column) -> Column:
        """Return the start of the bucket containing ``read_time``."""
        return self.earliest + floor_to_multiple(
            read_time - self.earliest, self.length()
        )


def split_into_pieces(rows: DataFrame, read_buckets: ReadTimeBuckets) -> DataFrame:
    """Build pieces from interval rows that were written by the end of ``read_buckets``."""
    valid_from = F.col("written")
    valid_to = F.col("superseded")
    bucket_start = F.col("era")
    visible_until = F.coalesce(valid_to, F.lit(read_buckets.latest))
    visible_buckets = F.sequence(
        read_buckets.start_of(valid_from), visible_until, read_buckets.length()
    )
    versions = _versions(rows, read_buckets.earliest).withColumn(
        "era", F.explode(visible_buckets)
    )

    is_visible_at_start = valid_from <= F.greatest(
        bucket_start, F.col("midnight") + (DAY - 1)
    )
    is_stable = is_visible_at_start & (
        valid_to.isNull() | (valid_to - bucket_start >= read_buckets.length())
    )
    is_short_lived = valid_to.isNotNull() & (valid_to - valid_from < HOUR)
    # MINUTES and FLEETING don't use read-time buckets, so emit each version to them only once.
    is_first_bucket = bucket_start <= valid_from

    def build_rollup_piece(tier: int, width: int) -> Column:
        start = floor_to_multiple(F.col("time"), width)
        rollup_input = _build_piece(
            tier, begin=start, end=start, written=bucket_start, superseded=None
        )
        return F.when(
            ~is_short_lived,
            F.when(is_stable, rollup_input).otherwise(_build_piece(tier)),
        )

    first_hour = floor_to_multiple(valid_from, HOUR)
    last_hour = floor_to_multiple(valid_to, HOUR)
    version_piece = F.when(
        is_short_lived, _build_piece(FLEETING, era=0, slot=first_hour)
    ).otherwise(_build_piece(MINUTES, era=0))
    row_piece = _build_piece(
        MINUTES,
        era=0,
        superseded=None,
        row_time=F.col("time"),
        minute_value=F.col("value"),
    )
    candidate_pieces = F.array(
        F.when(is_first_bucket, version_piece),
        F.when(
            is_first_bucket & is_short_lived & (first_hour < last_hour),
            _build_piece(FLEETING, era=0, slot=last_hour),
        ),
        F.when(is_first_bucket & (F.col("begin") < F.col("end")), row_piece),
        build_rollup_piece(QUARTERS, QUARTER_HOUR),
        build_rollup_piece(DAYS, DAY),
    )

    # The versions are already partitioned by name and midnight, so aggregating the rollups needs no shuffle.
    exploded = versions.select("name", "midnight", F.inline(candidate_pieces)).filter(
        F.isnotnull("shelf")
    )
    keys = exploded.drop("minute_value").columns
    return (
        exploded.select(*keys, *single_minute_stats(F.col("minute_value")))
        .groupBy(keys)
        .agg(*combine_stats())
        .drop("midnight")
    )


def single_minute_stats(value: Column) -> list[Column]:
    """Return the count, sum, minimum and maximum columns for a single merged minute."""
    return [
        F.lit(1).cast("long").alias("minutes"),
        *(value.alias(name) for name in ("total", "lowest", "highest")),
    ]


def combine_stats() -> list[Column]:
    """Return the aggregate expressions that combine partial statistics."""
    functions = {"minutes": F.sum, "total": F.sum, "lowest": F.min, "highest": F.max}
    return [function(name).alias(name) for name, function in functions.items()]


def _versions(rows: DataFrame, earliest_read: int) -> DataFrame:
    """Return each row with its running ``minute_value``, valid from its write time until it is superseded."""
    # Clamp write times so that rows visible to every request are combined map-side, however many a minute has.
    valid_from = F.greatest(F.unix_micros("insert_ts"), F.lit(earliest_read)).alias(
        "written"
    )
    merged_rows = rows.groupBy(
        "name", F.unix_micros("interval_ts").alias("time"), valid_from
    ).agg(merged().alias("value"))
    time = F.col("time")
    keyed_rows = merged_rows.withColumns(
        {
            "midnight": floor_to_multiple(time, DAY),
            "minute": floor_to_multiple(time, MINUTE),
        }
    )

    minute_window = Window.partitionBy("name", "midnight", "minute").orderBy("written")
    running_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return repartition_for_fanout(keyed_rows, "name", "midnight").withColumns(
        {
            "slot": F.col("midnight"),
            "begin": F.min(time).over(full_window),
            "end": F.max(time).over(full_window),
            "superseded": F.lead("written").over(minute_window),
            "row_time": F.lit(None),
            "minute_value": select_by_aggregation(
                *(
                    function("value").over(running_window)
                    for function in (F.sum, F.min, F.max)
                )
            ),
        }
    )


def _build_piece(tier: int, **overrides: Column | int | None) -> Column:
    """Build a piece struct in ``tier`` from a version's columns, replacing the fields in ``overrides``."""
    names = (
        "slot",
        "era",
        "begin",
        "end",
        "written",
        "superseded",
        "row_time",
        "minute_value",
    )
    fields = (
        F.lit(overrides[name]).alias(name) if name in overrides else name
        for name in names
    )
    return F.struct(F.lit(tier).alias("shelf"), *fields)
