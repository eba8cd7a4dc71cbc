"""Timestamp and duration helpers, all independent of the session time zone.

*Parts* refers to the ``struct<seconds, nanos>`` representation of timestamps and durations in a message.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.numbers import floor_to_multiple

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Valid timestamp range: 0001-01-01T00:00:00Z to 9999-12-31T23:59:59.999999999Z.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799
MAX_NANOS = 999999999


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def as_timestamp_column(ts: datetime | Column | None = None) -> Column:
    """Return a timestamp column for a datetime or an existing column, defaulting to the current timestamp."""
    if ts is None:
        return F.current_timestamp()
    if isinstance(ts, datetime):
        return F.timestamp_micros(F.lit(to_micros(as_utc(ts) - EPOCH)))
    return ts


def ntz_to_utc(ntz_ts: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting its values as UTC."""
    seconds = (ntz_ts - F.expr(_NTZ_EPOCH)).cast("decimal(19,6)")
    return F.timestamp_micros((seconds * 1_000_000).cast("long"))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift ``ts`` by an exact duration, regardless of daylight saving or other clock changes."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def floor_timestamp(ts: Column | str, unit: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``unit`` in UTC, including timestamps before the Unix epoch."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(ts), to_micros(unit)))


def periods_since_epoch(ts: Column | str, unit: timedelta) -> Column:
    """Return the number of ``unit`` periods from the Unix epoch to ``ts``, rounded down (negative before 1970)."""
    return _integer_divide(F.unix_micros(floor_timestamp(ts, unit)), to_micros(unit))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86400)


def build_time_parts(seconds: Column, nanos: Column) -> Column:
    """Build a ``struct<seconds, nanos>``, or return null if ``seconds`` is null."""
    parts = F.struct(
        seconds.cast("long").alias("seconds"), nanos.cast("int").alias("nanos")
    )
    return F.when(seconds.isNotNull(), parts)


def is_valid_timestamp(time: Column) -> Column:
    """Check whether the parts represent a valid timestamp in the years 1 to 9999."""
    return time["seconds"].between(MIN_SECONDS, MAX_SECONDS) & time["nanos"].between(
        0, MAX_NANOS
    )


def parts_to_timestamp(time: Column) -> Column:
    """Convert parts to a timestamp, floored to microseconds. Return null if out of range."""
    epoch_micros = time["seconds"] * 1_000_000 + _integer_divide(time["nanos"], 1000)
    return F.when(is_valid_timestamp(time), F.timestamp_micros(epoch_micros))


def parts_to_micros(duration: Column) -> Column:
    """Convert duration parts to microseconds, truncating toward zero. Return null on 64-bit overflow."""
    seconds_as_micros = duration["seconds"].cast("decimal(19,0)") * 1_000_000
    return (
        seconds_as_micros + duration["nanos"].cast("decimal(10,0)") / 1000
    ).try_cast("long")


def timestamp_to_parts(ts: Column) -> Column:
    """Convert a timestamp to parts. Seconds are floored, so nanos are never negative."""
    return build_time_parts(
        F.unix_seconds(ts), F.pmod(F.unix_micros(ts), 1_000_000) * 1000
    )


def micros_to_parts(duration: Column) -> Column:
    """Convert microseconds to duration parts. Seconds are truncated toward zero and nanos have the same sign."""
    return build_time_parts(
        _integer_divide(duration, 1_000_000), duration % 1_000_000 * 1000
    )


def format_utc_datetime(epoch_seconds: Column) -> Column:
    """Format ``epoch_seconds`` as a UTC datetime string, e.g. ``2024-11-03T01:00:00``."""
    ntz_ts = F.timestamp_add("SECOND", epoch_seconds, F.expr(_NTZ_EPOCH))
    return F.translate(ntz_ts.cast("string"), " ", "T")


def rfc3339(time: Column) -> Column:
    """Format timestamp parts as an RFC 3339 string in UTC, with 0, 3, 6 or 9 fractional digits as needed."""
    return F.concat(
        format_utc_datetime(time["seconds"]),
        _format_fractional_seconds(time["nanos"]),
        F.lit("Z"),
    )


def format_duration(duration: Column) -> Column:
    """Format duration parts as decimal seconds, e.g. ``-1.500s``."""
    seconds = duration["seconds"]
    nanos = duration["nanos"]
    sign = F.when((seconds < 0) | (nanos < 0), "-").otherwise("")
    return F.concat(
        sign,
        F.abs(seconds).cast("string"),
        _format_fractional_seconds(F.abs(nanos)),
        F.lit("s"),
    )


def _format_fractional_seconds(nanos: Column) -> Column:
    length = (
        F.when(nanos == 0, 0)
        .when(nanos % 1_000_000 == 0, 4)
        .when(nanos % 1000 == 0, 7)
        .otherwise(10)
    )
    return F.left(F.concat(F.lit("."), F.lpad(nanos.cast("string"), 9, "0")), length)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
