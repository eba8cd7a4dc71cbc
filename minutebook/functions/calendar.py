"""Calendar intervals in any time zone. The zone may be a constant, which is faster, or vary by row."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.instants import (
    HOUR,
    MINUTE,
    to_micros,
    utc_date,
    utc_midnight,
    format_utc_datetime,
)

CLOCK_UNITS = {"MINUTE": MINUTE, "HOUR": HOUR}
CALENDAR_UNITS = ("DAY", "WEEK", "ISOWEEK", "MONTH", "QUARTER", "YEAR", "ISOYEAR")
GRANULARITIES = (*CLOCK_UNITS, *CALENDAR_UNITS)

# IANA names that Spark resolves even though they are missing from the JVM's available zone ids.
_EXTRA_TIME_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names that Spark supports."""
    jvm = SparkSession.active()._jvm
    jvm_zones = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return frozenset(
        name
        for name in (*jvm_zones, *_EXTRA_TIME_ZONES)
        if not name.startswith("SystemV/")
    )


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Return the local date of ``ts`` in ``zone``."""
    return utc_date(F.from_utc_timestamp(ts, zone))


def day_start(day: Column | str, zone: Column | str) -> Column:
    """Return the earliest instant of a local date, even if midnight falls in a DST gap or overlap."""
    return F.to_utc_timestamp(utc_midnight(day), zone)


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def truncate_date(day: Column, unit: Column | str) -> Column:
    """Truncate ``day`` to the start of its calendar ``unit``. WEEK starts on Sunday, ISOWEEK on Monday."""
    if isinstance(unit, Column):
        return F.coalesce(
            *(F.when(unit == name, truncate_date(day, name)) for name in CALENDAR_UNITS)
        )
    match unit:
        case "DAY":
            return day
        case "WEEK":
            return F.next_day(F.date_sub(day, 7), "Sunday")
        case "ISOWEEK":
            return F.trunc(day, "week")
        case "MONTH" | "QUARTER" | "YEAR":
            return F.trunc(day, unit)
        case "ISOYEAR":
            return F.trunc(F.make_date(iso_year(day), F.lit(1), F.lit(4)), "week")
    raise ValueError("unrecognized granularity")


def interval_start(ts: Column | str, zone: Column | str, granularity: str) -> Column:
    """Return the start of the interval that contains ``ts``.

    For minutes and hours, subtract the local time elapsed in the interval instead of converting a
    truncated local time, so that an hour repeated by a DST transition remains two intervals.
    """
    if granularity not in CLOCK_UNITS:
        return day_start(truncate_date(local_date(ts, zone), granularity), zone)
    elapsed_micros = F.pmod(
        F.unix_micros(F.from_utc_timestamp(ts, zone)),
        to_micros(CLOCK_UNITS[granularity]),
    )
    return F.timestamp_micros(F.unix_micros(ts) - elapsed_micros)


def format_local_timestamp(epoch_seconds: Column, zone: Column | str) -> Column:
    """Format epoch seconds as local time with a UTC offset, like ``2024-11-03T01:00:00-06:00``."""
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    )
    offset = F.abs(local_seconds - epoch_seconds)
    # Historical local mean time (LMT) offsets include seconds.
    offset_text = F.substr(
        format_utc_datetime(offset), F.lit(12), F.when(offset % 60 == 0, 5).otherwise(8)
    )
    return F.concat(
        format_utc_datetime(local_seconds),
        F.when(local_seconds < epoch_seconds, "-").otherwise("+"),
        offset_text,
    )
