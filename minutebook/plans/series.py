"""Queries over all series: point-in-time snapshots, calendar downsampling and the series catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.calendar import iso_year, local_date
from minutebook.operators.rollup_audits import find_revised_days
from minutebook.operators.series import catalog, downsample, minute_statistics, snapshot
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import HOME_ZONE, read_series_rows

HOURLY_ZONES = (HOME_ZONE, "Asia/Kolkata", "Australia/Lord_Howe")
DAILY_ZONES = (HOME_ZONE, "America/Santiago")
REPORTING_ZONE = "Asia/Kolkata"


def _downsampled_sql(zones: Sequence[str], granularities: Sequence[str]) -> str:
    return f"""(
        SELECT time_zone, granularity, name, {sql.interval_start("interval_ts")} AS interval_start,
            {sql.merged()} AS value
        FROM intervals_minutes,
            unnest({list(zones)}) AS zones(time_zone), unnest({list(granularities)}) AS units(granularity)
        GROUP BY 1, 2, 3, 4)"""


def series_snapshot(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 12, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the merged per-minute values of all series as of ``now``, with one minute of read staleness."""
    return snapshot(read_series_rows(spark, data_dir), now)


SNAPSHOT_SQL = f"""
    SELECT name, {sql.floored("interval_ts")} AS interval_ts, {sql.merged()} AS value,
        TIMESTAMPTZ '2024-12-15 11:59:00+00' AS read_ts
    FROM intervals_minutes WHERE insert_ts <= read_ts GROUP BY 1, 2
"""


def series_hourly(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = HOURLY_ZONES
) -> DataFrame:
    """Downsample all series to local hours, handling DST transitions and half-hour UTC offsets."""
    return downsample(read_series_rows(spark, data_dir), zones, ["HOUR"]).drop(
        "granularity"
    )


LOCAL_HOURS_SQL = (
    f"SELECT * EXCLUDE (granularity) FROM {_downsampled_sql(HOURLY_ZONES, ['HOUR'])}"
)


def series_daily(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = DAILY_ZONES
) -> DataFrame:
    """Downsample all series to local calendar days, including DST days that are shorter, longer or skip midnight."""
    day = local_date("interval_start", F.col("time_zone")).alias("local_date")
    daily_series = downsample(read_series_rows(spark, data_dir), zones, ["DAY"])
    return daily_series.select("time_zone", "name", day, "interval_start", "value")


LOCAL_DAYS_SQL = f"""
    SELECT time_zone, name, timezone(time_zone, interval_start)::DATE AS local_date, interval_start, value
    FROM {_downsampled_sql(DAILY_ZONES, ["DAY"])}
"""


def series_weekly(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Downsample all series to local weeks, with both Sunday and Monday (ISO) week starts."""
    return downsample(
        read_series_rows(spark, data_dir), [zone], ["WEEK", "ISOWEEK"]
    ).drop("time_zone")


LOCAL_WEEKS_SQL = f"SELECT * EXCLUDE (time_zone) FROM {_downsampled_sql([HOME_ZONE], ['WEEK', 'ISOWEEK'])}"


def series_month_quarter(
    spark: SparkSession, data_dir: str, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Downsample all series to local months and quarters."""
    return downsample(
        read_series_rows(spark, data_dir), [zone], ["MONTH", "QUARTER"]
    ).drop("time_zone")


LOCAL_MONTHS_AND_QUARTERS_SQL = f"""
    SELECT * EXCLUDE (time_zone) FROM {_downsampled_sql([REPORTING_ZONE], ["MONTH", "QUARTER"])}
"""


def series_yearly(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Downsample all series to local calendar years and ISO week-numbering years."""
    start_date = local_date("interval_start", zone)
    year = (
        F.when(F.col("granularity") == "YEAR", F.year(start_date))
        .otherwise(iso_year(start_date))
        .alias("year")
    )
    yearly_series = downsample(
        read_series_rows(spark, data_dir), [zone], ["YEAR", "ISOYEAR"]
    )
    return yearly_series.select("granularity", "name", year, "interval_start", "value")


LOCAL_YEARS_SQL = f"""
    SELECT granularity, name, year(timezone(time_zone, interval_start) + INTERVAL 7 DAY)::INT AS year,
        interval_start, value
    FROM {_downsampled_sql([HOME_ZONE], ["YEAR", "ISOYEAR"])}
"""


def daily_minute_statistics(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Summarize merged per-minute values by series and local day, e.g. the mean of sums or maximum of minima."""
    return minute_statistics(
        read_series_rows(spark, data_dir), zone, "DAY"
    ).withColumnRenamed("interval_start", "day_start")


DAILY_MINUTE_STATISTICS_SQL = f"""
    SELECT name, timezone('{HOME_ZONE}', timezone('{HOME_ZONE}', interval_ts)::DATE::TIMESTAMP) AS day_start,
        count(*) AS minutes, sum(value) AS sum_value, avg(value) AS avg_value,
        min(value) AS min_value, max(value) AS max_value
    FROM {sql.MERGED_MINUTES} GROUP BY 1, 2
"""


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series with its aggregate function, time range, row counts, overall value and latest value."""
    return catalog(read_series_rows(spark, data_dir))


SERIES_CATALOG_SQL = f"""
    SELECT name, {sql.SERIES_FUNCTION} AS aggregate_function,
        min(interval_ts) AS first_minute, max(interval_ts) AS last_minute,
        count(*) AS minutes, sum(partial_rows)::BIGINT AS partial_rows, {sql.merged()} AS overall_value,
        arg_max(value, interval_ts) AS last_value, max(insert_ts) AS last_insert_ts
    FROM {sql.MERGED_MINUTES} GROUP BY name
"""


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' settled days that were revised by late-arriving rows, with the values before and after."""
    return find_revised_days(read_series_rows(spark, data_dir))


REVISED_DAYS_SQL = f"""
    SELECT name, day, {sql.merged("if(late, NULL, value)")} AS settled_value, {sql.merged()} AS final_value,
        count(*) FILTER (late) AS late_rows, max(insert_ts) FILTER (late) AS last_insert_ts
    FROM (SELECT *, {sql.utc_date("interval_ts")} AS day, timezone('UTC', insert_ts) > day + 8 AS late
          FROM intervals_minutes)
    GROUP BY 1, 2 HAVING late_rows > 0
"""
