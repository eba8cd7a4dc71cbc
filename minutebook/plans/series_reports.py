"""Reports for dashboards and alerting, derived from the stored series."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators import derived_series, outliers, rhythms, trends
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import REFERENCE_TIME, read_series_rows
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.workspace import Workspace


def mean_from_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's daily mean per event by dividing its sum series by the matching count series."""
    return derived_series.daily_means(read_series_rows(spark, data_dir))


DAILY_MEANS_SQL = f"""
    SELECT sums.name, sums.day, count_name, sums.total, counts.total AS events,
        sums.total / nullif(counts.total, 0) AS mean
    FROM (SELECT *, array_to_string(string_split(name, '.')[:-3] || ['count'], '.') AS count_name
          FROM {sql.DAILY_TOTALS} WHERE name LIKE '%.%.sum') AS sums
    LEFT JOIN {sql.DAILY_TOTALS} AS counts ON counts.name = count_name AND counts.day = sums.day
"""


def api_error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly API error ratio per customer from the call and error count series."""
    return derived_series.weekly_error_ratio(
        read_series_rows(spark, data_dir), "api_call", "api_error"
    )


ERROR_RATIO_SQL = f"""
    SELECT name[position('.' IN name) + 1:-6] AS scope, {sql.utc_date("interval_ts", "week")} AS week,
        sum(if(starts_with(name, 'api_call.'), value, 0)) AS calls,
        sum(if(starts_with(name, 'api_error.'), value, 0)) AS errors,
        errors / nullif(calls + errors, 0) AS error_ratio
    FROM intervals_minutes
    WHERE suffix(name, '.count') AND (starts_with(name, 'api_call.') OR starts_with(name, 'api_error.')) GROUP BY 1, 2
"""


def dense_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts with a 7-day moving average, a 7-day lag and a month-to-date total."""
    return derived_series.gap_filled_counts(read_series_rows(spark, data_dir))


_CALENDAR_DAYS = f"""(
    SELECT name, day, total, row_number() OVER (PARTITION BY name ORDER BY day) AS number
    FROM (SELECT name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM {sql.DAILY_COUNTS} GROUP BY name)
    LEFT JOIN {sql.DAILY_COUNTS} USING (name, day))"""

GAP_FILLED_COUNTS_SQL = f"""
    SELECT name, day, coalesce(total, 0) AS value, total ISNULL AS filled,
        avg(value) OVER (PARTITION BY name ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
        lag(value, 7) OVER (PARTITION BY name ORDER BY day) AS week_ago,
        sum(value) OVER (PARTITION BY name, date_trunc('month', day) ORDER BY day) AS month_to_date
    FROM {_CALENDAR_DAYS}
"""


def series_silences(
    spark: SparkSession, data_dir: str, now: datetime = REFERENCE_TIME
) -> DataFrame:
    """Find inactivity gaps longer than 72 hours in each count series, including ongoing gaps."""
    return derived_series.find_inactivity_gaps(read_series_rows(spark, data_dir), now)


INACTIVITY_GAPS_SQL = f"""
    SELECT name, interval_ts AS last_active,
        lead(interval_ts) OVER (PARTITION BY name ORDER BY interval_ts) AS next_active,
        (epoch_us(coalesce(next_active, '{REFERENCE_TIME}')) - epoch_us(interval_ts)) // 60000000 AS gap_minutes
    FROM {sql.MERGED_MINUTES} WHERE suffix(name, '.count') AND interval_ts < '{REFERENCE_TIME}' QUALIFY gap_minutes > 72 * 60
"""


def smooth_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily level and trend of each count series with double exponential (Holt) smoothing."""
    return trends.holt_smooth(read_series_rows(spark, data_dir))


SMOOTHED_COUNTS_SQL = f"""
    WITH RECURSIVE days AS MATERIALIZED {_CALENDAR_DAYS},
    walk AS (
        SELECT *, total AS level, 0::DOUBLE AS trend FROM days WHERE number = 1
        UNION ALL
        SELECT days.*, 0.3 * coalesce(days.total, 0) + 0.7 * (level + trend) AS new_level,
            0.1 * (new_level - level) + 0.9 * trend
        FROM walk JOIN days ON days.name = walk.name AND days.number = walk.number + 1)
    SELECT name, day, total, level, trend FROM walk WHERE total NOTNULL
"""


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' per-minute alerting baseline by sigma clipping until no outliers remain."""
    return outliers.compute_clipped_baselines(read_series_rows(spark, data_dir))


CLIPPED_BASELINES_SQL = f"""
    WITH RECURSIVE clipping AS (
        SELECT name, count(*) AS minutes, list(value) AS remaining, 0 AS rounds
        FROM {sql.MERGED_MINUTES} WHERE isfinite(value) GROUP BY name
        UNION ALL
        SELECT name, minutes, list_filter(remaining, lambda value: abs(value - mean) <= 3.5 * deviation) AS near,
            rounds + 1
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation FROM clipping)
        WHERE deviation > 0 AND len(near) < len(remaining))
    SELECT name, minutes, len(remaining) AS kept, rounds,
        list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation
    FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY name)
"""


def count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute spikes in each count series relative to its weekday or weekend median."""
    return outliers.detect_spikes(read_series_rows(spark, data_dir))


COUNT_SPIKES_SQL = f"""
    WITH minutes AS (
        SELECT *, isodow({sql.utc_date("interval_ts")}) >= 6 AS weekend,
            median(value) OVER (PARTITION BY name, weekend) AS median
        FROM {sql.MERGED_MINUTES} WHERE suffix(name, '.count') AND isfinite(value))
    SELECT name, interval_ts, value, median, median(abs(value - median)) OVER (PARTITION BY name, weekend) AS mad,
        (value - median) / greatest(mad, 1) AS score
    FROM minutes QUALIFY count(*) OVER (PARTITION BY name, weekend) >= 10 AND score > 6
"""


def fit_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the daily totals of each count series."""
    return trends.fit_linear_trends(read_series_rows(spark, data_dir))


LINEAR_TRENDS_SQL = f"""
    SELECT name, count(*) AS days, regr_intercept(total, x) AS intercept, regr_slope(total, x) AS slope,
        if(min(total) < max(total), regr_r2(total, x), NULL) AS r_squared
    FROM (SELECT *, day - min(day) OVER (PARTITION BY name) AS x FROM {sql.DAILY_COUNTS} WHERE isfinite(total))
    GROUP BY name HAVING days >= 3
"""


def forecast_daily_counts(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 12, 23)
) -> DataFrame:
    """Forecast two weeks of daily totals for each count series, alongside a simple baseline and the actuals."""
    return trends.forecast(read_series_rows(spark, data_dir), first_day)


def cluster_daily_rhythms(
    spark: SparkSession, data_dir: str, num_clusters: int = 3
) -> DataFrame:
    """Cluster the count series by hour-of-day profile and write the centroids to Parquet."""
    profiles = materialize_to_scratch(
        rhythms.hourly_profiles(read_series_rows(spark, data_dir))
    )
    centroids = rhythms.fit_centroids(profiles, num_clusters)
    rhythms.centroids_to_dataframe(spark, centroids).write.parquet(
        Workspace(spark).path("rhythm_centres")
    )
    return rhythms.assign_clusters(profiles, centroids).select(
        "name", "total", "peak_hour", "cluster", "distance"
    )
