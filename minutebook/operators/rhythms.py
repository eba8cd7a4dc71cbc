"""K-means clustering of count series by their hour-of-day event distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.instants import HOUR, periods_since_epoch
from minutebook.functions.literals import typed_literal
from minutebook.functions.numbers import is_finite
from minutebook.functions.series import is_count_series

HOURS = 24
# Per-hour differences between profiles or centroids below this threshold are treated as rounding error.
_TOLERANCE = 1e-10
_CENTROIDS_TYPE = "array<array<double>>"


def hourly_profiles(df: DataFrame) -> DataFrame:
    """Return each count series' ``total``, ``peak_hour`` and ``profile`` (its share of events in each UTC hour)."""
    hour = (
        F.pmod(periods_since_epoch("interval_ts", HOUR), HOURS)
        .cast("int")
        .alias("hour")
    )
    valid_df = df.filter(is_count_series() & (F.col("value") > 0) & is_finite("value"))
    hourly_df = valid_df.groupBy("name", hour).agg(F.sum("value").alias("events"))
    series_df = hourly_df.groupBy("name").agg(
        F.sum("events").alias("total"),
        F.min_by("hour", F.struct(-F.col("events"), "hour")).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "events"))).alias("by_hour"),
    )
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    profile = F.transform(
        hours, lambda h: F.coalesce(F.col("by_hour")[h], F.lit(0.0)) / F.col("total")
    )
    return series_df.withColumn("profile", profile).drop("by_hour")


def fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means to convergence and return the centroids.

    Fewer than ``num_clusters`` are returned only if there are fewer distinct profiles. Clusters are
    initialized by peak hour, so the result doesn't depend on partitioning. An empty cluster is
    reseeded with the profile farthest from its nearest centroid. Each iteration scans ``profiles``
    once and collects only the centroids to the driver.
    """
    mean_profile = F.array(
        *(F.round(F.avg(F.col("profile")[hour]), 12) for hour in range(HOURS))
    ).alias("centre")
    assigned_df = profiles.withColumn(
        "cluster", F.floor(F.col("peak_hour") * num_clusters / HOURS)
    )
    centroids: list[list[float]] = []
    while True:
        new_centroids = [
            centroid
            for _, centroid in sorted(
                assigned_df.groupBy("cluster").agg(mean_profile).collect()
            )
        ]
        if 0 < len(new_centroids) < num_clusters:
            farthest = (
                assign_clusters(profiles, new_centroids)
                .orderBy(F.desc("distance"), "name")
                .first()
            )
            new_centroids += (
                [farthest["profile"]] if farthest["distance"] > _TOLERANCE**2 else []
            )
        if len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=0, atol=_TOLERANCE
        ):
            return new_centroids
        centroids, assigned_df = new_centroids, assign_clusters(profiles, new_centroids)


def assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest ``cluster`` and the squared ``distance`` to its centroid."""

    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), cluster_id.alias("cluster"))

    nearest = F.array_min(
        F.transform(typed_literal(centroids, _CENTROIDS_TYPE), score_centroid)
    )
    return profiles.select("*", F.inline(F.array(nearest)))


def centroids_to_dataframe(
    spark: SparkSession, centroids: list[list[float]]
) -> DataFrame:
    """Convert the centroids to a DataFrame with ``cluster`` and ``centre`` columns."""
    return spark.range(1, numPartitions=1).select(
        F.posexplode(typed_literal(centroids, _CENTROIDS_TYPE)).alias(
            "cluster", "centre"
        )
    )
