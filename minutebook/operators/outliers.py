"""Compute series baselines and detect outlier minutes.

Both operators work on value counts: the distinct per-minute values (*levels*) of a series and the
number of minutes with each. A high-volume count series has many minutes but few distinct values, and
no series has more than 1,440 per day, regardless of traffic.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.instants import utc_date
from minutebook.functions.numbers import is_finite
from minutebook.functions.series import is_count_series
from minutebook.operators.series import merge_minutes
from minutebook.schemas import DOUBLE, INT, LONG, optional, record
from minutebook.sources.scratch import materialize_to_scratch

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A series with more distinct values than this is clipped by iterative Spark jobs instead of in one task.
MAX_LEVELS_PER_TASK = 250_000
# Prevents rounding errors from clipping a value that is exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12

_BASELINE = record(
    optional("minutes", LONG),
    optional("kept", LONG),
    optional("rounds", INT),
    optional("mean", DOUBLE),
    optional("deviation", DOUBLE),
)


def detect_spikes(
    rows: DataFrame, min_score: float = 6.0, min_minutes: int = 10
) -> DataFrame:
    """Return the minutes of count series that are far above the series' weekday or weekend median.

    The score is the distance from the median divided by the median absolute deviation (MAD), with the
    MAD clamped to at least 1.
    """
    minutes = merge_minutes(rows.filter(is_count_series())).filter(is_finite("value"))
    minutes = minutes.withColumn("weekend", F.weekday(utc_date("interval_ts")) >= 5)
    window = Window.partitionBy("name", "weekend")
    residual = F.col("value") - F.col("median")
    spike_values = (
        minutes.groupBy("name", "weekend", "value")
        .count()
        .withColumn("median", F.percentile("value", 0.5, F.col("count")).over(window))
        .withColumn(
            "mad", F.percentile(F.abs(residual), 0.5, F.col("count")).over(window)
        )
        .withColumns(
            {
                "size": F.sum("count").over(window),
                "score": residual / F.greatest("mad", F.lit(1.0)),
            }
        )
        .filter((F.col("size") >= min_minutes) & (F.col("score") > min_score))
    )
    spikes = minutes.join(spike_values, ["name", "weekend", "value"])
    return spikes.select("name", "interval_ts", "value", "median", "mad", "score")


def compute_clipped_baselines(
    rows: DataFrame, num_stddevs: float = 3.5, max_per_task: int = MAX_LEVELS_PER_TASK
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each series' finite minute values.

    Each iteration removes all minutes more than ``num_stddevs`` (at least 1) standard deviations from
    the mean, until no more are removed.
    """
    if num_stddevs < 1:
        raise ValueError("fewer than one deviation can clip a series away altogether")
    value_counts = materialize_to_scratch(
        merge_minutes(rows).filter(is_finite("value")).groupBy("name", "value").count()
    )
    large_series = (
        value_counts.groupBy("name")
        .count()
        .filter(F.col("count") > max_per_task)
        .select("name")
    )
    if large_series.isEmpty():
        return _clip_in_tasks(value_counts, num_stddevs)
    large_series = materialize_to_scratch(large_series)
    in_task_baselines = _clip_in_tasks(
        value_counts.join(large_series, "name", "left_anti"), num_stddevs
    )
    return in_task_baselines.unionByName(
        _clip_in_jobs(
            materialize_to_scratch(
                value_counts.join(large_series, "name", "left_semi")
            ),
            num_stddevs,
        )
    )


def _clip_in_tasks(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    @F.arrow_udf(_BASELINE)
    def clip(value_count_lists: pa.Array) -> pa.Array:
        return _clip_batch(value_count_lists, num_stddevs)

    baseline = clip(F.collect_list(F.struct("value", "count")))
    return (
        value_counts.groupBy("name")
        .agg(baseline.alias("baseline"))
        .select("name", "baseline.*")
    )


def _clip_batch(value_count_lists: pa.Array, num_stddevs: float) -> pa.Array:
    """Sigma-clip all series in an Arrow batch at once, masking clipped values by setting their count to 0."""
    values, counts = (
        field.to_numpy() for field in value_count_lists.flatten().flatten()
    )
    sizes = value_count_lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    total_minutes = np.add.reduceat(counts, starts)
    iterations = np.zeros(len(sizes), np.int32)
    while True:
        remaining_minutes = np.add.reduceat(counts, starts)
        # Shift by the smallest remaining value so that equal values have a standard deviation of exactly 0.
        min_value = np.minimum.reduceat(np.where(counts > 0, values, np.inf), starts)
        shifted_values = np.where(counts > 0, values - min_value.repeat(sizes), 0)
        shifted_mean = (
            np.add.reduceat(shifted_values * counts, starts) / remaining_minutes
        )
        distance = np.abs(shifted_values - shifted_mean.repeat(sizes))
        stddev = np.sqrt(
            np.add.reduceat(distance**2 * counts, starts) / remaining_minutes
        )
        is_outlier = (counts > 0) & (
            distance > (num_stddevs * _TOLERANCE_FACTOR * stddev).repeat(sizes)
        )
        if not is_outlier.any():
            return pa.StructArray.from_arrays(
                [
                    total_minutes,
                    remaining_minutes,
                    iterations,
                    min_value + shifted_mean,
                    stddev,
                ],
                _BASELINE.names,
            )
        iterations += np.logical_or.reduceat(is_outlier, starts)
        counts = np.where(is_outlier, 0, counts)


def _clip_in_jobs(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip with one Spark aggregation per iteration.

    The remaining values of a series always form a range, so no per-value state is needed.
    """
    minutes = value_counts.select(
        "name", "value", F.explode(F.sequence(F.lit(1), "count"))
    )
    aggregates = [
        F.count("*").alias("kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
    ]
    threshold = num_stddevs * _TOLERANCE_FACTOR * F.col("deviation")
    has_outliers = (F.col("low") < F.col("high")) & (
        F.greatest(F.expr("mean - low"), F.expr("high - mean")) > threshold
    )
    is_inlier = F.expr("value BETWEEN low AND high") & (
        ~has_outliers | (F.abs(F.expr("value - mean")) <= threshold)
    )

    state = materialize_to_scratch(
        minutes.groupBy("name").agg(
            F.count("*").alias("minutes"), F.lit(0).alias("rounds"), *aggregates
        )
    )
    while not state.filter(has_outliers).isEmpty():
        iterations = (F.col("rounds") + has_outliers.cast("int")).alias("rounds")
        state = materialize_to_scratch(
            minutes.join(state, "name")
            .filter(is_inlier)
            .groupBy("name", "minutes", iterations)
            .agg(*aggregates)
        )
    return state.select("name", *_BASELINE.names)
