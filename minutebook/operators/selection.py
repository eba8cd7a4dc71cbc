"""Exact order statistics of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.sources.scratch import materialize_to_scratch

BUCKETS = 2**16


def value_at_rank(
    df: DataFrame,
    groups: DataFrame,
    key_cols: list[str],
    column: str,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return each group's value of the integer ``column`` at the 1-based ``rank``, as ``ranked_value``.

    ``groups`` must contain ``key_cols``, ``rank``, ``size`` (row count), ``low`` (minimum) and ``high``
    (maximum); other columns pass through. Each pass builds an equal-width histogram of the remaining
    range and narrows it to the bucket containing the rank, until every remaining value can have its
    own bucket. No task sorts more than ``buckets`` rows per group.
    """
    passthrough_cols = groups.drop("rank", "size", "low", "high").columns
    bucket_width = f"if(size <= {buckets}, 1, (high - low) div {buckets} + 1)"
    preceding_count = F.sum("size").over(
        Window.partitionBy(key_cols).orderBy("low")
    ) - F.col("size")

    def narrow_ranges(ranges: DataFrame) -> DataFrame:
        return (
            df.select(*key_cols, column)
            .join(ranges, key_cols)
            .filter(f"{column} BETWEEN low AND high")
            .groupBy(
                *passthrough_cols,
                "rank",
                F.expr(f"({column} - low) div {bucket_width}").alias("bucket"),
            )
            .agg(
                F.count("*").alias("size"),
                F.min(column).alias("low"),
                F.max(column).alias("high"),
            )
            .withColumn("rank", F.col("rank") - preceding_count)
            .filter("rank BETWEEN 1 AND size")
            .drop("bucket")
        )

    groups = materialize_to_scratch(groups)
    while not groups.filter(f"{bucket_width} > 1").isEmpty():
        groups = materialize_to_scratch(narrow_ranges(groups))
    return narrow_ranges(groups).select(
        *passthrough_cols, F.col("low").alias("ranked_value")
    )
