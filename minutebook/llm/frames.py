"""DataFrame helpers shared by the operators: document keys, derived columns and checkpointing to truncate lineage."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.operators.skew import temp_column_name
from minutebook.session import default_settings
from minutebook.sources.scratch import scratch_folder, scratch_scope

OutputColumnsFn = Callable[[Column], Mapping[str, Column]]


def to_valid_text(column: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text or binary column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that sorts by id, nulls last, with a text hash to disambiguate null or duplicate ids."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("content"),
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: OutputColumnsFn
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from ``value``, evaluating ``value`` only once."""
    temp_column = temp_column_name()
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(derive_columns(F.col(temp_column))))
        .drop(temp_column)
    )


def join_derived_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, derive_columns: OutputColumnsFn
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``derive_columns`` builds from the matched row (null if none).

    ``lookup_df`` must be unique on its ``key`` column.
    """
    key_column = temp_column_name()
    struct_column = temp_column_name()
    packed_df = lookup_df.select(
        F.col("key").alias(key_column),
        F.struct(*lookup_df.drop("key").columns).alias(struct_column),
    )
    joined_df = df.withColumn(key_column, key).join(packed_df, key_column, "left")
    return joined_df.withColumns(dict(derive_columns(F.col(struct_column)))).drop(
        key_column, struct_column
    )


def checkpoint_to_scratch(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back. Upstream shuffle files are freed immediately.

    Spark knows the size of the result, and broadcasts it in joins only if it is small.
    """
    spark = df.sparkSession
    path = f"{folder or scratch_folder(spark)}/rows"
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Arrow batches sent to Python use off-heap memory, which is limited on executors.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    with default_settings(spark, settings):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to checkpoint its result and delete its intermediate checkpoints."""

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(df.sparkSession)
        with scratch_scope():
            return checkpoint_to_scratch(step(df, *args, **kwargs), folder)

    return wrapper


def merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``end``) spans within each group of ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_starts_df = spans_df.withColumn(
        "opens",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    islands_df = island_starts_df.withColumn("start", F.max("opens").over(window))
    return islands_df.groupBy(*keys, "start").agg(F.max("end").alias("end"))
