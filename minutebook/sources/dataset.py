"""Input datasets: a folder with one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook import schemas
from minutebook.session import file_stream_reader

MAX_BATCH_BYTES = 16 << 30

INPUT_SCHEMAS = {
    "raw_messages": schemas.MESSAGE,
    "topic_messages": schemas.MESSAGE,
    "event_log": schemas.LOGGED_EVENT,
    "invalid_messages": schemas.INVALID_MESSAGE,
    "event_drafts": schemas.EVENT_DRAFT,
    "intervals_minutes": schemas.INTERVAL_ROW,
    "interval_requests": schemas.INTERVAL_REQUEST,
    "live_requests": schemas.INTERVAL_REQUEST,
    "listing_requests": schemas.LISTING_REQUEST,
    "rollup_specs": schemas.ROLLUP_SPEC,
    "subscriptions": schemas.SUBSCRIPTION,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream an input table in micro-batches of whole files, for jobs that don't depend on row order."""
    reader = (
        file_stream_reader(spark)
        .schema(INPUT_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    # The file source requires a directory or a glob. Using a glob also lets the table be a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
