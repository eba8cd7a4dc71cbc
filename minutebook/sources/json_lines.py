"""Read and write events as UTF-8 JSON Lines files, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.event_json import event_to_json
from minutebook.functions.events import event_from_columns
from minutebook.functions.instants import utc_date
from minutebook.schemas import DATE, STRING, optional, record
from minutebook.session import partitioned_io
from minutebook.sources.folders import Folder

_LINE = record(optional("line", STRING), optional("day", DATE))


def write_json_lines(events: DataFrame, path: str) -> None:
    """Write stored events to the new folder ``path``, in the JSON format that ingest accepts."""
    lines = events.select(
        event_to_json(event_from_columns()), utc_date("event_ts").alias("day")
    )
    with partitioned_io(events.sparkSession):
        lines.hint("rebalance", "day").write.partitionBy("day").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into ``line`` and ``day`` columns. ``day`` is null for unpartitioned input."""
    if not any(name.startswith("day=") for name in Folder(spark, path).names()):
        return (
            spark.read.schema(_LINE[:1])
            .text(path)
            .withColumn("day", F.lit(None).cast(DATE))
        )
    with partitioned_io(spark):
        return spark.read.schema(_LINE).text(path)
