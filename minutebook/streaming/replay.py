"""Replay a stored backlog through a streaming job in time order, using bounded micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.sources.folders import Folder
from minutebook.sources.scratch import scratch_folder
from minutebook.sources.topic import FolderTopic
from minutebook.streaming.runner import Run

BATCH_ROWS = 50_000_000

_ROWS_PER_FILE = 500_000
_POLL_INTERVAL = timedelta(milliseconds=20)


def replay(
    df: DataFrame,
    time_column: str,
    job: Callable[[DataFrame, Run], StreamingQuery],
    min_batches: int = 2,
    batch_rows: int = BATCH_ROWS,
) -> StreamingQuery:
    """Stream ``df`` through ``job`` in ``time_column`` order, then stop the query.

    Backlog files are unordered, so the data is first range-partitioned by time into batches of about ``batch_rows``
    rows. Rows with the same timestamp land in the same batch. Each batch is published only after the previous one is
    processed, so the amount of data cached, or reprocessed after a failure, doesn't grow with the backlog.
    """
    spark, row_count = df.sparkSession, df.count()
    num_batches = max(min_batches, math.ceil(row_count / batch_rows))
    files_per_batch = math.ceil(max(row_count, 1) / num_batches / _ROWS_PER_FILE)
    scratch_dir = Folder(spark, scratch_folder(spark))
    staging_dir = scratch_dir / "staged"
    queue = FolderTopic(spark, f"{scratch_dir.path}/queue", df.schema)
    partitioned_df = df.repartitionByRange(num_batches * files_per_batch, time_column)
    batched_df = partitioned_df.withColumn(
        "batch", F.floor(F.spark_partition_id() / files_per_batch)
    )
    batched_df.write.parquet(staging_dir.path, partitionBy="batch")
    query = job(
        queue.read_stream(), Run(f"{scratch_dir.path}/checkpoint", every=_POLL_INTERVAL)
    )
    try:
        for partition_name in (f"batch={batch_id}" for batch_id in range(num_batches)):
            (staging_dir / partition_name).move_into(queue.root / partition_name)
            query.processAllAvailable()
    finally:
        query.stop()
    return query
