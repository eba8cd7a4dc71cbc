"""Start streaming queries that process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.instants import format_interval
from minutebook.session import default_settings, shuffle_partition_count
from minutebook.sources.folders import Folder
from minutebook.sources.loads import Load
from minutebook.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, Load], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is None, the query uses the ``availableNow`` trigger and the job blocks until it terminates.
    """

    checkpoint: str
    every: timedelta | None = None


def start(stream: DataFrame, handle: BatchHandler, run: Run) -> StreamingQuery:
    """Call ``handle`` for each micro-batch. A batch retried after a crash receives the same ``Load``."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint isn't mistaken for a retry.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(), _inherit_adaptive_execution(spark, batch_df.sparkSession):
            handle(batch_df, Load(query_id, batch_id))

    trigger = (
        {"availableNow": True}
        if run.every is None
        else {"processingTime": format_interval(run.every)}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(spark, _stream_settings(spark)):
        query = writer.start(checkpointLocation=run.checkpoint)
    if run.every is None:
        query.awaitTermination()
    return query


def collect_committed_loads(
    spark: SparkSession, run: Run, run_query: Callable[[Run], StreamingQuery]
) -> list[Load]:
    """Call ``run_query`` and return the loads it committed, according to the checkpoint's commit log."""
    commits_dir = Folder(spark, run.checkpoint) / "commits"

    def get_next_batch_id() -> int:
        names = commits_dir.names() if commits_dir.exists() else []
        return max((int(name) + 1 for name in names if name.isdigit()), default=0)

    first_batch_id = get_next_batch_id()
    query = run_query(run)
    return [
        Load(str(query.id), batch_id)
        for batch_id in range(first_batch_id, get_next_batch_id())
    ]


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # Keep state on disk and upload only each batch's changelog, so state can grow beyond the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # The state partition count is fixed on the first run, and each partition adds overhead to every batch.
        "spark.sql.shuffle.partitions": str(shuffle_partition_count(spark)),
        # State eviction can wait for the next non-empty batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }


@contextmanager
def _inherit_adaptive_execution(
    application: SparkSession, of_stream: SparkSession
) -> Iterator[None]:
    """Temporarily apply the application's adaptive query execution (AQE) setting to the stream's session.

    Spark disables AQE for stateful streams, but downstream writes need it to handle skewed date partitions.
    """
    key = "spark.sql.adaptive.enabled"
    original_value = of_stream.conf.get(key)
    of_stream.conf.set(key, application.conf.get(key))
    try:
        yield
    finally:
        of_stream.conf.set(key, original_value)
