"""Spark session configuration and execution helpers."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams rerun the same plans every micro-batch, generating more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active ``default_settings`` contexts per (session ID, config key).
_ref_counts: Counter[tuple[int, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    app_name: str = "minutebook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` and ``spark-submit`` options take precedence."""
    overrides = list((settings or {}).items())
    # SparkConf only picks up spark-submit options after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _ref_counts[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[id(spark), key] -= 1
                if not _ref_counts[id(spark), key]:
                    del _ref_counts[id(spark), key]
                    spark.conf.unset(key)


def partitioned_io(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply default settings for writing or listing many daily partitions."""
    settings = {
        # Unlike the default INT96, this type has statistics, which let time filters skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Opening one file per daily partition dominates small loads, so keep the writes spread across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Use one listing task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return default_settings(spark, settings)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE doesn't resize: the configured value, or one per core."""
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    num_cores = spark.sparkContext.defaultParallelism
    # On a cluster, some executors may not have registered yet, so use Spark's default as a lower bound.
    return (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores before a fan-out transformation.

    Spark sizes tasks by input size, so a small input would get few tasks no matter how much work it generates.
    """
    return rows.repartition(shuffle_partition_count(rows.sparkSession), *keys)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with no age limit. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "1000000d")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``rows`` for reuse across actions, and unpersist on exit."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
