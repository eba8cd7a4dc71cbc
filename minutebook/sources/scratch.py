"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from minutebook.session import is_local
from minutebook.sources.folders import ScratchFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch cleanup", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = ScratchFolder(spark, _get_shared_root(spark))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize_to_scratch(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics, so it broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_root()


@cache
def _create_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='minutebook-')}"
