"""Day-partitioned Parquet tables with atomic commits.

Plain Parquet folders can't safely overwrite a partition or retry a load, so each write goes directly to
its own folder, and a small version file then records which folders it adds and removes::

    data/load=append-<name>/day=2024-11-01/part-*.parquet
    data/load=rewrite-<name>/day=2024-11-01/part-*.parquet
    _versions/7.json

Data files are never moved, modified or deleted. Readers resolve them through the version log and get
snapshot isolation, and a job that fails before committing its version leaves the table unchanged.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.functions.instants import as_utc, as_timestamp_column, utc_date
from minutebook.functions.literals import typed_literal
from minutebook.schemas import DATE, optional, record
from minutebook.session import (
    file_stream_reader,
    empty_dataframe,
    partitioned_io,
    shuffle_partition_count,
)
from minutebook.sources.catalog import TableLayout
from minutebook.sources.evolution import (
    validate_schema_evolution,
    conform_to_schema,
    infer_evolved_schema,
)
from minutebook.sources.folders import Folder
from minutebook.sources.loads import Load
from minutebook.sources.versions import (
    Change,
    ConcurrentRewriteError,
    FoldersByDay,
    Snapshot,
    VersionLog,
)

Clock = Callable[[], datetime]
Transform = Callable[[DataFrame], DataFrame]

# Merge-on-read tables compact a partition once it has more than this many folders.
FOLD_ABOVE = 64
# Writer ID whose load number tracks the last version a derived table processed from its single source table.
_SOURCE_VERSION = "source version"


class PendingChanges(NamedTuple):
    """Unprocessed changes for a derived table: all ``rows`` of the ``rewritten_days``, plus appends to other days.

    Writing them with ``load`` records the derived table's progress in the same commit.
    """

    rows: DataFrame
    rewritten_days: list[date]
    is_revised: bool
    load: Load


class Table:
    """A table at ``path``, created on first write. ``shards`` sets the number of write tasks per load.

    All reads include the partition column ``day``. With a ``clock``, the table's stored TTL is enforced
    automatically: reads skip expired partitions and every append removes them. Without one, as historical
    replays require, partitions are retained until :meth:`expire` is called.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        shards: int | None = None,
        clock: Clock | None = None,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.shards = shards
        self.root = Folder(spark, path)
        self.data = self.root / "data"
        self._clock = clock
        self._versions = VersionLog(self.root, layout.schema, layout.lifetime)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        return self._versions.latest()

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), pruning partitions outside the range."""
        if self.layout.needs_time_range and (start is None or end is None):
            raise ValueError(
                f"reading {self.root.path} needs a time range on {self.layout.time_column}"
            )
        time_col = F.col(self.layout.time_column)
        df = self.read_days(self.snapshot().days_between(start, end))
        df = df.filter(time_col >= as_timestamp_column(start)) if start else df
        return df.filter(time_col < as_timestamp_column(end)) if end else df

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given day partitions in full."""
        return self._scan(self.snapshot().folders_of(days))

    def full_scan(self) -> DataFrame:
        """Read all partitions. Intended for audits and maintenance jobs that need a full table scan."""
        return self._scan(self.snapshot().folders)

    def read_loads(self, loads: Iterable[Load]) -> DataFrame:
        """Read the rows appended by ``loads``, excluding any that have since been rewritten."""
        prefixes = tuple(map(_append_prefix, loads))
        folders = self.snapshot().folders
        return self._scan(
            {
                day: [name for name in names if name.startswith(prefixes)]
                for day, names in folders.items()
            }
        )

    def read_appended(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows appended in ``versions``, limited to partitions that are still in the table."""
        changes = (
            change
            for version in versions
            for change in self._versions.changes(version - 1, version)
        )
        appended = _merge_folders_by_day(
            change.added for change in changes if not change.retired
        )
        active = self.snapshot().folders
        return self._scan(
            {day: names for day, names in appended.items() if day in active}
        )

    def read_versions(self) -> DataFrame:
        """Stream the version log, with one row per committed ``version``."""
        self._versions.folder.create()
        version_files = file_stream_reader(self.spark).text(
            f"{self._versions.folder.path}/*.json"
        )
        return version_files.select(
            F.substring_index("_metadata.file_name", ".", 1)
            .cast("long")
            .alias("version")
        )

    def news_for(self, derived: Table) -> PendingChanges:
        """Return the changes committed since ``derived`` last synced with this table, regardless of write order."""
        synced_version = derived.snapshot().progress.get(_SOURCE_VERSION, 0)
        latest = self.snapshot()
        changes = (
            list(self._versions.changes(synced_version, latest.version))
            if synced_version
            else [Change(latest.folders)]
        )
        rewritten = sorted({day for change in changes for day in change.retired})
        appended = {
            day: names
            for day, names in _merge_folders_by_day(c.added for c in changes).items()
            if day not in rewritten
        }
        df = self._scan(appended | latest.folders_of(rewritten))
        load = Load(_SOURCE_VERSION, latest.version, follows=synced_version)
        return PendingChanges(
            df, rewritten, any(change.revises for change in changes), load
        )

    def pass_news(
        self, derived: Table, write_fn: Callable[[PendingChanges], None]
    ) -> None:
        """Apply pending changes to ``derived`` with ``write_fn``. On a commit conflict, recompute them and retry."""
        while True:
            with suppress(ConcurrentRewriteError):
                return write_fn(self.news_for(derived))

    def append(
        self,
        df: DataFrame,
        load: Load | None = None,
        schema: StructType | None = None,
        stamp: bool = False,
    ) -> None:
        """Append ``df``, unless ``load`` has already been committed.

        New columns are added to the table as nullable fields. To relax a required field, pass
        the load's ``schema``. Any other schema change raises ``SchemaError`` before anything is written.
        With ``stamp``, reads return the commit timestamp as the ``insert_ts`` of these rows.
        """
        base = self.snapshot()
        if base.includes(load):
            return
        schema = schema or infer_evolved_schema(base.schema, df.drop("day"))
        validate_schema_evolution(base.schema, schema)
        folder = _append_prefix(load or Load.fresh()) + uuid.uuid4().hex[:8]
        added = self._write(conform_to_schema(df, schema), folder)
        new_schema = None if schema == base.schema else schema
        if added or new_schema or base.version == 0:
            commit_times = {folder: time.time_ns() // 1000} if stamp else {}
            self._versions.commit(
                Change(added, commit_times=commit_times, schema=new_schema), load
            )
        self._retire_before(self._first_kept_day())

    def rewrite(
        self,
        days: Iterable[date],
        transform: Transform,
        load: Load | None = None,
        files: Mapping[date, int] | None = None,
        revises: bool = True,
    ) -> None:
        """Overwrite ``days`` by applying ``transform`` to their rows, writing at most ``files[day]`` files if given.

        Concurrently appended rows are left unchanged. Pass ``revises=False`` for a compaction, which changes
        the physical layout but not the logical content.
        """
        base = self.snapshot()
        if base.includes(load):
            return
        retired = base.folders_of(days)
        df = transform(self._scan(retired)).drop("day")
        schema = infer_evolved_schema(base.schema, df)
        added = self._write(
            conform_to_schema(df, schema), f"load=rewrite-{Load.fresh().name}", files
        )
        new_schema = None if schema == base.schema else schema
        self._versions.commit(
            Change(
                added, retired, revises=revises and bool(retired), schema=new_schema
            ),
            load,
        )

    def compact(self, merge_fn: Transform = lambda df: df, above: int = 1) -> None:
        """Compact each partition with more than ``above`` folders into one, applying ``merge_fn`` to its rows."""
        if days := [
            day for day, names in self.snapshot().folders.items() if len(names) > above
        ]:
            self.rewrite(days, merge_fn, revises=False)

    def record(self, load: Load) -> None:
        """Mark ``load`` as committed, even if it wrote no rows."""
        self._versions.commit(Change(), load)

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct day partitions that the rows of ``df`` belong to."""
        return [
            day
            for (day,) in df.select(utc_date(self.layout.time_column))
            .distinct()
            .collect()
        ]

    def keep_for(self, ttl: timedelta) -> None:
        """Update the TTL stored with the table."""
        self._versions.commit(Change(lifetime=ttl))

    def expire(self, now: datetime, ttl: timedelta | None = None) -> list[date]:
        """Remove and return the days that ended at least ``ttl`` before ``now``. Defaults to the table's TTL."""
        ttl = self.snapshot().lifetime if ttl is None else ttl
        if ttl is None:
            raise ValueError(f"{self.root.path} has no default lifetime")
        return self._retire_before((as_utc(now) - ttl).date())

    def retired_since(self, since: Snapshot | None = None) -> list[str]:
        """List folders removed from the table after ``since`` (by default, ever). Their storage may be reclaimed."""
        changes = self._versions.changes(
            since.version if since else 0, self.snapshot().version
        )
        return sorted(
            self._paths(_merge_folders_by_day(change.retired for change in changes))
        )

    def _first_kept_day(self) -> date:
        ttl = self.snapshot().lifetime if self._clock else None
        return date.min if ttl is None else (as_utc(self._clock()) - ttl).date()

    def _retire_before(self, cutoff_day: date) -> list[date]:
        while expired := {
            day: names
            for day, names in self.snapshot().folders.items()
            if day < cutoff_day
        }:
            # Retry on conflict: a partition that another job has just rewritten is still expired.
            with suppress(ConcurrentRewriteError):
                self._versions.commit(Change(retired=expired, revises=True))
                break
        return sorted(expired)

    def _paths(self, folders: FoldersByDay) -> list[str]:
        return [
            f"{self.data.path}/{name}/day={day}"
            for day, names in folders.items()
            for name in names
        ]

    def _scan(self, folders: FoldersByDay) -> DataFrame:
        snapshot = self.snapshot()
        cutoff_day = self._first_kept_day()
        schema = record(*snapshot.schema, optional("day", DATE))
        paths = self._paths(
            {day: names for day, names in folders.items() if day >= cutoff_day}
        )
        if not paths:
            return empty_dataframe(self.spark, schema)
        with partitioned_io(self.spark):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.data.path)
                .parquet(*paths)
            )
        if timestamped_folders := snapshot.commit_times.keys() & {
            name for names in folders.values() for name in names
        }:
            commit_times = {
                name.removeprefix("load="): snapshot.commit_times[name]
                for name in timestamped_folders
            }
            commit_ts = F.timestamp_micros(
                typed_literal(commit_times, "map<string, long>")[F.col("load")]
            )
            df = df.withColumn("insert_ts", F.coalesce(commit_ts, "insert_ts"))
        return df.drop("load")

    def _write(
        self, df: DataFrame, folder: str, files: Mapping[date, int] | None = None
    ) -> FoldersByDay:
        dated_df = df.withColumn("day", utc_date(self.layout.time_column))
        if (cutoff_day := self._first_kept_day()) > date.min:
            dated_df = dated_df.filter(F.col("day") >= cutoff_day)
        clustered_df = self._distribute(dated_df, files).sortWithinPartitions(
            "day", *self.layout.cluster_by
        )
        target = self.data / folder
        with partitioned_io(df.sparkSession):
            clustered_df.write.partitionBy("day").parquet(target.path)
        days = (
            name.removeprefix("day=")
            for name in target.names()
            if name.startswith("day=")
        )
        return {date.fromisoformat(day): [folder] for day in days}

    def _distribute(self, df: DataFrame, files: Mapping[date, int] | None) -> DataFrame:
        """Repartition so that each task writes few days and skewed days are split across many tasks."""
        row_hash = F.xxhash64(df.columns[0], self.layout.time_column)
        if files:
            file_counts = typed_literal(
                {str(day): count for day, count in files.items()}, "map<string, int>"
            )
            num_partitions = max(
                sum(files.values()) - len(files), shuffle_partition_count(self.spark)
            )
            return df.repartition(
                num_partitions,
                "day",
                F.pmod(row_hash, file_counts[F.col("day").cast("string")]),
            )
        if self.shards:
            return df.repartitionByRange(
                self.shards, "day", *self.layout.cluster_by, row_hash
            )
        return df.hint("rebalance", "day")


def _append_prefix(load: Load) -> str:
    """Return the folder name prefix for a load. Each write attempt adds its own suffix."""
    return f"load=append-{load.name}-"


def _merge_folders_by_day(mappings: Iterable[FoldersByDay]) -> dict[date, list[str]]:
    folders: dict[date, list[str]] = {}
    for mapping in mappings:
        for day, names in mapping.items():
            folders.setdefault(day, []).extend(names)
    return folders
