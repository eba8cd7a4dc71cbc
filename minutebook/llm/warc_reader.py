"""Read WARC files in parallel byte ranges without mistaking payload bytes for a record.

1. Each task scans its range for candidate records and emits each with the offset of its successor.
2. Pointer jumping within the task finds the offset at which each candidate's chain exits the range.
3. Pointer jumping over those exits, using Spark joins, finds where the chain from byte zero enters each range.
4. Tasks read only the records reachable from that entry offset.

Only offsets are shuffled, and a file with n ranges takes log n rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from minutebook.llm.frames import checkpoint_to_scratch, keeps_only_result
from minutebook.llm.warc_format import (
    ArchiveRange,
    DamagedArchiveError,
    resolve_filesystem,
)
from minutebook.operators.skew import SaltedGroups, temp_column_name
from minutebook.session import shuffle_partition_count

RANGE_BYTES = 32 << 20

_OFFSETS_TYPE = pa.list_(pa.int64())
_RANGE_FIELDS = [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_CANDIDATES = pa.schema(
    [
        *_RANGE_FIELDS,
        ("offsets", _OFFSETS_TYPE),
        ("successors", _OFFSETS_TYPE),
        ("exits", _OFFSETS_TYPE),
    ]
)
_RECORD = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)
_MAX_BATCH_BYTES = 1 << 22


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read the WARC files at ``path`` (a file, directory or glob pattern) into one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``target_uri``, ``refers_to``, all header
    ``fields`` keyed by lowercase name, and the block split into ``http_header`` and ``payload``. Empty files and
    directories produce no rows. A truncated or corrupt file raises ``DamagedArchiveError``; with ``salvage``, the
    records before the corruption are returned instead. Executors open the files through Arrow filesystems.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    total_bytes, max_bytes = (
        files.agg(F.sum("length"), F.max("length")).fillna(0).first()
    )
    tasks = max(shuffle_partition_count(spark), total_bytes // RANGE_BYTES)
    ranges = _find_range_entry_offsets(
        files.where(F.col("length") > 0),
        range_bytes,
        -(-max_bytes // range_bytes),
        tasks,
        salvage,
    )
    records = ranges.repartition(tasks).mapInArrow(
        _read_records, from_arrow_schema(_RECORD)
    )
    column_to_field = {
        "record_type": "type",
        "record_id": "record-id",
        "target_uri": "target-uri",
        "refers_to": "refers-to",
    }
    headers = (
        F.try_element_at("fields", F.lit(f"warc-{field}")).alias(name)
        for name, field in column_to_field.items()
    )
    return records.select(
        "path", "offset", *headers, "fields", "http_header", "payload"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the referenced record for revisits, or from the row itself otherwise.

    It is null for a revisit whose referenced record is not in ``records``.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    join_key = temp_column_name()
    keyed = records.withColumn(
        join_key, F.when(is_revisit, F.col("refers_to")).otherwise(F.col("record_id"))
    )
    groups = SaltedGroups(keyed, join_key, "record_id")
    row_values = F.when(~is_revisit, F.struct(*columns))
    lookup_column = temp_column_name()
    joined = groups.join(groups.agg(F.min(row_values).alias(lookup_column)), "left")
    return joined.withColumn("original", F.coalesce(row_values, lookup_column)).drop(
        join_key, lookup_column
    )


@keeps_only_result
def _find_range_entry_offsets(
    files: DataFrame, range_bytes: int, most_ranges: int, tasks: int, salvage: bool
) -> DataFrame:
    """Return each range where an actual record starts, with its candidates and the first record's offset as ``entry``."""
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.withColumn("start", starts).withColumn(
        "end", F.least(F.col("start") + range_bytes, "length")
    )
    scanned = checkpoint_to_scratch(
        ranges.repartition(tasks).mapInArrow(_scan, from_arrow_schema(_CANDIDATES))
    )
    hops = scanned.select(
        "path",
        "start",
        F.inline(F.arrays_zip("offsets", "exits")).alias("entry", "exit"),
    )
    chain = _find_reachable_hops(hops, most_ranges)
    if not salvage:
        _validate_end_offsets(files, chain)
    return scanned.drop("exits").join(chain.drop("exit"), ["path", "start"])


def _find_reachable_hops(hops: DataFrame, max_hops: int) -> DataFrame:
    """Return the ``entry``-to-``exit`` hops reachable from byte zero. Each round doubles the distance to ``target``."""
    exits = hops.select(
        "path", F.explode(F.array(F.lit(0).cast("long"), "exit")).alias("entry")
    ).distinct()
    nodes = hops.join(exits, ["path", "entry"]).withColumns(
        {"target": F.col("exit"), "reached": F.col("entry") == 0}
    )
    for _ in range(max(max_hops - 1, 0).bit_length()):
        nodes = checkpoint_to_scratch(nodes)
        reached_targets = nodes.where("reached").select(
            "path", F.col("target").alias("entry"), F.lit(True).alias("arrived")
        )
        next_targets = nodes.select(
            "path", F.col("entry").alias("target"), F.col("target").alias("onward")
        )
        joined = nodes.join(reached_targets, ["path", "entry"], "left").join(
            next_targets, ["path", "target"], "left"
        )
        updated = joined.withColumns(
            {"target": F.col("onward"), "reached": F.coalesce("arrived", "reached")}
        )
        nodes = updated.drop("arrived", "onward")
    return checkpoint_to_scratch(nodes.where("reached").drop("target", "reached"))


def _validate_end_offsets(files: DataFrame, chain: DataFrame) -> None:
    end_offsets = files.join(
        chain.groupBy("path").agg(F.max("exit").alias("exit")), "path", "left"
    ).fillna(0)
    if (
        corrupt_file := end_offsets.where(F.col("exit") != F.col("length"))
        .orderBy("path")
        .first()
    ):
        raise DamagedArchiveError(
            f"{corrupt_file.path} has no whole record at byte {corrupt_file.exit}"
        )


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, archive in _open_ranges(batches):
        offsets, successors = (
            np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T
        )
        _, tail_indices = _resolve_candidate_chains(offsets, successors)
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_indices],
        }
        yield pa.RecordBatch.from_pylist([row | candidates], _CANDIDATES)


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for row, archive in _open_ranges(batches):
        offsets = np.array(row["offsets"])
        successors = np.array(row["successors"])
        is_reachable, _ = _resolve_candidate_chains(offsets, successors, row["entry"])
        for offset, next_offset in zip(
            offsets[is_reachable].tolist(),
            successors[is_reachable].tolist(),
            strict=True,
        ):
            for record in archive.records(offset, next_offset):
                rows.append({"path": row["path"], "offset": offset, **record._asdict()})
                batch_bytes += len(record.payload) + 1024
            if batch_bytes > _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD)


def _open_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, ArchiveRange]]:
    for row in (
        batch[index : index + 1].to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        file_system, path = resolve_filesystem(row["path"])
        with file_system.open_input_file(path) as file:
            yield row, ArchiveRange(file, row["start"], row["end"])


def _resolve_candidate_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the range's candidates reachable from ``entry``, and the index of each candidate's chain tail."""
    successor_indices = np.minimum(
        np.searchsorted(offsets, successors), len(offsets) - 1
    )
    targets = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    is_reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        is_reachable[targets[is_reachable]] = True
        targets = targets[targets]
    return is_reachable, targets
