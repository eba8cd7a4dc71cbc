"""Helpers for running NumPy kernels on bounded-size slices inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import lengths_to_offsets, run_offsets

# Intermediate arrays use at least eight bytes per byte of text. This size keeps them in a CPU core's cache.
SLICE_BYTES = 1 << 17


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``slice_bytes`` bytes excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, end) for start, end in pairwise(run_offsets(starts // slice_bytes))
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in each slice produced by :func:`iter_slices`."""
    return (texts[row_slice] for row_slice in iter_slices(texts, slice_bytes))


def map_texts(
    texts: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of about ``slice_bytes`` bytes, producing one value per text."""

    def map_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(batch, slice_bytes)]
        )

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    return F.arrow_udf(map_slices, result_type).asNondeterministic()(texts)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition and sort by the integer ``key`` column, then apply ``kernel`` to slices of whole groups.

    Unlike ``applyInArrow``, this has no per-group overhead. The caller must ensure that group sizes are bounded.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return sorted_df.mapInArrow(
        lambda batches: map(kernel, iter_group_slices(batches, key, slice_bytes)),
        schema,
    )


def iter_group_slices(
    batches: Iterable[pa.RecordBatch], key: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` into slices of about ``slice_bytes`` bytes without splitting a group."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = run_offsets(rows[key].to_numpy())[:-1]
        slice_starts = group_starts[
            run_offsets(
                lengths_to_offsets(_estimate_row_bytes(rows))[group_starts]
                // slice_bytes
            )[:-1]
        ]
        yield from (rows[start:end] for start, end in pairwise(slice_starts))
        remainder = rows[slice_starts[-1] :]
    if remainder is not None:
        yield remainder


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    lengths = (
        pc.binary_length(column).to_numpy()
        for column in batch.columns
        if not pa.types.is_primitive(column.type)
    )
    return sum(lengths, np.full(len(batch), 8 * batch.num_columns))
