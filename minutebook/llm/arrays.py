"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE_1 = 0xBF58476D1CE4E5B9
_SCRAMBLE_2 = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= _SCRAMBLE_1
    mixed ^= mixed >> 27
    mixed *= _SCRAMBLE_2
    mixed ^= mixed >> 31
    return mixed


def minhash_multipliers(count: int, dtype: type = np.uint64) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a MinHash permutation of well-distributed hashes."""
    return (mix(np.arange(count)) | 1).astype(dtype)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a well-distributed hash of each sliding window, doubling the window up to ``window_size``."""
    hashes, current_size = values.astype(np.uint64), 1
    for multiplier in minhash_multipliers((window_size - 1).bit_length()):
        step = min(current_size, window_size - current_size)
        hashes, shifted_hashes = hashes[:-step] * multiplier, hashes[step:]
        hashes += shifted_hashes
        current_size += step
    return mix(hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def is_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value in a sorted array."""
    is_start = is_run_start(sorted_values)
    return ~(is_start & np.append(is_start[1:], True))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last one."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of Arrow strings and their offsets. The input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of Arrow strings and each string's offset. The input must not contain nulls."""
    joined = str(to_byte_buffer(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to each code point's character, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


def build_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
