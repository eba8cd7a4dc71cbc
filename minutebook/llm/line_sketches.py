"""Task-local line similarity: MinHash LSH over character shingles, and exact Jaccard comparison."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from minutebook.llm.arrays import (
    to_code_points,
    is_duplicate,
    mix,
    lengths_to_parent_indices,
    minhash_multipliers,
    is_run_start,
)

# Number of cells of the shingle-by-line incidence matrix to multiply at a time.
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose ``shingle_length``-character shingles have a Jaccard similarity of at least ``threshold``.

    A pair with similarity j becomes a candidate with probability ``1 - (1 - j ** band_size) ** bands``. With the
    defaults that is 99.86% at 0.8 and 99.998% at 0.85, but one in 360,000 at 0.1.
    """

    threshold: float = 0.8
    shingle_length: int = 5
    bands: int = 28
    band_size: int = 7

    def buckets(self, lines: pa.Array) -> np.ndarray:
        """Return LSH buckets with one row per band and one column per line. Each line needs at least one shingle."""
        code_points, offsets = to_code_points(lines)
        hashes = self._within_lines(
            _hash_shingles(code_points, self.shingle_length), offsets
        )
        # The maximum hash is as good a sample as the minimum, so each permutation serves two bands.
        signature_length = self.band_size * self.bands
        extrema = np.empty((-(-signature_length // 2), 2, len(lines)), np.uint32)
        for (min_hashes, max_hashes), multiplier in zip(
            extrema, minhash_multipliers(len(extrema), np.uint32), strict=True
        ):
            hashes *= multiplier
            np.minimum.reduceat(hashes, offsets[:-1], out=min_hashes)
            np.maximum.reduceat(hashes, offsets[:-1], out=max_hashes)
        buckets = np.arange(self.bands)[:, None]
        for samples in extrema.reshape(-1, len(lines))[:signature_length].reshape(
            self.band_size, self.bands, -1
        ):
            buckets = mix(buckets) + samples
        return mix(buckets).view(np.int64)

    def alike_pairs(
        self, lines: pa.Array, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all similar line pairs within each group delimited by ``group_offsets``."""
        code_points, offsets = to_code_points(lines)
        line_bits = len(lines).bit_length()
        shingles = self._within_lines(
            _assign_shingle_ids(code_points, self.shingle_length, 63 - line_bits),
            offsets,
        )
        entries = (
            shingles << line_bits
            | lengths_to_parent_indices(np.diff(offsets))[: len(shingles)]
        )
        pairs = []
        for start, end in pairwise(group_offsets):
            group = np.sort(entries[offsets[start] : offsets[end]])
            group = group[is_run_start(group)]
            line_indices = (group & (1 << line_bits) - 1) - start
            sizes = np.bincount(line_indices)
            intersections = _count_shared_shingles(
                group >> line_bits, line_indices, end - start
            )
            pairs.append(
                np.argwhere(
                    intersections / (sizes[:, None] + sizes - intersections)
                    >= self.threshold
                )
                + start
            )
        left, right = np.concatenate(pairs).T
        return left[left < right], right[left < right]

    def _within_lines(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Replace shingles that cross a line boundary with their line's first shingle, in place."""
        shingles[offsets[1:-1, None] - np.arange(1, self.shingle_length)] = shingles[
            offsets[:-2], None
        ]
        return shingles


def _hash_shingles(code_points: np.ndarray, shingle_length: int) -> np.ndarray:
    """Return a 32-bit hash of each window of ``shingle_length`` characters."""
    hashes = np.ones(len(code_points) - shingle_length + 1, np.uint32)
    for step, multiplier in enumerate(
        minhash_multipliers(shingle_length + 1, np.uint32)
    ):
        hashes += code_points[step % shingle_length :][: len(hashes)]
        hashes *= multiplier
        hashes ^= hashes >> 15
    return hashes


def _assign_shingle_ids(
    code_points: np.ndarray, shingle_length: int, bits: int
) -> np.ndarray:
    """Assign a collision-free id below ``2 ** bits`` to each window of ``shingle_length`` characters."""
    char_ranks = np.cumsum(np.bincount(code_points) > 0)
    char_ids = char_ranks.take(code_points) - 1
    base = int(char_ranks[-1])
    shingle_ids, limit = char_ids, base
    for step in range(1, shingle_length):
        if limit * base > 1 << bits:
            unique_ids, shingle_ids = np.unique(shingle_ids, return_inverse=True)
            limit = len(unique_ids)
        shingle_ids = shingle_ids[:-1] * base + char_ids[step:]
        limit = limit * base
    return shingle_ids


def _count_shared_shingles(
    shingles: np.ndarray, line_indices: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the shingles shared by each pair of lines, given distinct (shingle, line) pairs sorted by shingle."""
    is_shared = is_duplicate(shingles)
    shingle_indices = np.cumsum(is_run_start(shingles[is_shared])) - 1
    line_indices = line_indices[is_shared]
    counts = np.zeros((num_lines, num_lines))
    chunk_size = max(_MATRIX_CELLS // num_lines, 1)
    while len(shingle_indices):
        end = np.searchsorted(shingle_indices, shingle_indices[0] + chunk_size)
        incidence = np.zeros(
            (shingle_indices[end - 1] - shingle_indices[0] + 1, num_lines), np.float32
        )
        incidence[shingle_indices[:end] - shingle_indices[0], line_indices[:end]] = 1
        counts += incidence.T @ incidence
        shingle_indices = shingle_indices[end:]
        line_indices = line_indices[end:]
    return counts
