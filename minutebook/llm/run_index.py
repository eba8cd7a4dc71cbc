"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics within a set of strings.

Based on Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from minutebook.llm.arrays import run_offsets, is_run_start

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 256

# Target number of symbols compared per iteration, across all suffix pairs.
_COMPARED_SYMBOLS = 1 << 18


@dataclass(frozen=True)
class RunIndex:
    """Run-length encoded BWT of a text, with the suffix array sampled only at the start and end of each run.

    Duplicate passages share runs, so the index size scales with distinct content rather than text length.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffix: np.ndarray
    last_suffix: np.ndarray

    @staticmethod
    def build(text: np.ndarray) -> RunIndex:
        """Build the index for a text produced by :func:`concat_with_sentinels`."""
        suffixes = _build_suffix_array(text)
        bwt = text[suffixes - 1]
        bounds = run_offsets(bwt)
        return RunIndex(
            bwt[bounds[:-1]],
            np.diff(bounds),
            suffixes[bounds[:-1]],
            suffixes[bounds[1:] - 1],
        )

    def match_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the matching statistics of the indexed text as the end offset of the longest match at each position.

        A match is a substring that also starts at another position; the longest is shared with an adjacent suffix in
        sorted order. Suffixes adjacent within a run are also adjacent one position earlier, so their match is a suffix
        of that earlier match. The text is therefore compared only at run boundaries, and a running maximum propagates
        those end offsets to all other positions.
        """
        prev_suffixes = self.last_suffix[:-1]
        next_suffixes = self.first_suffix[1:]
        prefix_lengths = _common_prefix_lengths(text, prev_suffixes, next_suffixes)
        ends = np.arange(len(text))
        ends[prev_suffixes] += prefix_lengths
        ends[next_suffixes] = np.maximum(
            ends[next_suffixes], next_suffixes + prefix_lengths
        )
        return np.maximum.accumulate(ends)


def concat_with_sentinels(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate byte strings and return the combined text and their offsets in it.

    Each string ends with a unique sentinel, so no match can span two strings.
    """
    num_strings = len(offsets) - 1
    text = np.insert(
        data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)
    )
    return text, offsets + np.arange(num_strings + 1)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each round packs as many ranks as fit into the sort key, so the prefix length may more than double.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
    positions = np.arange(len(text), dtype=np.uint64)
    position_bits = len(text).bit_length()
    ranks, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            next_ranks = ranks[step * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffixes = (keys & (1 << position_bits) - 1).view(np.int64)
        is_new_rank = is_run_start(keys >> position_bits)
        if is_new_rank.all():
            return suffixes
        ranks[suffixes] = np.cumsum(is_new_rank, dtype=np.uint64) - 1
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each pair of distinct suffixes. The stride grows as pairs finish."""
    max_stride = 256
    windows = sliding_window_view(np.pad(text, (0, max_stride)), max_stride)
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    while len(pending):
        stride = min(max(_COMPARED_SYMBOLS // len(pending), 4), max_stride)
        offsets = lengths[pending]
        mismatches = (
            windows[left[pending] + offsets, :stride]
            != windows[right[pending] + offsets, :stride]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = ~mismatches[np.arange(len(pending)), first_mismatch]
        lengths[pending] += np.where(all_equal, stride, first_mismatch)
        pending = pending[all_equal]
    return lengths
