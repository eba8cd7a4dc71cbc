"""Bit-sliced Hamming search. Each word holds one bit from 64 fingerprints, so one operation covers 64 pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from minutebook.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_ALL_LANES = np.uint64(2**64 - 1)
# Number of (fingerprint, block) comparisons per batch, and number of bit planes between pruning checks.
_COMPARISONS, _PLANES_PER_CHECK = 1 << 14, 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, group_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all fingerprints in the same group within Hamming distance ``radius``.

    Groups are delimited by ``group_offsets``. Fingerprints are stored as 64 bit planes, in blocks of 64 lanes.
    Each fingerprint is compared with the blocks that hold the later members of its group.
    """
    fingerprints = fingerprints.astype(np.uint64)
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    )
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(group_offsets[1:], np.diff(group_offsets))
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    for batch_start, batch_end in pairwise(
        run_offsets(lengths_to_offsets(block_counts)[:-1] // _COMPARISONS)
    ):
        probes = np.repeat(
            np.arange(batch_start, batch_end), block_counts[batch_start:batch_end]
        )
        blocks = concat_ranges(
            starts[batch_start:batch_end] // 64, block_counts[batch_start:batch_end]
        )
        lane_masks = _lane_mask_from(starts[probes] - 64 * blocks) & ~_lane_mask_from(
            ends[probes] - 64 * blocks
        )
        match_indices, match_masks = _filter_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        rows, match_lanes = np.nonzero(unpack_bits(match_masks))
        yield probes[match_indices[rows]], 64 * blocks[
            match_indices[rows]
        ] + match_lanes


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane < 64,
        _ALL_LANES << np.clip(start_lane, 0, 63).astype(np.uint64),
        np.uint64(0),
    )


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with an active lane within ``radius`` of the probe, and masks of those lanes.

    Each lane counts its differing bits in a vertical counter, one word per binary digit. The counter is initialized to
    overflow once the count exceeds the radius, which deactivates the lane. Blocks with no active lanes are pruned.
    """
    num_digits = max(radius.bit_length(), 1)
    initial_count = (1 << num_digits) - 1 - radius
    counter = [
        np.full(len(lane_masks), _ALL_LANES * (initial_count >> digit & 1))
        for digit in range(num_digits)
    ]
    candidates = np.arange(len(lane_masks))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest digit at once, so only its carry has to propagate.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            candidates, probes, blocks, lane_masks = (
                candidates[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter = [digit[active] for digit in counter]
            if not len(active):
                break
    return candidates, lane_masks
