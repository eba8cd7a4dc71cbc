"""A size-partitioned MinHash index that finds which short items a long text contains.

Based on Zhu et al., "LSH Ensemble: Internet-Scale Domain Search". An item is too small a fraction of a long text to
show up in its MinHash signature. Items are therefore partitioned by size, in powers of two, and for each partition the
text is split into blocks of ``_BLOCK_FACTOR`` times the partition's minimum size. If a text contains a fraction t of an
item's shingles, at any positions, the item's minimum-hash shingle is in the text with probability t, and is also the
minimum of its block with probability at least ``1 / (1 + _BLOCK_FACTOR)``. This bound holds for all item and text
sizes, and determines the number of hashes.

An item shorter than one shingle must match in full. Its signature is the hash of its leading tokens, and its partition
is the negated length of that prefix. Texts are probed at every token position, so such items have no false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np

from minutebook.llm.arrays import (
    GOLDEN,
    map_characters,
    mix,
    lengths_to_parent_indices,
    minhash_multipliers,
    concat_ranges,
    rolling_hashes,
)

_BLOCK_FACTOR = 4
_HEAD_TOKENS = 8
_WORD = re.compile(r"[^\W_]+")
# Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, the Tai scripts, Javanese, kana, Han and Yi.
_UNSPACED = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\ua980-\ua9df\u3005-\u312f\u31a0-\u31ff"
    r"\u3400-\ua48f\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_UNSPACED_LETTER = re.compile(rf"(?=\w)[{_UNSPACED}]")
# A token is a word, except in the scripts above, where each letter is a separate token.
_TOKEN = re.compile(rf"[^\W_{_UNSPACED}]+|[^\W_]")


@dataclass(frozen=True)
class Containment:
    """Match criteria: a text contains an item if it has at least ``threshold`` of the item's distinct shingles.

    A shingle is ``shingle_words`` consecutive words; a word is a lowercased run of letters and digits. The false
    negative rate is below ``miss_rate`` for a pair at the threshold, and far lower for an exact copy.
    A shorter item counts as one shingle. In scripts without spaces, it may start and end within a run of letters.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def shingles(self, text: str) -> set[tuple[str, ...]]:
        """Return the distinct shingles of a text."""
        words = _WORD.findall(text.lower())
        return set(
            zip(*(words[offset:] for offset in range(self.shingle_words)), strict=False)
        )

    def shares_in(self, text: str) -> Callable[[str], float]:
        """Return a scorer for the exact fraction of an item's shingles in ``text``. Items need at least one word."""
        get_shingles = cache(lambda: self.shingles(text))
        get_tokens = cache(lambda: _normalize_tokens(text))

        def score_item(item: str) -> float:
            item_shingles = self.shingles(item)
            return (
                len(item_shingles & get_shingles()) / len(item_shingles)
                if item_shingles
                else float(_normalize_tokens(item) in get_tokens())
            )

        return score_item

    @property
    def hash_count(self) -> int:
        """The number of MinHash values per item and per block."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold / (1 + _BLOCK_FACTOR))
        )

    def signature(self, item: str) -> tuple[int, np.ndarray]:
        """Return an item's partition and hash values. An item with no words has no hash values."""
        shingle_hashes = np.unique(
            rolling_hashes(_hash_words([item])[0], self.shingle_words)
        )
        if len(shingle_hashes):
            block_size = _BLOCK_FACTOR << len(shingle_hashes).bit_length() - 1
            return block_size, np.outer(
                shingle_hashes, minhash_multipliers(self.hash_count)
            ).min(axis=0)
        prefix_hashes = _hash_words([item], tokens=True)[0][:_HEAD_TOKENS]
        return -len(prefix_hashes), rolling_hashes(
            prefix_hashes, max(len(prefix_hashes), 1)
        )

    def probes(
        self, texts: Sequence[str], partitions: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each partition with the rows of hash values to look up in it and the text index of each row."""
        if block_sizes := sorted(
            partition for partition in partitions if partition > 0
        ):
            current_size = block_sizes[0]
            minhashes, block_counts = self._block_minima(texts, current_size)
            for block_size in block_sizes:
                while current_size < block_size:
                    (minhashes, block_counts), current_size = (
                        _merge_adjacent_blocks(minhashes, block_counts),
                        2 * current_size,
                    )
                yield block_size, minhashes, lengths_to_parent_indices(block_counts)
        if prefix_lengths := [-partition for partition in partitions if partition < 0]:
            token_hashes, offsets = _hash_words(texts, tokens=True)
            for length in prefix_lengths:
                counts = np.maximum(np.diff(offsets) - length + 1, 0)
                yield -length, rolling_hashes(token_hashes, length)[
                    concat_ranges(offsets[:-1], counts), None
                ], lengths_to_parent_indices(counts)

    def _block_minima(
        self, texts: Sequence[str], block_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash signature of each block of ``block_size`` shingles, and the block count per text."""
        word_hashes, offsets = _hash_words(texts)
        shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)
        starts = offsets[:-1]
        shingle_counts = np.maximum(np.diff(offsets) - self.shingle_words + 1, 0)
        block_counts = -(-shingle_counts // block_size)
        text_indices = lengths_to_parent_indices(block_counts)
        positions = (
            starts[text_indices]
            + block_size * concat_ranges(0, block_counts)
            + np.arange(block_size)[:, None]
        )
        blocks = shingle_hashes[
            np.minimum(positions, (starts + shingle_counts - 1)[text_indices])
        ]
        permuted = np.empty_like(blocks)
        multipliers = minhash_multipliers(self.hash_count)
        minhashes = [
            np.multiply(blocks, multiplier, out=permuted).min(axis=0)
            for multiplier in multipliers
        ]
        return np.column_stack(minhashes), block_counts


def extract_passages(item: str, min_words: int) -> list[str]:
    """Return the item plus its passages of at least ``min_words`` words, which still match if other lines are removed.

    Each line starts a passage, extended with the following lines until it is long enough. Another passage joins the
    first line to the last, which is what remains of a quote that starts and ends mid-line.
    """
    lines = [
        words for line in item.split("\n") if (words := _WORD.findall(line.lower()))
    ]
    if len(lines) < 2:
        return [item]
    passages = [lines[0] + lines[-1]]
    for start in range(len(lines)):
        prefixes = accumulate(lines[start : start + min_words])
        passages.append(
            next((prefix for prefix in prefixes if len(prefix) >= min_words), [])
        )
    return [
        item,
        *dict.fromkeys(
            " ".join(passage) for passage in passages if len(passage) >= min_words
        ),
    ]


class ContainmentIndex:
    """In-memory index of ``items``, using precomputed ``signatures`` if given. Items with no words never match."""

    def __init__(
        self,
        items: Sequence[str],
        containment: Containment,
        signatures: Iterable[tuple[int, np.ndarray]] | None = None,
    ) -> None:
        self._items = items
        self._containment = containment
        signatures_by_partition: dict[int, dict[int, np.ndarray]] = {}
        for item_index, (partition, hashes) in enumerate(
            signatures or map(containment.signature, items)
        ):
            if len(hashes):
                signatures_by_partition.setdefault(partition, {})[item_index] = hashes
        self._partitions = {
            partition: _Partition(item_signatures)
            for partition, item_signatures in signatures_by_partition.items()
        }

    def search(self, texts: Sequence[str]) -> list[list[tuple[int, float]]]:
        """For each text, return the index and exact containment score of every item it contains."""
        matches = [[] for _ in texts]
        current_index, score_item = None, None
        for text_index, item_index in zip(
            *np.divmod(self._candidates(texts), len(self._items)), strict=True
        ):
            if text_index != current_index:
                current_index = text_index
                score_item = self._containment.shares_in(texts[text_index])
            if (
                score := score_item(self._items[item_index])
            ) >= self._containment.threshold:
                matches[text_index].append((int(item_index), score))
        return matches

    def _candidates(self, texts: Sequence[str]) -> np.ndarray:
        """Return the (text, item) pairs that share a hash value, each encoded as one integer, in ascending order."""
        pairs = [np.zeros(0, np.int64)]
        for partition, hashes, text_indices in self._containment.probes(
            texts, self._partitions
        ):
            positions, item_indices = self._partitions[partition].look_up(
                hashes.ravel()
            )
            pairs.append(
                text_indices[positions // hashes.shape[1]] * len(self._items)
                + item_indices
            )
        return np.unique(np.concatenate(pairs))


class _Partition:
    """Sorted MinHash values for one size partition, with a bitmap prefilter that rejects most lookups."""

    def __init__(self, signatures: dict[int, np.ndarray]) -> None:
        hashes = np.concatenate(list(signatures.values()))
        order = np.argsort(hashes)
        self._values = hashes[order]
        self._items = np.repeat(
            np.array(list(signatures), np.int32), len(hashes) // len(signatures)
        )[order]
        self._occupied = np.zeros(1 << min(len(hashes).bit_length() + 6, 24), bool)
        self._occupied[self._slots(hashes)] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` and the item index of every match."""
        positions = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        starts, ends = (
            np.searchsorted(self._values, hashes[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, ends - starts),
            self._items[concat_ranges(starts, ends - starts)],
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._occupied) - 1


def _hash_words(
    texts: Sequence[str], tokens: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes (token hashes if ``tokens`` is set) and each text's offset into it."""
    lowered = [text.lower() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
    )
    alnum_codes = map_characters(
        code_points, lambda character: character.isalnum() * ord(character), np.uint64
    )
    if tokens:
        is_unspaced = map_characters(
            code_points, lambda character: bool(_UNSPACED_LETTER.match(character)), bool
        )
        starts = (
            np.flatnonzero(
                (alnum_codes[1:] > 0)
                & ((alnum_codes[:-1] == 0) | is_unspaced[:-1] | is_unspaced[1:])
            )
            + 1
        )
    else:
        starts = np.flatnonzero(np.diff(alnum_codes > 0))[::2] + 1
    # Polynomial hash per word: weight characters by position in the slice, then divide out the word's starting weight.
    bases = (GOLDEN, pow(GOLDEN, -1, 2**64))
    powers, inverse_powers = (
        np.full(len(code_points), base, np.uint64).cumprod() for base in bases
    )
    word_hashes = mix(
        np.add.reduceat(alnum_codes * powers, starts) * inverse_powers[starts]
    )
    return word_hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in lowered)])
    )


def _normalize_tokens(text: str) -> str:
    return " ".join(["", *_TOKEN.findall(text.lower()), ""])


def _merge_adjacent_blocks(
    minhashes: np.ndarray, block_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent blocks pairwise to double the block size, returning the new signatures and block counts."""
    merged_counts = (block_counts + 1) // 2
    ends = np.repeat(np.cumsum(block_counts), merged_counts)
    left_indices = (
        ends
        - np.repeat(block_counts, merged_counts)
        + 2 * concat_ranges(0, merged_counts)
    )
    return (
        np.minimum(
            minhashes[left_indices], minhashes[np.minimum(left_indices + 1, ends - 1)]
        ),
        merged_counts,
    )
