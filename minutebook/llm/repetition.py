"""Repetition quality filters based on the share of a text in duplicate lines and word n-grams."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from minutebook.llm.arrays import GOLDEN, mix, concat_ranges, is_run_start
from minutebook.llm.batches import map_texts
from minutebook.llm.frames import to_valid_text, with_derived_columns

# Maximum allowed share for each metric, from Rae et al., "Scaling Language Models" (2021), table A1.
MAX_SHARES = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARE_COLUMNS = (*MAX_SHARES, "stutter_share")

_TOP_LENGTHS = range(2, 5)
_DUP_LENGTHS = range(5, 11)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in SHARE_COLUMNS),
    ]
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must meet. The first two are the base rules."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_shares: Mapping[str, float] = field(default_factory=lambda: MAX_SHARES)


def evaluate_repetition_rules(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add the :func:`measure_repetition` metrics, ``base_failed`` and ``kept`` (true if all rules pass) to ``docs``.

    Rows are evaluated independently, without a shuffle. Null or empty text has all-zero metrics and fails the minimum
    word count. A value exactly at its threshold passes.
    """

    def build_output_columns(metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_word_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        share_checks = [
            metrics[name] <= limit for name, limit in rules.max_shares.items()
        ]
        passed = reduce(
            operator.and_,
            share_checks,
            metrics["n_symbols"] <= rules.max_symbols_per_word * n_words,
        )
        metric_columns = {
            name: metrics[name] for name in (*COUNT_COLUMNS, *SHARE_COLUMNS)
        }
        return {
            **metric_columns,
            "base_failed": base_failed,
            "kept": ~base_failed & passed,
        }

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.record_batch(measure_repetition(texts)).to_struct_array()

    return with_derived_columns(
        docs,
        map_texts(to_valid_text(text_column), measure_batch, _METRICS_SCHEMA),
        build_output_columns,
    )


def measure_repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute metrics per text. Words are split on ASCII whitespace and lines on ``\\n``; blank lines are ignored.

    * ``word_chars``: code points in words. ``n_symbols``: characters among ``#*$%&|<>``.
    * ``n_dup_lines``: lines that duplicate an earlier one, also reported as shares of lines and of line characters.
    * ``n_repeat_words``: words in 3-grams that occur more than once, including the first occurrence.
    * ``stutter_share``: the share of word characters in words identical to the preceding word.
    * ``top_<n>gram_share``: the share of word characters in the occurrences of the most frequent repeated n-gram.
    * ``dup_<n>gram_share``: the share of word characters in n-grams that occurred earlier. Overlaps count once.
    """
    words, word_rows = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    lines, line_rows = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words).to_numpy()
    line_lengths = pc.utf8_length(lines).to_numpy()

    def sum_by_row(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    def share_by_row(
        row_indices: np.ndarray, weights: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return sum_by_row(row_indices, weights * mask) / np.maximum(
            sum_by_row(row_indices, weights), 1
        )

    is_dup_line = _is_repeat_occurrence(
        _factorize(_compute_token_keys(lines, line_rows))
    )
    metrics = {
        "n_words": sum_by_row(word_rows),
        "word_chars": sum_by_row(word_rows, word_lengths),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]")
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": sum_by_row(line_rows[is_dup_line]),
        "dup_line_share": share_by_row(line_rows, np.ones(len(lines)), is_dup_line),
        "dup_line_char_share": share_by_row(line_rows, line_lengths, is_dup_line),
    }
    hashes = token_keys = _compute_token_keys(words, word_rows)
    metrics["stutter_share"] = share_by_row(
        word_rows, word_lengths, ~is_run_start(token_keys)
    )
    starts, text_ends = np.arange(len(words)), np.cumsum(metrics["n_words"])
    for n in (*_TOP_LENGTHS, *_DUP_LENGTHS):
        # An n-gram can repeat only if its first n - 1 words do, so extend the rolling hashes of those prefixes only.
        in_bounds = starts + n <= text_ends[word_rows[starts]]
        starts, hashes = (
            starts[in_bounds],
            hashes[in_bounds] * GOLDEN + token_keys[starts[in_bounds] + n - 1],
        )
        ngram_ids = _factorize(hashes)
        counts = np.bincount(ngram_ids)[ngram_ids]
        starts, hashes, ngram_ids, counts = (
            values[counts > 1] for values in (starts, hashes, ngram_ids, counts)
        )
        if n == 3:
            metrics["n_repeat_words"] = sum_by_row(
                word_rows[_covered_word_indices(starts, n)]
            )
        kind = "top" if n in _TOP_LENGTHS else "dup"
        mask = (
            _is_most_frequent(ngram_ids, counts, word_rows[starts], len(texts))
            if kind == "top"
            else _is_repeat_occurrence(ngram_ids)
        )
        covered = _covered_word_indices(starts[mask], n)
        metrics[f"{kind}_{n}gram_share"] = sum_by_row(
            word_rows[covered], word_lengths[covered]
        ) / np.maximum(metrics["word_chars"], 1)
    return {name: metrics[name] for name in (*COUNT_COLUMNS, *SHARE_COLUMNS)}


def _flatten_non_blank(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten ``lists`` and return the non-blank strings with their parent list indices."""
    tokens = lists.flatten()
    is_non_blank = pc.and_(
        pc.greater(pc.binary_length(tokens), 0), pc.invert(pc.ascii_is_space(tokens))
    )
    return (
        tokens.filter(is_non_blank),
        pc.list_parent_indices(lists).filter(is_non_blank).to_numpy(),
    )


def _compute_token_keys(tokens: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Compute well-distributed keys that are equal only for identical tokens in the same text."""
    return mix(row_indices << 32 | _factorize(tokens))


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _is_repeat_occurrence(codes: np.ndarray) -> np.ndarray:
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def _is_most_frequent(
    ngram_ids: np.ndarray, counts: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Flag the occurrences of each text's most frequent n-gram, breaking ties by first occurrence."""
    sort_keys = (counts << 32) - ngram_ids
    max_keys = np.zeros(n_texts, np.int64)
    np.maximum.at(max_keys, row_indices, sort_keys)
    return sort_keys == max_keys[row_indices]


def _covered_word_indices(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the distinct word indices covered by the n-grams at ``starts``, which must be in ascending order."""
    return concat_ranges(starts, np.minimum(np.diff(starts, append=starts[-1:] + n), n))
