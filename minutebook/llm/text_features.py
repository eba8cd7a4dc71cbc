"""Language-independent text features: character classes, word lengths and repetition."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from minutebook.llm.arrays import (
    to_code_points,
    map_characters,
    lengths_to_parent_indices,
)
from minutebook.llm.repetition import SHARE_COLUMNS, measure_repetition

_LETTER, _CAPITAL, _DIGIT, _SPACE, _NEWLINE, _STOP, _EXCLAMATION, _SYMBOL, _OTHER = (
    range(_CLASSES := 9)
)

NUM_FEATURES = _CLASSES + _CLASSES**2 + 3 + len(SHARE_COLUMNS)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``NUM_FEATURES`` features per text, each scaled to roughly [0, 1]."""
    code_points, offsets = to_code_points(texts)
    lengths = np.diff(offsets)
    classes = map_characters(code_points, _character_class, np.uint8)
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[:-1][lengths > 0]] = _NEWLINE
    bins = lengths_to_parent_indices(lengths) * _CLASSES**2 + (
        prev_classes * _CLASSES + classes
    )
    bigram_counts = np.bincount(bins, minlength=len(texts) * _CLASSES**2).reshape(
        len(texts), _CLASSES, _CLASSES
    )
    bigram_freqs = bigram_counts / np.maximum(lengths, 1)[:, None, None]
    repetition_stats = measure_repetition(texts)
    word_counts = np.maximum(repetition_stats["n_words"], 1)
    return np.column_stack(
        [
            np.sqrt(bigram_freqs.sum(axis=1)),
            np.sqrt(bigram_freqs).reshape(len(texts), -1),
            np.log1p(repetition_stats["n_words"]) / 10,
            np.log1p(repetition_stats["word_chars"] / word_counts) / 2,
            repetition_stats["n_repeat_words"] / word_counts,
            *(repetition_stats[name] for name in SHARE_COLUMNS),
        ]
    )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if character in "!?":
        return _EXCLAMATION
    if character in "#*%&@/\\_" or category[0] == "S":
        return _SYMBOL
    if category in ("Lu", "Lt"):
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "P": _STOP}.get(
        category[0], _OTHER
    )
