import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebook.llm.repetition import evaluate_repetition_rules, measure_repetition
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    generate_text,
    with_edge_case_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_repetition(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    word_chars = sum(map(len, words))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": sum(map(len, duplicate_lines))
        / max(sum(map(len, lines)), 1),
        "stutter_share": sum(
            len(word) for prev_word, word in pairwise(words) if word == prev_word
        )
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts, first_starts = Counter(ngrams), {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        repeated_starts = [
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        if n == 3:
            metrics["n_repeat_words"] = len(
                {start + offset for start in repeated_starts for offset in range(n)}
            )
        top_ngram = max(counts, key=counts.get, default=None)
        starts = [
            start
            for start in repeated_starts
            if (
                ngrams[start] == top_ngram
                if n < 5
                else start > first_starts[ngrams[start]]
            )
        ]
        covered_chars = sum(
            len(words[i])
            for i in {start + offset for start in starts for offset in range(n)}
        )
        metrics[f"{'top' if n < 5 else 'dup'}_{n}gram_share"] = covered_chars / max(
            word_chars, 1
        )
    return metrics


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "bé ", "a b a b a ", "\n", "\t", "\x0b", "\r", " ", "\x1c", "#", "😀"]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=4)
)
def test_metrics_match_brute_force(texts):
    actual = pa.record_batch(
        measure_repetition(pa.array(["skipped", *texts])[1:])
    ).to_pylist()
    assert actual == [pytest.approx(brute_force_repetition(text)) for text in texts]


def test_rules_handle_threshold_boundaries_and_edge_cases(spark):
    passage = generate_text("passage", 25)
    cases = {
        generate_text(1, 50): (False, True),
        generate_text(2, 49): (True, False),
        generate_text(3, 120_000, 12): (False, True),
        f"{passage} {generate_text(4, 50)} {passage}": (False, False),
        f"{passage} {generate_text(5, 49)} {passage}": (True, False),
        generate_text(6, 100) + "#" * 10: (False, True),
        generate_text(7, 100) + "#" * 11: (False, False),
        generate_text(8, 200) + "\nmenu\nmenu\nmenu": (False, False),
    }
    rows = with_edge_case_rows(list(cases))
    evaluated_rows = collect_and_check_passthrough(
        evaluate_repetition_rules(
            documents(spark, rows).withColumnRenamed("doc_id", "kept")
        )
    )
    assert len(evaluated_rows) == len(rows)
    for row in evaluated_rows:
        is_short = len(WORD_PATTERN.findall(row["text"] or "")) < 50
        assert (row["base_failed"], row["kept"]) == cases.get(
            row["text"], (is_short, not is_short)
        )
