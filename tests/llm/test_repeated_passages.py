import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebook.llm.arrays import to_byte_buffer
from minutebook.llm.plans import repeated_passage_removal
from minutebook.llm.repeated_passages import remove_repeated_passages
from minutebook.llm.run_index import RunIndex, concat_with_sentinels
from tests.llm.support import (
    documents,
    replace_random_words,
    collect_and_check_passthrough,
    generate_text,
    with_edge_case_rows,
)
from tests.support.frames import collect_sorted_tuples

BYTE_STRING_LISTS = st.lists(
    st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=5
)


@settings(deadline=None, max_examples=200)
@given(BYTE_STRING_LISTS)
def test_index_stores_bwt_and_computes_matching_statistics(strings):
    text, _ = concat_with_sentinels(*to_byte_buffer(pa.array(strings)))
    index = RunIndex.build(text)
    symbols = text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda start: symbols[start:])
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        symbols[start - 1] for start in suffix_array
    ]
    for start, end in enumerate(index.match_ends(text)):
        other_suffixes = (
            symbols[offset:] for offset in suffix_array if offset != start
        )
        assert end - start == max(
            (
                len(os.path.commonprefix([symbols[start:], suffix]))
                for suffix in other_suffixes
            ),
            default=0,
        )


def test_duplicates_add_few_bwt_runs():
    single_index, duplicated_index = (
        RunIndex.build(
            concat_with_sentinels(
                *to_byte_buffer(pa.array([generate_text(1, 200)] * count))
            )[0]
        )
        for count in (1, 40)
    )
    assert len(duplicated_index.symbols) < len(single_index.symbols) + 2 * 40


def assert_bytes_match_brute_force(result_df, rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    actual_rows = collect_and_check_passthrough(result_df)
    assert Counter((row["doc_id"], row["text"]) for row in actual_rows) == Counter(rows)
    for row in actual_rows:
        text = (row["text"] or "").encode()
        mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                mask[start : start + min_length] = b"\1" * min_length
        assert row["repeated_spans"] == [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        assert row["kept_bytes"] == bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        assert row["kept_text"] == row["kept_bytes"].decode(errors="replace")


def test_removal_matches_brute_force(spark):
    base = generate_text("base", 2000)
    ascii_text = generate_text("plain", 400).encode("ascii", "ignore").decode()
    texts = [
        generate_text(1, 100),
        generate_text(2, 100),
        base,
        base,
        replace_random_words(base, 1, 12),
        f"{generate_text(3, 30_000)} {base[900:2000]}",
    ]
    texts += [
        f"1{ascii_text[:400]}2",
        f"3{ascii_text[:400]}4",
        f"5{ascii_text[500:899]}6",
        f"7{ascii_text[500:899]}8",
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab " * 30_000,
        f"é{ascii_text[1000:1500]}é",
        f"ũ{ascii_text[1000:1500]}ß",
    ]
    texts += [
        f"{generate_text(4, 90)} and again {generate_text(4, 90)}",
        ascii_text[1500:1750],
        ascii_text[1750:2000],
        f"({ascii_text[1500:2000]})",
    ]
    rows = with_edge_case_rows(texts)
    assert_bytes_match_brute_force(
        remove_repeated_passages(documents(spark, rows)), rows, 400
    )


def test_repartitioning_oversized_shards_preserves_result(spark):
    passage = generate_text("passage", 30)
    texts = [
        f"{generate_text(n, 20)} {passage[n % 7 : len(passage) - n % 11]} {generate_text(-n - 0.5, 20)}"
        for n in range(120)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *(replace_random_words(passage, n, 2) for n in range(60)),
                *("z" * n for n in range(75, 90)),
            ]
        )
    )
    assert_bytes_match_brute_force(
        remove_repeated_passages(documents(spark, rows), 80, shard_bytes=600), rows, 80
    )


def test_summary_reports_input_and_removed_sizes_in_bytes(spark, tmp_path):
    # Synthetic data: two 80-word passages, one of 400 bytes and one of 399.
    long, short = (
        " ".join(f"{letter}{n:03}" for n in range(80)) + suffix
        for letter, suffix in (("a", "."), ("b", ""))
    )
    cases = [
        (f"é{long}1", 403, 400, 1, "é1"),
        (f"2{long}3{long}4", 803, 800, 2, "234"),
        (long, 400, 400, 1, ""),
        (f"5{short}6", 401, 0, 0, f"5{short}6"),
        (f"7{short}8", 401, 0, 0, f"7{short}8"),
        (None, 0, 0, 0, ""),
    ]
    documents(spark, list(enumerate(case[0] for case in cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    summary_df = repeated_passage_removal(spark, str(tmp_path))
    expected = [
        (n, *counts, sha256(kept_text.encode()).hexdigest())
        for n, (_, *counts, kept_text) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            summary_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_summary_reports_fifty_word_repeats_below_removal_threshold(spark, tmp_path):
    # Synthetic data: passages of 55, 50 and 49 words, all under 400 bytes, each appearing in two documents.
    passages = [
        " ".join(f"{n_words}-{n}" for n in range(n_words)) for n_words in (55, 50, 49)
    ]
    texts = [
        f"{generate_text(n, 40)} {passage} {generate_text(n + 10, 40)}"
        for n, passage in enumerate(passages * 2)
    ]
    texts += [generate_text("clean", 500), None]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    summary_df = repeated_passage_removal(spark, str(tmp_path))
    expected = [
        (n, 0, n_words) for n, n_words in enumerate([55, 50, 0, 55, 50, 0, 0, 0])
    ]
    assert (
        collect_sorted_tuples(summary_df, "doc_id", "n_removed", "n_repeated_words")
        == expected
    )


def assert_words_match_brute_force(result_df, rows, min_length):
    def extract_ngrams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return [
            tuple(words[start : start + min_length])
            for start in range(len(words) - min_length + 1)
        ]

    ngram_counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    for row in collect_and_check_passthrough(result_df):
        ngrams = extract_ngrams(row["text"])
        mask = bytearray(len(ngrams) + min_length)
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                mask[start : start + min_length] = b"\1" * min_length
        expected_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        assert row["repeated_word_spans"] == expected_spans


def test_word_report_matches_brute_force_without_affecting_removal(spark):
    base = generate_text("base", 2000)
    passage = generate_text("quote", 50)
    prefix = generate_text("opening", 52)
    suffix = generate_text("closing", 49)
    texts = [
        generate_text(1, 100),
        generate_text(2, 100),
        base,
        replace_random_words(base, 1, 30),
        passage,
        passage.replace(" ", " \r\n\t\v\f"),
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", "\xa0", 1),
        "x " * 50,
        "y " * 51,
        f"{generate_text(3, 50)} and {generate_text(3, 50)}",
    ]
    texts += [
        f"{prefix} form{n} {passage}" if n % 2 else f"from{n} {suffix} to{n}"
        for n in range(400)
    ]
    rows = with_edge_case_rows([*texts, "z" * 500])
    result_df = remove_repeated_passages(documents(spark, rows), report_words=50)
    assert_words_match_brute_force(result_df, rows, 50)
    assert_bytes_match_brute_force(result_df, rows, 400)


def test_repartitioning_oversized_word_shards_preserves_report(spark):
    passage = generate_text("passage", 40)
    texts = [
        f"{generate_text(n, 10)} {replace_random_words(passage, n, n % 3)} {generate_text(-n - 0.5, 10)}"
        for n in range(120)
    ]
    rows = list(enumerate([*texts, *("z " * n for n in range(20, 30))]))
    result_df = remove_repeated_passages(
        documents(spark, rows), 1000, shard_bytes=600, report_words=24
    )
    assert_words_match_brute_force(result_df, rows, 24)


def test_rejects_zero_report_words(spark):
    with pytest.raises(ValueError, match="report_words"):
        remove_repeated_passages(documents(spark, []), report_words=0)


def test_rejects_zero_min_length(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_passages(documents(spark, []), 0)
