from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from minutebook.llm.fuzzy_lines import TILE_LINES, drop_similar_lines
from minutebook.llm.line_sketches import LineSimilarity
from tests.llm.support import (
    documents,
    replace_random_words,
    find_connected_components,
    collect_and_check_passthrough,
    generate_text,
    with_edge_case_rows,
)


def shingles(line):
    return {line[start : start + 5] for start in range(len(line) - 4)}


def alike_pairs(lines):
    shingle_sets = {line: shingles(line) for line in lines if len(line) >= 5}
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]


def is_blank(line):
    return not line.strip(" \t\r\x0b\x0c")


def brute_force_dedup_lines(rows):
    occurrences = sorted(
        ((doc_id is None, doc_id or 0, line_number), line)
        for doc_id, text in rows
        for line_number, line in enumerate((text or "").split("\n"))
        if not is_blank(line)
    )
    lines = [line for _, line in occurrences]
    component = find_connected_components(lines, alike_pairs(lines))
    first_occurrence = {}
    for position, line in occurrences:
        first_occurrence.setdefault(component[line], (position, line))
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        doc_occurrences = (
            ((doc_id is None, doc_id or 0, line_number), line)
            for line_number, line in enumerate(doc_lines)
        )
        retained_lines = [
            line
            for position, line in doc_occurrences
            if is_blank(line) or first_occurrence[component[line]] == (position, line)
        ]
        yield doc_id, text and "\n".join(retained_lines), sum(
            not is_blank(line) for line in doc_lines
        ), len(doc_lines) - len(retained_lines)


@pytest.mark.parametrize("tile_lines", [TILE_LINES, 3])
def test_line_dedup_matches_brute_force_with_and_without_tiling(spark, tile_lines):
    banner = generate_text("banner", 40)
    chain = [generate_text("chain", 60)]
    long_line = generate_text("long", 30_000)
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        f"{generate_text(n, 25, 9)}\n\n{replace_random_words(banner, n, n % 4)}\nOK\n{chain[n * 5 % 13]}\n"
        for n in range(90)
    ]
    texts += [
        long_line,
        replace_random_words(long_line, 1, 50),
        "ok\nok\nOK ",
        f"{generate_text('twice', 9)}\n{generate_text('twice', 9)}",
    ]
    rows = with_edge_case_rows(texts)
    actual = collect_and_check_passthrough(
        drop_similar_lines(documents(spark, rows), tile_lines=tile_lines)
    )
    columns = ("doc_id", "text", "n_lines", "n_removed_lines")
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        brute_force_dedup_lines(rows)
    )


def test_verification_is_exact_at_the_threshold_and_on_large_alphabets():
    cjk_line = "".join(chr(0x4E00 + i * 7 % 20_000) for i in range(6000))
    lines = [
        "abcdefgh",
        "abcdefghi",
        "abcdefghij",
        "bcdefghi",
        cjk_line,
        cjk_line[:4800],
        cjk_line[:4801],
        "aaaaa",
        "aaaaaaa",
    ]
    left, right = LineSimilarity().alike_pairs(
        pa.array(lines), np.array([0, len(lines)])
    )
    assert [
        (lines[a], lines[b]) for a, b in zip(left, right, strict=True)
    ] == alike_pairs(lines)


def test_lsh_banding_finds_pairs_at_similarity_threshold():
    full_lines = [generate_text(seed, 40)[:104] for seed in range(3000)]
    buckets = [
        LineSimilarity().buckets(pa.array(lines))
        for lines in (full_lines, [line[:84] for line in full_lines])
    ]
    assert (buckets[0] == buckets[1]).any(axis=0).mean() > 0.995
    assert not (buckets[0][:, 1:] == buckets[1][:, :-1]).any()
