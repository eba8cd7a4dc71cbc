import re

import pytest
from pyspark import TaskContext

from minutebook.llm.containment_index import Containment, ContainmentIndex
from minutebook.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    collect_and_check_passthrough,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support.frames import collect_rows

BENCHMARK_ITEMS = [
    (size, generate_text(f"item {size}", size)) for size in (5, 9, 14, 24, 54, 104, 700)
]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "one"),
    (4, BENCHMARK_ITEMS[2][1]),
    BENCHMARK_ITEMS[2],
    (None, "the only item without an id"),
]


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words, width):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_matches(text, items):
    tokenized_items = [
        (item_id, words, min(len(words), 5))
        for item_id, item in items
        if (words := tokenize(item))
    ]
    text_shingles = set().union(
        *(
            shingles(tokenize(text), width)
            for width in {width for _, _, width in tokenized_items}
        )
    )
    shingled_items = [
        (item_id, shingles(words, width)) for item_id, words, width in tokenized_items
    ]
    scores = {
        (item_id, len(item_shingles & text_shingles) / len(item_shingles))
        for item_id, item_shingles in shingled_items
    }
    return {
        (item_id, containment) for item_id, containment in scores if containment >= 0.8
    }


def build_corpus():
    texts = [generate_text("clean", 300), "The ONLY item, without an id!"]
    for size, item in BENCHMARK_ITEMS:
        words = item.split()
        split_item = f"{' '.join(words[: size // 2 + 2])} {generate_text(size, 3000)} {' '.join(words[size // 2 - 2 :])}"
        texts += [
            item,
            f"{generate_text(size, 500)}\n{item.upper()}",
            split_item,
            replace_random_words(item, 1, 1),
            item.replace(" ", "!! "),
        ]
        texts += [
            " ".join(words[: 4 + round((size - 4) * 0.8) - offset]) for offset in (0, 1)
        ]
    return with_edge_case_rows(
        [
            *texts,
            f"{generate_text(1, 60_000)} {BENCHMARK_ITEMS[1][1]} {generate_text(2, 60_000)} {BENCHMARK_ITEMS[4][1]}",
        ]
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 6000])
def test_leaks_match_brute_force_for_broadcast_and_join_strategies(spark, block_bytes):
    rows = build_corpus()
    benchmark_df = table(
        spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS, "item_id long, text string"
    )
    flagged = collect_and_check_passthrough(
        flag_contaminated(documents(spark, rows), benchmark_df, block_bytes=block_bytes)
    )
    assert len(flagged) == len(rows)
    for row in flagged:
        expected = brute_force_matches(row["text"], BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
        assert {tuple(leak.values()) for leak in row["leaks"]} == expected and len(
            row["leaks"]
        ) == len(expected)
        assert row["contaminated"] == bool(expected)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_drop_contaminated_keeps_only_clean_documents(spark, items):
    rows = build_corpus()
    clean_rows = collect_and_check_passthrough(
        drop_contaminated(
            documents(spark, rows), table(spark, items, "item_id long, text string")
        )
    )
    assert sorted(row["text"] or "" for row in clean_rows) == sorted(
        t or "" for _, t in rows if not brute_force_matches(t, items)
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1])
def test_short_items_require_a_full_match(spark, block_bytes):
    # The questions and texts are synthetic test data.
    items = [
        "Who painted blue owls?",
        "owls",
        "蓝色的猫头鹰住在哪里，吃什么？",
        "นกฮูกกินอะไร",
        "RGB是什么",
        "?!",
    ]
    expected = {
        f"{generate_text(1, 900)} WHO painted,\nblue owls {generate_text(2, 900)}": [
            0,
            1,
        ],
        "who painted blue": [],
        "owls": [1],
        "who painted the blue fowls?!": [],
        "请问蓝色的猫头鹰住在哪里，吃什么呢": [2],
        "蓝色的猫头鹰住在哪里，喝什么？": [],
        "ถามว่านกฮูกกินอะไรบ้าง": [3],
        "请问rgb是什么意思": [4],
        "sRGB是什么": [],
    }
    docs_df = documents(spark, list(enumerate(expected)))
    benchmark_df = table(spark, list(enumerate(items)), "item_id long, text string")
    flagged = collect_and_check_passthrough(
        flag_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    )
    actual = {
        row["text"]: [tuple(leak.values()) for leak in row["leaks"]] for row in flagged
    }
    assert actual == {
        text: [(item_id, 1.0) for item_id in ids] for text, ids in expected.items()
    }


@pytest.mark.parametrize(("block_bytes", "passes"), [(BLOCK_BYTES, 1), (6000, 2)])
def test_signatures_are_computed_on_executors_and_scan_count_is_fixed(
    spark, block_bytes, passes
):
    rows = [(i, generate_text(i, 20)) for i in range(40)]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    class ExecutorOnlyContainment(Containment):
        def signature(self, item):
            assert TaskContext.get() is not None
            return super().signature(item)

    docs_df = (
        documents(spark, rows)
        .select("doc_id", "text")
        .mapInArrow(count_rows, "doc_id long, text string")
    )
    flagged_df = flag_contaminated(
        docs_df,
        table(spark, rows, "item_id long, text string"),
        ExecutorOnlyContainment(),
        block_bytes=block_bytes,
    )
    assert rows_scanned.value == passes * len(rows)
    actual = {row["doc_id"]: row["leaks"] for row in collect_rows(flagged_df)}
    assert actual == {i: [{"item_id": i, "containment": 1.0}] for i, _ in rows}


def test_finds_items_at_containment_threshold_in_long_texts():
    items = [generate_text(f"item {i}", 4 + 5 * (1 + i % 30)) for i in range(300)]
    prefixes = [
        " ".join(item.split()[: 4 + 4 * (1 + i % 30)]) for i, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(i, 700)} {prefix} {generate_text(-i - 0.5, 300)}"
        for i, prefix in enumerate(prefixes)
    ]
    assert ContainmentIndex(items, Containment()).search(texts) == [
        [(i, 0.8)] for i in range(300)
    ]
