import pytest

import corpus_pipeline
from minutebook.llm.__main__ import main
from minutebook.llm.frames import checkpoint_to_scratch
from minutebook.llm.plans import PLANS
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    generate_text,
    table,
)
from tests.support.frames import collect_rows

TABLES = {
    "documents": "doc_id long, text string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def write_dataset(spark, folder, **rows_by_table):
    for name, schema in TABLES.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_removes_expected_content(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    footer = generate_text("footer", 12)
    clean = {i: f"{generate_text(i, 150, 15)}\n{footer}" for i in range(30)}
    # Deliberately corrupted texts, two exact duplicates, a duplicate with different line breaks, and a benchmark leak.
    low_quality = {
        i: generate_text(i, 150, 15).replace(" ", "$$$ ") for i in range(30, 45)
    }
    injected = {
        49: clean[2],
        50: clean[1],
        51: clean[0].replace("\n", " "),
        52: f"{generate_text(52, 150, 15)} {benchmark_text}",
    }
    edge_cases = {100 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    texts = clean | low_quality | injected | edge_cases
    rows = [
        (doc_id, text, None, text and len(text) or 0) for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality))
        for doc_id in clean | low_quality | edge_cases
    ]
    folder = write_dataset(
        spark,
        tmp_path,
        documents=[*rows, rows[5]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    docs_df, expected_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(
        texts
    ) - set(edge_cases)
    schema = docs_df.schema
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), set(), {50, 51}, {52}], strict=False
    ):
        docs_df, expected_ids = (
            checkpoint_to_scratch(stage(spark, docs_df, folder)),
            expected_ids - removed_ids,
        )
        assert docs_df.schema == schema and set(CONFLICTING_COLUMNS) < set(
            docs_df.columns
        )
        assert {row["doc_id"] for row in collect_and_check_passthrough(docs_df)} - set(
            edge_cases
        ) == expected_ids
    # Emptied duplicates and edge-case texts with no words form one duplicate group; only the lowest ID is kept.
    assert [
        row["doc_id"]
        for row in collect_rows(docs_df)
        if not (row["text"] or "").split()
    ] == [49]
    clean_rows = [row for row in collect_rows(docs_df) if row["doc_id"] in clean]
    assert len(clean_rows) == len(clean) and [
        row["doc_id"] for row in clean_rows if footer in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in clean_rows)
    encoded_rows = collect_rows(corpus_pipeline.encode(spark, docs_df, folder))
    assert len(encoded_rows) == docs_df.count() and all(
        row["round_trip"] for row in encoded_rows
    )


def test_decontamination_detects_leaks_fragmented_by_line_dedup(spark, tmp_path):
    line_lengths = [(20, 12, 12, 3), (2, 15, 15, 8), (6, 20, 6), (5, 5, 5, 5, 5, 5)]
    items = [
        [generate_text(f"{lengths} {i}", n_words) for i, n_words in enumerate(lengths)]
        for lengths in line_lengths
    ]
    leaked_excerpts = ["\n".join(lines) for lines in [*items[:3] * 3, items[3][1:4]]]
    allowed_excerpts = ["", items[2][0]]
    texts = [
        f"{generate_text(n, 60)} {excerpt} {generate_text(n + 0.5, 60)}"
        for n, excerpt in enumerate(allowed_excerpts + leaked_excerpts)
    ]
    rows = [(doc_id, text, None, len(text)) for doc_id, text in enumerate(texts)]
    benchmark = [*enumerate(map("\n".join, items)), (None, None), (9, "\n\n")]
    folder = write_dataset(spark, tmp_path, documents=rows, benchmark=benchmark)
    deduped_df = checkpoint_to_scratch(
        corpus_pipeline.dedup_lines(
            spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
        )
    )
    assert sum(items[0][1] in row["text"] for row in collect_rows(deduped_df)) == 1
    assert sorted(
        row["doc_id"]
        for row in collect_and_check_passthrough(
            corpus_pipeline.decontaminate(spark, deduped_df, folder)
        )
    ) == [0, 1]


def test_cli_runs_plan(spark, sample_dir, tmp_path):
    main(["benchmark_leaks", "--input", sample_dir, "--output", f"{tmp_path}/leaks"])
    assert {
        row["contaminated"]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/leaks"))
    } == {False, True}


@pytest.mark.parametrize("plan", [*PLANS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    original_conf = spark.conf.getAll
    assert plan(spark, empty_dir).collect() == []
    assert spark.conf.getAll == original_conf
