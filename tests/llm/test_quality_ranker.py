import numpy as np
import pytest
from pyspark.sql import functions as F

from minutebook.llm.logistic import fit_logistic, sigmoid
from minutebook.llm.plans import quality_scores
from minutebook.llm.quality_ranker import (
    calibrate_threshold,
    fit_ranker,
    train_on_labels,
)
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support.frames import read_input_rows, collect_rows, collect_sorted_tuples


def test_pairwise_loss_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    outcomes = np.where(
        rng.random(20_000) < sigmoid(feature_diffs @ true_weights), 1, -1
    )
    assert fit_logistic(
        feature_diffs * outcomes[:, None], np.ones(20_000), 1e-6
    ) == pytest.approx(true_weights, abs=0.1)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = quality_scores(spark, sample_dir)
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    held_out = [
        row
        for row in collect_rows(scores_df)
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out
                    if labels_by_id[row["doc_id"]] == label
                ]
            )
            >= 0.9
        )
    is_held_out = F.col("doc_id").isin([row["doc_id"] for row in held_out])
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(scores_df)


def test_ranker_fit_on_preferences_filters_by_quantile_threshold(spark):
    # Deliberately corrupted texts: the higher the index, the more spaces are replaced with symbols.
    texts = [generate_text(i, 200).replace(" ", " | ", 5 * i) for i in range(40)]
    docs_df = documents(spark, list(enumerate(texts)))
    pairs = [
        (winner_id, winner_id + gap) for gap in (2, 5) for winner_id in range(35)
    ] + [(None, 1), (1, 999)]
    ranker = calibrate_threshold(
        fit_ranker(docs_df, table(spark, pairs, "winner long, loser long")),
        docs_df,
        0.25,
    )
    assert collect_sorted_tuples(ranker.keep_passing(docs_df), "doc_id") == [
        (i,) for i in range(30)
    ]
    rows = with_edge_case_rows([texts[0], texts[39], generate_text("long", 150_000)])
    scored_rows = collect_and_check_passthrough(
        ranker.classify(documents(spark, rows).withColumn("score", F.lit("old")))
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )
    assert len({(row["text"] or "", row["score"]) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )


def test_all_documents_pass_without_negative_examples(spark):
    docs_df = documents(spark, with_edge_case_rows([generate_text(1, 60), "$$$ " * 60]))
    labels_df = table(
        spark,
        [(0, 1), (0, 1), (1, None), (None, 0), (999, 0)],
        "doc_id long, quality int",
    )
    assert (
        train_on_labels(docs_df, labels_df).keep_passing(docs_df).count()
        == docs_df.count()
    )
