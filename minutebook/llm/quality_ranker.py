"""A quality classifier trained on pairwise document preferences using the Bradley-Terry model.

A document's raw score (``merit``) is a weighted sum of its text features, and one document is preferred to another with
probability ``sigmoid(difference of raw scores)``. Preferences only determine the ranking, so the decision threshold is
set afterwards at a quantile of the raw scores of the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm.arrays import build_list_array
from minutebook.llm.batches import map_texts
from minutebook.llm.frames import (
    checkpoint_to_scratch,
    to_valid_text,
    with_derived_columns,
)
from minutebook.llm.logistic import fit_logistic
from minutebook.llm.text_features import NUM_FEATURES, extract_text_features
from minutebook.sources.scratch import scratch_scope

# The score of a document exactly on the decision boundary.
PASS_SCORE = 0.3
MAX_EXAMPLES, MAX_PAIRS = 20_000, 40_000

# Raw scores are log-odds. Quantizing them to this step and range bounds the size of their exact histogram.
_STEP, _RANGE = 1 / 64, 64


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker with feature ``weights`` and a ``threshold``, the minimum passing raw score."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def merit(self, text_column: str = "text") -> Column:
        """Compute each row's raw score, which depends only on its text."""
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            raw_scores = (extract_text_features(texts) * weights).sum(axis=1)
            return pa.array(
                np.round(np.clip(raw_scores, -_RANGE, _RANGE) / _STEP) * _STEP
            )

        return map_texts(to_valid_text(text_column), score_batch, "double")

    def classify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least ``PASS_SCORE``, else 0.

        Rows are scored independently, without a shuffle. Null and empty texts have a raw score of zero.
        """

        def build_output_columns(raw_score: Column) -> dict[str, Column]:
            score = 1 / (
                1 + (1 / PASS_SCORE - 1) * F.exp(self.threshold - _STEP / 2 - raw_score)
            )
            return {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}

        return with_derived_columns(docs, self.merit(text_column), build_output_columns)

    def keep_passing(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that :meth:`classify` predicts as positive, unchanged."""
        return docs.filter(self.merit(text_column) >= self.threshold - _STEP / 2)


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> QualityRanker:
    """Train a ranker to prefer label 1 over label 0, with its threshold at the quantile that best separates them.

    The weights are fitted on at most ``max_examples`` labelled documents; the quantile uses all documents and labels.
    Null labels and labels with no matching document are ignored, and conflicting labels resolve to the lower one.
    If either class has no examples, all raw scores are zero and every document passes.
    """
    labels_by_id = labels.filter(F.col(label_column).isin(0, 1)).groupBy(
        F.col(id_column).alias("id")
    )
    doc_ids = docs.select(F.col(id_column).alias("id"))
    with scratch_scope():
        doc_labels = checkpoint_to_scratch(
            labels_by_id.agg(F.min(label_column).alias("grade")).join(
                doc_ids, "id", "left_semi"
            )
        )
        ranker = fit_ranker(
            docs,
            build_preference_pairs(doc_labels, max_examples),
            id_column,
            text_column,
        )
        scores = docs.select(
            F.col(id_column).alias("id"), ranker.merit(text_column).alias("merit")
        )
        label_counts = [F.count_if(F.col("grade") == label) for label in (0, 1)]
        values, counts, negative_counts, positive_counts = _score_histogram(
            scores.join(doc_labels, "id", "left"), *label_counts
        )
    return replace(
        ranker,
        threshold=_quantile_threshold(
            values,
            counts,
            _find_best_reject_share(counts, negative_counts, positive_counts),
        ),
    )


def build_preference_pairs(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES, pairs_per_example: int = 2
) -> DataFrame:
    """Build pairs of a ``winner`` (``grade`` 1) and a ``loser`` (``grade`` 0) from at most ``max_examples`` ids.

    The ids with the smallest hashes are sampled. Each is paired with ``pairs_per_example`` ids of the opposite class.
    """
    hash_order = (F.xxhash64("id"), "id")
    sample = labels.orderBy(*hash_order).limit(max_examples)
    numbered = checkpoint_to_scratch(
        sample.withColumn(
            "seat",
            F.row_number().over(Window.partitionBy("grade").orderBy(*hash_order)),
        )
    )
    n_negative, n_positive = numbered.agg(
        *(F.count_if(F.col("grade") == label) for label in (0, 1))
    ).first()
    is_positive = F.col("grade") == 1
    n_opposite = F.when(is_positive, max(n_negative, 1)).otherwise(max(n_positive, 1))
    sampled_row_numbers = F.array(
        *(
            F.pmod(F.xxhash64("id", F.lit(salt)), n_opposite) + 1
            for salt in range(pairs_per_example)
        )
    )
    opposite_label = (1 - F.col("grade")).alias("grade")
    pair_keys = numbered.select(
        F.col("id").alias("rival"),
        opposite_label,
        F.explode(sampled_row_numbers).alias("seat"),
    )
    return pair_keys.join(numbered, ["grade", "seat"]).select(
        F.when(is_positive, F.col("id")).otherwise(F.col("rival")).alias("winner"),
        F.when(is_positive, F.col("rival")).otherwise(F.col("id")).alias("loser"),
    )


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-5,
) -> QualityRanker:
    """Fit a ranker by minimising logistic loss on the feature differences of ``winner`` and ``loser`` id ``pairs``.

    Features are computed in Spark and collected only for the ``max_pairs`` pairs with the smallest hashes. Pairs with
    a null or unknown id are ignored. ``penalty`` is the L2 regularization strength relative to the mean loss.
    """

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return build_list_array(
            extract_text_features(texts).ravel(), np.full(len(texts), NUM_FEATURES)
        )

    with scratch_scope():
        ordered = pairs.select("winner", "loser").orderBy(
            F.xxhash64("winner", "loser"), "winner", "loser"
        )
        sample = checkpoint_to_scratch(ordered.limit(max_pairs))
        sampled_ids = F.broadcast(
            sample.select(F.explode(F.array("winner", "loser")).alias("id"))
        )
        corpus = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        texts = corpus.join(sampled_ids, "id", "left_semi")
        featurized = texts.select(
            "id",
            map_texts(
                to_valid_text("text"), extract_feature_lists, "array<double>"
            ).alias("features"),
        )
        examples = (
            featurized.groupBy("id").agg(F.min("features").alias("features")).toArrow()
        )
        index_by_id = {
            doc_id: index for index, doc_id in enumerate(examples["id"].to_pylist())
        }
        valid_pairs = sorted(
            pair
            for pair in sample.collect()
            if pair.winner in index_by_id and pair.loser in index_by_id
        )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    differences = (
        features[[index_by_id[pair.winner] for pair in valid_pairs]]
        - features[[index_by_id[pair.loser] for pair in valid_pairs]]
    )
    return QualityRanker(
        tuple(fit_logistic(differences, np.ones(len(valid_pairs)), penalty).tolist())
    )


def calibrate_threshold(
    ranker: QualityRanker,
    docs: DataFrame,
    reject_share: float,
    text_column: str = "text",
) -> QualityRanker:
    """Return a copy of ``ranker`` that rejects the bottom ``reject_share`` of ``docs``; ties at the threshold pass."""
    values, counts = _score_histogram(
        docs.select(ranker.merit(text_column).alias("merit"))
    )
    return replace(ranker, threshold=_quantile_threshold(values, counts, reject_share))


def _score_histogram(scores: DataFrame, *extra_aggs: Column) -> np.ndarray:
    """Return the distinct raw scores in ascending order, with the document count and ``extra_aggs`` for each."""
    rows = scores.groupBy("merit").agg(F.count("*"), *extra_aggs).collect()
    return np.array(sorted(rows), float).reshape(-1, 2 + len(extra_aggs)).T


def _quantile_threshold(
    values: np.ndarray, counts: np.ndarray, reject_share: float
) -> float:
    """Return a threshold midway between adjacent raw scores, with at most ``reject_share`` of documents below it."""
    if not len(values):
        return 0.0
    split_index = np.searchsorted(
        np.cumsum(counts) / counts.sum(), reject_share, "right"
    )
    adjacent_scores = np.concatenate([values[:1], values, values[-1:] + _STEP])[
        split_index : split_index + 2
    ]
    return math.ceil(adjacent_scores.mean() / _STEP) * _STEP


def _find_best_reject_share(
    counts: np.ndarray, negative_counts: np.ndarray, positive_counts: np.ndarray
) -> float:
    """Find the corpus rejection rate with the fewest misclassified labels, taking the middle candidate on ties."""
    if not len(counts):
        return 0.0
    errors = np.cumsum(positive_counts - negative_counts) - (
        positive_counts - negative_counts
    )
    best_splits = np.flatnonzero(errors == errors.min())
    return counts[: best_splits[len(best_splits) // 2]].sum() / counts.sum()
