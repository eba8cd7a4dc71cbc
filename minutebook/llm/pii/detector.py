"""Classify candidate PII spans with boosted trees and calibrated thresholds, and redact the accepted spans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutebook.functions.literals import typed_literal
from minutebook.llm.frames import document_key, join_derived_columns, to_valid_text
from minutebook.llm.logistic import fit_logistic, sigmoid
from minutebook.llm.pii.boosting import BoostedTrees
from minutebook.llm.pii.candidates import KINDS, find_candidate_spans
from minutebook.llm.pii.examples import generate_synthetic_examples
from minutebook.llm.pii.features import span_features

MAX_CANDIDATES = 50_000

_THRESHOLDS = np.linspace(0.05, 0.95, 19)
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """A candidate span classifier: boosted trees, Platt scaling parameters, and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @staticmethod
    def fit(
        examples: DataFrame,
        max_candidates: int = MAX_CANDIDATES,
        false_negative_cost: float = 2.0,
    ) -> PiiModel:
        """Train on rows of ``text`` and labelled ``spans``, an array of ``start``, ``end`` and ``kind`` structs.

        A candidate is positive if it exactly matches a labelled span. At most ``max_candidates`` are collected to the
        driver, as features only. The trees are fitted on 75% of the texts. The holdout set is used for Platt scaling
        and to select the lowest-cost threshold per kind, with ``false_negative_cost`` relative to one false positive.
        """
        texts = examples.select(
            F.struct(F.xxhash64("text").alias("text"), "spans").alias("key"), "text"
        )
        uncertain_candidates = find_candidate_spans(texts).filter(~F.col("base"))
        sample = uncertain_candidates.orderBy("key.text", "generator", "start").limit(
            max_candidates
        )

        def matches_candidate(span: Column) -> Column:
            return (
                (span["start"] == F.col("start"))
                & (span["end"] == F.col("end"))
                & (span["kind"] == F.col("kind"))
            )

        is_positive = F.coalesce(F.exists("key.spans", matches_candidate), F.lit(False))
        rows = sample.select(
            span_features(), is_positive, "kind", F.pmod("key.text", F.lit(4)) == 0
        ).collect()
        if not rows:
            raise ValueError("the examples hold no candidates to learn from")
        features, labels, kinds, is_holdout = map(np.array, zip(*rows, strict=True))
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins, labels, kinds = (
            trees.margins(features[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        slope, intercept = _fit_platt_scaling(margins, labels)
        probabilities = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: _select_threshold(
                probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
            )
            for kind in KINDS
        }
        return PiiModel(trees, slope, intercept, thresholds)

    @staticmethod
    def default(spark: SparkSession) -> PiiModel:
        """Train a deterministic model on the built-in synthetic examples, for use on unlabelled corpora."""
        return PiiModel.fit(generate_synthetic_examples(spark))

    def select(self, candidates: DataFrame) -> DataFrame:
        """Return the base candidates, with ``probability`` 1, and any others that meet their kind's threshold."""
        margin = self.slope * self.trees.margin("features") + self.intercept
        probability = F.when(F.col("base"), 1.0).otherwise(1 / (1 + F.exp(-margin)))
        # Unlike a projection, explode isn't inlined into the filter, so the trees are evaluated only once.
        with_features = candidates.withColumn("features", span_features())
        scored = with_features.withColumn(
            "probability", F.explode(F.array(probability))
        )
        threshold = typed_literal(dict(self.thresholds), "map<string, double>")[
            F.col("kind")
        ]
        return scored.filter(F.col("base") | (F.col("probability") >= threshold)).drop(
            "features"
        )


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` to ``docs``, and ``redacted_text`` with each span replaced by a tag such as ``[EMAIL]``.

    A span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``base`` flag and a ``probability``. Base
    spans are well-formed email addresses, IPv4 addresses, card numbers and international phone numbers, and are always
    kept. The model adds other spans unless they are contained in another span. Spans are sorted by start, then in
    ``KINDS`` order; where they overlap, their union is redacted. Null text has no spans and stays null. Every row is
    returned, and its result depends only on its own text, even with null ids or duplicate rows.
    """
    key = document_key(id_column, text_column)
    accepted_spans = model.select(
        find_candidate_spans(
            docs.select(key.alias("key"), to_valid_text(text_column).alias("text"))
        )
    )
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    precedence = (F.desc("end"), F.desc("base"), F.desc("probability"), kind_rank)
    window = Window.partitionBy("key").orderBy("start", *precedence)
    max_previous_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    extends_coverage = F.col("end") > F.col("reach")
    span = F.struct("start", "end", "kind", "base", "probability")
    by_document = (
        accepted_spans.withColumn("reach", max_previous_end)
        .filter(F.col("base") | extends_coverage)
        .groupBy("key")
    )
    document_spans = by_document.agg(
        F.sort_array(
            F.collect_list(
                F.struct("start", kind_rank.alias("rank"), span.alias("span"))
            )
        )["span"].alias("spans"),
        F.sort_array(
            F.collect_list(
                F.when(extends_coverage, F.struct("start", "end", "kind", "reach"))
            )
        ).alias("cuts"),
    )

    def build_output_columns(derived: Column) -> dict[str, Column]:
        redacted = F.when(derived.isNull(), F.col(text_column)).otherwise(
            _redact_spans(to_valid_text(text_column), derived["cuts"])
        )
        return {
            "pii_spans": F.coalesce(derived["spans"], F.array()),
            "redacted_text": redacted,
        }

    return join_derived_columns(docs, key, document_spans, build_output_columns)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag. A span's ``reach`` is the end offset of the previous span.

    Slicing UTF-8 by code points scans from the start each time, so the text is sliced as UTF-32.
    """

    def rebuild_text(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_span(span: Column) -> Column:
            return F.concat(
                decode_slice(span["reach"], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        trailing_text = decode_slice(
            F.element_at(spans, -1)["end"], F.floor(F.length(utf32_bytes) / 4)
        )
        return F.concat(
            F.array_join(F.transform(spans, redact_span), ""), trailing_text
        )

    return F.transform(F.array(F.encode(text, "UTF-32")), rebuild_text)[0]


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps them finite under perfect separation."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    return fit_logistic(
        np.column_stack([margins, np.ones(len(margins))]), targets, 1e-6
    ).tolist()


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the middle one in a tie."""
    predictions = probabilities >= _THRESHOLDS[:, None]
    costs = false_negative_cost * (labels & ~predictions).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return round(float(best_thresholds[len(best_thresholds) // 2]), 2)
