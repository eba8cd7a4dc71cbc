"""Plans that run each operator with its production settings on a full table from a dataset folder.

Results contain counts and digests instead of text so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm.byte_bpe import ByteBpe
from minutebook.llm.decontamination import flag_contaminated
from minutebook.llm.frames import checkpoint_to_scratch, to_utf8_bytes
from minutebook.llm.fuzzy_lines import drop_similar_lines
from minutebook.llm.host_reputation import label_pages_by_content, classify_urls
from minutebook.llm.pii.detector import PiiModel, find_pii
from minutebook.llm.quality_ranker import QualityRanker, train_on_labels
from minutebook.llm.repeated_passages import remove_repeated_passages
from minutebook.llm.repetition import (
    COUNT_COLUMNS,
    MAX_SHARES,
    evaluate_repetition_rules,
)
from minutebook.llm.simhash import find_near_duplicate_groups
from minutebook.llm.urls import ALLOW, BLOCK, UrlRule
from minutebook.llm.warc_reader import read_warc, resolve_revisits
from minutebook.llm.warc_writer import ID_FIELD, base32_sha1, write_warc
from minutebook.sources.dataset import read_input
from minutebook.sources.scratch import scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each page's record type and full payload size and digest."""
    pages = read_input(spark, data_dir, "pages")
    folder = scratch_folder(spark)
    write_warc(pages, folder)
    records = read_warc(spark, folder).select(
        F.try_element_at("fields", F.lit(ID_FIELD.lower()))
        .cast(pages.schema["page_id"].dataType)
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved = resolve_revisits(
        checkpoint_to_scratch(records), "page_id", "payload_bytes", "payload_digest"
    )
    refers_to = F.when(
        F.col("record_type") == "revisit", F.col("original.page_id")
    ).alias("refers_to")
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        refers_to,
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    evaluated = evaluate_repetition_rules(read_input(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *MAX_SHARES
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a digest of the remainder.

    ``n_repeated_words`` counts words in repeated passages of at least 50 words, including those too short to remove.
    """

    def sum_span_lengths(spans_column: str) -> Column:
        return F.aggregate(
            spans_column,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return remove_repeated_passages(
        read_input(spark, data_dir, "documents"), report_words=50
    ).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        sum_span_lengths("repeated_spans").alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("repeated_word_spans").alias("n_repeated_words"),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    cleaned = drop_similar_lines(read_input(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_input(spark, data_dir, "documents")
    scored = train_quality_ranker(docs, read_input(spark, data_dir, "labels")).classify(
        docs
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_input(spark, data_dir, "documents")
    return (
        load_default_tokenizer()
        .tokenize(docs, packed=True, decode=True)
        .select(
            "doc_id",
            "n_tokens",
            F.sha2("token_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment, and leaked benchmark item count and ids."""
    flagged = flag_contaminated(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_input(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("pii_spans", lambda span: span["base"])
    return find_pii(
        read_input(spark, data_dir, "documents"), PiiModel.default(spark)
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the longest match in ``URL_RULES``, falling back to host reputation."""
    pages = read_input(spark, data_dir, "pages")
    classified = classify_urls(pages, label_pages_by_content(pages), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


PLANS = (
    warc_round_trip,
    repetition_verdicts,
    repeated_passage_removal,
    fuzzy_line_dedup,
    quality_scores,
    token_round_trip,
    benchmark_leaks,
    simhash_groups,
    personal_data_spans,
    url_verdicts,
)


def train_quality_ranker(docs: DataFrame, labels: DataFrame) -> QualityRanker:
    """Train the quality ranker on 80% of the labels, holding out the rest for evaluation."""
    return train_on_labels(docs, labels.filter(~_is_held_out()))


def load_default_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from its rank file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return ByteBpe.from_rank_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
