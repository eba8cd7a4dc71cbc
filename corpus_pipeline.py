"""Convert raw documents to token ids: quality filtering, line dedup, near dedup, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset folder with the labels and the benchmark.
All but the last return the columns of ``docs``. Null and empty texts are treated as regular documents, so at most one
of them remains after near dedup. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm.decontamination import drop_contaminated, with_passages
from minutebook.llm.frames import checkpoint_to_scratch, to_valid_text
from minutebook.llm.fuzzy_lines import drop_similar_lines
from minutebook.llm.plans import load_default_tokenizer, train_quality_ranker
from minutebook.llm.simhash import drop_near_duplicates
from minutebook.sources.dataset import read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the pairwise ranker on the labels that aren't held out, and drop the documents that it rejects."""
    return train_quality_ranker(docs, read_input(spark, sf_dir, "labels")).keep_passing(
        docs
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line from each group of near-duplicate lines, and update ``n_chars``.

    No documents are dropped. Duplicate documents end up with empty text, which the next stage treats as one cluster.
    """
    cleaned = drop_similar_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    return (
        cleaned.select("rest.*", "text")
        .withColumn("n_chars", F.length("text"))
        .to(docs.schema.toNullable())
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its passages, as line dedup can leave partial quotes."""
    return drop_contaminated(
        docs, with_passages(read_input(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``token_ids`` and ``n_tokens``; ``round_trip`` is true if the ids decode to the text."""
    texts = docs.select(
        "doc_id", "text", F.sha2(to_valid_text("text"), 256).alias("digest")
    )
    round_trip = (F.sha2("decoded", 256) == F.col("digest")).alias("round_trip")
    return (
        load_default_tokenizer()
        .tokenize(texts, decode=True)
        .select("doc_id", "token_ids", "n_tokens", round_trip)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
    return docs
