"""Flag or drop documents that contain benchmark items.

Item signatures are computed on the executors. If the index is known to be small, it is broadcast, and a single pass
over the corpus finds and verifies matches. Otherwise, one pass joins document hashes to item hashes and a second
verifies the candidate pairs, regardless of the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import build_list_array, is_run_start
from minutebook.llm.batches import map_texts, iter_slices
from minutebook.llm.containment_index import (
    Containment,
    ContainmentIndex,
    extract_passages,
)
from minutebook.llm.frames import (
    checkpoint_to_scratch,
    document_key,
    join_derived_columns,
    keeps_only_result,
    to_valid_text,
)
from minutebook.operators.skew import temp_column_name
from minutebook.session import repartition_for_fanout

BLOCK_BYTES = 32 << 20
# Shorter passages match unrelated texts by chance.
PASSAGE_WORDS = 8

_SEARCH_BYTES = 1 << 18
_MAX_BITMAP_BITS = 1 << 27
_MATCHES_TYPE = pa.list_(pa.struct({"item": pa.int64(), "containment": pa.float64()}))


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: Containment = Containment(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks`` (the ``item_id`` and exact ``containment`` of each matched item) and a ``contaminated`` flag.

    ``items`` must have ``item_id`` and ``text`` columns. Leaks are sorted and deduplicated. Documents and items whose
    text is null or has no words never match. An index larger than ``block_bytes`` is joined instead of broadcast.
    Every row of ``docs`` is returned and evaluated on its own text, even with null ids or duplicate rows.
    """

    def build_flag_columns(match: Column) -> dict[str, Column]:
        return {
            "leaks": F.coalesce(match["leaks"], F.array()),
            "contaminated": match.isNotNull(),
        }

    key = document_key(id_column, text_column)
    return join_derived_columns(
        docs,
        key,
        _find_leaks(docs, key, text_column, items, containment, block_bytes),
        build_flag_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: Containment = Containment(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    key = document_key(id_column, text_column)
    key_column = temp_column_name()
    contaminated_keys_df = _find_leaks(
        docs, key, text_column, items, containment, block_bytes
    ).select(F.col("key").alias(key_column))
    return (
        docs.withColumn(key_column, key)
        .join(contaminated_keys_df, key_column, "left_anti")
        .drop(key_column)
    )


def with_passages(items: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """Return an (``item_id``, ``text``) row for each item and each of its passages, to match texts with lines removed.

    Passages come from :func:`extract_passages`. Null texts become empty strings.
    """

    def split_into_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_passages(text, min_words) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    passages_df = items.select(
        "item_id",
        map_texts(to_valid_text("text"), split_into_passages, "array<string>").alias(
            "passages"
        ),
    )
    return passages_df.select("item_id", F.explode("passages").alias("text"))


@keeps_only_result
def _find_leaks(
    docs: DataFrame,
    key: Column,
    text_column: str,
    items: DataFrame,
    containment: Containment,
    block_bytes: int,
) -> DataFrame:
    """Return the ``key`` and ``leaks`` of each contaminated document."""
    item_texts_df = checkpoint_to_scratch(
        items.select("item_id", to_valid_text("text").alias("wanted"))
    )
    signatures_df = checkpoint_to_scratch(
        _compute_signatures(item_texts_df.select("wanted").distinct(), containment)
    )
    text_bytes, hash_count, partitions = signatures_df.agg(
        F.sum(F.octet_length("wanted")),
        F.sum(F.size("values")),
        F.collect_set("partition"),
    ).first()
    texts_df = docs.select(key.alias("key"), to_valid_text(text_column).alias("text"))
    # Estimate the index size as the item texts plus 12 bytes per hash value.
    if not partitions or text_bytes + 12 * hash_count <= block_bytes:
        matches_df = _search_with_broadcast_index(texts_df, signatures_df, containment)
    else:
        probes_df = _build_probes(
            texts_df, containment, partitions, _build_bitmap(signatures_df, hash_count)
        )
        index_df = signatures_df.select(
            "item", "partition", F.explode("values").alias("value")
        )
        # Force a sort-merge join: the planner estimates exploded rows by their file size and might broadcast them.
        candidates_df = (
            probes_df.join(index_df.hint("merge"), ["partition", "value"])
            .select("key", "item")
            .distinct()
        )
        matches_df = _verify_candidates(
            checkpoint_to_scratch(candidates_df), texts_df, signatures_df, containment
        )
    leaks_df = checkpoint_to_scratch(matches_df).join(
        signatures_df.select("item", "wanted")
        .join(item_texts_df, "wanted")
        .drop("wanted"),
        "item",
    )
    return leaks_df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("item_id", "containment"))).alias("leaks")
    )


def _compute_signatures(items: DataFrame, containment: Containment) -> DataFrame:
    """Add an ``item`` id, ``partition`` and hash ``values`` to each ``wanted`` text, dropping texts with no words."""

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        partitions, hashes = zip(
            *map(containment.signature, texts.to_pylist()), strict=True
        )
        hash_lists = build_list_array(
            np.concatenate(hashes).view(np.int64),
            np.array([len(item_hashes) for item_hashes in hashes]),
        )
        return pa.StructArray.from_arrays(
            [pa.array(partitions, pa.int64()), hash_lists], ["partition", "values"]
        )

    signature = map_texts(
        F.col("wanted"),
        compute_batch_signatures,
        "struct<partition: long, values: array<long>>",
    )
    signatures_df = (
        repartition_for_fanout(items, "wanted")
        .select("wanted", signature.alias("signature"))
        .select("wanted", "signature.*")
    )
    return signatures_df.filter(F.size("values") > 0).withColumn(
        "item", F.monotonically_increasing_id()
    )


def _search_with_broadcast_index(
    texts_df: DataFrame, signatures_df: DataFrame, containment: Containment
) -> DataFrame:
    """Return (``key``, ``item``, ``containment``) matches. ``signatures_df`` is collected, so it must be small."""
    table = signatures_df.toArrow()
    internal_ids = table["item"].to_pylist()
    hashes = (item_hashes.view(np.uint64) for item_hashes in table["values"].to_numpy())
    signatures = zip(table["partition"].to_pylist(), hashes, strict=True)
    index = ContainmentIndex(table["wanted"].to_pylist(), containment, signatures)

    def search_batch(batch: pa.Array) -> pa.Array:
        batch_matches = index.search(batch.to_pylist())
        return pa.array(
            [
                [(internal_ids[item_index], score) for item_index, score in matches]
                for matches in batch_matches
            ],
            _MATCHES_TYPE,
        )

    matches = map_texts(
        F.col("text"),
        search_batch,
        "array<struct<item: long, containment: double>>",
        _SEARCH_BYTES,
    )
    return texts_df.select("key", matches.alias("hits")).select("key", F.inline("hits"))


def _build_bitmap(signatures_df: DataFrame, hash_count: int) -> np.ndarray:
    """Build a size-capped bitmap of 64-bit words, setting the bit indexed by the low bits of each item hash."""
    bit_count = min(64 << hash_count.bit_length(), _MAX_BITMAP_BITS)
    word_index = (
        F.shiftright(F.col("value").bitwiseAND(bit_count - 1), 6)
        .cast("int")
        .alias("word")
    )
    bits = F.bit_or(F.expr("shiftleft(1L, int(value & 63))")).alias("bits")
    table = (
        signatures_df.select(F.explode("values").alias("value"))
        .groupBy(word_index)
        .agg(bits)
        .toArrow()
    )
    bitmap = np.zeros(bit_count // 64, np.int64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bitmap


def _build_probes(
    texts_df: DataFrame,
    containment: Containment,
    partitions: list[int],
    bitmap: np.ndarray,
) -> DataFrame:
    """Return the distinct ``partition`` and hash ``value`` pairs for each ``key``, prefiltered by ``bitmap``."""

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _SEARCH_BYTES)
        ):
            for partition, hash_matrix, text_indices in containment.probes(
                rows["text"].to_pylist(), partitions
            ):
                hashes = hash_matrix.ravel().view(np.int64)
                positions = np.flatnonzero(
                    bitmap.take(hashes >> 6 & len(bitmap) - 1) >> (hashes & 63) & 1
                )
                positions = positions[np.argsort(hashes[positions], kind="stable")]
                text_indices = text_indices[positions // hash_matrix.shape[1]]
                hashes = hashes[positions]
                is_first = is_run_start(hashes, text_indices)
                keys = rows["key"].take(text_indices[is_first])
                yield pa.record_batch(
                    {
                        "key": keys,
                        "partition": np.full(len(keys), partition),
                        "value": hashes[is_first],
                    }
                )

    schema = texts_df.select(
        "key",
        *(F.lit(None).cast("long").alias(name) for name in ("partition", "value")),
    ).schema
    return texts_df.mapInArrow(generate_probes, schema)


def _verify_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    signatures_df: DataFrame,
    containment: Containment,
) -> DataFrame:
    """Return the candidate (``key``, ``item``) pairs whose exact ``containment`` meets the threshold."""

    def score_pairs(doc_texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        get_scorer = lru_cache(1)(containment.shares_in)
        pairs = zip(doc_texts.to_pylist(), item_texts.to_pylist(), strict=True)
        return pa.array([get_scorer(text)(item) for text, item in pairs], pa.float64())

    joined_df = texts_df.join(
        candidates_df.join(signatures_df.select("item", "wanted"), "item"), "key"
    )
    score = (
        F.arrow_udf(score_pairs, "double")
        .asNondeterministic()("text", "wanted")
        .alias("containment")
    )
    return joined_df.select("key", "item", score).filter(
        F.col("containment") >= containment.threshold
    )
