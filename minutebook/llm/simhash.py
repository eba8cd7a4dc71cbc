"""SimHash near-duplicate detection: fingerprinting, exact Hamming distance search and connected components.

Two fingerprints within Hamming distance ``radius`` match on at least two of any ``radius + 2`` bit blocks, so each pair
of blocks defines a hash table. Buckets too large for one task are split the same way on the bits that vary within them.
Tasks then compare bit planes within each bucket. The search finds every matching pair without shuffling candidate pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import run_offsets
from minutebook.llm.batches import map_groups, map_texts
from minutebook.llm.bit_planes import unpack_bits, find_pairs_within_radius, pack_bits
from minutebook.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from minutebook.llm.frames import (
    checkpoint_to_scratch,
    document_key,
    keeps_only_result,
    to_utf8_bytes,
)
from minutebook.operators.skew import SaltedGroups, temp_column_name

SHINGLE_WORDS, RADIUS, BUCKET_SIZE = 3, 3, 4096

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_SEARCH_BYTES = 1 << 20


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bit_vectors = [
            _majority_bits(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(pack_bits(np.array(bit_vectors)).ravel().view(np.int64))

    return map_texts(to_utf8_bytes(text_column), compute_fingerprints, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Rows are connected if their fingerprints differ in at most ``radius`` bits, so all texts without words share a
    group. Null ids are ignored, so ``component_id`` is null only if every id in the group is null.
    """
    prints = docs.select(
        F.col(id_column).alias("key"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    grouped = _with_component_min_key(checkpoint_to_scratch(prints), radius)
    return grouped.select(
        F.col("key").alias(id_column),
        "fingerprint",
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one copy of the row with the minimum id in each group found by :func:`find_near_duplicate_groups`."""
    key = document_key(id_column, text_column)
    key_column = temp_column_name()
    prints = docs.select(
        key.alias("key"), fingerprint(text_column, shingle_words).alias("fingerprint")
    )
    grouped = _with_component_min_key(checkpoint_to_scratch(prints), radius)
    duplicates = checkpoint_to_scratch(
        grouped.filter(F.col("key") != F.col("least")).select(
            F.col("key").alias(key_column)
        )
    )
    return (
        docs.withColumn(key_column, key)
        .dropDuplicates([key_column])
        .join(duplicates, key_column, "left_anti")
        .drop(key_column)
    )


@keeps_only_result
def fingerprint_components(
    prints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Map each ``fingerprint`` (``node``) to the minimum in its component (``root``), omitting the roots themselves."""
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError(
            f"the radius must be from 0 to {bucket_size.bit_length() - 1} for buckets of {bucket_size}"
        )
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + 2))
        for block in range(radius + 2)
    ]
    masks = np.array(
        [first | second for first, second in combinations(blocks, 2)], np.uint64
    ).view(np.int64)
    distinct = prints.select("fingerprint").distinct().withColumn("bucket", F.lit(0))
    entries = _split_buckets(distinct, F.lit(masks.tolist()))
    searchable = []
    while True:
        buckets = SaltedGroups(entries, "bucket", "fingerprint")
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = buckets.agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = checkpoint_to_scratch(
            bucket_stats.filter(F.col("size") > bucket_size)
        )
        if oversized.isEmpty():
            return connected_components(
                _find_near_duplicate_edges(
                    reduce(DataFrame.unionByName, searchable, entries), radius
                )
            )
        searchable.append(buckets.join(oversized, "left_anti"))
        to_split = buckets.join(
            oversized.withColumn(
                "masks", _split_bits_round_robin(F.col("varying"), radius + 1)
            )
        )
        entries = checkpoint_to_scratch(_split_buckets(to_split, F.col("masks")))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles


def _with_component_min_key(prints: DataFrame, radius: int) -> DataFrame:
    """Add each component's minimum key as ``least``. Fingerprints stay deduplicated until the final join."""
    groups = SaltedGroups(prints, "fingerprint", "key")
    roots = fingerprint_components(prints, radius).withColumnRenamed(
        "node", "fingerprint"
    )
    distinct = groups.agg(F.min("key").alias("first")).join(
        roots, "fingerprint", "left"
    )
    components = SaltedGroups(
        distinct.withColumn("root", F.coalesce("root", "fingerprint")),
        "root",
        "fingerprint",
    )
    return groups.join(components.annotate(F.min("first").alias("least")))


def _split_buckets(entries: DataFrame, masks: Column) -> DataFrame:
    """Emit one row per entry and mask, rebucketed by its current bucket, the mask and the masked fingerprint."""
    buckets = F.transform(
        masks,
        lambda mask: F.xxhash64("bucket", mask, mask.bitwiseAND(F.col("fingerprint"))),
    )
    return entries.select(F.explode(buckets).alias("bucket"), "fingerprint")


def _split_bits_round_robin(bitmask: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bitmask`` round-robin across ``num_masks`` masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)),
        lambda position: F.getbit(bitmask, position) == 1,
    )
    bits = F.transform(
        positions,
        lambda position: F.call_function("shiftleft", F.lit(1).cast("long"), position),
    )

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(bits, lambda _, index: index % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _find_near_duplicate_edges(entries: DataFrame, radius: int) -> DataFrame:
    """Return edges that connect the near-duplicate fingerprints within each bucket."""

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for left, right in find_pairs_within_radius(
            fingerprints, run_offsets(batch["bucket"].to_numpy()), radius
        ):
            roots = union_sets(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        return build_star_edges(fingerprints[non_roots], fingerprints[roots[non_roots]])

    return map_groups(entries, "bucket", find_edges, EDGE_SCHEMA, _SEARCH_BYTES)
