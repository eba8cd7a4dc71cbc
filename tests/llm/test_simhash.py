import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from minutebook.llm.bit_planes import find_pairs_within_radius
from minutebook.llm.plans import simhash_groups
from minutebook.llm.simhash import drop_near_duplicates, fingerprint_components
from tests.llm.support import (
    documents,
    replace_random_words,
    find_connected_components,
    collect_and_check_passthrough,
    generate_text,
    with_edge_case_rows,
)
from tests.support.frames import collect_sorted_tuples


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def generate_fingerprint_cluster(seed, size, max_flips, bits=range(64)):
    """Generate signed fingerprints by flipping up to ``max_flips`` of the ``bits`` positions in a random centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
        for _ in range(size)
    )
    return [(centre ^ mask) - 2**63 for mask in masks]


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(fingerprints):
    return find_connected_components(
        fingerprints,
        [pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= 3],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_search_matches_brute_force(radius):
    fingerprints = generate_fingerprint_cluster(radius, 1900, radius + 4)
    bucket_bounds = [0, 1, 3, 64, 65, 128, 300, 1900]
    batches = find_pairs_within_radius(
        np.array(fingerprints), np.array(bucket_bounds), radius
    )
    actual_pairs = [
        pair
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    ]
    candidate_pairs = (
        pair
        for start, end in pairwise(bucket_bounds)
        for pair in combinations(range(start, end), 2)
    )
    assert actual_pairs == [
        (a, b)
        for a, b in candidate_pairs
        if distance(fingerprints[a], fingerprints[b]) <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = (
        generate_fingerprint_cluster(1, 400, 9)
        + generate_fingerprint_cluster(2, 200, 8, range(0, 64, 3))
        + generate_fingerprint_cluster(3, 50, 64)
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = sorted(
        (node, root)
        for node, root in cluster_fingerprints(fingerprints).items()
        if node != root
    )
    assert (
        collect_sorted_tuples(fingerprint_components(fingerprints_df, bucket_size=32))
        == expected
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, tmp_path):
    base = generate_text("base", 400)
    texts = [
        generate_text(1, 50),
        generate_text(2, 50),
        *(replace_random_words(base, n, n % 12) for n in range(60)),
        *["hot copy"] * 50,
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "Hot\tCOPY",
            "É",
            "é",
            "a b c d",
            "a b c " * 30_000,
            generate_text(3, 70_000),
        ]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = cluster_fingerprints(fingerprints)
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row[0], value)
        for row, value in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    expected = [
        (row[0], f"{value:016x}", min_doc_ids.get(components[value]))
        for row, value in zip(rows, fingerprints, strict=True)
    ]
    assert Counter(
        collect_sorted_tuples(simhash_groups(spark, str(tmp_path)))
    ) == Counter(expected)
    deduped_rows = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, rows))
    )
    actual = Counter(
        (components[compute_reference_simhash(row["text"])], row["doc_id"])
        for row in deduped_rows
    )
    assert actual == Counter(
        (root, min_doc_ids.get(root)) for root in set(components.values())
    )
