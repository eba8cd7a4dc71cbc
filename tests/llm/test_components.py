import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from minutebook.llm.batches import iter_group_slices
from minutebook.llm.components import connected_components
from minutebook.llm.frames import merge_spans
from minutebook.operators.skew import SaltedGroups
from tests.llm.support import find_connected_components
from tests.support.frames import collect_sorted_tuples


def test_connected_components_match_union_find_across_partitions(spark):
    rng = random.Random(1)
    path = rng.sample(range(-(2**61), 2**61), 150)
    edges = [
        *zip(path, path[1:], strict=False),
        *((node, node + 1) for node in range(5000, 5060)),
    ]
    edges += [(1500, leaf) for leaf in range(1000, 2000)] + [
        (7, 7),
        (1500, 1000),
        (1000, 1500),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    components_df = connected_components(
        session.createDataFrame(edges, "node long, root long")
    )
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).withColumn(
        "group", F.when(F.col("id") < 6000, -1).otherwise(F.col("id"))
    )
    annotated_df = SaltedGroups(skewed_df, "group", "id").annotate(
        F.count("*").alias("size")
    )
    assert collect_sorted_tuples(annotated_df.groupBy("size").count()) == [
        (1, 3000),
        (6000, 6000),
    ]
    assert (
        max(
            count
            for _, count in annotated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 2500
    )


def test_groups_are_not_split_across_slices():
    keys = np.repeat(np.arange(6), [1, 40, 2, 2, 90, 1])
    batches = [
        pa.record_batch({"key": chunk}) for chunk in np.split(keys, [0, 10, 41, 100])
    ]
    slices = [
        chunk["key"].to_pylist() for chunk in iter_group_slices(batches, "key", 64)
    ]
    assert [key for chunk in slices for key in chunk] == keys.tolist()
    assert len(slices) > 1 and sum(len(set(chunk)) for chunk in slices) == 6


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [
        ("a", 0, 9),
        ("a", 2, 3),
        ("a", 9, 12),
        ("a", 13, 14),
        ("a", 13, 14),
        ("b", 1, 2),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "key string, start long, end long"), "key"
    )
    assert collect_sorted_tuples(merged_df) == [
        ("a", 0, 12),
        ("a", 13, 14),
        ("b", 1, 2),
    ]
