"""Corpus-wide exact and fuzzy line deduplication.

1. Deduplicate identical lines, keeping the position of the first occurrence.
2. Bucket similar lines with MinHash LSH. Buckets with the same minimum line id merge into one candidate group (the
   ``circle`` column), so a line's text is shuffled about twice instead of once per band.
3. Compute exact Jaccard similarity within each candidate group, and emit a spanning forest of the similar pairs.
4. Merge the forests with distributed union-find, and keep the earliest line of each connected component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import to_byte_buffer, is_duplicate, run_offsets
from minutebook.llm.batches import map_groups, iter_text_slices
from minutebook.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from minutebook.llm.frames import (
    checkpoint_to_scratch,
    document_key,
    join_derived_columns,
    keeps_only_result,
    with_derived_columns,
)
from minutebook.llm.line_sketches import LineSimilarity
from minutebook.operators.skew import SaltedGroups, temp_column_name
from minutebook.session import shuffle_partition_count

# Candidate groups are split into tiles of about this many lines, or fewer if the lines are long.
TILE_LINES, _TILE_BYTES = 256, 1 << 19

# Target number of (bucket, line id) entries per shard when searching for bucket collisions.
_SHARD_ENTRIES = 1 << 16
# A bucket with more than this many lines in one batch is hot and is spread across all shards.
_HOT_BUCKET_THRESHOLD = 8


def drop_similar_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``docs``, adding the counts ``n_lines`` and ``n_removed_lines``.

    Lines are split on ``\\n`` and clustered transitively by similarity. Each cluster keeps its first line by document
    id, then position. Lines shorter than a shingle match only exact duplicates. Blank lines are always kept and aren't
    counted. Every row is returned: null text stays null, and text that loses all its lines becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Null ids sort last.
    """
    key = document_key(id_column, text_column)
    # Compute the key before exploding; in the same projection, it would rehash the whole text for every line.
    split_docs = docs.select(
        key.alias("key"), _split_lines(text_column).alias("lines")
    ).withColumn("total", F.size("lines"))
    occurrences = split_docs.select(
        "key", "total", F.posexplode_outer("lines").alias("number", "line")
    )
    retained_lines = _get_line_numbers_to_keep(
        occurrences.filter(_is_non_blank(F.col("line"))), similarity, tile_lines
    )
    numbers_column = temp_column_name()
    total_column = temp_column_name()

    def rebuild_text(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, index: F.when(~_is_non_blank(line), index))
        )
        output_lines = F.transform(
            F.sort_array(F.concat(blank_indices, numbers_column)),
            lambda index: lines[index],
        )
        return F.struct(
            F.array_join(output_lines, "\n").alias("text"),
            (F.size(lines) - F.size(blank_indices)).alias("n_lines"),
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            text_column: F.when(F.col(text_column).isNotNull(), result["text"]),
            "n_lines": result["n_lines"].cast("long"),
            "n_removed_lines": (result["n_lines"] - F.size(numbers_column)).cast(
                "long"
            ),
        }

    def build_temp_columns(derived: Column) -> dict[str, Column]:
        return {
            numbers_column: F.coalesce(derived["numbers"], F.array()),
            total_column: derived["total"],
        }

    unchanged = F.struct(
        F.col(text_column).alias("text"), F.col(total_column).alias("n_lines")
    )
    # Bind the split text to a lambda argument so it is evaluated once, not once per line.
    deduplicated = F.transform(F.array(_split_lines(text_column)), rebuild_text)[0]
    result = F.when(F.size(numbers_column) == F.col(total_column), unchanged).otherwise(
        deduplicated
    )
    return with_derived_columns(
        join_derived_columns(docs, key, retained_lines, build_temp_columns),
        result,
        build_output_columns,
    ).drop(numbers_column, total_column)


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _is_non_blank(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


@keeps_only_result
def _get_line_numbers_to_keep(
    places: DataFrame, similarity: LineSimilarity, tile_lines: int
) -> DataFrame:
    """Return the line ``numbers`` to keep and the ``total`` line count for each document ``key``.

    Only documents that contain the first occurrence of some line are included.
    """
    # The aggregation sorts rows, and hashes are faster to compare than line text.
    first_occurrences = places.groupBy(F.xxhash64("line"), "line").agg(
        F.min(F.struct("key", "number", "total")).alias("place")
    )
    lines = checkpoint_to_scratch(
        first_occurrences.select(
            "line", "place", F.monotonically_increasing_id().alias("line_id")
        )
    )
    candidates = checkpoint_to_scratch(
        _build_candidate_groups(lines, similarity).join(lines, "line_id")
    )
    clustered = _with_component(
        candidates.select("line_id", "place"),
        _find_similar_components(candidates, similarity, tile_lines),
    )
    with_earliest = SaltedGroups(clustered, "component", "line_id").annotate(
        F.min("place").alias("earliest")
    )
    near_duplicates = with_earliest.filter(F.col("place") != F.col("earliest")).select(
        "place.key", F.col("place.number").alias("lost")
    )
    line_numbers = lines.select("place.*").unionByName(
        near_duplicates, allowMissingColumns=True
    )
    by_document = line_numbers.repartition("key").groupBy("key")
    retained_numbers = F.array_except(F.collect_list("number"), F.collect_list("lost"))
    return by_document.agg(
        retained_numbers.alias("numbers"), F.max("total").alias("total")
    )


def _with_component(lines: DataFrame, components: DataFrame) -> DataFrame:
    joined = lines.join(
        components.withColumnRenamed("node", "line_id"), "line_id", "left"
    )
    return joined.withColumn("component", F.coalesce("root", "line_id")).drop("root")


@keeps_only_result
def _build_candidate_groups(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return (``circle``, ``line_id``) rows such that any two lines in the same LSH bucket share a candidate group."""
    num_shards = max(
        lines.count() * similarity.bands // _SHARD_ENTRIES,
        4 * shuffle_partition_count(lines.sparkSession),
    )
    compute_buckets = partial(
        _compute_lsh_buckets, similarity=similarity, shards=num_shards
    )
    bucketed = lines.select("line_id", "line").mapInArrow(
        compute_buckets, "shard long, entries binary"
    )
    collisions = checkpoint_to_scratch(
        map_groups(
            bucketed,
            "shard",
            _find_bucket_collisions,
            "circle long, line_id long, busy boolean",
        )
    )
    hot_buckets = SaltedGroups(
        collisions.filter("busy").withColumnRenamed("circle", "bucket"),
        "bucket",
        "line_id",
    )
    hot_groups = hot_buckets.annotate(F.min("line_id").alias("circle")).drop("bucket")
    return (
        collisions.filter(~F.col("busy"))
        .unionByName(hot_groups)
        .drop("busy")
        .distinct()
    )


def _compute_lsh_buckets(
    batches: Iterable[pa.RecordBatch], similarity: LineSimilarity, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield (bucket, line id) entries, packed into one row per batch and shard.

    Entries whose bucket is hot in this batch are flagged by bitwise-inverting the line id. One goes to the bucket's own
    shard so that entries from other batches are flagged too. The rest are spread across all shards to avoid skew.
    """
    eligible_batches = (
        batch.filter(
            pc.utf8_length(batch["line"]).to_numpy() >= similarity.shingle_length
        )
        for batch in batches
    )
    for batch in filter(len, eligible_batches):
        buckets = np.hstack(
            [similarity.buckets(chunk) for chunk in iter_text_slices(batch["line"])]
        ).ravel()
        line_ids = np.tile(batch["line_id"].to_numpy(), similarity.bands)
        shard_ids = buckets % shards
        sorted_buckets = np.sort(buckets)
        hot_buckets = sorted_buckets[_HOT_BUCKET_THRESHOLD:][
            sorted_buckets[_HOT_BUCKET_THRESHOLD:]
            == sorted_buckets[:-_HOT_BUCKET_THRESHOLD]
        ]
        hot_indices = pc.indices_nonzero(
            pc.is_in(buckets, pa.array(hot_buckets))
        ).to_numpy()
        salted_indices = np.delete(
            hot_indices, np.unique(buckets[hot_indices], return_index=True)[1]
        )
        shard_ids[salted_indices] = (
            buckets[salted_indices] ^ line_ids[salted_indices]
        ) % shards
        line_ids[hot_indices] = ~line_ids[hot_indices]
        shard_order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
        )
        entries = np.column_stack([buckets, line_ids]).take(shard_order, axis=0)
        offsets = run_offsets(shard_ids[shard_order])
        buffers = [
            None,
            pa.py_buffer((16 * offsets).astype(np.int32)),
            pa.py_buffer(entries),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        yield pa.record_batch(
            {"shard": shard_ids[shard_order[offsets[:-1]]], "entries": packed}
        )


def _find_bucket_collisions(shards: pa.RecordBatch) -> pa.RecordBatch:
    """Return the lines that share a bucket, with the bucket's minimum line id as ``circle``.

    Hot buckets are flagged ``busy`` and use the bucket hash as a placeholder, since they span shards.
    """
    entries = to_byte_buffer(shards["entries"])[0].view(np.int64).reshape(-1, 2)
    buckets, encoded_ids = entries.take(np.argsort(entries[:, 0]), axis=0).T
    has_collision = is_duplicate(buckets) | (encoded_ids < 0)
    buckets = buckets[has_collision]
    encoded_ids = encoded_ids[has_collision]
    offsets = run_offsets(buckets)
    min_ids = np.repeat(
        np.minimum.reduceat(encoded_ids, offsets[:-1]), np.diff(offsets)
    )
    line_ids = np.maximum(encoded_ids, ~encoded_ids)
    is_hot = min_ids < 0
    return pa.record_batch(
        {
            "circle": np.where(is_hot, buckets, min_ids),
            "line_id": line_ids,
            "busy": is_hot,
        }
    )


def _find_similar_components(
    candidates: DataFrame, similarity: LineSimilarity, tile_lines: int
) -> DataFrame:
    """Find the connected components of similar pairs within candidate groups, avoiding all-pairs work on large groups.

    Large groups are first split into random tiles twice, which connects most of any near-duplicate cluster at linear
    cost. Pairs within the largest component can't change the result, so only the other lines are compared to every tile.
    """
    groups = SaltedGroups(candidates, "circle", "line_id")
    tile_fraction = F.greatest(
        F.lit(1 / tile_lines), F.octet_length("line") / _TILE_BYTES
    )
    tile_counts = groups.agg(
        F.ceil(F.sum(F.least(tile_fraction, F.lit(1)))).alias("tiles")
    )
    large_groups = checkpoint_to_scratch(tile_counts.filter(F.col("tiles") > 1))
    tile_keys = F.array(
        *(
            F.xxhash64("circle", F.lit(seed), _assign_tile("tiles", seed))
            for seed in (0, 1)
        )
    )
    cell = F.explode(
        F.when(F.col("tiles").isNull(), F.array("circle")).otherwise(tile_keys)
    )
    components = connected_components(
        _find_similarity_edges(
            groups.join(large_groups, "left").withColumn("cell", cell), similarity
        )
    )
    if large_groups.isEmpty():
        return components
    residual_cells = _build_residual_cells(
        checkpoint_to_scratch(_with_component(groups.join(large_groups), components))
    )
    return connected_components(
        components.union(_find_similarity_edges(residual_cells, similarity))
    )


def _build_residual_cells(candidates: DataFrame) -> DataFrame:
    """Build comparison cells that pair each line outside its group's largest component with every line in the group."""
    by_component = SaltedGroups(
        candidates.withColumn("part", F.struct("circle", "component")),
        "part",
        "line_id",
    )
    by_group = (
        by_component.agg(F.count("*").alias("size"))
        .select("part.*", "size", "salts")
        .groupBy("circle")
    )
    largest_components = by_group.agg(
        F.bit_or("salts").alias("salts"),
        F.max(F.struct("size", "component"))["component"].alias("bulk"),
        (1 - F.max("size") / F.sum("size")).alias("stray_share"),
    )
    joined = SaltedGroups(candidates, "circle", "line_id").join(
        largest_components.filter(F.col("stray_share") > 0)
    )
    joined = joined.withColumn(
        "stray_tiles", F.ceil(F.col("tiles") * F.col("stray_share"))
    )

    def get_tile_indices(count_column: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_column) - 1)

    member_cells = F.transform(
        get_tile_indices("stray_tiles"),
        lambda residual_tile: F.xxhash64(
            "circle", residual_tile, _assign_tile("tiles")
        ),
    )
    residual_cells = F.transform(
        get_tile_indices("tiles"),
        lambda tile: F.xxhash64("circle", _assign_tile("stray_tiles"), tile),
    )
    cells = F.when(F.col("component") == F.col("bulk"), member_cells).otherwise(
        F.array_union(member_cells, residual_cells)
    )
    return joined.withColumn("cell", F.explode(cells))


def _assign_tile(count_column: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("circle", "line_id", F.lit(seed)), F.col(count_column))


def _find_similarity_edges(cells: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return edges that connect the similar lines within each ``cell``."""

    def compare_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        left, right = similarity.alike_pairs(
            batch["line"], run_offsets(batch["cell"].to_numpy())
        )
        line_ids = batch["line_id"].to_numpy()
        return build_star_edges(line_ids[left], line_ids[right])

    return map_groups(
        cells.select("cell", "line_id", "line"), "cell", compare_lines, EDGE_SCHEMA
    )
