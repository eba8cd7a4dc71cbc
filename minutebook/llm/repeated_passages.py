"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

A single task can't index the whole corpus, so it is sharded such that identical *windows* of ``min_length`` bytes always
share a shard. A window's *anchor* is its minimizer, the fixed-length substring with the smallest hash, so identical
windows have identical anchors. Windows with a unique anchor can't repeat and are not shuffled. The rest are sharded by
anchor, and neighbouring anchors map to the same shard, so a passage is shuffled as a few long *segments*. Each shard is
therefore highly repetitive. A task builds its run-length index and uses matching statistics to find long matches.

A passage shared by many documents skews its shard, because the context around each copy differs. Oversized shards are
resharded with longer anchors, up to the full window, at which point a shard holds one distinct window.

Repeated word sequences are found the same way, using word hashes instead of bytes as the *symbols*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.llm.arrays import (
    to_byte_buffer,
    mix,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rolling_hashes,
    rolling_min,
)
from minutebook.llm.batches import map_groups, map_texts
from minutebook.llm.frames import (
    checkpoint_to_scratch,
    document_key,
    join_derived_columns,
    keeps_only_result,
    merge_spans,
    to_utf8_bytes,
)
from minutebook.llm.run_index import RunIndex, concat_with_sentinels
from minutebook.operators.skew import SaltedGroups

SHARD_BYTES = 1 << 20

# Below 2 ** 16 symbols, each round of suffix sorting triples the sorted prefix length.
_INDEX_BYTES = 48_000
_SCAN_WINDOWS = 1 << 16
_WORD_CODE_BYTES = 5


@dataclass(frozen=True)
class _ShardingScheme:
    """Settings for sharding windows by anchors of ``anchor`` symbols; anchors within a ``tile`` are co-located."""

    window: int
    anchor: int
    tile: int
    shard_bytes: int
    symbol_bytes: int

    @staticmethod
    def coarsest(
        window: int, shard_bytes: int, symbol_bytes: int = 1
    ) -> _ShardingScheme:
        return _ShardingScheme(
            window, max(window // 4, 1), 4096 // symbol_bytes, shard_bytes, symbol_bytes
        )

    @property
    def is_finest(self) -> bool:
        return self.anchor == self.window and self.tile == 1

    def finer(self) -> _ShardingScheme:
        return replace(
            self,
            anchor=self.window - (self.window - self.anchor) // 20,
            tile=max(self.tile // 128, 1),
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    report_words: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans`` to ``docs``, plus the content outside those spans as ``kept_bytes`` and ``kept_text``.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another position, in
    the same row or any other. All occurrences are removed, including the first, and duplicate rows count as copies.
    Spans are the maximal removed byte ranges ``[start, end)``, in order. A span may split a character, whose remaining
    bytes become U+FFFD in ``kept_text``. Null text produces no spans and empty output.

    A repeat of many short words can fall below ``min_length``. If ``report_words`` is set, ``repeated_word_spans``
    covers every repeated sequence of that many words, removed or not. These spans use word offsets; words are split on
    ASCII whitespace and compared by 40-bit hashes. The report requires a second search and affects no other column.
    """
    if min_length < 1 or not 0 < shard_bytes <= SHARD_BYTES:
        raise ValueError(
            f"min_length must be positive, and shard_bytes between 1 and {SHARD_BYTES}"
        )
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be positive")
    key = document_key(id_column, text_column)
    data = to_utf8_bytes(text_column)
    strings = docs.select(
        key.alias("key"), data.alias("data"), F.lit(1).cast("long").alias("copies")
    )
    spans_by_key = _find_spans_by_key(
        strings, _ShardingScheme.coarsest(min_length, shard_bytes)
    )
    if report_words:
        spans_by_key = checkpoint_to_scratch(
            spans_by_key.join(
                _find_word_spans_by_key(strings, report_words, shard_bytes),
                "key",
                "full",
            )
        )

    def build_output_columns(matches: Column) -> dict[str, Column]:
        spans = F.coalesce(matches["spans"], F.array())
        deduplicated = _remove_spans(data, spans)
        outputs = {
            "repeated_spans": spans,
            "kept_bytes": deduplicated.cast("binary"),
            "kept_text": F.make_valid_utf8(deduplicated),
        }
        if report_words:
            outputs["repeated_word_spans"] = F.coalesce(
                matches["word_spans"], F.array()
            )
        return outputs

    return join_derived_columns(docs, key, spans_by_key, build_output_columns)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans`` as a string, which may not be valid UTF-8."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))

    def extract_gaps(text_bytes: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    # Bind the text as a lambda argument so it is converted to bytes once rather than once per gap.
    return F.array_join(F.transform(F.array(data), extract_gaps)[0], "")


@keeps_only_result
def _find_spans_by_key(strings: DataFrame, deal: _ShardingScheme) -> DataFrame:
    return _collect_merged_spans(_find_repeated_spans(strings, deal), "spans")


@keeps_only_result
def _find_word_spans_by_key(
    strings: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    encoded = checkpoint_to_scratch(
        strings.withColumn("data", map_texts(F.col("data"), _encode_words, "binary"))
    )
    return _collect_merged_spans(
        _find_repeated_spans(
            encoded, _ShardingScheme.coarsest(min_words, shard_bytes, _WORD_CODE_BYTES)
        ),
        "word_spans",
    )


def _encode_words(texts: pa.Array) -> pa.Array:
    """Encode each text as concatenated word codes. A code sums the hashes of a word's (position, byte) pairs."""
    data, offsets = to_byte_buffer(texts)
    delimited = np.insert(data, offsets, ord(" "))
    in_word = (delimited != ord(" ")) & (
        (delimited < ord("\t")) | (delimited > ord("\r"))
    )
    starts, ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
    lengths = ends - starts
    hashes = np.add.reduceat(
        mix(concat_ranges(0, lengths) << 8 | delimited[in_word]),
        lengths_to_offsets(lengths)[:-1],
    )
    codes = hashes.view(np.uint8).reshape(-1, 8)[:, :_WORD_CODE_BYTES].tobytes()
    bounds = (
        np.searchsorted(starts, offsets + np.arange(len(offsets))) * _WORD_CODE_BYTES
    )
    return pa.array([codes[start:end] for start, end in pairwise(bounds)], pa.binary())


def _to_symbols(strings: pa.Array, symbol_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack every ``symbol_bytes`` bytes into an integer symbol; return the symbols and each string's offset in them."""
    data, offsets = to_byte_buffer(strings)
    if symbol_bytes == 1:
        return data, offsets
    padded = np.pad(data.reshape(-1, symbol_bytes), ((0, 0), (0, 8 - symbol_bytes)))
    return padded.ravel().view(np.uint64), offsets // symbol_bytes


def _collect_merged_spans(spans: DataFrame, output_column: str) -> DataFrame:
    """Merge the spans of each ``key`` into maximal ranges and collect them as a sorted array in ``output_column``."""
    merged = merge_spans(spans, "key")
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_column)
    )


def _find_repeated_spans(strings: DataFrame, deal: _ShardingScheme) -> DataFrame:
    """Find possibly overlapping spans covering the repeated windows of ``data``; each row counts ``copies`` times."""
    segments = _build_segments(strings, deal)
    oversized = (
        None
        if deal.is_finest
        else _find_oversized_shards(segments, deal.shard_bytes // deal.symbol_bytes)
    )
    if oversized is None or oversized.isEmpty():
        matches = _find_long_matches(segments, deal)
    else:
        shards = SaltedGroups(segments, "shard", "key")
        resharded_matches = _find_repeated_spans(
            checkpoint_to_scratch(
                _deduplicate_segments(shards.join(oversized, "left_semi"))
            ),
            deal.finer(),
        )
        matches = _find_long_matches(
            shards.join(oversized, "left_anti"), deal
        ).unionByName(resharded_matches)
    locations = SaltedGroups(
        segments.select("digest", "key", F.col("start").alias("offset")),
        "digest",
        "key",
    )
    located_matches = locations.look_up(matches.withColumnRenamed("key", "digest"))
    return located_matches.select(
        "key",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


@keeps_only_result
def _build_segments(strings: DataFrame, deal: _ShardingScheme) -> DataFrame:
    """Assign each window with a non-unique anchor to exactly one segment of consecutive windows in one ``shard``."""

    def extract_segments(data: Column) -> Column:
        def with_data(location: Column) -> Column:
            start = location["start"] * deal.symbol_bytes
            size = location["size"] * deal.symbol_bytes
            return location.withField("data", data.substr(start + 1, size))

        return F.transform("places", with_data)

    located = _locate_segments(strings, deal).join(
        strings.select("key", "data", "copies"), "key"
    )
    # Bind the long string as a lambda argument so it is read from its row once rather than once per segment.
    segments = located.select(
        "key", "copies", F.inline(F.transform(F.array("data"), extract_segments)[0])
    )
    return segments.withColumn("digest", F.unhex(F.sha2("data", 256)))


@keeps_only_result
def _locate_segments(strings: DataFrame, deal: _ShardingScheme) -> DataFrame:
    """Return segment locations (shard, start and size) as ``places`` for each ``key`` that has segments."""
    run_schema = StructType.fromDDL("start long, end long, anchor long, recurs boolean")
    schema = StructType([strings.schema["key"], *run_schema])
    runs = checkpoint_to_scratch(
        strings.mapInArrow(lambda batches: _iter_anchor_runs(batches, deal), schema)
    )
    anchors = SaltedGroups(runs, "anchor", "key")
    summary = anchors.agg(
        F.min(F.xxhash64("key", F.floor(F.col("start") / deal.tile))).alias("shard"),
        ((F.count("*") > 1) | F.bool_or("recurs")).alias("repeated"),
    )
    merged = merge_spans(
        anchors.join(checkpoint_to_scratch(summary.filter("repeated"))), "key", "shard"
    )
    tile_start = F.explode(F.sequence("start", F.col("end") - 1, F.lit(deal.tile)))
    tiled = merged.select("key", "shard", tile_start.alias("start"), "end")
    size = F.least(F.col("end") - F.col("start"), F.lit(deal.tile)) + deal.window - 1
    return tiled.groupBy("key").agg(
        F.collect_list(F.struct("shard", "start", size.alias("size"))).alias("places")
    )


def _iter_anchor_runs(
    batches: Iterable[pa.RecordBatch], deal: _ShardingScheme
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing an ``anchor``; ``recurs`` is set if it repeats in the run or the row has copies."""
    for batch in batches:
        data, offsets = _to_symbols(batch["data"], deal.symbol_bytes)
        window_ends = np.maximum(offsets[1:] - deal.window + 1, offsets[:-1])
        row_bounds = np.union1d(offsets, window_ends)
        for chunk_start in range(0, len(data) - deal.window + 1, _SCAN_WINDOWS):
            hashes = rolling_hashes(
                data[chunk_start : chunk_start + _SCAN_WINDOWS + deal.window - 1],
                deal.anchor,
            )
            anchor_positions = _rolling_argmin(hashes, deal.window - deal.anchor + 1)
            chunk_row_bounds = row_bounds[
                slice(
                    *np.searchsorted(
                        row_bounds, [chunk_start, chunk_start + len(anchor_positions)]
                    )
                )
            ]
            split_points = np.union1d(
                run_offsets(anchor_positions) + chunk_start, chunk_row_bounds
            )
            row_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
            is_full_window = split_points[:-1] < window_ends[row_indices]
            starts = split_points[:-1][is_full_window]
            ends = split_points[1:][is_full_window]
            row_indices = row_indices[is_full_window]
            anchors = hashes[anchor_positions[starts - chunk_start]].view(np.int64)
            run_bounds = run_offsets(row_indices, anchors)
            run_starts = run_bounds[:-1]
            row_indices = row_indices[run_bounds[:-1]]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "start": starts[run_starts] - offsets[row_indices],
                    "end": ends[run_bounds[1:] - 1] - offsets[row_indices],
                    "anchor": anchors[run_starts],
                    "recurs": (np.diff(run_bounds) > 1)
                    | (batch["copies"].to_numpy()[row_indices] > 1),
                }
            )


def _rolling_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits; ties go to the leftmost."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    return rolling_min(keys.view(np.int64), width) & 0xFFFFFFFF


def _find_oversized_shards(segments: DataFrame, max_symbols: int) -> DataFrame:
    """Return a summary of the shards whose distinct segments don't fit in one index."""
    segment_groups = SaltedGroups(
        segments.withColumn("stretch", F.struct("shard", "digest", "size")),
        "stretch",
        "key",
    )
    by_shard = segment_groups.agg().groupBy("stretch.shard")
    sizes = by_shard.agg(
        F.bit_or("salts").alias("salts"),
        F.sum(F.col("stretch.size") + 1).alias("symbols"),
    )
    return checkpoint_to_scratch(sizes.filter(F.col("symbols") > max_symbols))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment in each shard, with its digest as ``key`` and its total ``copies``."""
    return segments.groupBy("shard", F.col("digest").alias("key"), "data").agg(
        F.sum("copies").alias("copies")
    )


def _find_long_matches(segments: DataFrame, deal: _ShardingScheme) -> DataFrame:
    """Find spans covered by full-window matches within each shard, with the segment's digest as ``key``."""

    def find_matches(shards: pa.RecordBatch) -> pa.RecordBatch:
        symbols, offsets = _to_symbols(shards["data"], deal.symbol_bytes)
        if deal.symbol_bytes > 1:
            # The index packs several symbols into a sort key, so replace wide symbols with their ranks.
            symbols = np.unique_inverse(symbols).inverse_indices
        text, offsets = concat_with_sentinels(symbols, offsets)
        # A duplicated segment is indexed only once; it matches its copies through to its end.
        copy_ends = np.repeat(
            np.where(shards["copies"].to_numpy() > 1, offsets[1:] - 1, 0),
            np.diff(offsets),
        )
        lengths = np.maximum(
            RunIndex.build(text).match_ends(text), copy_ends
        ) - np.arange(len(text))
        starts, ends = (
            np.flatnonzero(np.diff(lengths >= deal.window, prepend=False))
            .reshape(-1, 2)
            .T
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        spans = {
            "start": starts - offsets[row_indices],
            "end": ends - offsets[row_indices] + deal.window - 1,
        }
        return pa.record_batch({"key": shards["key"].take(row_indices), **spans})

    return map_groups(
        _deduplicate_segments(segments),
        "shard",
        find_matches,
        "key binary, start long, end long",
        _INDEX_BYTES,
    )
