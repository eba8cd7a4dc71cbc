"""Serve series requests using a table of cached answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.operators.cache_outcomes import add_cache_outcomes
from minutebook.operators.intervals import answer_requests, pack_responses
from minutebook.operators.requests import read_time
from minutebook.operators.skew import SaltedGroups
from minutebook.operators.spans import time_span
from minutebook.schemas import PACKED_ANSWER, STORED_ANSWER, STORED_KEY
from minutebook.sources.catalog import ANSWER_TTL
from minutebook.sources.loads import Load
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.table import Table


def get_live_cache_entries(cache: Table, requests: DataFrame) -> DataFrame | None:
    """Drop expired daily partitions from the cache and return the entries that could serve any of ``requests``.

    Expiry is relative to the earliest request, so everything needed to replay the requests is retained.
    """
    span = time_span(requests, "requested_at") if cache.snapshot().days else None
    if span is None:
        return None
    cache.expire(span.first)
    return cache.read(start=span.first - ANSWER_TTL)


def serve_with_cache(
    intervals: Table | DataFrame,
    requests: DataFrame,
    cache: Table,
    load: Load | None = None,
) -> DataFrame:
    """Return packed responses to accepted requests, each with its cache ``outcome``.

    Hits reuse the cached answer and its read time. Misses are computed and cached, even if the answer
    is empty. Bypasses are computed but not cached.
    """
    outcome = F.col("outcome")
    entries = get_live_cache_entries(cache, requests)
    classified = materialize_to_scratch(add_cache_outcomes(requests, entries))

    uncached = classified.filter(outcome != "hit")
    computed = materialize_to_scratch(
        pack_responses(uncached, answer_requests(intervals, uncached))
    )
    misses = computed.filter(outcome == "miss").select(STORED_ANSWER.names)
    if entries is not None:
        # A replayed miss is classified as a miss again, so skip existing keys to avoid duplicate entries.
        misses = misses.join(entries, STORED_KEY.names, "left_anti")
    cache.append(misses, load)

    answers = misses if entries is None else misses.unionByName(entries.drop("day"))
    cache_key = F.struct(*STORED_KEY.names).alias("entry")
    hits = classified.filter(outcome == "hit").withColumn(
        "read_ts", read_time(F.col("stored_at"))
    )
    hit_responses = SaltedGroups(
        hits.select("*", cache_key), "entry", "request_id"
    ).look_up(answers.select(cache_key, *PACKED_ANSWER.names))
    return computed.unionByName(hit_responses.drop("entry"))
