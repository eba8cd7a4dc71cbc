"""Classify requests as result cache hits, misses or bypasses.

A cache entry has a one-day TTL, measured from the miss that stored it and not extended by hits. The misses
for a key are therefore sequential: each is the first request at least one TTL after the previous miss.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.instants import (
    HOUR,
    MINUTE,
    periods_since_epoch,
    shift_timestamp,
    utc_date,
)
from minutebook.operators.as_of import totals_as_of
from minutebook.operators.requests import (
    SETTLED_AGE,
    STALENESS,
    filter_accepted,
    validate_requests,
    read_time,
)
from minutebook.operators.skew import SaltedGroups
from minutebook.schemas import REQUEST_KEY
from minutebook.session import repartition_for_fanout
from minutebook.sources.catalog import ANSWER_TTL
from minutebook.sources.scratch import materialize_to_scratch

# Keys with more requests than this are hot keys, processed one day at a time instead of in a single task.
MAX_REQUESTS_PER_TASK = 200_000


def add_cache_outcomes(
    requests: DataFrame,
    cache_entries: DataFrame | None = None,
    max_per_task: int = MAX_REQUESTS_PER_TASK,
) -> DataFrame:
    """Add ``outcome`` and the serving cache entry's ``stored_by`` and ``stored_at`` to accepted requests.

    ``cache_entries`` holds the key, ``stored_at`` and ``stored_by`` of entries cached by earlier requests.
    """
    requested_at = F.col("requested_at")
    settled = requests.filter("settled")
    candidates = settled.select(
        *REQUEST_KEY,
        requested_at.alias("stored_at"),
        F.col("request_id").alias("stored_by"),
    )
    if cache_entries is not None:
        candidates = candidates.unionByName(cache_entries.select(candidates.columns))

    # An entry spans two TTL periods, so a request joins to at most two entries for its key.
    period = _ttl_period("stored_at")
    live_entries = _find_cache_misses(candidates, max_per_task).withColumn(
        "period", F.explode(F.array(period, period + 1))
    )
    join_key = F.struct(*REQUEST_KEY, "period").alias("slot")
    salted_requests = SaltedGroups(
        settled.withColumn("period", _ttl_period(requested_at)).select("*", join_key),
        "slot",
        "request_id",
    )
    is_miss = (F.col("stored_by") == F.col("request_id")) & (
        F.col("stored_at") == requested_at
    )
    served = (
        salted_requests.look_up(live_entries.select(join_key, "stored_at", "stored_by"))
        .filter(
            (F.col("stored_at") <= requested_at)
            & (requested_at < _expiry_time("stored_at"))
        )
        .withColumn("outcome", F.when(is_miss, "miss").otherwise("hit"))
        .drop("period", "slot")
    )
    bypassed = requests.filter(~F.col("settled")).withColumn("outcome", F.lit("bypass"))
    return served.unionByName(bypassed, allowMissingColumns=True)


def count_outcomes(outcomes: DataFrame) -> dict[str, int]:
    """Count cache hits, misses and bypasses."""
    return {
        "hit": 0,
        "miss": 0,
        "bypass": 0,
        **dict(outcomes.groupBy("outcome").count().collect()),
    }


def count_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count requests, settled requests, hits and misses per UTC day and granularity, and add the hit ratio."""
    daily_stats = outcomes.groupBy(
        utc_date("requested_at").alias("day"), "granularity"
    ).agg(
        F.count("*").alias("requests"),
        F.count_if("settled").alias("settled"),
        F.count_if(F.col("outcome") == "hit").alias("hits"),
        F.count_if(F.col("outcome") == "miss").alias("misses"),
    )
    return daily_stats.withColumn("hit_ratio", F.try_divide("hits", "settled"))


def overlooked_rows(
    requests: DataFrame, intervals: DataFrame, settled_age: timedelta = SETTLED_AGE
) -> DataFrame:
    """For each stale hit in a request log, count the rows written to its range since its result was cached.

    Rows are joined once per cached result, and each hit then looks up its count in a running total.
    """
    hits = materialize_to_scratch(
        add_cache_outcomes(
            filter_accepted(validate_requests(requests, settled_age))
        ).filter(F.col("outcome") == "hit")
    )
    stored_read_ts = read_time(F.col("stored_at")).alias("stored_read_ts")
    last_read_ts = F.max("read_ts").alias("read_ts")
    cached_results = hits.groupBy(
        "stored_by", "name", "start_ts", "end_ts", stored_read_ts
    ).agg(last_read_ts)
    # The original miss was also settled, so only the few rows arriving this late can be missing from its result.
    late_rows = intervals.filter(
        F.col("insert_ts") >= shift_timestamp("interval_ts", settled_age - STALENESS)
    )

    # Bin the range join by insert hour: a cached result spans at most 25 bins, regardless of its query range.
    hours = F.sequence(
        periods_since_epoch("stored_read_ts", HOUR),
        periods_since_epoch("read_ts", HOUR),
    )
    missed_counts = (
        repartition_for_fanout(cached_results, "stored_by")
        .withColumn("hour", F.explode(hours))
        .hint("merge")
        .join(
            late_rows.withColumn("hour", periods_since_epoch("insert_ts", HOUR)),
            ["name", "hour"],
        )
        .filter(
            "interval_ts BETWEEN start_ts AND end_ts AND stored_read_ts < insert_ts AND insert_ts <= read_ts"
        )
        .groupBy("stored_by", F.col("insert_ts").alias("time"))
        .agg(
            F.count("*").alias("overlooked_rows"),
            F.min("insert_ts").alias("first_overlooked_ts"),
        )
    )
    reads = hits.select("request_id", "stored_by", F.col("read_ts").alias("time"))
    measures = {"overlooked_rows": F.sum, "first_overlooked_ts": F.min}
    return (
        totals_as_of(missed_counts, reads, "stored_by", measures, MINUTE)
        .filter("overlooked_rows > 0")
        .drop("time")
    )


def _find_cache_misses(candidates: DataFrame, max_per_task: int) -> DataFrame:
    hot_keys = (
        candidates.groupBy(REQUEST_KEY)
        .count()
        .filter(F.col("count") > max_per_task)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return _find_misses_per_key(candidates)
    hot_keys = materialize_to_scratch(hot_keys)
    cold_key_misses = _find_misses_per_key(
        candidates.join(hot_keys, REQUEST_KEY, "left_anti")
    )
    return cold_key_misses.unionByName(
        _find_misses_by_period(candidates.join(hot_keys, REQUEST_KEY, "left_semi"))
    )


def _find_misses_per_key(candidates: DataFrame) -> DataFrame:
    """Find cache misses by folding over each key's requests in time order."""

    def append_if_miss(acc: Column, request: Column) -> Column:
        has_expired = request["stored_at"] >= _expiry_time(
            F.element_at(acc, -1)["stored_at"]
        )
        return F.when(has_expired, F.concat(acc, F.array(request))).otherwise(acc)

    sorted_requests = F.sort_array(F.collect_list(F.struct("stored_at", "stored_by")))
    misses = F.aggregate("asked", F.slice("asked", 1, 1), append_if_miss)
    return (
        candidates.groupBy(REQUEST_KEY)
        .agg(sorted_requests.alias("asked"))
        .select(*REQUEST_KEY, F.inline(misses))
    )


def _find_misses_by_period(candidates: DataFrame) -> DataFrame:
    """Find cache misses by processing the request log one TTL period at a time.

    A key misses at most once per period, on its first request after the previous period's entry
    expires. Finding that request is a min aggregation, which parallelizes across tasks.
    """
    staged = materialize_to_scratch(
        candidates.withColumn("period", _ttl_period("stored_at")), partition_by="period"
    )
    period_misses = [candidates.limit(0)]
    for (period,) in sorted(staged.select("period").distinct().collect()):
        expiries = period_misses[-1].select(
            *REQUEST_KEY, _expiry_time("stored_at").alias("expiry")
        )
        first_uncached = (
            staged.filter(F.col("period") == period)
            .join(expiries, REQUEST_KEY, "left")
            .filter("expiry IS NULL OR stored_at >= expiry")
            .groupBy(REQUEST_KEY)
            .agg(F.min(F.struct("stored_at", "stored_by")).alias("first"))
        )
        period_misses.append(
            materialize_to_scratch(first_uncached.select(*REQUEST_KEY, "first.*"))
        )
    return reduce(DataFrame.unionByName, period_misses)


def _ttl_period(timestamp: Column | str) -> Column:
    return periods_since_epoch(timestamp, ANSWER_TTL)


def _expiry_time(stored_at: Column | str) -> Column:
    return shift_timestamp(stored_at, ANSWER_TTL)
