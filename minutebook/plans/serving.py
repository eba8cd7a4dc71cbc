"""Plans that serve the logged interval requests and series listing requests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.operators.answer_store import serve_with_cache
from minutebook.operators.cache_outcomes import (
    count_daily_outcomes,
    add_cache_outcomes,
    overlooked_rows,
)
from minutebook.operators.intervals import answer_for_clients, answer_requests
from minutebook.operators.prefixes import find_matching_series
from minutebook.operators.requests import (
    SETTLED_AGE,
    filter_accepted,
    validate_requests,
    rejected,
)
from minutebook.operators.serve import ServingOutputs
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import REFERENCE_TIME, read_series_rows
from minutebook.session import run_concurrently
from minutebook.sources.dataset import read_input, stream_input
from minutebook.sources.workspace import Workspace
from minutebook.streaming.replay import replay
from minutebook.streaming.runner import Run
from minutebook.streaming.serve import run_outcome_tracking, run_serving

_VALIDATED_REQUESTS = f"""(
    SELECT *, {sql.SERIES_FUNCTION} AS series_function,
        if(error ISNULL, coalesce(nullif(aggregate_function, 'NONE'), series_function), NULL) AS query_function,
        error ISNULL AND NOT no_cache AND {sql.floored("end_ts", "millisecond")}
            < {sql.floored("requested_at", "millisecond")} - INTERVAL 168 HOUR AS settled,
        requested_at - INTERVAL 1 MINUTE AS read_ts
    FROM (SELECT *, CASE
            WHEN start_ts ISNULL OR end_ts ISNULL THEN 'missing bound'
            WHEN start_ts >= end_ts THEN 'start must be before end'
            WHEN time_zone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown time zone'
            WHEN granularity NOT IN ('MINUTE', 'HOUR', 'DAY', 'WEEK', 'ISOWEEK', 'MONTH', 'QUARTER', 'YEAR', 'ISOYEAR')
                THEN 'unrecognized granularity'
            WHEN aggregate_function NOT IN ('NONE', 'SUM', 'MIN', 'MAX', 'AVG')
                THEN 'unrecognized aggregate function' END AS error
          FROM interval_requests))"""

_ACCEPTED_REQUESTS = f"(SELECT * FROM {_VALIDATED_REQUESTS} WHERE error ISNULL)"

# The recursive CTE processes each cache key's requests in order, carrying the current cache entry forward.
_REQUESTS_WITH_OUTCOMES = f"""(
    WITH RECURSIVE turns AS MATERIALIZED (
        SELECT request_id, requested_at, lag(request_id) OVER (
            PARTITION BY name, start_ts, end_ts, time_zone, granularity, aggregate_function
            ORDER BY requested_at, request_id) AS previous_id
        FROM {_ACCEPTED_REQUESTS} WHERE settled),
    walk AS (
        SELECT request_id, request_id AS stored_by, requested_at AS stored_at FROM turns WHERE previous_id ISNULL
        UNION ALL
        SELECT turns.request_id,
            if(requested_at < stored_at + INTERVAL 24 HOUR, stored_by, turns.request_id),
            if(requested_at < stored_at + INTERVAL 24 HOUR, stored_at, requested_at)
        FROM walk JOIN turns ON turns.previous_id = walk.request_id)
    SELECT * REPLACE (coalesce(stored_at, requested_at) - INTERVAL 1 MINUTE AS read_ts),
        CASE WHEN NOT settled THEN 'bypass' WHEN stored_by = request_id THEN 'miss' ELSE 'hit' END AS outcome
    FROM {_ACCEPTED_REQUESTS} LEFT JOIN walk USING (request_id))"""


def _answers_sql(
    requests: str,
    predicate: str = "interval_ts BETWEEN start_ts AND end_ts AND insert_ts <= read_ts",
) -> str:
    return f"""(
        SELECT request_id, epoch({sql.interval_start("minute")})::BIGINT AS interval_start, count(*) AS minutes,
            CASE query_function WHEN 'SUM' THEN sum(value) WHEN 'MIN' THEN min(value)
                WHEN 'MAX' THEN max(value) ELSE avg(value) END AS value
        FROM (SELECT request_id, name, time_zone, granularity, query_function,
                  {sql.floored("interval_ts")} AS minute, {sql.merged()} AS value
              FROM {requests} JOIN intervals_minutes USING (name) WHERE {predicate} GROUP BY 1, 2, 3, 4, 5, 6)
        GROUP BY 1, 2, query_function)"""


def check_requests(
    spark: SparkSession, data_dir: str, settled_age: timedelta = SETTLED_AGE
) -> DataFrame:
    """Each request's first fault, its resolved aggregate function, and whether its answer may be stored."""
    validated = validate_requests(
        read_input(spark, data_dir, "interval_requests"), settled_age
    )
    return validated.select(
        "request_id", "error", "series_function", "query_function", "settled"
    )


VALIDATED_REQUESTS_SQL = f"SELECT request_id, error, series_function, query_function, settled FROM {_VALIDATED_REQUESTS}"


def interval_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request as of one minute before it was made, and quarantine invalid requests with their errors."""
    return _answer_requests(spark, data_dir, answer_requests).drop("minutes")


INTERVAL_VALUES_SQL = (
    f"SELECT request_id, interval_start, value FROM {_answers_sql(_ACCEPTED_REQUESTS)}"
)


def interval_values_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request over a half-open range, including all late rows, so adjacent ranges are additive."""
    requests = filter_accepted(
        validate_requests(read_input(spark, data_dir, "interval_requests"))
    )
    requests_without_cutoff = requests.withColumn(
        "read_ts", F.lit(None).cast("timestamp")
    )
    return answer_requests(
        read_series_rows(spark, data_dir), requests_without_cutoff, end_inclusive=False
    )


HALF_OPEN_VALUES_SQL = f"SELECT * FROM {_answers_sql(_ACCEPTED_REQUESTS, 'interval_ts >= start_ts AND interval_ts < end_ts')}"


def client_zoned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client-facing results as ordered rows in local time, with bounds validated and truncated to seconds."""
    return _answer_requests(spark, data_dir, answer_for_clients)


_REQUESTS_TRUNCATED_TO_SECONDS = f"""(
    SELECT * REPLACE ({sql.floored("start_ts", "second")} AS start_ts, {sql.floored("end_ts", "second")} AS end_ts)
    FROM {_ACCEPTED_REQUESTS})"""

ZONED_VALUES_SQL = f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY interval_start)::INT AS position,
        strftime(local_time, '%Y-%m-%dT%H:%M:%S')
            || printf('%s%02d:%02d', if(ahead < 0, '-', '+'), abs(ahead) // 3600, abs(ahead) // 60 % 60) AS local_start,
        value
    FROM (SELECT *, timezone(time_zone, to_timestamp(interval_start)) AS local_time,
              epoch(local_time)::BIGINT - interval_start AS ahead
          FROM {_answers_sql(_REQUESTS_TRUNCATED_TO_SECONDS)} JOIN interval_requests USING (request_id))
"""


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream, returning one response per request with parallel arrays of timestamps and values."""
    workspace = Workspace(spark)
    outputs = ServingOutputs.of(workspace, store_answers=False)
    requests = stream_input(spark, data_dir, "interval_requests")
    run_serving(
        requests,
        read_series_rows(spark, data_dir),
        outputs,
        Run(workspace.checkpoint("serve")),
    )
    return outputs.responses.full_scan().select(
        "request_id", "timestamps", "interval_values", "read_ts"
    )


PACKED_RESPONSES_SQL = f"""
    SELECT request_id,
        coalesce(list(interval_start ORDER BY interval_start) FILTER (minutes > 0), []) AS timestamps,
        coalesce(list(value ORDER BY interval_start) FILTER (minutes > 0), []) AS interval_values, read_ts
    FROM {_ACCEPTED_REQUESTS} LEFT JOIN {_answers_sql(_ACCEPTED_REQUESTS)} USING (request_id) GROUP BY request_id, read_ts
"""


def cached_interval_values(
    spark: SparkSession, data_dir: str, settled_age: timedelta = SETTLED_AGE
) -> DataFrame:
    """Serve requests through a cache that stores the results of settled requests with a one-day TTL."""
    cache_table = Workspace(spark).table("answer_store")
    requests = filter_accepted(
        validate_requests(read_input(spark, data_dir, "interval_requests"), settled_age)
    )
    responses = serve_with_cache(
        read_series_rows(spark, data_dir), requests, cache_table
    )
    cache_table.expire(REFERENCE_TIME)
    points = F.inline(F.arrays_zip("timestamps", "interval_values")).alias(
        "interval_start", "value"
    )
    return responses.select("request_id", points, "outcome", "read_ts")


CACHED_VALUES_SQL = f"""
    WITH served AS MATERIALIZED {_REQUESTS_WITH_OUTCOMES}
    SELECT request_id, interval_start, value, outcome, read_ts
    FROM {_answers_sql("served")} JOIN served USING (request_id)
"""


def stream_cache_outcomes(
    spark: SparkSession, data_dir: str, settled_age: timedelta = SETTLED_AGE
) -> DataFrame:
    """Classify each request in the stream as a cache hit, miss or bypass."""
    workspace = Workspace(spark)
    cache_keys = workspace.table("stored_keys")
    outcomes = workspace.table("request_outcomes")
    request_log = read_input(spark, data_dir, "interval_requests")
    replay(
        request_log,
        "requested_at",
        lambda requests, config: run_outcome_tracking(
            requests, cache_keys, outcomes, config, settled_age
        ),
    )
    return outcomes.full_scan().select(
        "request_id", "outcome", "stored_by", "expires_at"
    )


CACHE_OUTCOMES_SQL = f"""
    SELECT request_id, outcome, stored_by, stored_at + INTERVAL 24 HOUR AS expires_at FROM {_REQUESTS_WITH_OUTCOMES}
"""


def answer_store_report(
    spark: SparkSession, data_dir: str, settled_age: timedelta = SETTLED_AGE
) -> DataFrame:
    """Report daily request, hit and miss counts to measure cache effectiveness."""
    return count_daily_outcomes(
        add_cache_outcomes(
            filter_accepted(
                validate_requests(
                    read_input(spark, data_dir, "interval_requests"), settled_age
                )
            )
        )
    )


DAILY_OUTCOMES_SQL = f"""
    SELECT {sql.utc_date("requested_at")} AS day, granularity, count(*) AS requests,
        count(stored_by) AS settled, count(*) FILTER (outcome = 'hit') AS hits,
        count(*) FILTER (outcome = 'miss') AS misses, hits / nullif(hits + misses, 0) AS hit_ratio
    FROM {_REQUESTS_WITH_OUTCOMES} GROUP BY 1, 2
"""


def stale_cached_answers(
    spark: SparkSession, data_dir: str, settled_age: timedelta = SETTLED_AGE
) -> DataFrame:
    """Find stale cache hits, where late rows had arrived in the requested range since the cached read."""
    return overlooked_rows(
        read_input(spark, data_dir, "interval_requests"),
        read_series_rows(spark, data_dir),
        settled_age,
    )


STALE_HITS_SQL = f"""
    SELECT request_id, stored_by, count(*) AS overlooked_rows, min(insert_ts) AS first_overlooked_ts
    FROM {_REQUESTS_WITH_OUTCOMES} JOIN intervals_minutes USING (name)
    WHERE outcome = 'hit' AND interval_ts BETWEEN start_ts AND end_ts
        AND insert_ts > read_ts AND insert_ts <= requested_at - INTERVAL 1 MINUTE
    GROUP BY 1, 2
"""


def list_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series matching each requested name prefix, with their aggregate functions."""
    return find_matching_series(
        read_series_rows(spark, data_dir),
        read_input(spark, data_dir, "listing_requests"),
    )


LISTED_SERIES_SQL = f"""
    SELECT DISTINCT name_prefix, name, {sql.SERIES_FUNCTION} AS aggregate_function, read_ts
    FROM (SELECT name_prefix, max(requested_at) - INTERVAL 1 MINUTE AS read_ts FROM listing_requests GROUP BY 1)
    JOIN intervals_minutes ON starts_with(name, name_prefix) AND insert_ts <= read_ts
"""


def _answer_requests(
    spark: SparkSession,
    data_dir: str,
    handler: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``handler`` to the series and accepted requests, concurrently writing the rest to ``rejected_requests``."""
    validated = validate_requests(read_input(spark, data_dir, "interval_requests"))
    results, _ = run_concurrently(
        spark,
        lambda: handler(read_series_rows(spark, data_dir), filter_accepted(validated)),
        lambda: Workspace(spark).table("rejected_requests").append(rejected(validated)),
    )
    return results
