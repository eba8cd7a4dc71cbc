"""Serve a stream of time series requests."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.instants import shift_timestamp
from minutebook.operators.answer_store import get_live_cache_entries
from minutebook.operators.cache_outcomes import add_cache_outcomes, count_outcomes
from minutebook.operators.requests import (
    SETTLED_AGE,
    filter_accepted,
    validate_requests,
)
from minutebook.operators.serve import ServingOutputs, serve
from minutebook.schemas import REQUEST_OUTCOME, STORED_KEY
from minutebook.session import run_concurrently, persisted
from minutebook.sources.catalog import ANSWER_TTL
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.streaming.runner import Run, start

log = logging.getLogger(__name__)

SERVING_INTERVAL = timedelta(seconds=10)


def run_serving(
    requests: DataFrame,
    intervals: Table | DataFrame,
    outputs: ServingOutputs,
    run: Run,
    settled_age: timedelta = SETTLED_AGE,
) -> StreamingQuery:
    """Serve each request in a stream once. If ``intervals`` is a table, each micro-batch reads its latest version."""
    return start(
        requests,
        lambda batch_df, load: serve(intervals, batch_df, outputs, load, settled_age),
        run,
    )


def run_outcome_tracking(
    requests: DataFrame,
    cache_keys: Table,
    outcomes: Table,
    run: Run,
    settled_age: timedelta = SETTLED_AGE,
) -> StreamingQuery:
    """Record each request's simulated cache outcome and log the totals, without computing responses.

    Use this to estimate the savings for a given ``settled_age``. Cache keys are stored in a table
    rather than in keyed state, so requests for a hot key aren't all sent to a single task.
    """

    def track_outcomes(batch_df: DataFrame, load: Load) -> None:
        valid_df = filter_accepted(validate_requests(batch_df, settled_age))
        with persisted(
            add_cache_outcomes(valid_df, get_live_cache_entries(cache_keys, valid_df))
        ) as outcomes_df:
            with_expiry_df = outcomes_df.withColumn(
                "expires_at", shift_timestamp("stored_at", ANSWER_TTL)
            )
            misses_df = outcomes_df.filter(F.col("outcome") == "miss")
            run_concurrently(
                batch_df.sparkSession,
                lambda: outcomes.append(
                    with_expiry_df.select(REQUEST_OUTCOME.names), load
                ),
                lambda: cache_keys.append(misses_df.select(STORED_KEY.names), load),
                lambda: log.info(
                    "answer store outcomes in batch %d: %s",
                    load.number,
                    count_outcomes(outcomes_df),
                ),
            )

    return start(requests, track_outcomes, run)
