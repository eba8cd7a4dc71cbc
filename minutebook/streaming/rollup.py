"""Streaming rollup job that appends partial aggregates of events to the interval table.

There is no event-time watermark. An event, however late, appends another row for its event-time
minute, and the partial aggregates are merged on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.instants import MINUTE, floor_timestamp, shift_timestamp
from minutebook.operators.ingest import events_in
from minutebook.operators.rollup import append_rollup
from minutebook.operators.specs import Rule
from minutebook.sources.table import Table
from minutebook.streaming.dedup import start_deduplicated
from minutebook.streaming.runner import BatchHandler, Run, start

ROLLUP_INTERVAL = MINUTE


def run_rollup(
    messages: DataFrame,
    rules: Sequence[Rule],
    intervals: Table,
    run: Run,
    clock: datetime | Column | None = None,
    memory: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate and roll up a topic's republished events. Payloads that aren't binary events are skipped."""
    return start_deduplicated(
        messages,
        _make_append_handler(rules, intervals, clock),
        run,
        prepare=events_in,
        memory=memory,
    )


def run_event_rollup(
    events: DataFrame,
    rules: Sequence[Rule],
    intervals: Table,
    run: Run,
    clock: datetime | Column | None = None,
) -> StreamingQuery:
    """Roll up a stream of event table rows without deduplication."""
    return start(events, _make_append_handler(rules, intervals, clock), run)


def end_of_arrival_minute(arrival_column: str) -> Column:
    """Return the end of each row's arrival minute, so a replay timestamps rows like a live job triggered every minute."""
    return shift_timestamp(
        floor_timestamp(arrival_column, ROLLUP_INTERVAL), ROLLUP_INTERVAL
    )


def _make_append_handler(
    rules: Sequence[Rule], intervals: Table, clock: datetime | Column | None
) -> BatchHandler:
    return lambda events, load: append_rollup(intervals, events, rules, load, clock)
