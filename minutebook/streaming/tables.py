"""Use tables as streaming sources and sinks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.instants import EPOCH, as_utc
from minutebook.operators.spans import time_span
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.streaming.runner import BatchHandler, Run, start


@dataclass
class ReplayClock:
    """Simulated table clock for historical replays. Returns the latest timestamp it was advanced to."""

    now: datetime = EPOCH

    def __call__(self) -> datetime:
        return self.now

    def advance(self, timestamp: datetime) -> None:
        """Advance the clock to ``timestamp``. Earlier timestamps are ignored."""
        self.now = max(self.now, as_utc(timestamp))


def run_replayed_load(
    stream: DataFrame, table: Table, run: Run, clock: ReplayClock, arrival_column: str
) -> StreamingQuery:
    """Append a stream of historical rows to a table, advancing its ``clock`` to each batch's latest arrival time."""

    def load_batch(batch_df: DataFrame, load: Load) -> None:
        if span := time_span(batch_df, arrival_column):
            clock.advance(span.last)
        table.append(batch_df, load)

    return start(stream, load_batch, run)


def follow_appends(table: Table, handle: BatchHandler, run: Run) -> StreamingQuery:
    """Call ``handle`` with the rows appended by each new table version.

    The source streams table versions rather than data files, so it never emits uncommitted loads, expired date
    partitions or compaction rewrites.
    """

    def process_versions(versions_df: DataFrame, load: Load) -> None:
        handle(
            table.read_appended(versions_df.agg(F.collect_list("version")).first()[0]),
            load,
        )

    return start(table.read_versions(), process_versions, run)
