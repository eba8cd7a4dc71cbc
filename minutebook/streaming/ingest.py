"""The streaming ingest job: deduplicate, decode, validate, store, quarantine and republish."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from minutebook.operators.ingest import IngestOutputs, judge
from minutebook.streaming.dedup import start_deduplicated
from minutebook.streaming.runner import Run

LOAD_INTERVAL = timedelta(seconds=90)


def run_ingest(
    messages: DataFrame,
    outputs: IngestOutputs,
    run: Run,
    memory: timedelta | None = None,
) -> StreamingQuery:
    """Ingest a stream of raw messages, decoding each once for all outputs.

    Deduplication runs before decoding, so an invalid message also suppresses a later valid one with the same
    deduplication key. ``memory`` limits how long keys are retained in state.
    """
    return start_deduplicated(
        messages, outputs.write, run, prepare=judge, memory=memory
    )
