"""Streaming deduplication that keeps the earliest message for each key.

``dropDuplicates`` would keep an arbitrary row of a batch rather than the earliest, and would
shuffle every duplicate of a hot key to one task. Instead, the state is a running count of deliveries per
key, which benefits from partial aggregation and holds no payloads. Count updates are unioned with
the messages, and a key is new when the current batch accounts for all of its deliveries.

The count scans the source separately. For a file source, column pruning limits that scan to the key columns,
so payloads are read once. Kafka doesn't support column pruning, so a topic is fetched twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.instants import format_interval
from minutebook.functions.messages import identity
from minutebook.session import persisted
from minutebook.sources.loads import Load
from minutebook.streaming.runner import BatchHandler, Run, start


def start_deduplicated(
    messages: DataFrame,
    handler: BatchHandler,
    config: Run,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    key: Column | None = None,
    memory: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate the stream by ``key``, apply ``prepare`` to each batch and pass the persisted result to ``handler``.

    ``key`` defaults to the message identity. Keys stay in state indefinitely or, if ``memory`` is set, for at least
    that long in publish time. A message that arrives too late to be deduplicated is emitted, never dropped.
    """
    key = identity() if key is None else key
    keyed_df = messages.select(
        key.alias("key"), "publish_time", F.struct("*").alias("message")
    )
    counts, counts_per_delivery = _count_deliveries_by_key(keyed_df, memory)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        # State is committed as the batch is evaluated, so evaluate it even if every sink already has it.
        with persisted(
            prepare(_select_first_deliveries(batch_df, counts_per_delivery))
        ) as prepared_df:
            handler(prepared_df, load)

    stream = keyed_df.select("key", "message").unionByName(
        counts.select("key", "count"), allowMissingColumns=True
    )
    return start(stream, process_batch, config)


def _count_deliveries_by_key(
    keyed_df: DataFrame, state_ttl: timedelta | None
) -> tuple[DataFrame, int]:
    """Return the running delivery counts per key, and the number of counts each delivery contributes to."""
    if state_ttl is None:
        return keyed_df.groupBy("key").count(), 1
    # Any two deliveries less than ``state_ttl`` apart share one of these half-overlapping sliding windows.
    windows = F.window(
        "publish_time", format_interval(2 * state_ttl), format_interval(state_ttl)
    )
    return (
        keyed_df.withWatermark("publish_time", format_interval(state_ttl))
        .groupBy("key", windows)
        .count(),
        2,
    )


def _select_first_deliveries(
    batch_df: DataFrame, counts_per_delivery: int
) -> DataFrame:
    publish_order = F.when(
        F.isnotnull("message"), F.struct("message.publish_time", "message.message_id")
    )
    per_key_df = batch_df.groupBy("key").agg(
        F.min_by("message", publish_order).alias("first"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("counted_ever"),
        (F.count("message") * counts_per_delivery).alias("counted_now"),
    )
    return per_key_df.filter(F.col("counted_ever") <= F.col("counted_now")).select(
        "first.*"
    )
