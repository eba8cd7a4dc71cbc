"""Fan out a topic's messages to its subscribers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.operators.prefixes import route_messages
from minutebook.sources.topic import SubscriberFolders
from minutebook.streaming.dedup import start_deduplicated
from minutebook.streaming.runner import Run


def run_fan_out(
    messages: DataFrame,
    subscriptions: DataFrame,
    folders: SubscriberFolders,
    run: Run,
    dedup_ttl: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate messages by ``message_id`` and route them unchanged to all matching subscriptions."""
    return start_deduplicated(
        messages,
        lambda deduplicated_df, load: folders.send(
            route_messages(deduplicated_df, subscriptions), load
        ),
        run,
        key=F.col("message_id"),
        memory=dedup_ttl,
    )
