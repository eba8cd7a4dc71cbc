"""Catalog of the tables maintained by the jobs, keyed by table name."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import StructType

from minutebook import schemas


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table: partitioned by the UTC date of ``time_column`` and sorted by ``cluster_by``."""

    description: str
    schema: StructType
    time_column: str
    cluster_by: tuple[str, ...] = ()
    lifetime: timedelta | None = None
    needs_time_range: bool = False


EVENT_TTL = timedelta(days=730)
INVALID_MESSAGE_TTL = timedelta(days=60)
ANSWER_TTL = timedelta(days=1)
REQUEST_LOG_TTL = timedelta(days=60)

LAYOUTS = {
    "events": TableLayout(
        "Events that passed the ingest rules.",
        schemas.STORED_EVENT,
        time_column="event_ts",
        cluster_by=("type", "source", "customer"),
        lifetime=EVENT_TTL,
        needs_time_range=True,
    ),
    "invalid_messages": TableLayout(
        "Messages that ingest turned away, with the reason and their original bytes.",
        schemas.INVALID_MESSAGE,
        time_column="received_at",
        lifetime=INVALID_MESSAGE_TTL,
        needs_time_range=True,
    ),
    "intervals_minutes": TableLayout(
        "Partial values of series per minute; the rows of one minute merge when they are read.",
        schemas.INTERVAL_ROW,
        time_column="interval_ts",
        cluster_by=("name", "interval_ts"),
    ),
    "minute_values": TableLayout(
        "Merged values per series and minute: a base and recent increments, which merge when they are read.",
        schemas.MERGED_VALUE,
        time_column="interval_ts",
        cluster_by=("name", "interval_ts"),
    ),
    "hourly_values": TableLayout(
        "Merged values per series and UTC hour: a base and recent increments, which merge when they are read.",
        schemas.MERGED_VALUE,
        time_column="interval_ts",
        cluster_by=("name", "interval_ts"),
    ),
    "series_names": TableLayout(
        "The directory of series. Of several entries for a name, the earliest holds.",
        schemas.SERIES_ENTRY,
        time_column="insert_ts",
        cluster_by=("name",),
    ),
    "responses": TableLayout(
        "One packed response per accepted request, with the time as of which it was read.",
        schemas.RESPONSE,
        time_column="requested_at",
        cluster_by=("request_id",),
        lifetime=REQUEST_LOG_TTL,
    ),
    "rejected_requests": TableLayout(
        "Malformed series requests, with the reason.",
        schemas.REJECTED_REQUEST,
        time_column="requested_at",
        lifetime=REQUEST_LOG_TTL,
    ),
    "answer_store": TableLayout(
        "Packed answers to settled requests, with the request that stored each and when.",
        schemas.STORED_ANSWER,
        time_column="stored_at",
        cluster_by=("name",),
        lifetime=ANSWER_TTL,
    ),
    "stored_keys": TableLayout(
        "The keys that an answer store would hold, without their answers.",
        schemas.STORED_KEY,
        time_column="stored_at",
        lifetime=ANSWER_TTL,
    ),
    "request_outcomes": TableLayout(
        "Whether each request hit, missed or bypassed the answer store.",
        schemas.REQUEST_OUTCOME,
        time_column="requested_at",
        lifetime=REQUEST_LOG_TTL,
    ),
    "invalid_windows": TableLayout(
        "Counts of kept messages in hour-long windows that start every quarter hour.",
        schemas.INVALID_WINDOW,
        time_column="window_start",
    ),
    "invalid_alerts": TableLayout(
        "The windows in which too many messages are invalid.",
        schemas.INVALID_ALERT,
        time_column="window_start",
    ),
    "series_summary": TableLayout(
        "Counters for the busiest count series, and under a null name the number of all events.",
        schemas.SERIES_COUNTER,
        time_column="updated_at",
    ),
}


def get_layout(name: str) -> TableLayout:
    """Return the layout of the catalog table ``name``."""
    if name not in LAYOUTS:
        raise ValueError(f"unknown table {name!r}; known are {', '.join(LAYOUTS)}")
    return LAYOUTS[name]
