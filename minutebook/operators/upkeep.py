"""Routine maintenance for all tables in a workspace."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from minutebook.functions.instants import HOUR, MINUTE
from minutebook.operators.directory import entries_of, refresh_directory
from minutebook.operators.event_upkeep import compact_events
from minutebook.operators.series_upkeep import catch_up, compact_in_place, merged_values
from minutebook.sources.catalog import LAYOUTS
from minutebook.sources.table import Table
from minutebook.sources.versions import ConcurrentRewriteError
from minutebook.sources.workspace import Workspace

_VIEWS = {"minute_values": MINUTE, "hourly_values": HOUR}


def refresh_derived_tables(workspace: Workspace) -> None:
    """Refresh the series directory and any existing merged tables from the interval table."""
    intervals = workspace.table("intervals_minutes")
    refresh_directory(workspace.table("series_names"), intervals)
    for name, period in _VIEWS.items():
        if (view := workspace.table(name)).snapshot().version:
            catch_up(view, intervals, period)


def tidy(
    workspace: Workspace,
    settled_before: datetime,
    repeats_since: datetime | None = None,
) -> None:
    """Refresh derived tables, deduplicate events, merge settled minutes and compact small files in all tables.

    Safe to run concurrently with the streaming jobs. A table with a rewrite conflict is skipped until the next run.
    """
    refresh_derived_tables(workspace)
    compaction_jobs = {
        "events": lambda table: compact_events(table, repeats_since),
        "intervals_minutes": lambda table: compact_in_place(table, settled_before),
        "series_names": lambda table: table.compact(entries_of),
        **dict.fromkeys(_VIEWS, lambda table: table.compact(merged_values)),
    }
    for name in LAYOUTS:
        with suppress(ConcurrentRewriteError):
            compaction_jobs.get(name, Table.compact)(workspace.table(name))
