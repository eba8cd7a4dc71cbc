"""The series directory: an index of series names that serves searches without scanning the interval history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.instants import HOUR
from minutebook.functions.series import aggregation_name_column
from minutebook.operators.as_of import totals_as_of
from minutebook.operators.prefixes import prefix_join
from minutebook.operators.requests import read_time
from minutebook.sources.loads import Load
from minutebook.sources.table import FOLD_ABOVE, PendingChanges, Table


def entries_of(rows: DataFrame) -> DataFrame:
    """Reduce interval rows or entries to one per ``name``, with its aggregate function and earliest ``insert_ts``."""
    return rows.groupBy("name").agg(
        aggregation_name_column().alias("aggregate_function"),
        F.min("insert_ts").alias("insert_ts"),
    )


def add_series(directory: Table, rows: DataFrame, load: Load) -> None:
    """Append series in ``rows`` that are new or predate their directory entry. Idempotent per ``load``."""
    incoming = entries_of(rows).alias("found")
    existing = directory.full_scan().alias("known")
    is_known = F.expr("found.name = known.name AND known.insert_ts <= found.insert_ts")
    directory.append(incoming.join(existing, is_known, "left_anti"), load)
    directory.compact(entries_of, above=FOLD_ABOVE)


def current_entries(directory: Table, intervals: Table) -> DataFrame:
    """Return up-to-date entries for an interval table, reading only its changes since the last directory refresh."""
    # Read pending changes first: a concurrent refresh can then cause harmless duplicates, but no missing entries.
    changes = intervals.news_for(directory)
    return _merge_new_entries(directory.full_scan(), changes, intervals)


def refresh_directory(directory: Table, intervals: Table) -> None:
    """Sync the directory with the interval table's latest version, dropping any series removed by a repair."""

    def apply_changes(changes: PendingChanges) -> None:
        if changes.is_revised:
            directory.rewrite(
                directory.snapshot().days,
                lambda existing: _merge_new_entries(existing, changes, intervals),
                changes.load,
            )
        else:
            add_series(directory, changes.rows, changes.load)
            directory.record(changes.load)

    intervals.pass_news(directory, apply_changes)


def summarize_listings(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize each listing request as of its read time: counts by aggregate function, and first and last name."""
    matches = prefix_join(
        entries,
        F.col("name"),
        listings.select("name_prefix").distinct(),
        F.col("name_prefix"),
    )
    count_conditions = {
        f"{name.lower()}_series": F.col("aggregate_function") == name
        for name in ("SUM", "MIN", "MAX")
    }
    facts = matches.select(
        "name_prefix",
        F.col("insert_ts").alias("time"),
        *(
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
        F.col("name").alias("first_name"),
        F.col("name").alias("last_name"),
        F.col("insert_ts").alias("last_added_ts"),
    )
    probes = listings.select(
        "request_id", "name_prefix", read_time(F.col("requested_at")).alias("time")
    )
    measures = {
        **dict.fromkeys(count_conditions, F.sum),
        "first_name": F.min,
        "last_name": F.max,
        "last_added_ts": F.max,
    }
    summaries = totals_as_of(facts, probes, "name_prefix", measures, HOUR)
    return summaries.select(
        "request_id", F.col("time").alias("read_ts"), *measures
    ).fillna(0, list(count_conditions))


def _merge_new_entries(
    existing: DataFrame, changes: PendingChanges, intervals: Table
) -> DataFrame:
    entries = entries_of(
        existing.select("name", "insert_ts").union(
            changes.rows.select("name", "insert_ts")
        )
    )
    if not changes.is_revised:
        return entries
    return entries.join(
        intervals.full_scan().select("name").distinct(), "name", "left_semi"
    )
