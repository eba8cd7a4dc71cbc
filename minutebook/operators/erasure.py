"""Erase customer data from a workspace's tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.literals import is_in_values
from minutebook.operators.ingest import decode
from minutebook.operators.rollup import partial_rows, rollup, exclude_minutes
from minutebook.operators.specs import Rule
from minutebook.operators.upkeep import refresh_derived_tables
from minutebook.session import run_concurrently
from minutebook.sources.loads import Load
from minutebook.sources.scratch import materialize_to_scratch
from minutebook.sources.workspace import Workspace


def erase(
    workspace: Workspace, customers: Collection[str], rules: Sequence[Rule] = ()
) -> None:
    """Delete the events and invalid messages of ``customers``, and their contribution to counts and ``rules`` rollups.

    Only affected day partitions are rewritten. Other customers or types may share a series name, so affected minutes
    are recomputed from the remaining events. Events are deleted last because they identify those minutes, which makes
    a partially failed run safe to retry. Undecodable messages are retained, as are series rows derived from events that
    have already expired. The data remains in retired folders until they are deleted.
    """
    run_concurrently(
        workspace.spark,
        lambda: _erase_events(workspace, customers, rules),
        lambda: _erase_invalid_messages(workspace, customers),
    )


def _erase_events(
    workspace: Workspace, customers: Collection[str], rules: Sequence[Rule]
) -> None:
    events = workspace.table("events")
    should_erase = is_in_values("customer", customers)
    should_keep = F.col("customer").isNull() | ~should_erase
    if not (days := events.days_of(events.full_scan().filter(should_erase))):
        return
    stored_events = events.read_days(days)
    affected_minutes = materialize_to_scratch(
        rollup(stored_events.filter(should_erase), rules).drop("value")
    )
    recomputed = partial_rows(
        stored_events.filter(should_keep), rules, Load.fresh()
    ).join(affected_minutes, affected_minutes.columns, "left_semi")
    workspace.table("intervals_minutes").rewrite(
        days,
        lambda df: exclude_minutes(df, affected_minutes).unionByName(
            recomputed, allowMissingColumns=True
        ),
    )
    refresh_derived_tables(workspace)
    result_cache = workspace.table("answer_store")
    if cached_days := result_cache.snapshot().days:
        result_cache.rewrite(
            cached_days,
            lambda df: df.join(
                affected_minutes.select("name").distinct(), "name", "left_anti"
            ),
        )
    events.rewrite(days, lambda df: df.filter(should_keep))


def _erase_invalid_messages(workspace: Workspace, customers: Collection[str]) -> None:
    quarantine = workspace.table("invalid_messages")
    should_erase = F.coalesce(is_in_values("event.customer", customers), F.lit(False))

    def decode_quarantined(df: DataFrame) -> DataFrame:
        return decode(
            df.select(
                F.struct("*").alias("row"), F.col("message_data").alias("payload")
            )
        )

    if days := quarantine.days_of(
        decode_quarantined(quarantine.full_scan()).filter(should_erase).select("row.*")
    ):
        quarantine.rewrite(
            days,
            lambda df: decode_quarantined(df).filter(~should_erase).select("row.*"),
        )
