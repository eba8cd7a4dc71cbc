"""Ingest and roll up a bounded backlog in one batch job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from minutebook.operators.ingest import IngestOutputs, events_in, ingest_backlog
from minutebook.operators.rollup import append_rollup
from minutebook.operators.specs import Rule
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.sources.workspace import Workspace


def load_backlog(
    messages: DataFrame,
    rules: Sequence[Rule],
    workspace: Workspace,
    load: Load | None = None,
) -> Table:
    """Ingest ``messages`` into a workspace, roll up the republished events and return the interval table.

    After a failure, rerun with the same ``load`` to complete the remaining steps.
    """
    load = load or Load.fresh()
    outputs = IngestOutputs.of(workspace)
    intervals = workspace.table("intervals_minutes")
    ingest_backlog(messages, outputs, load)
    append_rollup(intervals, events_in(outputs.topic.read_loads([load])), rules, load)
    return intervals
