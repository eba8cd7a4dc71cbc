"""Serve a batch of series requests: validate them, compute the results and write the responses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from minutebook.operators.answer_store import serve_with_cache
from minutebook.operators.intervals import answer_requests, pack_responses
from minutebook.operators.requests import (
    SETTLED_AGE,
    filter_accepted,
    validate_requests,
    rejected,
)
from minutebook.schemas import RESPONSE
from minutebook.session import run_concurrently
from minutebook.sources.loads import Load
from minutebook.sources.table import Table
from minutebook.sources.workspace import Workspace


@dataclass(frozen=True)
class ServingOutputs:
    """Output tables of the service. ``store`` is an optional cache; without it, every request is computed."""

    responses: Table
    rejected: Table
    store: Table | None = None

    @staticmethod
    def of(workspace: Workspace, store_answers: bool = True) -> ServingOutputs:
        """Return the default output tables of a workspace."""
        cache_table = workspace.table("answer_store") if store_answers else None
        return ServingOutputs(
            workspace.table("responses"),
            workspace.table("rejected_requests"),
            cache_table,
        )


def serve(
    intervals: Table | DataFrame,
    requests: DataFrame,
    outputs: ServingOutputs,
    load: Load | None = None,
    settled_age: timedelta = SETTLED_AGE,
) -> None:
    """Write one packed response per valid request, and route malformed requests to the rejected table."""
    validated_df = validate_requests(requests, settled_age)

    def write_responses() -> None:
        accepted_df = filter_accepted(validated_df)
        if outputs.store:
            responses = serve_with_cache(intervals, accepted_df, outputs.store, load)
        else:
            responses = pack_responses(
                accepted_df, answer_requests(intervals, accepted_df)
            )
        outputs.responses.append(responses.select(RESPONSE.names), load)

    run_concurrently(
        requests.sparkSession,
        write_responses,
        lambda: outputs.rejected.append(rejected(validated_df), load),
    )
