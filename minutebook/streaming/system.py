"""Ingest, rollup and serving side by side in one application."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.streaming import StreamingQuery

from minutebook.operators.ingest import IngestOutputs
from minutebook.operators.requests import SETTLED_AGE
from minutebook.operators.serve import ServingOutputs
from minutebook.operators.specs import Rule
from minutebook.operators.upkeep import tidy
from minutebook.schemas import INTERVAL_REQUEST
from minutebook.sources.scratch import scratch_scope
from minutebook.sources.workspace import Workspace
from minutebook.streaming.ingest import LOAD_INTERVAL, run_ingest
from minutebook.streaming.rollup import ROLLUP_INTERVAL, run_rollup
from minutebook.streaming.runner import Run
from minutebook.streaming.serve import SERVING_INTERVAL, run_serving

MAINTENANCE_INTERVAL = timedelta(hours=6)


class LiveSystem:
    """The three jobs over one workspace; they run from entering the ``with`` block to leaving it.

    Senders write to the topic ``messages`` and clients to ``requests``. The jobs share nothing but
    folders, so each may as well run in an application of its own. ``every`` replaces their usual
    batch intervals, and ``rollup_clock`` the time at which series rows count as written. ``memory``
    limits how long both streams remember identities.
    """

    def __init__(
        self,
        workspace: Workspace,
        rules: Sequence[Rule],
        every: timedelta | None = None,
        rollup_clock: Column | None = None,
        store_answers: bool = True,
        memory: timedelta | None = None,
        settled_age: timedelta = SETTLED_AGE,
    ) -> None:
        self.messages = workspace.topic("raw_messages")
        self.requests = workspace.topic("interval_requests", INTERVAL_REQUEST)
        self.ingested = IngestOutputs.of(workspace)
        self.intervals = workspace.table("intervals_minutes")
        self.served = ServingOutputs.of(workspace, store_answers)
        self._workspace = workspace
        self._rules = rules
        self._every = every
        self._rollup_clock = rollup_clock
        self._memory = memory
        self._settled_age = settled_age
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> LiveSystem:
        try:
            for start_job in (self._ingest, self._rollup, self._serve):
                self._queries.append(start_job())
        except BaseException:
            self.stop()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Wait until each job in turn has handled all that was sent to it."""
        for query in self._queries:
            query.processAllAvailable()

    def wait(self, upkeep_every: timedelta = MAINTENANCE_INTERVAL) -> None:
        """Tidy the tables now and then until a job stops, and raise its error if it failed."""
        last_upkeep = time.monotonic()
        while not any(query.awaitTermination(1) for query in self._queries):
            if time.monotonic() - last_upkeep >= upkeep_every.total_seconds():
                self.tidy()
                last_upkeep = time.monotonic()

    def tidy(self) -> None:
        """Refresh the series directory and compact what the jobs have written, while they go on."""
        now = self._workspace.clock() if self._workspace.clock else datetime.now(UTC)
        with scratch_scope():
            tidy(self._workspace, now - self._settled_age, repeats_since=now)

    def stop(self) -> None:
        """Stop all jobs. A new system over the same workspace goes on where this one stopped."""
        while self._queries:
            self._queries.pop().stop()

    def _ingest(self) -> StreamingQuery:
        return run_ingest(
            self.messages.read_stream(),
            self.ingested,
            self._run("ingest", LOAD_INTERVAL),
            self._memory,
        )

    def _rollup(self) -> StreamingQuery:
        events = self.ingested.topic.read_stream()
        run = self._run("rollup", ROLLUP_INTERVAL)
        return run_rollup(
            events, self._rules, self.intervals, run, self._rollup_clock, self._memory
        )

    def _serve(self) -> StreamingQuery:
        requests = self.requests.read_stream()
        run = self._run("serve", SERVING_INTERVAL)
        return run_serving(
            requests, self.intervals, self.served, run, self._settled_age
        )

    def _run(self, job: str, usual_interval: timedelta) -> Run:
        return Run(
            self._workspace.checkpoint(job),
            usual_interval if self._every is None else self._every,
        )
