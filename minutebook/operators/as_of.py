"""Point-in-time lookups of running aggregates without a range join."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.instants import periods_since_epoch


def totals_as_of(
    facts: DataFrame,
    probes: DataFrame,
    key: str,
    measures: Mapping[str, Callable[[str], Column]],
    period: timedelta,
) -> DataFrame:
    """Add ``measures`` to each probe row, aggregated over facts with the same ``key`` at or before its ``time``.

    ``measures`` maps columns of ``facts`` to aggregates that can be applied incrementally: sum, min or max. Results are
    null if no facts match. Each ``period`` of a key is seeded with the total of the earlier periods, so a hot key is
    spread across as many tasks as it has periods.
    """
    rows = facts.unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    rows = rows.withColumn("period", periods_since_epoch("time", period))
    period_totals = rows.groupBy(key, "period").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = period_totals.withColumns(
        {name: agg_fn(name).over(prior_window) for name, agg_fn in measures.items()}
    )
    # Nulls sort first, so prior totals (null time) lead each period and facts precede probes with the same timestamp.
    period_window = Window.partitionBy(key, "period").orderBy("time", "is_probe")
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: agg_fn(name).over(running_window) for name, agg_fn in measures.items()
    }
    with_totals = rows.unionByName(prior_totals, allowMissingColumns=True).withColumns(
        running_totals
    )
    return with_totals.filter("is_probe").select(*probes.columns, *measures)
