"""Customer behavior analytics over stored events. The data may be heavily skewed toward one customer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.attributes import get_entry_by_key
from minutebook.functions.calendar import truncate_date
from minutebook.functions.instants import (
    HOUR,
    periods_since_epoch,
    shift_timestamp,
    utc_date,
)
from minutebook.operators.dedup import first_arrivals

SESSION_GAP = timedelta(minutes=30)


def busiest(events: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` customers by event count per event type and ISO week, with their share of the total."""
    week = truncate_date(utc_date("event_ts"), "ISOWEEK").alias("week")
    counts = events.groupBy("type", week, "customer").agg(F.count("*").alias("events"))
    totals = counts.groupBy("type", "week").agg(F.sum("events").alias("total"))
    # Each map task emits only its local top rows per group. Null customers sort last and are
    # filtered out after ranking, so that both uses of the counts share one shuffle.
    rank_window = Window.partitionBy("type", "week").orderBy(
        F.isnull("customer"), F.desc("events"), "customer"
    )
    top_customers = counts.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top)
    return (
        top_customers.filter(F.isnotnull("customer"))
        .join(totals, ["type", "week"])
        .select(
            "type",
            "week",
            "position",
            "customer",
            "events",
            (F.col("events") / F.col("total")).alias("share"),
        )
    )


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group events into sessions per customer and source, splitting on inactivity longer than ``gap``.

    Events in the same fixed time bucket of width ``gap`` always share a session. Buckets are therefore
    pre-aggregated, so the window's rows per customer are bounded by the time range, not the event count.
    """
    visitor_key = ["customer", "source"]
    customer_events = events.filter(F.isnotnull("customer"))
    buckets = customer_events.groupBy(
        *visitor_key, periods_since_epoch("event_ts", gap), "type"
    ).agg(
        F.min(F.struct("event_ts", "id")).alias("first"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("events"),
    )
    visitor_window = Window.partitionBy(visitor_key).orderBy("first")
    previous_end = F.max("last_ts").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        F.col("first.event_ts") > shift_timestamp(previous_end, gap)
    )
    session_start = F.max("opened_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("opened_at", F.when(is_new_session, F.col("first.event_ts")))
        .withColumn("session_start", session_start)
        .groupBy(*visitor_key, "session_start")
        .agg(
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("events"),
            F.count_distinct("type").alias("types"),
            F.min_by("type", "first").alias("first_type"),
        )
    )


def funnel(
    event_log: DataFrame,
    view_type: str,
    cart_type: str,
    pay_type: str,
    within: timedelta = HOUR,
) -> DataFrame:
    """Count visits reaching each funnel step (``view_type``, ``cart_type``, ``pay_type``) per source and day.

    A visit is identified by its source and ``session`` attribute, and enters the funnel at its first view.
    Later steps count only if they occur strictly in order, at most ``within`` after entry. Events are
    deduplicated by id.
    """
    visit_key = ["source", "session"]
    event_ts = F.col("event_ts")
    event_type = F.col("type")
    session = get_entry_by_key(F.col("attributes"), "session")["string_value"]
    events = first_arrivals(event_log.withColumn("session", session))
    steps = events.filter(
        (F.col("session") != "") & event_type.isin(view_type, cart_type, pay_type)
    )
    first_views = (
        steps.filter(event_type == view_type)
        .groupBy(visit_key)
        .agg(F.min(event_ts).alias("entered"))
    )

    # Include the period in the join key to spread a long-running session across many tasks.
    period = periods_since_epoch("entered", within)
    visit_steps = steps.withColumn(
        "period", periods_since_epoch(event_ts, within)
    ).join(
        first_views.withColumn("period", F.explode(F.array(period, period + 1))),
        [*visit_key, "period"],
    )
    in_conversion_window = (event_ts > F.col("entered")) & (
        event_ts <= shift_timestamp("entered", within)
    )
    visits = visit_steps.groupBy(*visit_key, "entered").agg(
        F.min(F.when(in_conversion_window & (event_type == cart_type), event_ts)).alias(
            "first_cart"
        ),
        F.max(F.when(in_conversion_window & (event_type == pay_type), event_ts)).alias(
            "last_payment"
        ),
    )
    daily_stats = visits.groupBy("source", utc_date("entered").alias("day")).agg(
        F.count("*").alias("viewed"),
        F.count("first_cart").alias("carted"),
        F.count_if(F.col("last_payment") > F.col("first_cart")).alias("paid"),
    )
    return daily_stats.withColumn("conversion", F.col("paid") / F.col("viewed"))


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention by arrival time, with customers grouped by the ISO week they were first seen."""
    week = truncate_date(utc_date("arrived_at"), "ISOWEEK").alias("week")
    customer_weeks = (
        events.filter(F.col("customer").isNotNull()).select("customer", week).distinct()
    )
    cohorts = (
        customer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active"))
    )
    cohorts_with_size = cohorts.withColumn(
        "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
    )
    return cohorts_with_size.withColumn(
        "retention", F.col("active") / F.col("cohort_size")
    )
