"""Analytical reports over the stored event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.operators import customers, event_reports, sketches
from minutebook.operators.dedup import first_arrivals
from minutebook.plans import sql_parts as sql
from minutebook.plans.common import event_log
from minutebook.sources.catalog import TableLayout
from minutebook.sources.dataset import stream_input
from minutebook.sources.workspace import Workspace
from minutebook.streaming.monitors import run_series_summary
from minutebook.streaming.runner import Run

# Paid-order attributes to pivot into columns, mapped to their value types.
ORDER_COLUMNS = {
    "amount": "float",
    "quantity": "int",
    "currency": "string",
    "deliver_by": "timestamp",
    "gift": "bool",
}


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival delay per source, to help choose when series can be treated as final."""
    return event_reports.lateness_report(first_arrivals(event_log(spark, data_dir)))


LATENESS_SQL = f"""
    SELECT source,
        CASE WHEN delay < 0 THEN 'early' WHEN delay < 60e6 THEN 'minute' WHEN delay < 3600e6 THEN 'hour'
             WHEN delay < 24 * 3600e6 THEN 'day' WHEN delay < 168 * 3600e6 THEN 'week' ELSE 'later' END AS band,
        count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
        list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us, max(delay) AS max_delay_us
    FROM (SELECT source, epoch_us(arrived_at) - epoch_us(event_ts) AS delay FROM {sql.FIRST_ARRIVALS}) GROUP BY 1, 2
"""


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed attribute schema of each event type, and flag keys with type drift."""
    return event_reports.profile_attribute_kinds(event_log(spark, data_dir))


ATTRIBUTE_KINDS_SQL = """
    SELECT type, entry.key AS key,
        CASE WHEN entry.bool_value NOTNULL THEN 'bool' WHEN entry.int_value NOTNULL THEN 'int'
             WHEN entry.float_value NOTNULL THEN 'float' WHEN entry.string_value NOTNULL THEN 'string'
             WHEN entry.bytes_value NOTNULL THEN 'bytes' WHEN entry.timestamp_value NOTNULL THEN 'timestamp'
             WHEN entry.duration_value NOTNULL THEN 'duration' ELSE 'unset' END AS kind,
        count(*) AS entries, count(*) / any_value(type_rows) AS coverage,
        min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
        count(*) OVER (PARTITION BY type, key) > 1 AS drifting,
        row_number() OVER (PARTITION BY type, key ORDER BY entries DESC, kind) = 1 AS dominant
    FROM (SELECT type, arrived_at, type_rows, unnest(attributes) AS entry
          FROM (SELECT *, count(*) OVER (PARTITION BY type) AS type_rows FROM event_log))
    GROUP BY 1, 2, 3
"""


def pivot_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the paid orders as a wide table with one typed column per known attribute, and return its rows."""
    events = first_arrivals(event_log(spark, data_dir), attributes_of=["order_paid"])
    orders = events.filter(F.col("type") == "order_paid").select(
        "id", "customer", "event_ts", "attributes"
    )
    wide_orders = event_reports.pivot_attributes(orders, ORDER_COLUMNS)
    layout = TableLayout(
        "Paid orders with typed columns.",
        wide_orders.schema,
        time_column="event_ts",
        cluster_by=("customer",),
    )
    table = Workspace(spark).table("orders", layout)
    table.append(wide_orders)
    return table.full_scan().drop("day")


WIDE_ORDERS_SQL = f"""
    SELECT id, customer, event_ts, coalesce(named['amount'].float_value, named['amount'].int_value) AS amount,
        named['quantity'].int_value AS quantity, named['currency'].string_value AS currency,
        named['deliver_by'].timestamp_value AS deliver_by, named['gift'].bool_value AS gift,
        list_sort(list_filter(map_keys(named), lambda key: CASE key
            WHEN 'amount' THEN amount ISNULL WHEN 'quantity' THEN quantity ISNULL WHEN 'currency' THEN currency ISNULL
            WHEN 'deliver_by' THEN deliver_by ISNULL WHEN 'gift' THEN gift ISNULL ELSE true END)) AS other_keys
    FROM (SELECT *, map([entry.key FOR entry IN attributes], attributes) AS named FROM {sql.FIRST_ARRIVALS})
    WHERE type = 'order_paid'
"""


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals by type, source and customer with subtotals, which per-customer series can't provide."""
    return event_reports.monthly_traffic(event_log(spark, data_dir))


MONTHLY_TRAFFIC_SQL = f"""
    SELECT month, (3 - bit_count(grouping(type, source, customer)))::INT AS level, type, source, customer,
        count(*) AS events, count(DISTINCT id) AS distinct_events, count(DISTINCT customer) AS customers
    FROM (SELECT *, {sql.utc_date("event_ts", "month")} AS month FROM event_log)
    GROUP BY month, ROLLUP (type, source, customer)
"""


def top_customers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top customers by event count for each event type and week."""
    return customers.busiest(first_arrivals(event_log(spark, data_dir)), top)


TOP_CUSTOMERS_SQL = f"""
    SELECT type, week, row_number() OVER (PARTITION BY type, week ORDER BY events DESC, customer)::INT AS position,
        customer, events, share
    FROM (SELECT type, {sql.utc_date("event_ts", "week")} AS week, customer, count(*) AS events,
              count(*) / sum(count(*)) OVER (PARTITION BY type, week) AS share
          FROM {sql.FIRST_ARRIVALS} GROUP BY 1, 2, 3)
    WHERE customer NOTNULL QUALIFY position <= 10
"""


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by customer and source with a 30-minute inactivity gap."""
    return customers.sessionize(first_arrivals(event_log(spark, data_dir)))


SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY customer, source ORDER BY event_ts, id)
            + INTERVAL 30 MINUTE, true) AS opens
        FROM {sql.FIRST_ARRIVALS} WHERE customer NOTNULL),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY customer, source ORDER BY event_ts, id) AS number FROM marked)
    SELECT customer, source, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
        count(DISTINCT type) AS types, first(type ORDER BY event_ts, id) AS first_type
    FROM numbered GROUP BY customer, source, number
"""


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that convert from page view to cart to paid order within an hour, per source and day."""
    return customers.funnel(
        event_log(spark, data_dir), "page_view", "cart_add", "order_paid"
    )


ORDER_FUNNEL_SQL = f"""
    WITH steps AS MATERIALIZED (
        SELECT source, type, event_ts,
            list_filter(attributes, lambda entry: entry.key = 'session')[1].string_value AS visit
        FROM {sql.FIRST_ARRIVALS} WHERE visit <> ''),
    views AS (SELECT source, visit, min(event_ts) AS entered FROM steps WHERE type = 'page_view' GROUP BY ALL),
    carts AS (
        SELECT source, visit, entered, min(event_ts) FILTER (
            type = 'cart_add' AND event_ts > entered AND event_ts <= entered + INTERVAL 1 HOUR) AS carted_at
        FROM views JOIN steps USING (source, visit) GROUP BY ALL),
    payments AS (
        SELECT source, visit, entered, carted_at, min(event_ts) FILTER (
            type = 'order_paid' AND event_ts > carted_at AND event_ts <= entered + INTERVAL 1 HOUR) AS paid_at
        FROM carts JOIN steps USING (source, visit) GROUP BY ALL)
    SELECT source, {sql.utc_date("entered")} AS day, count(*) AS viewed, count(carted_at) AS carted,
        count(paid_at) AS paid, count(paid_at) / count(*) AS conversion
    FROM payments GROUP BY 1, 2
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with customers assigned to cohorts by the week their first event arrived."""
    return customers.weekly_cohorts(event_log(spark, data_dir))


WEEKLY_COHORTS_SQL = f"""
    WITH weeks AS (
        SELECT DISTINCT customer, {sql.utc_date("arrived_at", "week")} AS week FROM event_log WHERE customer NOTNULL),
    cohorts AS (
        SELECT customer, min(week) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM weeks GROUP BY customer)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active, cohort_size,
        count(*) / cohort_size AS retention
    FROM weeks JOIN cohorts USING (customer) GROUP BY 1, 2, 4
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per type and day, and use them to estimate distinct customers by day, week and month."""
    path = Workspace(spark).path("customer_sketches")
    daily_sketches = sketches.daily_customer_sketches(event_log(spark, data_dir))
    daily_sketches.write.parquet(path)
    return sketches.estimate_distinct_customers(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_attribute_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric attribute's monthly median and tail percentiles, which sum/min/max can't provide."""
    return sketches.monthly_percentiles(event_log(spark, data_dir))


def approx_heavy_series(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the heavy-hitter count series in the event stream using a fixed-size summary.

    Counts are underestimated by less than 0.025% of all events, so by default every series with a
    share of at least 0.2% is returned, and none below 0.15%.
    """
    workspace = Workspace(spark)
    summary = workspace.table("series_summary")
    run_series_summary(
        stream_input(spark, data_dir, "event_log"),
        summary,
        Run(workspace.checkpoint("series_summary")),
    )
    return sketches.find_heavy_hitters(summary.full_scan(), min_share)
