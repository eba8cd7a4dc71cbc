"""DuckDB SQL fragments shared across plans."""

from __future__ import annotations

SERIES_FUNCTION = "CASE WHEN suffix(name, '.min') THEN 'MIN' WHEN suffix(name, '.max') THEN 'MAX' ELSE 'SUM' END"
BLANK_PATTERN = r"'[\t-\r\x1c- \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*'"
COUNT_SERIES_NAME = "concat_ws('.', type, customer, 'count')"
NUMERIC_VALUE = (
    "coalesce(entry.int_value::DOUBLE, entry.float_value, entry.duration_value::DOUBLE)"
)
FIRST_ARRIVALS = "(SELECT * FROM event_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at) = 1)"


def merged(value: str = "value") -> str:
    """Return SQL that aggregates ``value`` with the series' aggregate function."""
    return f"CASE {SERIES_FUNCTION} WHEN 'MIN' THEN min({value}) WHEN 'MAX' THEN max({value}) ELSE sum({value}) END"


def floored(ts: str, unit: str = "minute") -> str:
    """Return SQL that truncates ``ts`` to ``unit`` in UTC."""
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {ts}))::TIMESTAMP)"


def utc_date(ts: str, unit: str = "day") -> str:
    """Return SQL for the start date of the UTC ``unit`` containing ``ts``."""
    return f"date_trunc('{unit}', timezone('UTC', {ts}))::DATE"


def message_attribute(key: str) -> str:
    """Return SQL that looks up a message attribute's value by ``key``."""
    return f"list_filter(attributes, lambda entry: entry.key = '{key}')[1].value"


def interval_start(ts: str) -> str:
    """Return SQL that truncates ``ts`` to its interval start, using the ``granularity`` and ``time_zone`` columns."""
    local_ts = f"timezone(time_zone, {ts})"
    local_start = f"""CASE granularity
        WHEN 'WEEK' THEN {local_ts}::DATE - dayofweek({local_ts})::INT
        WHEN 'ISOWEEK' THEN date_trunc('week', {local_ts})
        ELSE date_trunc(lower(granularity), {local_ts}) END::TIMESTAMP"""
    # When a DST transition makes midnight ambiguous, DuckDB resolves it to the later instant.
    hour_before = f"timezone(time_zone, {local_start}) - INTERVAL 1 HOUR"
    return f"""CASE granularity
        WHEN 'MINUTE' THEN {floored(ts)}
        WHEN 'HOUR' THEN {ts} - ({local_ts} - date_trunc('hour', {local_ts}))
        ELSE if(timezone(time_zone, {hour_before}) = {local_start}, {hour_before}, timezone(time_zone, {local_start}))
        END"""


SPEC_ITEMS = """(
    SELECT spec_name, position::INT AS position, item, fields[1] AS type, fields[2] AS function,
        array_to_string(fields[3:], ':') AS attribute, len(fields) < 3 OR fields[2] NOT IN ('sum', 'min', 'max') AS bad
    FROM (SELECT *, string_split(item, ':') AS fields
          FROM rollup_specs, unnest(string_split(spec, ',')) WITH ORDINALITY AS items(item, position)
          WHERE spec <> ''))"""


def rules(spec_name: str) -> str:
    """Return a subquery that selects the distinct rules of a spec."""
    return f"(SELECT DISTINCT type, function, attribute FROM {SPEC_ITEMS} WHERE spec_name = '{spec_name}')"


def rule_measurements(events: str, rule_table: str) -> str:
    """Return a subquery with the series ``name``, ``measure`` and ``value`` for each event and matching rule."""
    return f"""(
        SELECT concat_ws('.', type, customer, attribute, function) AS name, type, customer, event_ts, arrived_at,
            attribute || '.' || function AS measure, {NUMERIC_VALUE} AS value
        FROM (SELECT *, unnest(attributes) AS entry FROM {events}) JOIN {rule_table} USING (type)
        WHERE entry.key = attribute AND {NUMERIC_VALUE} IS NOT NULL)"""


def live_measurements(events: str) -> str:
    """Return the ``rule_measurements`` subquery for the live spec, plus one count measurement per event."""
    return f"""({rule_measurements(events, rules("live"))}
        UNION ALL SELECT {COUNT_SERIES_NAME}, type, customer, event_ts, arrived_at, 'count', 1 FROM {events})"""


MERGED_MINUTES = f"""(
    SELECT name, {floored("interval_ts")} AS interval_ts, {merged()} AS value,
        max(insert_ts) AS insert_ts, count(*) AS partial_rows
    FROM intervals_minutes GROUP BY 1, 2)"""

DAILY_TOTALS = f"""(
    SELECT name, {utc_date("interval_ts")} AS day, sum(value) AS total FROM intervals_minutes GROUP BY 1, 2)"""
DAILY_COUNTS = f"(SELECT * FROM {DAILY_TOTALS} WHERE suffix(name, '.count'))"
