"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from itertools import count

import pytest

from minutebook import schemas
from minutebook.operators.rollup_audits import reconcile_counts
from minutebook.plans import (
    end_to_end,
    event_reports,
    interval_tables,
    series_reports,
    serving,
)
from tests.support.awkward_data import write_table
from tests.support.frames import parse_utc, make_df, collect_sorted_tuples
from tests.support.protos import attribute

MONDAY = parse_utc("2024-12-02")
TICK, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)

_id_counter = count()


def event(
    after, kind="view", customer="c", event_id=None, delay=timedelta(0), session=None
):
    attributes = [attribute("session", string_value=session)] if session else []
    event_ts = MONDAY + after
    return (
        event_id or f"e{next(_id_counter):05}",
        kind,
        "web",
        customer,
        event_ts,
        attributes,
        event_ts + delay,
    )


def point(after, value, name="a.count", written=MONDAY):
    return name, MONDAY + after, next(_id_counter), float(value), written


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(plan, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return collect_sorted_tuples(plan(spark, str(tmp_path)))

    return run_plan


def test_gap_of_exactly_thirty_minutes_continues_session(result):
    events = [
        event(0 * MINUTE, "b", event_id="2"),
        event(0 * MINUTE, "z", event_id="1"),
        event(30 * MINUTE, "b"),
    ]
    events += [
        event(HOUR + TICK),
        event(45 * MINUTE, customer=None),
        event(45 * MINUTE, event_id="1"),
    ]
    second_session_ts = MONDAY + HOUR + TICK
    assert result(event_reports.customer_sessions, event_log=events) == [
        ("c", "web", MONDAY, MONDAY + 30 * MINUTE, 3, 2, "z"),
        ("c", "web", second_session_ts, second_session_ts, 1, 1, "view"),
    ]


def test_funnel_counts_payment_only_within_one_hour_and_after_cart_add(result):
    sessions = {
        "in time": (MINUTE, HOUR),
        "late": (MINUTE, HOUR + TICK),
        "tied": (HOUR, HOUR),
        "early": (0 * TICK, TICK),
    }
    events = [
        event(offset, event_type, session=name)
        for name, offsets in sessions.items()
        for event_type, offset in zip(
            ("page_view", "cart_add", "order_paid"), (0 * TICK, *offsets), strict=True
        )
    ]
    assert result(event_reports.order_funnel, event_log=events) == [
        ("web", MONDAY.date(), 4, 3, 1, 0.25)
    ]


def test_cohorts_are_grouped_by_arrival_week(result):
    events = [
        event(-900 * DAY, delay=900 * DAY),
        event(14 * DAY),
        event(7 * DAY - TICK, customer=""),
    ]
    assert result(
        event_reports.customer_cohorts, event_log=[*events, event(-TICK, customer=None)]
    ) == [
        (MONDAY.date(), 0, 2, 2, 1.0),
        (MONDAY.date(), 2, 1, 2, 0.5),
    ]


def test_totals_distinguish_null_customer_from_empty_string(result):
    events = [
        event(DAY, customer=None, event_id="x"),
        event(2 * DAY, customer="", event_id="x"),
        event(DAY, customer=""),
    ]
    assert [
        row[1:] for row in result(event_reports.traffic_totals, event_log=events)
    ] == [
        (0, None, None, None, 3, 2, 1),
        (1, "view", None, None, 3, 2, 1),
        (2, "view", "web", None, 3, 2, 1),
        (3, "view", "web", None, 1, 1, 0),
        (3, "view", "web", "", 2, 2, 1),
    ]


def test_top_customers_breaks_ties_by_code_point_and_computes_share_of_all_events(
    result,
):
    events = [
        event(DAY, customer=customer)
        for customer in [*"abcdefghi", "Z", "z", "z", None, None, None, None]
    ]
    tied_rows = [
        (rank, customer, 1, 1 / 16) for rank, customer in enumerate("Zabcdefgh", 2)
    ]
    assert [
        row[2:] for row in result(event_reports.top_customers, event_log=events)
    ] == [(1, "z", 2, 1 / 8), *tied_rows]


def test_inactivity_gap_of_exactly_72_hours_is_not_reported(result):
    rows = [
        point(offset, 0)
        for offset in (
            MINUTE / 2,
            72 * HOUR + MINUTE - TICK,
            144 * HOUR + MINUTE,
            35 * DAY,
        )
    ]
    last_active_ts = MONDAY + 144 * HOUR + MINUTE
    assert result(series_reports.series_silences, intervals_minutes=rows) == [
        ("a.count", MONDAY + 72 * HOUR, last_active_ts, 72 * 60 + 1),
        ("a.count", last_active_ts, None, 29 * 1440 - 1),
    ]


def test_anomalies_exclude_score_of_exactly_six_and_small_groups(result):
    weekday_rows = [
        point(n * MINUTE, value)
        for n, value in enumerate([8, 8, 8, 10, 10, 12, 12, 14, 29, 32])
    ]
    weekend_rows = [
        point(5 * DAY + n * MINUTE, value)
        for n, value in enumerate([1] * 8 + [500, "nan"])
    ]
    anomalies = result(
        series_reports.count_anomalies, intervals_minutes=weekday_rows + weekend_rows
    )
    assert anomalies == [("a.count", MONDAY + 9 * MINUTE, 32.0, 11.0, 3.0, 7.0)]


def test_clipping_iterates_until_no_outliers_remain(result):
    rows = [
        point(n * MINUTE, value) for n, value in enumerate([4, 6] * 10 + [100, 10_000])
    ]
    (baseline,) = result(series_reports.clipped_baselines, intervals_minutes=rows)
    assert baseline == ("a.count", 22, 20, 2, pytest.approx(5), pytest.approx(1))


def test_smoothing_treats_missing_days_as_zero(result):
    first_day, third_day = result(
        series_reports.smooth_daily_counts,
        intervals_minutes=[point(HOUR, 10), point(2 * DAY, 20)],
    )
    # The missing second day has level 7 and trend -0.3.
    assert first_day[2:] == (10, 10, 0)
    assert third_day[1:] == (
        date(2024, 12, 4),
        20,
        pytest.approx(10.69),
        pytest.approx(0.099),
    )


def test_cached_response_expires_at_exactly_one_day_and_excludes_later_writes(result):
    first_request_ts = MONDAY + 20 * DAY
    offsets = [0 * TICK, 0 * TICK, HOUR, DAY - TICK, DAY, DAY + HOUR]
    requests = [
        (
            request_id,
            first_request_ts + offset,
            "a.count",
            MONDAY,
            MONDAY + HOUR,
            "UTC",
            "HOUR",
            "NONE",
            request_id == 5,
        )
        for request_id, offset in enumerate(offsets)
    ]
    read_ts = first_request_ts - MINUTE
    rows = [
        point(HOUR, 1, written=read_ts + offset)
        for offset in (0 * TICK, HOUR, HOUR, HOUR + TICK, DAY)
    ]
    rows.append(point(HOUR + TICK, 1, written=read_ts + MINUTE))
    expiry = first_request_ts + DAY
    assert result(
        serving.stream_cache_outcomes,
        interval_requests=requests,
        intervals_minutes=rows,
    ) == [
        (0, "miss", 0, expiry),
        *((request_id, "hit", 0, expiry) for request_id in (1, 2, 3)),
        (4, "miss", 4, expiry + DAY),
        (5, "bypass", None, None),
    ]
    assert result(serving.stale_cached_answers) == [
        (2, 0, 2, read_ts + HOUR),
        (3, 0, 3, read_ts + HOUR),
    ]
    assert [row[2:] for row in result(serving.answer_store_report)] == [
        (4, 4, 3, 1, 0.75),
        (2, 1, 0, 1, 0.0),
    ]


def test_series_is_listed_from_exactly_one_minute_after_first_insert(result):
    rows = [point(DAY, 1, "a_.min", insert_ts) for insert_ts in (MONDAY + DAY, MONDAY)]
    rows.append(point(DAY, 1, "ab.count", MONDAY + 3 * HOUR))
    cases = [("a_", MINUTE - TICK), ("a_", MINUTE), ("a_", DAY), ("", DAY)]
    requests = [
        (request_id, MONDAY + offset, prefix)
        for request_id, (prefix, offset) in enumerate(cases)
    ]
    summaries = result(
        interval_tables.series_directory,
        intervals_minutes=rows,
        listing_requests=requests,
    )
    assert [row[2:] for row in summaries] == [
        (0, 0, 0, None, None, None),
        *[(0, 1, 0, "a_.min", "a_.min", MONDAY)] * 2,
        (1, 1, 0, "a_.min", "ab.count", MONDAY + 3 * HOUR),
    ]


def test_reconciliation_returns_correction_for_each_mismatch_type(spark):
    events = [event(minute * MINUTE) for minute in (0, 2, 2, 3, 4)] + [
        event(4 * MINUTE, event_id="twice")
    ] * 2
    stored_rows = [
        point(minute * MINUTE + TICK, 1) for minute in (1, 2, 3, 3, 4, 4)
    ] + [point(DAY, 9, "view.c.n.sum")]
    rows = [
        ("view.c.count", *row[1:]) if row[0] == "a.count" else row
        for row in stored_rows
    ]
    mismatches_df = reconcile_counts(
        make_df(spark, rows, schemas.INTERVAL_ROW),
        make_df(spark, events, schemas.LOGGED_EVENT),
    )
    expected = [
        (0, 1, "missing", 1),
        (1, 0, "orphan", -1),
        (1, 2, "short", 1),
        (2, 1, "excess", -1),
    ]
    assert [row[2:] for row in collect_sorted_tuples(mismatches_df)] == expected


def test_properties_are_ignored_unless_single_json_object(result):
    props = [
        '{"k":1}',
        ' {"k":2} ',
        '{"k":4},"x":2',
        '{"k":8}]',
        '{"k":16},"y":true}',
        '[{"k":32}]',
        '{"k":64} x',
    ]
    rows = [
        (n, MONDAY.replace(tzinfo=None), None, "error", None, text)
        for n, text in enumerate([*props, "", None])
    ]
    series_rows = result(end_to_end.import_activity_series, events=rows)
    assert [(name, value) for name, _, value in series_rows] == [
        ("error.count", 9.0),
        ("error.k.sum", 3.0),
    ]
