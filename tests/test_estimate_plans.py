"""Test plans that produce estimates against exact results and their documented error bounds."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from minutebook.plans import event_reports, series_reports
from tests.support import model
from tests.support.awkward_data import write_table
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    read_input_rows,
    collect_rows,
    collect_sorted_tuples,
)

FORECAST_START = date(2024, 12, 23)


def finite_count_rows(data_dir):
    rows = read_input_rows(data_dir, "intervals_minutes")
    return [
        row
        for row in rows
        if row["name"].endswith(".count") and math.isfinite(row["value"])
    ]


def test_distinct_customers_are_within_five_percent(spark, data_dir):
    seen = set()
    for event in read_input_rows(data_dir, "event_log"):
        day = event["event_ts"].date()
        periods = {
            "DAY": day,
            "ISOWEEK": day - timedelta(day.weekday()),
            "MONTH": day.replace(day=1),
        }
        seen |= {
            (event["type"], *period, event["customer"]) for period in periods.items()
        }
    exact_counts = Counter(key[:3] for key in seen if key[3] is not None)
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            event_reports.approx_distinct_customers(spark, data_dir)
        )
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        n >= 1 and abs(n - exact_counts[key]) <= max(1, 0.05 * exact_counts[key])
        for key, n in estimates.items()
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    observations = (
        (
            event["type"],
            attr["key"],
            event["event_ts"].date().replace(day=1),
            float(attr[f"{kind}_value"]),
        )
        for event in read_input_rows(data_dir, "event_log")
        for attr in event["attributes"]
        if (kind := model.get_attribute_kind(attr)) in ("int", "float", "duration")
    )
    groups = model.group_by(
        (obs for obs in observations if not math.isnan(obs[3])), lambda obs: obs[:3]
    )
    rows = collect_rows(event_reports.approx_attribute_percentiles(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        values = np.array(
            [obs[3] for obs in groups[row["type"], row["key"], row["month"]]]
        )
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row["p50"] <= row["p95"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.005 and (
                values <= row[name]
            ).mean() >= quantile - 0.005


def test_heavy_hitters_include_frequent_series_and_exclude_rare_series(spark, data_dir):
    events = read_input_rows(data_dir, "event_log")
    exact_counts = Counter(
        ".".join(p for p in (e["type"], e["customer"], "count") if p is not None)
        for e in events
    )
    rows = collect_rows(event_reports.approx_heavy_series(spark, data_dir))
    total = len(events)
    assert {name for name, n in exact_counts.items() if n >= 0.002 * total} <= {
        row["name"] for row in rows
    }
    for row in rows:
        assert row["total"] == total and exact_counts[row["name"]] >= 0.001 * total
        assert abs(row["events"] - exact_counts[row["name"]]) <= 0.0005 * total


def test_forecast_reports_actuals_and_the_weekday_baseline(spark, data_dir):
    totals = Counter()
    for row in finite_count_rows(data_dir):
        totals[row["name"], (row["interval_ts"].date() - FORECAST_START).days] += row[
            "value"
        ]
    expected = (
        {
            "name": name,
            "day": FORECAST_START + timedelta(days_ahead),
            "actual": float(totals[name, days_ahead]),
            "baseline": sum(
                totals[name, days_ahead % 7 - 7 * weeks] for weeks in (1, 2, 3, 4)
            )
            / 4,
        }
        for name in {name for name, offset in totals if offset < 0}
        for days_ahead in range(14)
    )
    rows = collect_rows(series_reports.forecast_daily_counts(spark, data_dir))
    assert all(0 <= row.pop("forecast") < math.inf for row in rows)
    assert_same_rows(rows, expected)


def test_forecast_beats_baseline_on_holdout_without_data_leakage(
    spark, sample_dir, tmp_path
):
    forecast_df = series_reports.forecast_daily_counts(spark, sample_dir)
    rows = collect_rows(forecast_df)
    squared_errors = {
        name: sum((row[name] - row["actual"]) ** 2 for row in rows)
        for name in ("forecast", "baseline")
    }
    assert squared_errors["forecast"] < squared_errors["baseline"]

    training_rows = [
        row
        for row in finite_count_rows(sample_dir)
        if row["interval_ts"].date() < FORECAST_START
    ]
    write_table(tmp_path, "intervals_minutes", training_rows)
    assert_same_rows(
        series_reports.forecast_daily_counts(spark, str(tmp_path)).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_daily_profile_clustering_converges_and_is_deterministic(spark, data_dir):
    rows = collect_rows(series_reports.cluster_daily_rhythms(spark, data_dir))
    rows_by_series = model.group_by(
        (row for row in finite_count_rows(data_dir) if row["value"] > 0),
        lambda row: row["name"],
    )
    assert sorted(row["name"] for row in rows) == sorted(rows_by_series)
    hourly_totals = np.zeros((len(rows), 24))
    for totals, row in zip(hourly_totals, rows, strict=True):
        for partial_row in rows_by_series[row["name"]]:
            totals[partial_row["interval_ts"].hour] += partial_row["value"]

    profiles = hourly_totals / hourly_totals.sum(axis=1, keepdims=True)
    labels = np.array([row["cluster"] for row in rows])
    assert set(labels) == {0, 1, 2}
    distances = np.stack(
        [
            ((profiles - profiles[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(3)
        ]
    )
    assert [row["distance"] for row in rows] == pytest.approx(
        distances[labels, np.arange(len(rows))], abs=1e-9
    )
    assert [row["distance"] for row in rows] == pytest.approx(
        distances.min(axis=0), abs=1e-9
    )
    assert [row["total"] for row in rows] == pytest.approx(hourly_totals.sum(axis=1))
    assert [row["peak_hour"] for row in rows] == list(hourly_totals.argmax(axis=1))
    assert_same_rows(series_reports.cluster_daily_rhythms(spark, data_dir), rows)


@pytest.mark.parametrize(
    ("hours", "clusters"), [([1, 1, 1, 1], 1), ([1, 1, 2, 2], 2), ([1, 2, 3, 3], 3)]
)
def test_cluster_count_matches_distinct_profiles_up_to_three(
    spark, tmp_path, hours, clusters
):
    rows = [
        (
            f"s{n}.count",
            parse_utc(f"2024-01-01T0{hour}:00"),
            0,
            n + 1.0,
            parse_utc("2024-01-02"),
        )
        for n, hour in enumerate(hours)
    ]
    write_table(tmp_path, "intervals_minutes", rows)
    result = collect_rows(series_reports.cluster_daily_rhythms(spark, str(tmp_path)))
    assert {(row["cluster"], row["distance"]) for row in result} == {
        (n, 0.0) for n in range(clusters)
    }
