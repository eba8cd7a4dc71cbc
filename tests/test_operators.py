"""Unit tests for operators: idempotency, input validation, and code paths used only for very large groups."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from minutebook import schemas
from minutebook.operators import (
    cache_outcomes,
    event_upkeep,
    intervals,
    lookup,
    outliers,
    series_upkeep,
)
from minutebook.operators.requests import (
    AGGREGATE_FUNCTIONS,
    filter_accepted,
    validate_requests,
)
from minutebook.operators.rollup import backfill, rollup
from minutebook.operators.selection import value_at_rank
from minutebook.operators.specs import Rule, parse_spec
from minutebook.plans import series_reports, serving
from minutebook.schemas import LONG, STRING, optional, record
from minutebook.sources.dataset import read_input
from minutebook.sources.loads import Load
from minutebook.sources.topic import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import model
from tests.support.awkward_data import GRANULARITIES, TIME_ZONES, write_table
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    make_df,
    read_input_rows,
    collect_rows,
    query_duckdb,
    collect_sorted_tuples,
)
from tests.support.protos import attribute


@pytest.fixture
def awkward(spark, awkward_dir):
    return lambda table: read_input(spark, awkward_dir, table)


def test_parse_spec_deduplicates_rules_and_preserves_whitespace():
    assert parse_spec("") == []
    assert parse_spec("a:sum:b:c, a:min:,a:sum:b:c") == [
        Rule("a", "sum", "b:c"),
        Rule(" a", "min", ""),
    ]


@pytest.mark.parametrize("item", ["a:sum", "a:SUM:b", "a:avg:b", "", " "])
def test_parse_spec_raises_on_any_malformed_item(item):
    with pytest.raises(ValueError, match=f"^invalid rollup: {item}$"):
        parse_spec(f"a:max:b,{item}")


def test_rollup_matches_hand_computed_values(spark):
    def make_event_row(customer, time, **value):
        return (
            "id",
            "sale",
            "till",
            customer,
            parse_utc(f"2024-05-01T{time}"),
            [attribute("n", **value)],
        )

    events = [
        make_event_row(None, "09:00:00", int_value=4),
        make_event_row(None, "09:00:59.999999", duration_value=-1500000),
        make_event_row("", "09:00:30", int_value=2**53 + 1),
        make_event_row("c", "09:01:00", string_value="12"),
    ]
    rollup_df = rollup(
        make_df(spark, events, schemas.STORED_EVENT),
        parse_spec("sale:sum:n,sale:min:n,other:max:n"),
    )
    assert [
        (name, time.minute, value)
        for name, time, value in collect_sorted_tuples(rollup_df)
    ] == [
        ("sale..count", 0, 1.0),
        ("sale..n.min", 0, 2.0**53),
        ("sale..n.sum", 0, 2.0**53),
        ("sale.c.count", 1, 1.0),
        ("sale.count", 0, 2.0),
        ("sale.n.min", 0, -1500000.0),
        ("sale.n.sum", 0, -1499996.0),
    ]


def test_single_request_merges_partial_rows_before_averaging_and_ignores_last_minute_of_writes(
    spark, workspace
):
    def make_interval_row(minute, value, insert_time="10:05"):
        return (
            "t.count",
            parse_utc(f"2024-05-01T10:{minute}"),
            int(value),
            value,
            parse_utc(f"2024-05-01T{insert_time}"),
        )

    def query_series(function, **options):
        request = lookup.SeriesRequest(
            "t.count",
            parse_utc("2024-05-01T10:00"),
            parse_utc("2024-05-01T10:02"),
            "Asia/Kolkata",
            "HOUR",
            function,
            **options,
        )
        return collect_sorted_tuples(
            lookup.get_series_values(table, request, parse_utc("2024-05-01T10:06")),
            "local_start",
            "value",
        )

    table = workspace.table("intervals_minutes")
    table.append(
        make_df(
            spark,
            [
                make_interval_row("00", 1.0),
                make_interval_row("00", 3.0),
                make_interval_row("02", 6.0),
                make_interval_row("01", 9.0, "10:05:01"),
            ],
            schemas.INTERVAL_ROW,
        )
    )
    assert query_series("AVG") == [("2024-05-01T15:00:00+05:30", 5.0)]
    assert [
        query_series(function)[0][1] for function in ("NONE", "SUM", "MIN", "MAX")
    ] == [10.0, 10.0, 4.0, 6.0]
    assert query_series("SUM", end_inclusive=False)[0][1] == 4.0


def test_single_requests_match_batch_results(spark, workspace, awkward, awkward_dir):
    table = workspace.table("intervals_minutes")
    table.append(awkward("intervals_minutes"))
    batch_results = query_duckdb(awkward_dir, serving.INTERVAL_VALUES_SQL)
    answered_ids = {result["request_id"] for result in batch_results}
    rows = (
        row
        for row in read_input_rows(awkward_dir, "interval_requests")
        if row["request_id"] in answered_ids
    )
    for row in {
        (row["granularity"], row["aggregate_function"] == "NONE"): row for row in rows
    }.values():
        request = lookup.SeriesRequest(
            *(row[name] for name in cache_outcomes.REQUEST_KEY)
        )
        actual_df = lookup.get_series_values(table, request, row["requested_at"])
        expected = (
            result
            for result in batch_results
            if result["request_id"] == row["request_id"]
        )
        assert_same_rows(
            actual_df.select(
                F.lit(row["request_id"]).alias("request_id"), "interval_start", "value"
            ),
            expected,
        )


@pytest.mark.parametrize(
    ("fault", "reason"),
    [
        ({"end": None}, "missing bound"),
        ({"end": parse_utc("2024-01-01")}, "start must be before end"),
        ({"time_zone": "+02:00"}, "unknown time zone"),
        ({"granularity": "hour"}, "unrecognized granularity"),
        ({"aggregate_function": "MEDIAN"}, "unrecognized aggregate function"),
    ],
)
def test_malformed_single_request_raises_validation_error(spark, fault, reason):
    with pytest.raises(ValueError, match=f"^{reason}$"):
        lookup.SeriesRequest(
            **{
                "name": "t.count",
                "start": parse_utc("2024-01-01"),
                "end": parse_utc("2024-01-02"),
                **fault,
            }
        )


@pytest.mark.parametrize("per_series", [0, 1000], ids=["pieces", "broadcast"])
def test_half_open_intervals_match_reference_with_and_without_broadcast(
    spark, data_dir, monkeypatch, per_series
):
    monkeypatch.setattr(intervals, "MAX_BROADCAST_PER_SERIES", per_series)
    expected = query_duckdb(data_dir, serving.HALF_OPEN_VALUES_SQL)
    assert_same_rows(serving.interval_values_half_open(spark, data_dir), expected)


def test_answers_requests_with_hot_series_and_names_exceeding_pushdown_limit(
    awkward, awkward_dir, monkeypatch
):
    monkeypatch.setattr(intervals, "MAX_PUSHED_NAMES", 3)
    monkeypatch.setattr(intervals, "POPULAR_FROM", 50)
    monkeypatch.setattr(intervals, "REQUESTS_PER_LANE", 20)
    actual_df = intervals.answer_requests(
        awkward("intervals_minutes"),
        filter_accepted(validate_requests(awkward("interval_requests"))),
    )
    assert_same_rows(
        actual_df.drop("minutes"),
        query_duckdb(awkward_dir, serving.INTERVAL_VALUES_SQL),
    )


@pytest.mark.parametrize(
    "day",
    [
        "2024-11-03",
        "2024-10-05",
        "2024-04-06",
        "2024-09-08",
        "2024-12-31",
        "2010-11-07",
    ],
)
def test_point_in_time_reads_between_writes_around_dst_transitions(
    spark, tmp_path, monkeypatch, day
):
    rng, midnight = random.Random(day), parse_utc(day)

    def sample_timestamp(hours_before, hours_after, step_seconds):
        return midnight + timedelta(
            seconds=rng.randrange(
                -3600 * hours_before, 3600 * hours_after, step_seconds
            )
        )

    rows, requests = [], []
    for base_ts in [
        sample_timestamp(50, 50, rng.choice([60, 900])) for _ in range(1500)
    ]:
        insert_ts = base_ts + timedelta(hours=rng.choice([0, 0, 0, -2, 30]))
        for _ in range(rng.choice([1, 2, 6])):
            insert_ts += timedelta(minutes=rng.choice([0, 15, 45, 60, 75]))
            interval_ts, value = base_ts + timedelta(
                seconds=rng.choice([0, 0, 0, 20, 40])
            ), float(rng.randrange(-9, 30))
            rows += [
                (name, interval_ts, len(rows), value, insert_ts)
                for name in ("a.count", "a.x.min")
            ]
    for request_id in range(600):
        start, end = sorted(rng.choice(rows)[1] for _ in range(2))
        zones = [*TIME_ZONES, "America/St_Johns", "America/Havana"]
        query_options = map(
            rng.choice, (zones, [*GRANULARITIES, "HOUR", "DAY"], AGGREGATE_FUNCTIONS)
        )
        requested_at = sample_timestamp(0, 100, 900) + timedelta(minutes=1)
        requests.append(
            (
                request_id,
                requested_at,
                rng.choice(rows)[0],
                start,
                end,
                *query_options,
                False,
            )
        )
    write_table(tmp_path, "intervals_minutes", rows)
    write_table(tmp_path, "interval_requests", requests)
    expected = query_duckdb(tmp_path, serving.INTERVAL_VALUES_SQL)
    threshold_overrides = [
        ("MAX_BROADCAST_PER_SERIES", 1000),
        ("MAX_BROADCAST_PER_SERIES", 0),
        ("POPULAR_FROM", 0),
    ]
    for threshold_name, value in threshold_overrides:
        monkeypatch.setattr(intervals, threshold_name, value)
        assert_same_rows(serving.interval_values(spark, str(tmp_path)), expected)


def test_all_query_paths_bucket_by_minute_start_when_utc_offset_has_seconds(
    spark, workspace, monkeypatch
):
    # Monrovia was 44 minutes and 30 seconds behind UTC, so a local hour began between this row and its minute's start.
    table = workspace.table("intervals_minutes")
    table.append(
        make_df(
            spark,
            [("t", parse_utc("1969-06-01T10:44:40"), 0, 1.0, parse_utc("1970-01-01"))],
            schemas.INTERVAL_ROW,
        )
    )
    request_key = (
        "t",
        parse_utc("1969-06-01"),
        parse_utc("1969-06-02"),
        "Africa/Monrovia",
        "HOUR",
        "NONE",
    )
    requests_df = filter_accepted(
        validate_requests(
            make_df(
                spark,
                [(1, parse_utc("2024-01-01"), *request_key, False)],
                schemas.INTERVAL_REQUEST,
            )
        )
    )
    for broadcast_limit in (0, 1000):
        monkeypatch.setattr(intervals, "MAX_BROADCAST_PER_SERIES", broadcast_limit)
        assert collect_sorted_tuples(
            intervals.answer_requests(table, requests_df), "interval_start"
        ) == [(-18454530,)]
    assert collect_sorted_tuples(
        lookup.get_series_values(table, lookup.SeriesRequest(*request_key)),
        "interval_start",
    ) == [(-18454530,)]


def test_unpacked_responses_match_client_results(awkward):
    whole_seconds_filter = (
        "unix_micros(start_ts) % 1000000 = 0 AND unix_micros(end_ts) % 1000000 = 0"
    )
    intervals_df = awkward("intervals_minutes")
    requests_df = filter_accepted(
        validate_requests(awkward("interval_requests"))
    ).filter(whole_seconds_filter)
    unpacked = collect_rows(
        intervals.unpack_responses(
            intervals.pack_responses(
                requests_df, intervals.answer_requests(intervals_df, requests_df)
            )
        )
    )
    assert unpacked
    assert_same_rows(intervals.answer_for_clients(intervals_df, requests_df), unpacked)


def test_cache_outcomes_match_reference_for_hot_request_keys(awkward, awkward_dir):
    outcomes_df = cache_outcomes.add_cache_outcomes(
        filter_accepted(validate_requests(awkward("interval_requests"))), max_per_task=3
    )
    columns = ("request_id", "outcome", "stored_by")
    assert collect_sorted_tuples(outcomes_df, *columns) == collect_sorted_tuples(
        query_duckdb(awkward_dir, serving.CACHE_OUTCOMES_SQL), *columns
    )


def test_clipped_baselines_match_reference_for_large_series(awkward, awkward_dir):
    actual_df = outliers.compute_clipped_baselines(
        awkward("intervals_minutes"), max_per_task=20
    )
    assert_same_rows(
        actual_df, query_duckdb(awkward_dir, series_reports.CLIPPED_BASELINES_SQL)
    )


def test_value_at_rank_is_exact_across_multiple_passes(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randrange(-(2**61), 2**61) for _ in range(300)],
        "ties": [5] * 80 + [6] * 80,
        "one": [-1],
    }
    df = make_df(
        spark,
        [(name, v) for name in groups for v in groups[name]],
        record(optional("g", STRING), optional("v", LONG)),
    )
    target_ranks_df = df.groupBy("g").agg(
        F.count("*").alias("size"),
        F.min("v").alias("low"),
        F.max("v").alias("high"),
        F.expr("(count(*) + 1) div 2").alias("rank"),
    )
    expected = sorted(
        (name, sorted(values)[(len(values) - 1) // 2])
        for name, values in groups.items()
    )
    assert (
        collect_sorted_tuples(value_at_rank(df, target_ranks_df, ["g"], "v", buckets=4))
        == expected
    )


def run_and_assert_idempotent(table, job):
    """Run ``job`` twice, assert that the second run leaves the table's rows unchanged, and return them."""
    results = []
    for _ in range(2):
        job()
        results.append(collect_rows(table.full_scan().drop("insert_id", "insert_ts")))
    assert results[0]
    assert_same_rows(*results)
    return results[0]


def test_backfill_is_idempotent(workspace, awkward):
    table = workspace.table("intervals_minutes")
    run_and_assert_idempotent(
        table,
        lambda: backfill(
            awkward("event_log"), parse_spec("order_paid:sum:amount"), table
        ),
    )


def test_catch_up_is_idempotent(workspace, awkward):
    target = workspace.table("minute_values")
    source = workspace.table("intervals_minutes")
    source.append(awkward("intervals_minutes"))
    rows = run_and_assert_idempotent(
        target, lambda: series_upkeep.catch_up(target, source)
    )
    assert (
        sum(row["partial_rows"] for row in rows) == awkward("intervals_minutes").count()
    )


def test_rebuild_counts_is_atomic_and_idempotent(workspace, awkward):
    table = workspace.table("intervals_minutes")
    start = parse_utc("2024-11-01T06:00")
    table.append(awkward("intervals_minutes"))
    run_and_assert_idempotent(
        table,
        lambda: series_upkeep.rebuild_counts(
            table, awkward("event_log"), start, start + timedelta(days=2)
        ),
    )
    assert table.snapshot().version == 3
    with pytest.raises(ValueError, match="whole minutes"):
        series_upkeep.rebuild_counts(
            table, awkward("event_log"), start, start + timedelta(seconds=90)
        )


def test_compaction_merges_only_minutes_before_cutoff(spark, workspace):
    table = workspace.table("intervals_minutes")
    for insert_id in range(2):
        rows = [
            ("t.count", parse_utc(day), insert_id, 1.0, parse_utc(day))
            for day in ("2024-01-01", "2024-01-09")
        ]
        table.append(make_df(spark, rows, schemas.INTERVAL_ROW))

    series_upkeep.compact_in_place(table, parse_utc("2024-01-05"))
    assert table.snapshot().fragmented_days == []
    assert collect_sorted_tuples(table.full_scan(), "value") == [(1.0,), (1.0,), (2.0,)]
    run_and_assert_idempotent(
        table, lambda: series_upkeep.compact_in_place(table, parse_utc("2024-01-10"))
    )
    assert collect_sorted_tuples(table.full_scan(), "value") == [(2.0,), (2.0,)]
    assert table.snapshot().version == 4


def test_merge_backlog_is_idempotent_for_events_and_quarantine(workspace, awkward):
    events_table = workspace.table("events")
    invalid_table = workspace.table("invalid_messages")
    run_and_assert_idempotent(
        events_table,
        lambda: event_upkeep.merge_backlog(
            awkward("raw_messages"), events_table, invalid_table, Load("backlog")
        ),
    )
    assert invalid_table.snapshot().version == 1


def test_event_compaction_deduplicates_merges_files_and_is_idempotent(
    workspace, awkward, awkward_dir
):
    events_table = workspace.table("events")
    for source in ("web", "scheduler"):
        events_table.append(awkward("event_log").filter(F.col("source") == source))
    partition_stats = collect_rows(event_upkeep.compact_and_report(events_table))

    assert_same_rows(
        events_table.full_scan().drop("day"), model.first_arrivals(awkward_dir)
    )
    assert (
        sum(stats["rows_before"] for stats in partition_stats)
        == awkward("event_log").count()
    )
    assert all(
        stats["files_after"] == min(stats["rows_after"], 1) <= stats["files_before"]
        for stats in partition_stats
    )
    assert event_upkeep.compact_events(events_table) == []


def test_message_attributes_round_trip_through_kafka_headers(spark, awkward):
    assert isinstance(
        open_topic(spark, "kafka://broker.example:9092/events"), KafkaTopic
    )
    kafka_metadata = {
        "topic": F.lit("events"),
        "partition": F.lit(0),
        "offset": F.lit(12),
        "timestamp": F.current_timestamp(),
    }
    received_df = from_kafka_records(
        to_kafka_records(awkward("raw_messages")).withColumns(kafka_metadata)
    )
    assert received_df.dtypes == awkward("raw_messages").dtypes
    assert_same_rows(
        received_df.select("attributes", "payload"),
        awkward("raw_messages").select("attributes", "payload"),
    )
