"""Unit tests for column functions, using hand-picked values."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql import functions as F

from minutebook.functions import attributes, instants, rules
from minutebook.functions.calendar import (
    interval_start,
    zone_names,
    format_local_timestamp,
)
from minutebook.functions.literals import is_in_values
from minutebook.operators.intervals import QUARTERS_ALIGN_SINCE
from minutebook.schemas import EVENT, STRING, optional, record
from tests.support.frames import parse_utc, make_df, collect_rows
from tests.support.protos import attribute, event, parts


def evaluate_columns(spark, *columns):
    (row,) = collect_rows(
        spark.range(1).select(
            *(column.alias(f"c{n}") for n, column in enumerate(columns))
        )
    )
    return list(row.values())


def test_rules_apply_in_order(spark):
    valid_attr = attribute("a", int_value=0)
    invalid_ts_attr = attribute("t", timestamp_value=parts(-(2**63)))
    unset_attr = attribute("u")
    cases = [
        (None, "e1", "invalid protobuf"),
        (event(id="\t\u2003\x1c", type=""), None, "blank event id"),
        (event(type=""), None, "event id/attribute mismatch"),
        (event(), "E1", "event id/attribute mismatch"),
        (event(type=" ", source=""), "e1", "blank event type"),
        (event(source="\n", timestamp=None), "e1", "blank event source"),
        (event(timestamp=None, attributes=[]), "e1", "invalid event timestamp"),
        (event(timestamp=parts(2**63 - 1)), "e1", "invalid event timestamp"),
        (event(timestamp=parts(0, 10**9)), "e1", "invalid event timestamp"),
        (event(attributes=[]), "e1", "no event attributes"),
        (
            event(attributes=[valid_attr, attribute(""), invalid_ts_attr]),
            "e1",
            "blank attribute key",
        ),
        (
            event(attributes=[valid_attr, unset_attr, invalid_ts_attr]),
            "e1",
            "blank value for attribute u",
        ),
        (
            event(attributes=[valid_attr, invalid_ts_attr, attribute("")]),
            "e1",
            "invalid timestamp value for attribute t",
        ),
        (
            event(
                type="\xa0",
                customer=" ",
                attributes=[attribute("d", duration_value=parts(2**62))],
            ),
            "e1",
            None,
        ),
    ]
    df = make_df(
        spark,
        cases,
        record(
            optional("event", EVENT),
            optional("id", STRING),
            optional("expected", STRING),
        ),
    )
    first_violation = rules.first_violation(F.col("event"), F.col("id"))
    first_listed_violation = F.get(rules.all_violations(F.col("event"), F.col("id")), 0)
    for expected, *actual in df.select(
        "expected", first_violation, first_listed_violation
    ).collect():
        assert actual == [expected, expected]


@pytest.mark.parametrize(
    ("zone", "granularity", "moment", "start"),
    [
        ("UTC", "MINUTE", "1969-12-31T23:59:59.5", "1969-12-31T23:59"),
        ("America/Denver", "HOUR", "2020-11-01T07:30", "2020-11-01T07:00"),
        ("America/Denver", "HOUR", "2020-11-01T08:30", "2020-11-01T08:00"),
        ("Asia/Kolkata", "HOUR", "2020-10-30T19:40:22", "2020-10-30T19:30"),
        ("America/Sao_Paulo", "DAY", "2018-11-04T12:00", "2018-11-04T03:00"),
        ("America/Havana", "DAY", "2024-11-03T12:00", "2024-11-03T04:00"),
        ("UTC", "WEEK", "2021-01-03T12:00", "2021-01-03"),
        ("UTC", "ISOWEEK", "2021-01-03T12:00", "2020-12-28"),
        ("Asia/Kolkata", "MONTH", "2024-06-30T18:30", "2024-06-30T18:30"),
        ("America/Denver", "QUARTER", "2024-12-01", "2024-10-01T06:00"),
        ("UTC", "YEAR", "2021-01-03T12:00", "2021-01-01"),
        ("UTC", "ISOYEAR", "2021-01-03T12:00", "2019-12-30"),
    ],
)
def test_interval_starts(spark, zone, granularity, moment, start):
    assert evaluate_columns(
        spark,
        interval_start(
            instants.as_timestamp_column(parse_utc(moment)), zone, granularity
        ),
    ) == [parse_utc(start)]


def test_local_timestamps_include_utc_offset(spark):
    cases = [
        (1730617200, "America/Denver"),
        (1730620800, "America/Denver"),
        (0, "UTC"),
        (0, "Africa/Monrovia"),
    ]
    expected = [
        datetime.fromtimestamp(seconds, ZoneInfo(zone)).isoformat()
        for seconds, zone in cases
    ]
    assert (
        evaluate_columns(
            spark,
            *(format_local_timestamp(F.lit(seconds), zone) for seconds, zone in cases),
        )
        == expected
    )


def test_zone_names_are_exact_iana_names(spark):
    assert (
        {"UTC", "US/Mountain", "Etc/GMT+5", "EST"}
        <= zone_names()
        <= available_timezones()
    )


def test_zone_offsets_are_quarter_hour_aligned_after_cutoff():
    sample_times = [QUARTERS_ALIGN_SINCE + timedelta(days=30 * n) for n in range(300)]
    offsets = {
        ts.astimezone(zone).utcoffset()
        for zone in map(ZoneInfo, available_timezones())
        for ts in sample_times
    }
    assert not any(offset % timedelta(minutes=15) for offset in offsets)


def test_formats_timestamps_and_durations(spark):
    def make_time_parts(seconds, nanos):
        return instants.build_time_parts(F.lit(seconds), F.lit(nanos))

    timestamps = [
        make_time_parts(-62135596800, 0),
        make_time_parts(-1, 120000000),
        make_time_parts(61, 1000),
        make_time_parts(253402300799, 999999999),
    ]
    assert evaluate_columns(
        spark,
        *map(instants.rfc3339, timestamps),
        instants.format_duration(make_time_parts(0, -5000000)),
    ) == [
        "0001-01-01T00:00:00Z",
        "1969-12-31T23:59:59.120Z",
        "1970-01-01T00:01:01.000001Z",
        "9999-12-31T23:59:59.999999999Z",
        "-0.005s",
    ]


def test_durations_truncate_toward_zero_and_are_null_on_int64_overflow(spark):
    cases = {
        (-1, -1999): -1000001,
        (1, -1): 999999,
        (9223372036854, 775807999): 2**63 - 1,
        (9223372036854, 775808000): None,
    }
    columns = (
        instants.parts_to_micros(
            instants.build_time_parts(F.lit(seconds), F.lit(nanos))
        )
        for seconds, nanos in cases
    )
    assert evaluate_columns(spark, *columns) == list(cases.values())


def test_builds_typed_attributes_from_scalar_columns(spark):
    cases = [
        ("int", F.lit(7), 7),
        ("bytes", F.lit("é"), "é".encode()),
        (
            "timestamp",
            instants.as_timestamp_column(datetime.fromtimestamp(-1.5, UTC)),
            parts(-2, 500000000),
        ),
        ("duration", F.lit(-1500000), parts(-1, -500000000)),
    ]
    actual = evaluate_columns(
        spark,
        *(attributes.build_attribute("k", kind, column) for kind, column, _ in cases),
    )
    assert actual == [
        attribute("k", **{f"{kind}_value": value}) for kind, _, value in cases
    ]
    with pytest.raises(ValueError, match="unknown attribute kind"):
        attributes.build_attribute("k", "decimal", F.lit(1))


def test_is_in_values_handles_special_characters_and_empty_list(spark):
    values = ["", "it's", "back\\slash", "${env:HOME}", "é\n"]
    df = make_df(
        spark,
        [(text,) for text in [*values, "other"]],
        record(optional("name", STRING)),
    )
    assert [
        name for (name,) in df.filter(is_in_values("name", values)).collect()
    ] == values
    assert df.filter(is_in_values("name", [])).isEmpty()
