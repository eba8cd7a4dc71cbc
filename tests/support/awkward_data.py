"""Generate a small test dataset made up mostly of edge cases. All data, including corrupt payloads, is synthetic."""

import math
import random
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql.types import TimestampNTZType

from minutebook import schemas
from minutebook.schemas import DOUBLE, LONG, STRING, optional, record
from minutebook.sources.dataset import INPUT_SCHEMAS
from tests.support import model, protos
from tests.support.frames import make_arrow_table, parse_utc
from tests.support.protos import attribute, parts

EVENT_TYPES = [
    "order_paid",
    "order_paid",
    "page_view",
    "cart_add",
    "api_call",
    "api_call.v2",
    "Order_Paid",
    "tür 🚪",
]
CUSTOMERS = [
    "big",
    "big",
    "big",
    None,
    "",
    "v2",
    "Zoë",
    "Zoe\u0308",
    "\uffee",
    "😀",
    'a"b\\u0041\n\x00\u2028',
]
FLOATS = [0.0, -0.0, 1.5, -2.25, 1e6, 7.0, 7.0, math.nan, math.inf, -math.inf]
TIME_ZONES = [
    "UTC",
    "America/Denver",
    "Asia/Kathmandu",
    "Australia/Lord_Howe",
    "America/Santiago",
    "Pacific/Kiritimati",
]
GRANULARITIES = [
    "MINUTE",
    "HOUR",
    "DAY",
    "WEEK",
    "ISOWEEK",
    "MONTH",
    "QUARTER",
    "YEAR",
    "ISOYEAR",
]
HIGH_VOLUME_SERIES = ["api_call.count", "a.b.amount.sum", "a.x.min", "a.x.max"]
SERIES = [
    *HIGH_VOLUME_SERIES,
    "a.b.count",
    "api_error.count",
    "api_call..count",
    "a.MIN",
    "100%_.count",
    "..sum",
    "a.sum",
    "",
]
ROLLUP_SPECS = {
    "live": "order_paid:sum:amount,order_paid:min:amount,order_paid:max:amount,api_call:sum:a:b,api_call:sum:a:b",
    "next": "order_paid:sum:amount,cart_add:max:quantity,tür 🚪:min:a:b",
    "counts_only": "",
    "odd_names": ":sum:,api_call:min:line\n,Order_Paid:max:gift",
    "two_faults": "a:sum:b,a:SUM:b,,a:sum",
}
ACTIVITY_SCHEMA = record(
    optional("event_id", LONG),
    optional("ts", TimestampNTZType()),
    optional("user_id", LONG),
    optional("event_type", STRING),
    optional("value", DOUBLE),
    optional("props", STRING),
)


def write_edge_case_dataset(folder, seed=7):
    rng = random.Random(seed)
    raw_messages = _generate_raw_messages(rng)
    tables = {
        "raw_messages": raw_messages,
        "topic_messages": _build_topic_messages(raw_messages),
        "invalid_messages": _generate_invalid_messages(rng, raw_messages),
        "event_log": _generate_event_log(rng),
        "event_drafts": _generate_drafts(rng),
        "intervals_minutes": _generate_series_rows(rng),
        "interval_requests": _generate_requests(rng),
        "listing_requests": _generate_listings(rng),
        "rollup_specs": list(ROLLUP_SPECS.items()),
        "subscriptions": [
            ("all", None, None, None, None),
            ("", "", None, "", True),
            ("a/b=c %", "api_call", "web", None, False),
            ("007", "tür 🚪", None, None, None),
            ("none", "%", None, None, None),
        ],
        "events": _generate_activity(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder, name, rows):
    pq.write_table(
        make_arrow_table(rows, INPUT_SCHEMAS.get(name, ACTIVITY_SCHEMA)),
        f"{folder}/{name}.parquet",
    )


def message(message_id, publish_time, payload, event_id=None):
    attributes = (
        None
        if event_id is None
        else [{"key": "via", "value": "x"}, {"key": "event.id", "value": event_id}]
    )
    return dict(
        zip(
            schemas.MESSAGE.names,
            (message_id, publish_time, attributes, payload),
            strict=True,
        )
    )


def _random_boundary_time(rng, start_iso, step, n_steps):
    """Return a random timestamp on a coarse grid, occasionally offset by 1 microsecond, so ties and boundary values are common."""
    return (
        parse_utc(start_iso)
        + step * rng.randrange(n_steps)
        + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    )


def _generate_attributes(rng, extra_values=()):
    timestamps = [
        parts(0),
        parts(-2, 500000001),
        parts(-62135596800),
        parts(253402300799, 999),
    ]
    values = [
        {"bool_value": False},
        {"int_value": rng.choice([0, -3, 12, 2**53 + 1])},
        {"float_value": rng.choice(FLOATS)},
        {"string_value": rng.choice(["", "12", *CUSTOMERS[5:]])},
        {"bytes_value": rng.choice([b"", b'\xff\x00"\\', bytes(range(200))])},
        {"timestamp_value": rng.choice(timestamps)},
        {
            "duration_value": rng.choice(
                [parts(0), parts(-1, -500000999), parts(0, -1000), parts(90, 5000000)]
            )
        },
        *extra_values,
    ]
    keys = rng.sample(
        ["amount", "quantity", "currency", "deliver_by", "gift", "a:b", "Größe"],
        rng.randrange(5),
    )
    return [attribute(key, **rng.choice(values)) for key in keys]


def _generate_raw_messages(rng):
    edge_case_overrides = [
        *(
            {name: blank}
            for name in ("id", "type", "source")
            for blank in ("", "\t\u2003\x1c", "\xa0")
        ),
        *(
            {"timestamp": timestamp}
            for timestamp in (
                None,
                parts(2**63 - 1),
                parts(5, -1),
                parts(-1, 999999999),
            )
        ),
        {
            "attributes": [
                attribute(" "),
                attribute("t", timestamp_value=parts(-(2**63))),
            ]
        },
        {
            "attributes": [
                attribute("k"),
                attribute("j", int_value=-(2**63)),
                attribute("k", int_value=1),
            ]
        },
        {
            "attributes": [
                attribute("far", duration_value=parts(2**62)),
                attribute("mix", duration_value=parts(1, -1)),
            ]
        },
    ]
    rows = []
    for i in range(400):
        timestamp = parts(
            1735689600 + rng.randrange(5) * 25200 + rng.randrange(90),
            rng.choice([0, 5000000, 7000, 9]),
        )
        fields = {
            "id": f"e{rng.randrange(300)}",
            "type": rng.choice(EVENT_TYPES),
            "source": rng.choice(["web", "app"]),
        }
        event = protos.event(
            **fields,
            customer=rng.choice(CUSTOMERS),
            timestamp=timestamp,
            attributes=_generate_attributes(rng),
        )
        binary = protos.to_binary(event)
        as_json = protos.to_json(event, preserving_proto_field_name=i % 2)
        mutated = protos.to_binary({**event, **rng.choice(edge_case_overrides)})
        corrupt = rng.choice(
            [
                b"",
                binary[:-1],
                as_json[:-1],
                as_json + b"}",
                binary + b"\x1a\x01\xff",
                b"[]",
            ]
        )
        payload = rng.choice(
            [
                binary,
                binary,
                binary + b"\x78\x01",
                as_json,
                as_json,
                mutated,
                mutated,
                corrupt,
            ]
        )
        event_id = rng.choice([event["id"]] * 12 + [None, "", " ", "other"])
        publish_time = _random_boundary_time(
            rng, "2025-01-01T23:00", timedelta(minutes=15), 80
        )
        rows += [message(f"m{i}", publish_time, payload, event_id)] * rng.choice(
            [1, 1, 1, 3]
        )
    return rows


def _build_topic_messages(raw_messages):
    rows = []
    for row in raw_messages:
        if (validated := model.judged(row)).error is None:
            fields = {
                name: validated.event[name]
                for name in ("id", "type", "source", "customer")
            }
            attributes = [
                {"key": f"event.{name}", "value": value}
                for name, value in fields.items()
                if value is not None
            ]
            rows.append({**row, "attributes": attributes})
    return [*rows, message("bare", parse_utc("2025-01-02T12:00"), b"\xff", "")]


def _generate_invalid_messages(rng, raw_messages):
    rows = []
    for validated in map(model.judged, raw_messages):
        if validated.error:
            received_at = validated.publish_time + timedelta(
                days=rng.choice([0, 0, -56, -57])
            )
            event_text = validated.event and ""
            rows.append(
                (
                    validated.message_id,
                    validated.payload,
                    validated.attributes or [],
                    received_at,
                    validated.error,
                    event_text,
                )
            )
    return [
        *rows,
        (
            "garbled",
            b"\xff",
            [],
            parse_utc("2024-11-07"),
            "event id/attribute mismatch",
            None,
        ),
    ]


def _generate_event_log(rng):
    rows_by_key = {}
    for _ in range(900):
        start_iso = rng.choice(
            ["2024-11-01T05:00", "2024-11-07T23:00", "2024-12-01T06:00"] * 4
            + ["1969-12-31T23:00", "2023-01-06T23:00"]
        )
        event_ts = _random_boundary_time(rng, start_iso, timedelta(minutes=30), 8)
        delay = rng.choice(
            [
                timedelta(seconds=s)
                for s in (-1, 0, 59, 60, 3600, 86400, 604800, 2e6 * rng.random())
            ]
        )
        session_attributes = [
            attribute(
                "session",
                string_value=rng.choice(
                    ["", *(start_iso + letter for letter in "abcdefgh")]
                ),
            )
        ]
        attributes = _generate_attributes(rng, [{}]) + session_attributes * rng.choice(
            [0, 1, 1, 1]
        )
        fields = {
            "id": f"e{rng.randrange(200, 1800)}",
            "type": rng.choice(EVENT_TYPES),
            "source": rng.choice(["web", "scheduler"]),
        }
        event = protos.event(
            **fields, customer=rng.choice(CUSTOMERS), attributes=attributes
        )
        rows_by_key[event["id"], event_ts + delay] = {
            **model.stored(event),
            "event_ts": event_ts,
            "arrived_at": event_ts + delay,
        }
    return [*rows_by_key.values(), *rng.sample(list(rows_by_key.values()), 30)]


def _generate_drafts(rng):
    column_choices = [
        ["web", "web", "", "\u3000"],
        [
            parse_utc("1969-12-31T23:59:59.999999"),
            parse_utc("2025-01-01"),
            parse_utc("2025-01-01T00:00:00.120900"),
        ],
        [*EVENT_TYPES, None, " "],
        CUSTOMERS,
        *(
            [None, None, None, *values]
            for values in ([False], [0, -(2**63)], [math.nan], ["", "é"], [b""])
        ),
        [None, None, None, parse_utc("1969-12-31T23:59:58.5"), parse_utc("1970-01-01")],
        [None, None, None, 0, -1500000, 2**63 - 1],
    ]
    return [(i, *map(rng.choice, column_choices)) for i in range(200)]


def _generate_series_rows(rng):
    # Sample around DST transitions, year boundaries and the Unix epoch, and densely over the request log's date range.
    start_times = [
        "1969-12-31T12:00",
        "2024-04-06T12:00",
        "2024-09-08",
        "2024-10-05T12:00",
        "2024-11-03T03:00",
        "2024-12-07",
    ]
    rows = []
    for i in range(6000):
        name = rng.choice(HIGH_VOLUME_SERIES * 4 + SERIES)
        interval_ts = rng.choice(
            [
                _random_boundary_time(
                    rng, rng.choice(start_times), timedelta(seconds=450), 100
                ),
                _random_boundary_time(rng, "2024-12-14", timedelta(minutes=135), 260),
            ]
        )
        delay = rng.choice(
            [timedelta(minutes=1)] * 6
            + [timedelta(hours=h) for h in (-30, 168, 192, 300, 24 * 50)]
        )
        value = (
            rng.choice(FLOATS)
            if rng.random() < 0.01
            else float(int(rng.lognormvariate(1, 1)))
        )
        rows.append((name, interval_ts, i, value, interval_ts + delay))
    constant_rows = [
        (
            "flat.count",
            parse_utc("2024-12-01") + timedelta(days=3 * day),
            0,
            0.1,
            parse_utc("2024-12-20"),
        )
        for day in range(7)
    ]
    return rows + constant_rows


def _generate_requests(rng):
    rows = []
    while len(rows) < 700:
        start = _random_boundary_time(
            rng,
            rng.choice(["1969-01-01", "2024-04-01", "2024-12-10", "2024-12-10"]),
            timedelta(hours=9),
            20,
        )
        end = _random_boundary_time(
            rng,
            rng.choice(["2024-12-14", "2024-12-14", "2024-12-30", "9000-01-01"]),
            timedelta(hours=9),
            20,
        )
        choices = (
            HIGH_VOLUME_SERIES * 4 + SERIES + ["unknown"],
            TIME_ZONES,
            GRANULARITIES,
            ["NONE", "SUM", "MIN", "MAX", "AVG"],
        )
        name, *query_options = map(rng.choice, choices)
        fields = [name, start, end, *query_options]
        if rng.random() < 0.15:
            field_index, invalid_value = rng.choice(
                [
                    (1, None),
                    (2, None),
                    (2, start),
                    (3, "+02:00"),
                    (3, "utc"),
                    (4, "day"),
                    (5, ""),
                ]
            )
            fields[field_index] = invalid_value
        for _ in range(rng.choice([1, 1, 1, 2, 12])):
            rows.append(
                (
                    len(rows),
                    _random_boundary_time(rng, "2024-12-26", timedelta(hours=12), 20),
                    *fields,
                    rng.random() < 0.1,
                )
            )
    return rows


def _generate_listings(rng):
    prefixes = [
        "",
        "a",
        "a.",
        "a.x.min",
        "a.x.min.",
        "A",
        "%",
        "100%_",
        "1___",
        "api_call.",
        ".",
    ]
    return [
        (
            n,
            parse_utc(rng.choice(["1960-01-01", "1969-12-31T13:00", "2025-01-01"])),
            rng.choice(prefixes),
        )
        for n in range(30)
    ]


def _generate_activity(rng):
    props = [
        '{"k": 3}',
        '{"k": -9}',
        '{"k": "3"}',
        '{"k": 1.5}',
        f'{{"k": {2**63}}}',
        '[{"k": 1}]',
        '{"k": 1} x',
        "{'k': 1}",
        None,
    ]
    timestamps = [
        None,
        *(
            parse_utc(text).replace(tzinfo=None)
            for text in ("2024-03-10T02:30", "2024-03-10T07:00", "1969-12-31T06:59")
        ),
    ]
    column_choices = [
        range(50),
        timestamps,
        [None, 1, -2],
        ["purchase", "view", "error", " ", None],
        [None, *FLOATS],
        props,
    ]
    return [tuple(map(rng.choice, column_choices)) for _ in range(500)]
