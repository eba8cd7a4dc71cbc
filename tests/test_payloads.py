"""Tests for the Arrow payload codec, using synthetic payloads and the protobuf runtime as the reference."""

import json
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebook.functions.event_binary import decode_events, encode_events
from minutebook.functions.payloads import decode_payloads
from minutebook.functions.wire import MIN_VECTORIZED_MESSAGES
from minutebook.schemas import EVENT
from tests.support import protos
from tests.support.frames import make_arrow_table, is_same
from tests.support.protos import attribute, parts

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

longs = st.integers(-(2**63), 2**63 - 1)
times = st.builds(parts, longs, st.integers(-(2**31), 2**31 - 1))
slot_values = (
    st.booleans(),
    longs,
    st.floats(),
    st.text(),
    st.binary(max_size=300),
    times,
    times,
)
values = st.one_of(
    st.just({}),
    *(
        st.fixed_dictionaries({field: strategy})
        for field, strategy in zip(protos.VALUE_FIELDS, slot_values)
    ),
)
events = st.builds(
    protos.event,
    id=st.text(),
    type=st.text(),
    source=st.text(),
    customer=st.none() | st.text(),
    timestamp=st.none() | times,
    attributes=st.dictionaries(st.text(), values, max_size=4).map(
        lambda d: [attribute(k, **v) for k, v in d.items()]
    ),
)


def delimited(number, content):
    return bytes([number << 3 | 2, len(content)]) + content


def group(content, closing_number):
    return bytes([8 << 3 | 3]) + content + bytes([closing_number << 3 | 4])


def field_sequences(content):
    """Generate fields with arbitrary numbers, wire types and order to cover duplicates, conflicts and nesting."""
    field_numbers = st.integers(1, 8)
    field = st.one_of(
        st.builds(
            lambda number, value: bytes([number << 3, value]),
            field_numbers,
            st.integers(0, 3),
        ),
        st.builds(
            lambda number, wire_type: bytes([number << 3 | wire_type])
            + bytes(9 - wire_type),
            field_numbers,
            st.sampled_from([1, 5]),
        ),
        st.builds(delimited, st.sampled_from([1, 2, 2, 4, 5, 6, 6, 7]), content),
        st.builds(group, content, st.sampled_from([8, 8, 8, 7])),
    )
    return (
        st.lists(field, max_size=4)
        .map(b"".join)
        .filter(lambda payload: len(payload) < 128)
    )


@st.composite
def damaged(draw):
    payload = protos.to_binary(draw(events))
    start = draw(st.integers(0, len(payload)))
    return (
        payload[:start]
        + draw(st.binary(max_size=12))
        + payload[draw(st.integers(start, len(payload))) :]
    )


def decoded(payload):
    return decode_payloads(pa.array([payload], pa.binary()))[0].as_py()


@thorough_settings
@given(st.lists(events, max_size=5))
def test_encode_decode_round_trip(batch):
    payloads = encode_events(
        make_arrow_table(batch, EVENT).to_struct_array().combine_chunks()
    )
    assert is_same(
        [protos.from_binary(payload) for payload in payloads.to_pylist()], batch
    )
    assert is_same(decode_events(payloads).to_pylist(), batch)


@thorough_settings
@given(
    st.lists(
        damaged()
        | st.binary()
        | st.recursive(st.sampled_from([b"", b"k", b"\xff"]), field_sequences),
        max_size=8,
    )
)
def test_decoding_arbitrary_bytes_matches_protobuf_runtime(payloads):
    expected = list(map(protos.from_binary, payloads))
    for copies in (1, MIN_VECTORIZED_MESSAGES // 2, MIN_VECTORIZED_MESSAGES):
        assert is_same(
            decode_events(pa.array(payloads * copies, pa.binary())).to_pylist(),
            expected * copies,
        )


@pytest.mark.parametrize(
    "payload",
    [
        delimited(5, b"\x08\x07") + delimited(5, b"\x10\x09"),
        delimited(
            6,
            delimited(
                2, delimited(6, b"\x08\x07") + b"\x10\x01" + delimited(6, b"\x10\x09")
            ),
        ),
        delimited(
            6,
            delimited(2, delimited(7, b"\x08\x07"))
            + delimited(2, delimited(7, b"\x10\x09")),
        ),
        delimited(6, delimited(2, delimited(4, b"\xff") + b"\x10\x01")),
        b"\x0a" + b"\xff" * 9 + b"\x01",
        b"\x0a" + b"\xff" * 8 + b"\x7f",
        b"\x78" + b"\x80" * 10 + b"\x00",
        b"\x80" * 11,
        b"\x43" * 500 + b"\x44" * 500,
    ],
    ids=[
        "merged",
        "displaced",
        "pieces",
        "bad displaced text",
        "negative length",
        "huge length",
        "long value",
        "long tag",
        "deep",
    ],
)
def test_wire_format_edge_cases(payload):
    assert decoded(payload)["event"] == protos.from_binary(payload)


def test_decodes_sliced_batch():
    payloads = [protos.to_binary(protos.event(id=str(i))) for i in range(4)]
    assert decode_events(pa.array(payloads)[2:]).field("id").to_pylist() == ["2", "3"]


def test_payload_with_many_fields_does_not_stall_batch():
    normal_payload = protos.to_binary(protos.event())
    start_time = time.process_time()
    decoded_events = decode_events(
        pa.array([b"\x78\x01" * 100_000 + normal_payload, *[normal_payload] * 100])
    ).to_pylist()
    assert time.process_time() - start_time < 1
    assert decoded_events == [decoded_events[-1]] * 101


@pytest.mark.parametrize(
    "number", ["9007199254740993.0", "9.007199254740993e15", '"9007199254740993.00"']
)
def test_json_integers_preserve_precision_in_any_notation(number):
    (result,) = decode_payloads(
        pa.array([b'{"attributes": {"n": {"intValue": %s}}}' % number.encode()])
    ).to_pylist()
    assert result["event"]["attributes"][0]["int_value"] == 2**53 + 1


def test_payload_formats_are_tried_in_order():
    event = protos.event(customer="")
    assert decoded(protos.to_binary(event)) == {"form": "binary", "event": event}
    assert decoded(protos.to_json(event)) == {"form": "json", "event": event}
    assert decoded(b"") == {"form": "binary", "event": protos.from_binary(b"")}
    assert (
        decoded(b"neither") == decoded(None) == {"form": "undecodable", "event": None}
    )


@pytest.mark.parametrize(
    ("members", "value"),
    [
        ({}, {}),
        ({"boolValue": None, "int_value": 0}, {"int_value": 0}),
        ({"intValue": "-9223372036854775808"}, {"int_value": -(2**63)}),
        ({"intValue": 2**53 + 1}, {"int_value": 2**53 + 1}),
        ({"intValue": "1e3"}, {"int_value": 1000}),
        ({"floatValue": "-Infinity"}, {"float_value": float("-inf")}),
        ({"floatValue": "2.5"}, {"float_value": 2.5}),
        ({"bytesValue": "-_8"}, {"bytes_value": b"\xfb\xff"}),
        ({"bytesValue": "+/8="}, {"bytes_value": b"\xfb\xff"}),
        (
            {"timestampValue": "1970-01-01T05:29:58.5+05:30"},
            {"timestamp_value": parts(-2, 500000000)},
        ),
        ({"durationValue": "-0.000000001s"}, {"duration_value": parts(0, -1)}),
    ],
)
def test_decodes_json_attribute_values(members, value):
    payload = json.dumps({"customer": None, "attributes": {"k": members}}).encode()
    assert decoded(payload)["event"]["attributes"] == [attribute("k", **value)]


def test_duplicate_json_key_keeps_first_position_and_last_value():
    payload = (
        b'{"attributes": {"a": {"intValue": 1}, "b": {}, "a": {"boolValue": true}}}'
    )
    assert decoded(payload)["event"]["attributes"] == [
        attribute("a", bool_value=True),
        attribute("b"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "null",
        "[{}]",
        "{} {}",
        '{"region": null}',
        '{"id": 5}',
        '{"id": "\\ud800"}',
        '{"customer": {"value": "c"}}',
        '{"timestamp": "2024-02-30T00:00:00Z"}',
        '{"timestamp": "2024-02-01T00:00:00"}',
        '{"timestamp": "0001-01-01T00:00:00+01:00"}',
        '{"attributes": []}',
        '{"attributes": {"k": null}}',
        '{"attributes": {"k": {"intValue": 1, "floatValue": 1}}}',
        '{"attributes": {"k": {"intValue": 1.5}}}',
        '{"attributes": {"k": {"intValue": true}}}',
        '{"attributes": {"k": {"intValue": "9223372036854775808"}}}',
        '{"attributes": {"k": {"floatValue": NaN}}}',
        '{"attributes": {"k": {"floatValue": 1e999}}}',
        '{"attributes": {"k": {"bytesValue": "!"}}}',
        '{"attributes": {"k": {"durationValue": "5"}}}',
        pytest.param("[" * 100000, id="deep"),
    ],
)
def test_malformed_json_is_undecodable(text):
    assert decoded(text.encode())["form"] == "undecodable"
