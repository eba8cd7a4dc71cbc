"""Binary serialization of events as proto3 messages with these field numbers::

event:   1 id, 2 type, 3 source, 4 customer {1 value}, 5 timestamp, 6 attributes {1 key, 2 value}
value:   one of 1 bool, 2 int, 3 float, 4 string, 5 bytes, 6 timestamp, 7 duration
times:   1 seconds, 2 nanos
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from minutebook.functions.wire import (
    DELIMITED,
    FIXED64,
    VARINT,
    Messages,
    encode_delimited_field,
    encode_double_field,
    encode_integer_field,
    encode_message,
)
from minutebook.schemas import ATTRIBUTE, EVENT, TIME_PARTS

_VALUE_WIRE_TYPES = {
    1: VARINT,
    2: VARINT,
    3: FIXED64,
    4: DELIMITED,
    5: DELIMITED,
    6: DELIMITED,
    7: DELIMITED,
}


def decode_events(payloads: pa.Array) -> pa.Array:
    """Decode one Arrow batch of payloads. Unknown fields are skipped; malformed payloads decode to null."""
    event = Messages.read(payloads)
    customer = event.message(4)
    fields = [
        event.binary(1, utf8=True).fill_null(""),
        event.binary(2, utf8=True).fill_null(""),
        event.binary(3, utf8=True).fill_null(""),
        pc.if_else(customer.absent, None, customer.binary(1, utf8=True).fill_null("")),
        _decode_time(event.message(5)),
        _decode_attributes(event),
    ]
    return pa.StructArray.from_arrays(fields, EVENT.names, mask=pa.array(event.broken))


def encode_events(events: pa.Array) -> pa.Array:
    """Encode one Arrow batch of events."""
    event_id, event_type, source, customer, timestamp, attributes = events.flatten()
    return encode_message(
        events,
        encode_delimited_field(1, _null_if_default(event_id, "")),
        encode_delimited_field(2, _null_if_default(event_type, "")),
        encode_delimited_field(3, _null_if_default(source, "")),
        encode_delimited_field(
            4,
            encode_message(
                customer, encode_delimited_field(1, _null_if_default(customer, ""))
            ),
        ),
        encode_delimited_field(5, _encode_time(timestamp)),
        _encode_attributes(attributes),
    )


def _decode_time(time_parts: Messages) -> pa.Array:
    fields = [
        time_parts.integer(1).fill_null(0),
        time_parts.integer(2, np.int32).fill_null(0),
    ]
    return pa.StructArray.from_arrays(
        fields, TIME_PARTS.names, mask=pa.array(time_parts.absent)
    )


def _decode_attributes(event: Messages) -> pa.Array:
    event_indices, entry = event.repeated(6)
    key = entry.binary(1, utf8=True).fill_null("")
    value = entry.message(2).one_of(_VALUE_WIRE_TYPES)
    value_fields = [
        value.integer(1, bool),
        value.integer(2),
        value.double(3),
        value.binary(4, utf8=True),
        value.binary(5),
        _decode_time(value.message(6)),
        _decode_time(value.message(7)),
    ]
    dedup_keys = event_indices * len(key) + key.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(dedup_keys, return_index=True)
    _, last_indices_from_end = np.unique(dedup_keys[::-1], return_index=True)
    deduped_indices = (len(key) - 1 - last_indices_from_end)[np.argsort(first_indices)]
    entries = pa.StructArray.from_arrays([key, *value_fields], ATTRIBUTE.names).take(
        deduped_indices
    )
    return _build_list_array(
        np.bincount(event_indices[deduped_indices], minlength=len(event.absent)),
        entries,
    )


def _encode_time(time_parts: pa.Array) -> pa.Array:
    seconds, nanos = time_parts.flatten()
    return encode_message(
        time_parts,
        encode_integer_field(1, _null_if_default(seconds, 0)),
        encode_integer_field(2, _null_if_default(nanos, 0)),
    )


def _encode_attributes(attributes: pa.Array) -> pa.Array:
    entries = attributes.flatten()
    key, boolean, integer, double, text, binary, timestamp, duration = entries.flatten()
    value = encode_message(
        entries,
        encode_integer_field(1, boolean),
        encode_integer_field(2, integer),
        encode_double_field(3, double),
        encode_delimited_field(4, text),
        encode_delimited_field(5, binary),
        encode_delimited_field(6, _encode_time(timestamp)),
        encode_delimited_field(7, _encode_time(duration)),
    )
    encoded = encode_delimited_field(
        6,
        encode_message(
            entries, encode_delimited_field(1, key), encode_delimited_field(2, value)
        ),
    )
    return pc.binary_join(
        _build_list_array(
            attributes.value_lengths().fill_null(0).to_numpy(), encoded.fill_null(b"")
        ),
        b"",
    )


def _null_if_default(values: pa.Array, default: object) -> pa.Array:
    """Replace default values with null, since proto3 does not serialize them."""
    return pc.if_else(pc.equal(values, default), None, values)


def _build_list_array(lengths: np.ndarray, elements: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), elements
    )
