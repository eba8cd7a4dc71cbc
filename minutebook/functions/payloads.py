"""Arrow UDFs for decoding and encoding event payloads. Only the payload and event columns leave the JVM."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions import event_binary, event_json, wire
from minutebook.functions.event_binary import decode_events, encode_events
from minutebook.functions.event_json import parse_json_events
from minutebook.schemas import BINARY, EVENT, STRING, optional, record

DECODED_SCHEMA = record(optional("form", STRING), optional("event", EVENT))

# Pickle these modules by value so executors don't need the package installed.
for _module in (wire, event_binary, event_json, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def decode_payload(payload: Column | str) -> Column:
    """Decode a payload into a struct of ``form`` (binary, json or undecodable) and ``event`` (null if undecodable).

    Binary is tried first, so an empty payload decodes as a binary event with no fields set. Attributes
    stay in payload order, and a duplicate key keeps its first position and its last value.
    """
    return F.arrow_udf(decode_payloads, DECODED_SCHEMA)(payload)


def encode_event(event: Column | str) -> Column:
    """Encode an event as a binary payload, or return null for a null event."""
    return F.arrow_udf(encode_events, BINARY)(event)


def decode_payloads(payloads: pa.Array) -> pa.Array:
    """Decode an Arrow batch as binary protobuf, falling back to JSON for payloads that fail."""
    binary_events = decode_events(payloads)
    failed_indices = pc.indices_nonzero(binary_events.is_null()).to_numpy()
    json_events = pa.array(
        parse_json_events(payloads.take(failed_indices).to_pylist()), binary_events.type
    )
    take_indices = np.arange(len(payloads))
    take_indices[failed_indices] = len(payloads) + np.arange(len(failed_indices))
    events = pa.concat_arrays([binary_events, json_events]).take(take_indices)
    form = pc.if_else(
        binary_events.is_valid(),
        "binary",
        pc.if_else(events.is_valid(), "json", "undecodable"),
    )
    return pa.StructArray.from_arrays([form, events], DECODED_SCHEMA.names)
