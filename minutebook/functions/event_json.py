"""JSON serialization of events, following the proto3 JSON mapping of the binary format.

Serialization uses ``to_json``. Parsing can't use ``from_json``, which ignores unknown fields and trailing
text and coerces any value to a string, so it would let malformed events into the tables.
"""

from __future__ import annotations

import base64
import json
import math
import re
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.attributes import KINDS, slot
from minutebook.functions.instants import (
    MAX_SECONDS,
    MIN_SECONDS,
    format_duration,
    rfc3339,
)

_NUMBER_PATTERN = re.compile(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)
_DURATION_PATTERN = re.compile(r"(-?)(\d+)(?:\.(\d{1,9}))?s", re.ASCII)
_MAX_DURATION_SECONDS = 315576000000  # 10,000 years


def event_to_json(event: Column) -> Column:
    """Serialize an event as one line of JSON that round-trips losslessly."""
    attributes = event["attributes"]
    fields = F.struct(
        *(event[name].alias(name) for name in ("id", "type", "source", "customer")),
        rfc3339(event["timestamp"]).alias("timestamp"),
        F.map_from_entries(
            F.transform(attributes, lambda a: F.struct(a["key"], _json_value(a)))
        ).alias("attributes"),
    )
    line = F.to_json(fields, {"ignoreNullFields": "true"})
    # JSON allows these characters unescaped, but many tools treat them as line breaks.
    for separator in "\x85\u2028\u2029":
        line = F.replace(line, F.lit(separator), F.lit(f"\\u{ord(separator):04x}"))
    return line


def parse_json_events(payloads: Iterable[bytes]) -> list[dict | None]:
    """Parse each JSON payload into an event dict, or ``None`` if it isn't exactly one event object.

    Field names may be lowerCamelCase or snake_case, and null means absent. An unknown field, a type
    mismatch, two values in one attribute or a malformed timestamp or duration invalidates the payload.
    """
    # Use Decimal: a number with a fraction or exponent may still be an integer that exceeds float precision.
    decoder = json.JSONDecoder(parse_float=Decimal)
    return [_parse_event(payload, decoder) for payload in payloads]


def _parse_event(payload: bytes, decoder: json.JSONDecoder) -> dict | None:
    event = {"id": "", "type": "", "source": "", "attributes": []}
    try:
        for name, value in decoder.decode(payload.decode()).items():
            parser = _FIELD_PARSERS[name]
            if value is not None:
                event[name] = parser(value)
    except (
        ValueError,
        TypeError,
        KeyError,
        AttributeError,
        ArithmeticError,
        RecursionError,
    ):
        return None
    return event


def _json_value(attribute: Column) -> Column:
    values = {kind: attribute[slot(kind)] for kind in KINDS}
    values["int"] = values["int"].cast("string")
    values["timestamp"] = rfc3339(values["timestamp"])
    values["duration"] = format_duration(values["duration"])
    return F.struct(*(value.alias(f"{kind}Value") for kind, value in values.items()))


def _parse_attributes(members: dict) -> list[dict]:
    attributes = []
    for key, value_fields in members.items():
        attribute = {"key": _parse_string(key)}
        for name, value in value_fields.items():
            field, parser = _VALUE_PARSERS[name]
            if value is not None:
                _require(len(attribute) == 1)
                attribute[field] = parser(value)
        attributes.append(attribute)
    return attributes


def _parse_string(value: str) -> bytes:
    """Encode a string as UTF-8, rejecting non-string values and unpaired surrogates."""
    return str.encode(value)


def _parse_boolean(value: bool) -> bool:
    _require(isinstance(value, bool))
    return value


def _parse_integer(value: str | int | Decimal) -> int:
    _require(_NUMBER_PATTERN.fullmatch(str(value)))
    number = Decimal(value)
    _require(-(2**63) <= number < 2**63 and number == number.to_integral_value())
    return int(number)


def _parse_double(value: str | int | Decimal) -> float:
    _require(
        value in ("NaN", "Infinity", "-Infinity")
        or _NUMBER_PATTERN.fullmatch(str(value))
        and math.isfinite(float(value))
    )
    return float(value)


def _parse_bytes(value: str) -> bytes:
    return base64.b64decode(
        value + "=" * (-len(value) % 4), altchars="-_", validate=True
    )


def _parse_timestamp(value: str) -> dict:
    local_datetime, fraction, offset = _TIMESTAMP_PATTERN.fullmatch(value).groups("")
    seconds = int(datetime.fromisoformat(local_datetime + offset).timestamp())
    _require(MIN_SECONDS <= seconds <= MAX_SECONDS)
    return {"seconds": seconds, "nanos": int(fraction.ljust(9, "0"))}


def _parse_duration(value: str) -> dict:
    sign, seconds, fraction = _DURATION_PATTERN.fullmatch(value).groups("")
    _require(int(seconds) <= _MAX_DURATION_SECONDS)
    return {"seconds": int(sign + seconds), "nanos": int(sign + fraction.ljust(9, "0"))}


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("not part of an event")


_FIELD_PARSERS = {
    "id": _parse_string,
    "type": _parse_string,
    "source": _parse_string,
    "customer": _parse_string,
    "timestamp": _parse_timestamp,
    "attributes": _parse_attributes,
}
_VALUE_PARSERS = {
    name: (slot(kind), parser)
    for kind, parser in zip(
        KINDS,
        (
            _parse_boolean,
            _parse_integer,
            _parse_double,
            _parse_string,
            _parse_bytes,
            _parse_timestamp,
            _parse_duration,
        ),
        strict=True,
    )
    for name in (f"{kind}Value", slot(kind))
}
