"""Row-by-row reference implementation of ingest and rollup in plain Python, used to verify the Spark jobs."""

import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

from tests.support import protos
from tests.support.frames import read_input_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def is_blank(text):
    return bool(
        re.fullmatch(
            "[\t-\r\x1c- \u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000]*",
            text,
        )
    )


def is_valid_timestamp(time):
    return (
        time is not None
        and -62135596800 <= time["seconds"] <= 253402300799
        and 0 <= time["nanos"] < 10**9
    )


def get_attribute_kind(attribute):
    return next(
        (
            field.removesuffix("_value")
            for field in protos.VALUE_FIELDS
            if attribute[field] is not None
        ),
        "unset",
    )


def find_violations(event, id_attribute):
    if event is None:
        return ["invalid protobuf"]
    checks = [
        (is_blank(event["id"]), "blank event id"),
        (event["id"] != id_attribute, "event id/attribute mismatch"),
        (is_blank(event["type"]), "blank event type"),
        (is_blank(event["source"]), "blank event source"),
        (not is_valid_timestamp(event["timestamp"]), "invalid event timestamp"),
        (not event["attributes"], "no event attributes"),
    ]
    for attribute in event["attributes"]:
        key = attribute["key"]
        timestamp = attribute["timestamp_value"]
        checks += [
            (is_blank(key), "blank attribute key"),
            (
                get_attribute_kind(attribute) == "unset",
                f"blank value for attribute {key}",
            ),
            (
                timestamp and not is_valid_timestamp(timestamp),
                f"invalid timestamp value for attribute {key}",
            ),
        ]
    return [error for failed, error in checks if failed]


def judged(row):
    id_attribute = {
        entry["key"]: entry["value"] for entry in row["attributes"] or ()
    }.get("event.id")
    binary_event = protos.from_binary(row["payload"])
    event = binary_event or protos.from_json(row["payload"])
    errors = find_violations(event, id_attribute)
    return SimpleNamespace(
        **row,
        id_attribute=id_attribute,
        identity=id_attribute or row["message_id"],
        form="binary" if binary_event else "json" if event else "undecodable",
        event=event,
        errors=errors,
        error=errors[0] if errors else None,
    )


@cache
def deliveries(data_dir, table="raw_messages"):
    """Decode and validate every row of a message table, returning the results in queue order."""
    return sorted(
        map(judged, read_input_rows(data_dir, table)),
        key=lambda m: (m.publish_time, m.message_id),
    )


def deduplicate_by(items, key):
    return [group[0] for group in group_by(items, key).values()]


def distinct_messages(data_dir):
    return deduplicate_by(deliveries(data_dir), lambda message: message.message_id)


def kept_messages(data_dir, table="raw_messages"):
    return deduplicate_by(deliveries(data_dir, table), lambda message: message.identity)


def valid_events(data_dir):
    return [
        message.event for message in kept_messages(data_dir) if message.error is None
    ]


def first_arrivals(data_dir):
    return deduplicate_by(
        sorted(
            read_input_rows(data_dir, "event_log"), key=lambda row: row["arrived_at"]
        ),
        lambda row: row["id"],
    )


def to_datetime(time):
    return time and EPOCH + timedelta(
        seconds=time["seconds"], microseconds=time["nanos"] // 1000
    )


def to_micros(duration):
    micros = duration and int(
        Fraction(duration["seconds"] * 10**9 + duration["nanos"], 1000)
    )
    return micros if micros is not None and -(2**63) <= micros < 2**63 else None


def time_parts(moment):
    return moment and protos.parts(
        *divmod((moment - EPOCH) // MICROSECOND * 1000, 10**9)
    )


def duration_parts(micros):
    if micros is None:
        return None
    seconds = int(Fraction(micros, 10**6))
    return protos.parts(seconds, (micros - seconds * 10**6) * 1000)


def rfc3339(time):
    iso_seconds = to_datetime(time).replace(microsecond=0, tzinfo=None).isoformat()
    return iso_seconds + re.sub(r"\.?(000)+$", "", f".{time['nanos']:09d}") + "Z"


def stored(event):
    """Convert a decoded protobuf event to an event table row."""
    return {
        **_convert_event(event, to_datetime, to_micros),
        "event_ts": to_datetime(event["timestamp"]),
    }


def in_flight(row):
    return {
        **_convert_event(row, time_parts, duration_parts),
        "timestamp": time_parts(row["event_ts"]),
    }


def parse_rollup_rules(data_dir, spec_name):
    spec = {
        row["spec_name"]: row["spec"]
        for row in read_input_rows(data_dir, "rollup_specs")
    }[spec_name]
    return {tuple(rule.split(":", 2)) for rule in spec.split(",")}


def extract_measurements(event, rules):
    """Yield (series name, minute, value) tuples for a decoded protobuf event."""
    row = stored(event)
    series_prefix = ".".join(
        part for part in (row["type"], row["customer"]) if part is not None
    )
    minute = row["event_ts"].replace(second=0, microsecond=0)
    yield f"{series_prefix}.count", minute, 1.0
    for event_type, aggregation, key in rules:
        for attribute in row["attributes"]:
            kind = get_attribute_kind(attribute)
            if (row["type"], attribute["key"]) == (event_type, key) and kind in (
                "int",
                "float",
                "duration",
            ):
                yield f"{series_prefix}.{key}.{aggregation}", minute, float(
                    attribute[f"{kind}_value"]
                )


def merge(name, values):
    sorted_values = sorted(values, key=lambda value: (math.isnan(value), value))
    return (
        sorted_values[0]
        if name.endswith(".min")
        else sorted_values[-1] if name.endswith(".max") else sum(sorted_values)
    )


def rollup(events, rules, column="interval_ts", period=lambda minute: minute):
    measurements = (
        measurement
        for event in events
        for measurement in extract_measurements(event, rules)
    )
    groups = group_by(
        measurements, lambda measurement: (measurement[0], period(measurement[1]))
    )
    return [
        {
            "name": name,
            column: start,
            "value": merge(name, [value for *_, value in group]),
        }
        for (name, start), group in groups.items()
    ]


def _convert_event(event, time, duration):
    attributes = [
        {
            **attr,
            "timestamp_value": time(attr["timestamp_value"]),
            "duration_value": duration(attr["duration_value"]),
        }
        for attr in event["attributes"]
    ]
    return {
        **{name: event[name] for name in ("id", "type", "source", "customer")},
        "attributes": attributes,
    }
