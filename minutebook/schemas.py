"""Schemas for messages, events, series rows, requests and derived tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def required(name: str, data_type: DataType) -> StructField:
    """Create a non-nullable field. Tables enforce the constraint on write."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Create a nullable field."""
    return StructField(name, data_type, nullable=True)


def record(*fields: StructField) -> StructType:
    """Create a struct type from the given fields."""
    return StructType(list(fields))


def _attribute_schema(timestamp_type: DataType, duration_type: DataType) -> StructType:
    return record(
        optional("key", STRING),
        optional("bool_value", BOOLEAN),
        optional("int_value", LONG),
        optional("float_value", DOUBLE),
        optional("string_value", STRING),
        optional("bytes_value", BINARY),
        optional("timestamp_value", timestamp_type),
        optional("duration_value", duration_type),
    )


# Names of the message attributes that describe the event in the payload.
ID_ATTRIBUTE = "event.id"
TIMESTAMP_ATTRIBUTE = "event.timestamp"
TYPE_ATTRIBUTE = "event.type"
SOURCE_ATTRIBUTE = "event.source"
CUSTOMER_ATTRIBUTE = "event.customer"

MESSAGE_ATTRIBUTES = ArrayType(
    record(optional("key", STRING), optional("value", STRING))
)

MESSAGE = record(
    required("message_id", STRING),
    required("publish_time", TIMESTAMP),
    optional("attributes", MESSAGE_ATTRIBUTES),
    required("payload", BINARY),
)

# The wire format keeps timestamps and durations as seconds and nanos: they may have nanosecond
# precision or fall outside Spark's timestamp range.
TIME_PARTS = record(optional("seconds", LONG), optional("nanos", INT))
ATTRIBUTE = _attribute_schema(TIME_PARTS, TIME_PARTS)
EVENT = record(
    optional("id", STRING),
    optional("type", STRING),
    optional("source", STRING),
    optional("customer", STRING),
    optional("timestamp", TIME_PARTS),
    optional("attributes", ArrayType(ATTRIBUTE)),
)

# The storage format uses Spark timestamps and represents durations in microseconds.
STORED_ATTRIBUTE = _attribute_schema(TIMESTAMP, LONG)
STORED_EVENT = record(
    required("id", STRING),
    required("type", STRING),
    required("source", STRING),
    optional("customer", STRING),
    required("event_ts", TIMESTAMP),
    required("attributes", ArrayType(STORED_ATTRIBUTE)),
)
LOGGED_EVENT = record(*STORED_EVENT, required("arrived_at", TIMESTAMP))

INVALID_MESSAGE = record(
    required("message_id", STRING),
    required("message_data", BINARY),
    required("message_attributes", MESSAGE_ATTRIBUTES),
    required("received_at", TIMESTAMP),
    required("error", STRING),
    optional("event", STRING),
)

EVENT_DRAFT = record(
    required("draft_id", LONG),
    required("publisher", STRING),
    required("submitted_at", TIMESTAMP),
    optional("type", STRING),
    optional("customer", STRING),
    optional("flag", BOOLEAN),
    optional("quantity", LONG),
    optional("amount", DOUBLE),
    optional("note", STRING),
    optional("digest", BINARY),
    optional("due_at", TIMESTAMP),
    optional("elapsed_us", LONG),
)

INTERVAL_ROW = record(
    required("name", STRING),
    required("interval_ts", TIMESTAMP),
    required("insert_id", LONG),
    required("value", DOUBLE),
    required("insert_ts", TIMESTAMP),
)

# Partial aggregates merged into one row, with their latest insert timestamp.
MERGED_VALUE = record(
    required("name", STRING),
    required("interval_ts", TIMESTAMP),
    required("value", DOUBLE),
    required("insert_ts", TIMESTAMP),
    required("partial_rows", LONG),
)

# A series, with the insert timestamp of its first row.
SERIES_ENTRY = record(
    required("name", STRING),
    required("aggregate_function", STRING),
    required("insert_ts", TIMESTAMP),
)

INTERVAL_REQUEST = record(
    required("request_id", LONG),
    required("requested_at", TIMESTAMP),
    required("name", STRING),
    optional("start_ts", TIMESTAMP),
    optional("end_ts", TIMESTAMP),
    required("time_zone", STRING),
    required("granularity", STRING),
    required("aggregate_function", STRING),
    required("no_cache", BOOLEAN),
)
REJECTED_REQUEST = record(*INTERVAL_REQUEST, required("error", STRING))

PACKED_ANSWER = record(
    required("timestamps", ArrayType(LONG)),
    required("interval_values", ArrayType(DOUBLE)),
)
RESPONSE = record(
    required("request_id", LONG),
    required("requested_at", TIMESTAMP),
    required("time_zone", STRING),
    *PACKED_ANSWER,
    required("read_ts", TIMESTAMP),
)

# Cache key: requests that match on these fields share a cached result.
REQUEST_KEY = [
    "name",
    "start_ts",
    "end_ts",
    "time_zone",
    "granularity",
    "aggregate_function",
]
STORED_KEY = record(
    *(INTERVAL_REQUEST[name] for name in REQUEST_KEY),
    required("stored_at", TIMESTAMP),
    required("stored_by", LONG),
)
STORED_ANSWER = record(*STORED_KEY, *PACKED_ANSWER)
REQUEST_OUTCOME = record(
    required("request_id", LONG),
    required("requested_at", TIMESTAMP),
    required("outcome", STRING),
    optional("stored_by", LONG),
    optional("expires_at", TIMESTAMP),
)

LISTING_REQUEST = record(
    required("request_id", LONG),
    required("requested_at", TIMESTAMP),
    required("name_prefix", STRING),
)

ROLLUP_SPEC = record(required("spec_name", STRING), required("spec", STRING))

SUBSCRIPTION = record(
    required("subscription", STRING),
    optional("type_prefix", STRING),
    optional("source", STRING),
    optional("customer", STRING),
    optional("has_customer", BOOLEAN),
)

INVALID_WINDOW = record(
    required("window_start", TIMESTAMP),
    required("messages", LONG),
    required("invalid", LONG),
    required("undecodable", LONG),
)
INVALID_ALERT = record(*INVALID_WINDOW, required("invalid_share", DOUBLE))

SERIES_COUNTER = record(
    optional("name", STRING),
    required("events", LONG),
    required("updated_at", TIMESTAMP),
)
