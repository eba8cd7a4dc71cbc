"""Human-readable rendering of events in single-line protobuf text format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escape sequences. The backslash must come first to avoid double-escaping the others.
_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}
_UNPRINTABLE = r"[\p{Cc}\p{Zl}\p{Zp}&&[^\n\r\t]]"


def event_to_text(event: Column) -> Column:
    """Format an event as text, like ``id: "a" timestamp { seconds: 5 }``; return null for a null event.

    Unlike JSON, this format can represent out-of-range times, which makes it suitable for rejected events.
    """
    fields = F.concat_ws(
        " ",
        *(_format_string_field(name, event[name]) for name in ("id", "type", "source")),
        _format_nested_message(
            "customer",
            event["customer"],
            _format_string_field("value", event["customer"]),
        ),
        _format_time("timestamp", event["timestamp"]),
        F.transform(event["attributes"], _format_attribute),
    )
    return F.when(event.isNotNull(), fields)


def _format_attribute(attribute: Column) -> Column:
    value = F.coalesce(
        *(
            _format_field(name, attribute[name])
            for name in ("bool_value", "int_value", "float_value")
        ),
        _format_field("string_value", _quote(_escape(attribute["string_value"]))),
        _format_field("bytes_value", _quote(_escape_octal(attribute["bytes_value"]))),
        *(
            _format_time(name, attribute[name])
            for name in ("timestamp_value", "duration_value")
        ),
    )
    key = _format_field("key", _quote(_escape(attribute["key"])))
    return _format_nested_message(
        "attributes", attribute, key, _format_nested_message("value", attribute, value)
    )


def _format_time(name: str, time_parts: Column) -> Column:
    return _format_nested_message(
        name,
        time_parts,
        *(
            F.when(time_parts[part] != 0, _format_field(part, time_parts[part]))
            for part in ("seconds", "nanos")
        ),
    )


def _format_nested_message(name: str, source: Column, *fields: Column) -> Column:
    return F.when(
        source.isNotNull(), F.concat_ws(" ", F.lit(f"{name} {{"), *fields, F.lit("}"))
    )


def _format_string_field(name: str, text: Column) -> Column:
    return F.when(text != "", _format_field(name, _quote(_escape(text))))


def _format_field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _quote(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))


def _escape(text: Column) -> Column:
    escaped = text
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return F.when(text.rlike(_UNPRINTABLE), _escape_octal(text)).otherwise(escaped)


def _escape_octal(value: Column) -> Column:
    hex_bytes = F.regexp_extract_all(F.hex(value), F.lit(".."), 0)
    escapes = F.transform(
        hex_bytes,
        lambda byte: F.concat(F.lit("\\"), F.lpad(F.conv(byte, 16, 8), 3, "0")),
    )
    return F.array_join(escapes, "")
