"""Serialize and parse events with the protobuf runtime, as an independent check on the library's codec."""

import json

from google.protobuf import (
    descriptor_pb2,
    descriptor_pool,
    duration_pb2,
    json_format,
    message,
    message_factory,
    text_format,
    timestamp_pb2,
    wrappers_pb2,
)

VALUE_FIELDS = (
    "bool_value",
    "int_value",
    "float_value",
    "string_value",
    "bytes_value",
    "timestamp_value",
    "duration_value",
)


def _build_message_classes():
    field = descriptor_pb2.FieldDescriptorProto
    timestamp_type = ".google.protobuf.Timestamp"
    duration_type = ".google.protobuf.Duration"
    string_type = field.TYPE_STRING
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="sample_event.proto", package="sample", syntax="proto3"
    )
    file_proto.dependency.extend(
        module.DESCRIPTOR.name for module in (timestamp_pb2, duration_pb2, wrappers_pb2)
    )

    def add_message_type(container, name, fields):
        message_proto = container.add(name=name)
        for number, (field_name, field_type) in enumerate(fields.items(), 1):
            type_kwargs = (
                {"type_name": field_type, "type": field.TYPE_MESSAGE}
                if isinstance(field_type, str)
                else {"type": field_type}
            )
            label = (
                field.LABEL_REPEATED
                if field_name == "attributes"
                else field.LABEL_OPTIONAL
            )
            message_proto.field.add(
                name=field_name, number=number, label=label, **type_kwargs
            )
        return message_proto

    value_types = (
        field.TYPE_BOOL,
        field.TYPE_INT64,
        field.TYPE_DOUBLE,
        string_type,
        field.TYPE_BYTES,
        timestamp_type,
        duration_type,
    )
    value_proto = add_message_type(
        file_proto.message_type,
        "Value",
        dict(zip(VALUE_FIELDS, value_types, strict=True)),
    )
    value_proto.oneof_decl.add(name="kind")
    for oneof_field in value_proto.field:
        oneof_field.oneof_index = 0

    # Protobuf maps don't preserve key order, so binary payloads are parsed with an equivalent repeated field.
    for name in ("ListEvent", "MapEvent"):
        header = {
            "id": string_type,
            "type": string_type,
            "source": string_type,
            "customer": ".google.protobuf.StringValue",
        }
        fields = {
            **header,
            "timestamp": timestamp_type,
            "attributes": f".sample.{name}.AttributesEntry",
        }
        event_proto = add_message_type(file_proto.message_type, name, fields)
        entry_proto = add_message_type(
            event_proto.nested_type,
            "AttributesEntry",
            {"key": string_type, "value": ".sample.Value"},
        )
        entry_proto.options.map_entry = name == "MapEvent"
    descriptors = (
        descriptor_pool.Default()
        .AddSerializedFile(file_proto.SerializeToString())
        .message_types_by_name
    )
    return (
        message_factory.GetMessageClass(descriptors[name])
        for name in ("ListEvent", "MapEvent")
    )


ListEvent, MapEvent = _build_message_classes()


def parts(seconds, nanos=0):
    return {"seconds": seconds, "nanos": nanos}


def attribute(key, **value):
    return {"key": key, **dict.fromkeys(VALUE_FIELDS), **value}


def event(**fields):
    """Build an event from valid defaults, overridden by ``fields``."""
    defaults = {
        "id": "e1",
        "type": "tap",
        "source": "kiosk",
        "customer": None,
        "timestamp": parts(1735800000),
    }
    return {**defaults, "attributes": [attribute("ok", bool_value=True)], **fields}


def to_binary(fields):
    entries = [
        {"key": attr["key"], "value": _get_populated_value_fields(attr)}
        for attr in fields["attributes"]
    ]
    return ListEvent(
        **_get_header_fields(fields), attributes=entries
    ).SerializeToString()


def to_json(fields, **options):
    def to_json_dict(**event_fields):
        return json_format.MessageToDict(MapEvent(**event_fields), **options)

    values = {
        attr["key"]: to_json_dict(attributes={"": _get_populated_value_fields(attr)})[
            "attributes"
        ][""]
        for attr in fields["attributes"]
    }
    return json.dumps(
        {**to_json_dict(**_get_header_fields(fields)), "attributes": values}
    ).encode()


def from_binary(payload):
    try:
        parsed = ListEvent.FromString(payload)
    except message.DecodeError:
        return None
    return _fields(parsed, {entry.key: entry.value for entry in parsed.attributes})


def from_json(payload):
    try:
        json_dict = json.loads(payload.decode())
        parsed = json_format.ParseDict(json_dict, MapEvent())
        return _fields(
            parsed,
            {key: parsed.attributes[key] for key in json_dict.get("attributes") or ()},
        )
    except (ValueError, TypeError, AttributeError, json_format.ParseError):
        return None


def from_text(text):
    parsed = text_format.Parse(text, ListEvent())
    return _fields(parsed, {entry.key: entry.value for entry in parsed.attributes})


def _get_header_fields(fields):
    customer = None if fields["customer"] is None else {"value": fields["customer"]}
    return {
        **{name: fields[name] for name in ("id", "type", "source", "timestamp")},
        "customer": customer,
    }


def _get_populated_value_fields(fields):
    return {name: fields[name] for name in VALUE_FIELDS if fields[name] is not None}


def _fields(parsed, values):
    def to_python_value(value):
        return (
            parts(value.seconds, value.nanos)
            if isinstance(value, message.Message)
            else value
        )

    return {
        **{name: getattr(parsed, name) for name in ("id", "type", "source")},
        "customer": parsed.customer.value if parsed.HasField("customer") else None,
        "timestamp": (
            to_python_value(parsed.timestamp) if parsed.HasField("timestamp") else None
        ),
        "attributes": [
            attribute(
                key,
                **{
                    field.name: to_python_value(field_value)
                    for field, field_value in value.ListFields()
                },
            )
            for key, value in values.items()
        ],
    }
