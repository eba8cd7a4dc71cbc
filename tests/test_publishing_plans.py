"""Check that the protobuf runtime decodes published and exported payloads back to their source events."""

import uuid

from pyspark.sql import functions as F

from minutebook.functions.instants import as_timestamp_column
from minutebook.plans import ingest, publishing
from tests.support import model, protos
from tests.support.frames import (
    assert_same_rows,
    parse_utc,
    read_input_rows,
    collect_rows,
)


def assert_republished(messages_df, events):
    expected = (
        {
            **{
                f"attr_{name}": event[name]
                for name in ("id", "type", "source", "customer")
            },
            "attr_timestamp": model.rfc3339(event["timestamp"]),
            "payload": event,
        }
        for event in events
    )
    assert_same_rows(
        (
            {**row, "payload": protos.from_binary(row["payload"])}
            for row in collect_rows(messages_df)
        ),
        expected,
    )


def test_ingest_republishes_valid_events_with_nanosecond_precision(spark, data_dir):
    assert_republished(
        ingest.ingest_republish(spark, data_dir), model.valid_events(data_dir)
    )


def test_stored_events_are_republished_without_duplicates(spark, data_dir):
    events = map(model.in_flight, model.first_arrivals(data_dir))
    assert_republished(publishing.republish_stored_events(spark, data_dir), events)


def test_exported_json_lines_decode_to_stored_events(spark, data_dir):
    rows = collect_rows(publishing.export_events_json(spark, data_dir))
    assert all(len(row["line"].splitlines()) == 1 for row in rows)
    expected = (
        {
            "id": event["id"],
            "day": event["event_ts"].date(),
            "attribute_count": len(event["attributes"]),
            "line": model.in_flight(event),
        }
        for event in model.first_arrivals(data_dir)
    )
    assert_same_rows(
        ({**row, "line": protos.from_json(row["line"].encode())} for row in rows),
        expected,
    )


def test_each_draft_is_published_once_with_id_source_and_timestamp(spark, data_dir):
    rows = collect_rows(publishing.publish_events(spark, data_dir))
    event_ids = {row["draft_id"]: row["event_id"] for row in rows}
    assert len(
        {str(uuid.UUID(event_id)) for event_id in event_ids.values()}
        & set(event_ids.values())
    ) == len(rows)

    def build_expected_message(draft):
        event_ts = draft["submitted_at"].replace(
            microsecond=draft["submitted_at"].microsecond // 1000 * 1000
        )
        column_fields = zip(
            ("flag", "quantity", "amount", "note", "digest", "due_at", "elapsed_us"),
            protos.VALUE_FIELDS,
            strict=True,
        )
        attributes = [
            protos.attribute(key, **{field: draft[key]})
            for key, field in column_fields
            if draft[key] is not None
        ]
        metadata = {
            "id": event_ids[draft["draft_id"]],
            "source": draft["publisher"],
            "event_ts": event_ts,
        }
        event = model.in_flight(
            {**draft, **metadata, "type": draft["type"] or "", "attributes": attributes}
        )
        return {
            "draft_id": draft["draft_id"],
            "event_id": event["id"],
            "source": event["source"],
            "event_ts": event_ts,
            "attr_timestamp": model.rfc3339(event["timestamp"]),
            "attribute_count": len(attributes),
            "payload": event,
        }

    decoded_rows = (
        {**row, "payload": protos.from_binary(row["payload"])} for row in rows
    )
    assert_same_rows(
        decoded_rows,
        map(build_expected_message, read_input_rows(data_dir, "event_drafts")),
    )


def test_publish_accepts_custom_clock_and_ids(spark, awkward_dir):
    clock = as_timestamp_column(parse_utc("2021-03-04T05:06:07.089999"))
    id_expr = F.format_string("draft-%d", "draft_id")
    for row in collect_rows(
        publishing.publish_events(spark, awkward_dir, clock, id_expr)
    ):
        assert (row["event_id"], row["attr_timestamp"]) == (
            f"draft-{row['draft_id']}",
            "2021-03-04T05:06:07.089Z",
        )
