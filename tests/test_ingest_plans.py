"""Test plans that decode payloads against a row-by-row reference model built on the protobuf runtime."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

from minutebook.operators.ingest import judge
from minutebook.plans import event_tables, ingest, quality
from minutebook.plans.common import MIDWEEK
from minutebook.sources.dataset import read_input
from tests.support import model, protos
from tests.support.frames import assert_same_rows, read_input_rows, collect_rows


def get_partition_date(message):
    return (
        message.publish_time
        if message.error
        else model.to_datetime(message.event["timestamp"])
    ).date()


def test_stream_routes_each_identity_to_one_table(spark, data_dir):
    expected = (
        {
            "identity": m.identity,
            "destination": "invalid" if m.error else "events",
            "day": get_partition_date(m),
            "error": m.error,
        }
        for m in model.kept_messages(data_dir)
    )
    assert_same_rows(ingest.ingest_stream(spark, data_dir), expected)


def test_messages_are_written_exactly_once_across_restarts(spark, data_dir):
    counts = Counter(
        (
            1 if message.publish_time < MIDWEEK else 2,
            output,
            get_partition_date(message),
        )
        for message in model.kept_messages(data_dir)
        for output in (["invalid"] if message.error else ["events", "topic"])
    )
    expected = (
        {"run": run, "output": output, "day": day, "row_count": n}
        for (run, output, day), n in counts.items()
    )
    assert_same_rows(ingest.ingest_restart(spark, data_dir), expected)


def test_event_table_contains_valid_events(spark, data_dir):
    assert_same_rows(
        ingest.ingest_events_table(spark, data_dir),
        map(model.stored, model.valid_events(data_dir)),
    )


def test_quarantine_stores_raw_payload_and_parseable_event_text(spark, data_dir):
    rows = collect_rows(ingest.ingest_invalid_table(spark, data_dir))
    assert all(len(row["event"].splitlines()) == 1 for row in rows if row["event"])
    parsed = (
        {
            **row,
            "event": None if row["event"] is None else protos.from_text(row["event"]),
        }
        for row in rows
    )
    expected = (
        {
            "message_id": message.message_id,
            "message_data": message.payload,
            "message_attributes": sorted(
                message.attributes or [], key=lambda entry: entry["key"]
            ),
            "received_at": message.publish_time,
            "error": message.error,
            "event": message.event,
        }
        for message in model.kept_messages(data_dir)
        if message.error
    )
    assert_same_rows(parsed, expected)


def test_bounded_dedup_emits_first_message_and_drops_duplicates_within_window(
    spark, data_dir
):
    output_rows = sorted(
        collect_rows(ingest.dedup_message_stream(spark, data_dir)),
        key=lambda row: row["publish_time"],
    )
    identity_groups = model.group_by(output_rows, lambda row: row["identity"]).values()
    deliveries = {
        (m.message_id, m.identity, m.publish_time) for m in model.deliveries(data_dir)
    }
    assert {tuple(row.values()) for row in output_rows} <= deliveries
    gaps = [
        next_row["publish_time"] - row["publish_time"]
        for rows in identity_groups
        for row, next_row in pairwise(rows)
    ]
    assert gaps and min(gaps) >= timedelta(minutes=10)
    expected = (
        {
            "message_id": m.message_id,
            "identity": m.identity,
            "publish_time": m.publish_time,
        }
        for m in model.kept_messages(data_dir)
    )
    assert_same_rows([rows[0] for rows in identity_groups], expected)


def test_decodes_payload_headers(spark, data_dir):
    def build_expected_header(message):
        event = message.event or {}
        timestamp = event.get("timestamp") or {}
        return {
            "message_id": message.message_id,
            "form": message.form,
            **{name: event.get(name) for name in ("id", "type", "source", "customer")},
            "ts_seconds": timestamp.get("seconds"),
            "ts_nanos": timestamp.get("nanos"),
            "attribute_count": len(event["attributes"]) if event else None,
        }

    assert_same_rows(
        ingest.decode_payloads(spark, data_dir),
        map(build_expected_header, model.distinct_messages(data_dir)),
    )


def test_decodes_one_row_per_attribute(spark, data_dir):
    expected = (
        {
            "message_id": message.message_id,
            "position": position,
            "kind": model.get_attribute_kind(attr),
            **{name: attr[name] for name in ("key", *protos.VALUE_FIELDS[:5])},
            **(
                attr["timestamp_value"]
                or attr["duration_value"]
                or protos.parts(None, None)
            ),
        }
        for message in model.distinct_messages(data_dir)
        if message.event
        for position, attr in enumerate(message.event["attributes"], 1)
    )
    assert_same_rows(ingest.decode_attributes(spark, data_dir), expected)


def test_dry_run_reports_first_error_per_message(spark, data_dir):
    messages = model.distinct_messages(data_dir)
    expected = (
        {"message_id": m.message_id, "valid": m.error is None, "error": m.error}
        for m in messages
    )
    assert_same_rows(ingest.validate_messages(spark, data_dir), expected)


def test_quarantined_messages_fail_revalidation_with_recorded_error(spark, sample_dir):
    column_mapping = {
        "message_data": "payload",
        "message_attributes": "attributes",
        "error": "recorded",
        "event": "text",
    }
    validated_df = judge(
        read_input(spark, sample_dir, "invalid_messages").withColumnsRenamed(
            column_mapping
        )
    )
    assert validated_df.filter("error IS DISTINCT FROM recorded").isEmpty()


def test_all_violations_are_listed_in_order(spark, data_dir):
    expected = (
        {"message_id": message.message_id, "position": position, "error": error}
        for message in model.distinct_messages(data_dir)
        for position, error in enumerate(message.errors, 1)
    )
    assert_same_rows(ingest.all_rule_violations(spark, data_dir), expected)


def test_merge_inserts_only_new_ids(spark, data_dir):
    event_log = read_input_rows(data_dir, "event_log")
    existing_ids = {row["id"] for row in event_log}
    existing_counts = Counter(row["event_ts"].date() for row in event_log)
    incoming_counts = Counter(
        (model.to_datetime(e["timestamp"]).date(), e["id"] in existing_ids)
        for e in model.valid_events(data_dir)
    )
    expected = (
        {
            "day": day,
            "rows_before": existing_counts[day],
            "inserted": incoming_counts[day, False],
            "skipped": incoming_counts[day, True],
            "rows_after": existing_counts[day] + incoming_counts[day, False],
        }
        for day in {*existing_counts, *(day for day, _ in incoming_counts)}
    )
    assert_same_rows(event_tables.merge_new_events(spark, data_dir), expected)


def test_source_quality_counts_every_delivery(spark, data_dir):
    def get_source_and_day(message):
        source = message.event["source"] if message.event else ""
        return "" if model.is_blank(source) else source, message.publish_time.date()

    deduped_by_group = model.group_by(model.kept_messages(data_dir), get_source_and_day)
    expected = []
    for (source, day), group in model.group_by(
        model.deliveries(data_dir), get_source_and_day
    ).items():
        deduped = deduped_by_group[source, day]
        invalid_count = sum(message.error is not None for message in deduped)
        counts = {
            "deliveries": len(group),
            "repeats": len(group) - len(deduped),
            "valid": len(deduped) - invalid_count,
        }
        metrics = {
            "json_form": sum(m.form == "json" for m in deduped),
            "invalid_share": invalid_count / len(deduped) if deduped else None,
        }
        expected.append(
            {
                "source": source,
                "day": day,
                "invalid": invalid_count,
                **counts,
                **metrics,
            }
        )
    assert_same_rows(quality.source_quality(spark, data_dir), expected)


def test_recovers_valid_events_dropped_as_duplicates_of_invalid_messages(
    spark, data_dir
):
    expected = [
        {
            "identity": identity,
            "blocking_message_id": first.message_id,
            "error": first.error,
            "message_id": first_valid.message_id,
            "type": first_valid.event["type"],
            "event_ts": model.to_datetime(first_valid.event["timestamp"]),
            "delay_us": (first_valid.publish_time - first.publish_time)
            // model.MICROSECOND,
        }
        for identity, (first, *duplicates) in model.group_by(
            model.deliveries(data_dir), lambda m: m.identity
        ).items()
        if first.error
        and (
            first_valid := next(
                (message for message in duplicates if not message.error), None
            )
        )
    ]
    assert expected
    assert_same_rows(quality.shadowed_events(spark, data_dir), expected)


def test_replay_resends_one_repaired_message_per_event(spark, data_dir):
    rows = sorted(
        read_input_rows(data_dir, "invalid_messages"),
        key=lambda row: (row["received_at"], row["message_id"]),
    )
    expected, resent_by_event_id = [], {}
    for row in model.deduplicate_by(rows, lambda row: row["message_id"]):
        if row["error"] == "event id/attribute mismatch":
            fields = {
                "message_id": row["message_id"],
                "attributes": row["message_attributes"],
            }
            message = model.judged({**fields, "payload": row["message_data"]})
            event_id = message.event and message.event["id"]
            error = next(iter(model.find_violations(message.event, event_id)), None)
            is_first = (
                error is None
                and resent_by_event_id.setdefault(event_id, message) is message
            )
            ids = {
                "message_id": message.message_id,
                "old_id_attribute": message.id_attribute,
                "event_id": event_id,
            }
            expected.append({**ids, "error": error, "resent": is_first})
    assert_same_rows(quality.replay_invalid_messages(spark, data_dir), expected)


def test_invalid_rate_counts_each_message_in_four_windows(spark, data_dir):
    slide, expected = timedelta(minutes=15), []
    windowed_messages = (
        (
            message.publish_time
            - (message.publish_time - model.EPOCH) % slide
            - offset * slide,
            message,
        )
        for message in model.kept_messages(data_dir)
        for offset in range(4)
    )
    for start, group in model.group_by(windowed_messages, lambda pair: pair[0]).items():
        invalid_count = sum(message.error is not None for _, message in group)
        counts = {
            "messages": len(group),
            "invalid": invalid_count,
            "undecodable": sum(m.event is None for _, m in group),
        }
        should_alert = invalid_count >= 3 and invalid_count * 10 > len(group)
        expected.append(
            {
                "window_start": start,
                **counts,
                "invalid_share": invalid_count / len(group),
                "alert": should_alert,
            }
        )
    assert_same_rows(quality.stream_invalid_rate(spark, data_dir), expected)
