import base64
import gzip
import hashlib
from collections import Counter

import pytest

from minutebook.llm.plans import warc_round_trip
from minutebook.llm.warc_format import DamagedArchiveError
from minutebook.llm.warc_reader import read_warc
from minutebook.llm.warc_writer import write_warc
from tests.llm.support import generate_text, table
from tests.support.frames import collect_rows, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n {record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_adversarial_payloads(encode):
    """Build synthetic payloads with nested archives or fake headers whose length extends to the next real record."""
    nested_archive = b"".join(encode(record(f"inner{i}", b"x" * i)) for i in range(12))
    fake_record = record("false", b"up to the real trailer")[:-4]
    text_payloads = [generate_text(i, i * 3).encode() for i in range(20)]
    return [
        b"",
        nested_archive,
        fake_record,
        b"WARC/1.0\r\n" * 300,
        *text_payloads,
        b"\x1f\x8b\x08" * 50,
        nested_archive,
    ]


def stored(data):
    return gzip.compress(data, compresslevel=0)


def test_ignores_magic_bytes_in_payloads_regardless_of_split_size(spark, tmp_path):
    expected = []
    for filename, encode in (("a b.warc", bytes), ("c%20.warc.gz", stored)):
        blocks = {
            f"{filename}-{i}": block
            for i, block in enumerate(make_adversarial_payloads(encode))
        }
        (tmp_path / filename).write_bytes(
            b"".join(encode(record(*entry)) for entry in blocks.items())
        )
        expected += blocks.items()
    (tmp_path / "empty.warc").touch()
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record("first", b"1") + record("second", b"2"))
    )
    expected = sorted([*expected, ("first", b"1"), ("second", b"2")])
    for range_bytes in (211, 1 << 20):
        assert (
            collect_sorted_tuples(
                read_warc(spark, str(tmp_path), range_bytes), "record_id", "payload"
            )
            == expected
        )


def test_truncated_record_raises_unless_salvage_is_enabled(spark, tmp_path):
    # Deliberately corrupted: the second record is truncated, and the third is intact but unreachable.
    first_record = record("kept", b"whole")
    (tmp_path / "cut.warc").write_bytes(
        first_record + record("cut", b"y" * 500)[:200] + record("lost", b"z")
    )
    with pytest.raises(DamagedArchiveError, match=f"byte {len(first_record)}"):
        read_warc(spark, str(tmp_path))
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), salvage=True), "record_id"
    ) == [("kept",)]


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    nested_record = record("inner", b"text").decode()
    htmls = [
        None,
        "",
        "é😀",
        nested_record,
        generate_text(1, 60_000),
        "é😀",
        nested_record,
        *["hot"] * 40,
        "\r\n\r\n",
    ]
    rows = [(100 - i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (1, None, "no url"),
        (2, "http://a.example/\r\nContent-Length: 0", "odd url"),
        rows[8],
        (None, "u", "hot"),
    ]
    table(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        ] += 1
    assert (
        Counter(collect_sorted_tuples(warc_round_trip(spark, str(tmp_path))))
        == expected
    )


def test_writes_valid_warc_and_skips_dedup_below_min_revisit_bytes(spark, tmp_path):
    rows = [
        (1, "http://a/", "long body"),
        (2, "http://b/", "long body"),
        (3, None, "x"),
        (4, "http://d/", "x"),
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA)
    files = collect_rows(
        write_warc(pages_df, str(tmp_path), min_revisit_bytes=2, compress=False)
    )
    written_bytes = b"".join(path.read_bytes() for path in tmp_path.iterdir())
    assert (
        sum(file["records"] for file in files),
        sum(file["bytes"] for file in files),
    ) == (4, len(written_bytes))
    assert (
        written_bytes.count(b"long body")
        == written_bytes.count(b"WARC-Refers-To-Target-URI: http://a/\r\n")
        == 1
    )
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path)), "target_uri", "record_type", "payload"
    ) == [
        ("about:blank", "response", b"x"),
        ("http://a/", "response", b"long body"),
        ("http://b/", "revisit", b""),
        ("http://d/", "response", b"x"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
