"""Write pages to WARC 1.1 files with payload deduplication."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.instants import as_utc
from minutebook.llm.frames import (
    checkpoint_to_scratch,
    keeps_only_result,
    to_utf8_bytes,
)
from minutebook.llm.warc_format import resolve_filesystem
from minutebook.operators.skew import SaltedGroups
from minutebook.sources.folders import Folder

# WARC header field that stores the page id.
ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3


@keeps_only_result
def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> DataFrame:
    """Write one record per page to a new or empty ``folder``; return each file's ``path``, ``records`` and ``bytes``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the first by id and then URL is written as a
    response and the rest as revisits of it. Null ids sort last, and duplicate rows produce duplicate records. A null
    payload is written as empty, a null URL as ``about:blank``, and line breaks in header values are percent-encoded.

    Each task writes a hidden temporary file and then renames it, so a retry overwrites its file instead of adding one.
    """
    output_dir = Folder(pages.sparkSession, folder)
    output_dir.create()
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = to_utf8_bytes(payload_column)
    # Deduplicate on SHA-256 because SHA-1, which WARC digests use, has known collisions.
    page = F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.coalesce(url_column, F.lit("about:blank")).alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    captures = pages.select(page.alias("page"), payload.alias("payload"))
    revisits = _find_revisits(
        captures.filter(F.length("payload") >= min_revisit_bytes).select(
            "page", "page.content"
        )
    )
    date = as_utc(captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = captures.join(revisits, "page", "left").select(
        _build_record(date, content_type).alias("record")
    )
    write_partition = partial(_write_file, folder=output_dir.uri, compress=compress)
    return records.mapInArrow(write_partition, "path string, records long, bytes long")


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 of ``data`` in uppercase Base32, the encoding used for WARC digests."""

    def hex_to_base32hex(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    digits = F.transform(F.array(F.sha1(data)), hex_to_base32hex)[0]
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


@keeps_only_result
def _find_revisits(pages: DataFrame) -> DataFrame:
    """Pair each duplicate ``page`` with its ``original``, the first page in sort order with the same content."""
    content_groups = SaltedGroups(checkpoint_to_scratch(pages), "content", "page")
    summary = content_groups.agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates = content_groups.join(summary.filter(F.col("copies") > 1))
    return (
        duplicates.filter(F.col("page") != F.col("original"))
        .select("page", "original")
        .distinct()
    )


def _build_record(date: str, content_type: str) -> Column:
    page, original = F.col("page"), F.col("original")
    is_revisit = original.isNotNull()
    http_fields = {
        "Content-Type": F.lit(content_type),
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, date)),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        ID_FIELD: page["id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        _build_header("WARC/1.1", fields), http_header, body, F.lit(b"\r\n\r\n")
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting fields with null values."""

    def escape_newlines(value: Column) -> Column:
        return F.replace(
            F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
            F.lit("\n"),
            F.lit("%0A"),
        )

    lines = (
        F.concat(F.lit(f"{name}: "), escape_newlines(value))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its original without a lookup."""
    digest = F.md5(F.concat(F.lit(date), F.to_json(page)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    file_system, path = resolve_filesystem(folder)
    file_name = (
        f"part-{TaskContext.get().partitionId():05}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record in chain([first_record], records):
            file.write(
                zlib.compress(record, _GZIP_LEVEL, wbits=31) if compress else record
            )
            record_count += 1
        file_size = file.tell()
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{file_name}"],
            "records": [record_count],
            "bytes": [file_size],
        }
    )
