"""Write web pages to Zstandard-compressed WARC archives, and read and validate those archives.

Spark deduplicates the payloads, commits the files and distributes them to read tasks, so this
works on any file system that Spark supports and a failed task leaves no partial output.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm.arrays import limit_arrow_batch_size
from reelmart.llm.zstd_frames import (
    compress_archives,
    read_frames,
    build_skippable_header,
)
from reelmart.operators.joins import lookup_join
from reelmart.session import materialize
from reelmart.sources.files import glob_paths, rename

TARGET_ARCHIVE_BYTES = 2**26
MAX_RECORD_BYTES = 2**28

_ARCHIVE_SUFFIX = ".warc.zst"
_BATCH_BYTES = 2**22
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Versions, mandatory fields and revisit profile defined by the WARC standard.
_WARC_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELDS_BY_TYPE = {
    "response": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id, url, html`` to archives in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records. A null html is written as
    empty, a null url as ``about:blank``, and spaces and control characters in a url are
    percent-encoded. A page with a null id is always a response. Duplicate rows produce duplicate
    records, and other columns are ignored.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in compress_archives(records, archive_bytes):
            # Spark's text writer copies bytes verbatim but appends a newline, so make readers skip it.
            yield pa.record_batch({"archive": [archive + build_skippable_header(1)]})

    limit_arrow_batch_size(pages_df.sparkSession)
    archives_df = _mark_duplicate_payloads(pages_df, min_revisit_bytes).mapInArrow(
        compress_batches, "archive binary"
    )
    writer = archives_df.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")
    for path in glob_paths(pages_df.sparkSession, output_dir, "part-*.txt"):
        rename(pages_df.sparkSession, path, path.removesuffix(".txt") + _ARCHIVE_SUFFIX)


def read_archives(
    spark: SparkSession, path: str, most_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one row of headers and ``payload`` per record.

    Validates each record's version, mandatory fields, date, length, trailing line breaks and SHA-1
    payload digest. A record that is invalid or decompresses to more than ``most_record_bytes`` has
    only its location and an ``error``, and subsequent records are still read. Each task loads whole
    compressed files, which Spark limits to 2 GB each, but buffers only a few megabytes of records.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for frame in read_frames(content.as_py(), most_record_bytes):
                location = {
                    "path": file_path.as_py(),
                    "offset": frame.offset,
                    "frame_bytes": frame.size,
                }
                try:
                    fields = (
                        {"error": frame.error}
                        if frame.error
                        else _parse_record(frame.content)
                    )
                except ValueError as exc:
                    fields = {"error": f"bad record: {exc}"}
                rows.append(location | fields)
                buffered_bytes += frame.size + len(frame.content or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files_df = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{_ARCHIVE_SUFFIX}")
    return files_df.select("path", "content").mapInArrow(
        decode_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_record_index(records_df: DataFrame) -> DataFrame:
    """Return the records with ``payload`` dropped and ``payload_bytes`` and ``refers_to`` added.

    For a revisit, these are the payload size and ``page_id`` of the response it references.
    Both are null if that response is missing.
    """
    payload_size = F.length("payload").cast("bigint")
    entries_df = materialize(
        records_df.withColumn("payload_bytes", payload_size).drop("payload")
    )
    responses_df = entries_df.where(col("record_type") == "response")
    targets_df = responses_df.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = entries_df.where(is_revisit).drop("payload_bytes")
    resolved_df = lookup_join(revisits_df, targets_df, ["refers_to_record"], "left")
    return entries_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _mark_duplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for duplicate payloads, the ``original`` page id."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads_df = pages_df.select(col("page_id").cast("bigint"), "url", payload)
    hashed_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    grouped = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    id_ranges_df = grouped.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    # Materialize so Spark knows the table size and avoids shuffling pages when duplicates are few.
    duplicates_df = materialize(
        id_ranges_df.where(col("first") < col("last")).drop("last")
    )
    original = when(col("first") < col("page_id"), col("first")).alias("original")
    return lookup_join(hashed_df, duplicates_df, ["content"], "left").select(
        *payloads_df.columns, original
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = _compute_digest(payload)
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_headers}Content-Length: {len(payload)}".encode() + _BLANK_LINE
    if original is None:
        block += payload
        fields = {"WARC-Type": "response"}
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, date, digest),
        }
    fields |= {
        "WARC-Record-ID": _make_record_id(page_id, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_WARC_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def _make_record_id(page_id: int | None, date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{date}/{digest}').urn}>"


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into column values. Raises ValueError on the first validation failure."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = fields["content-length"]
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise ValueError(
            f"Content-Length {length} does not lead to the end of the record"
        )

    payload: bytes | None = body[: int(length)]
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = declared_digest if algorithm == "SHA1" else None
    if digest and len(digest) == 40:
        digest = base64.b32encode(bytes.fromhex(digest)).decode()
    if fields["warc-type"] == "revisit":
        payload = None
    else:
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        declared_digest = digest
        digest = _compute_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError("the payload does not have its digest")
    page_id = fields.get("page-id")
    if page_id and not -(2**63) <= int(page_id) < 2**63:
        raise ValueError("the page id is out of range")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse and validate the header fields, unfolding continuation lines and lowercasing names."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _WARC_VERSIONS:
        raise ValueError("no known WARC version")
    parts = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in parts):
        raise ValueError("a header line has no colon")
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    for name in (*_MANDATORY_FIELDS, *_FIELDS_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            raise ValueError(f"no {name}")
    return fields
