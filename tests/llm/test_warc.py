"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from reelmart.llm.jobs import archive_pages
from reelmart.llm.warc import build_record_index, read_archives, write_archives
from reelmart.llm.zstd_frames import compress_archives, read_frames
from tests.llm.corpus import generate_text, with_conflicting_columns

NOW = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
PAGES = [
    *(
        (n, f"https://example.com/{n}", f"<p>{generate_text(n % 150)}</p>")
        for n in range(200)
    ),
    (200, None, None),
    (201, "https://example.com/a b\r\nWARC-Type: forged", ""),
    (202, "https://example.com/é", "\r\n\r\nWARC/1.1\r\n\U0001f600\x00"),
    (203, "https://example.com/long", generate_text(3, 100_000)),
    (204, "https://example.com/twice", "twice"),
    (204, "https://example.com/twice", "twice"),
    (205, "https://example.com/thrice", "twice"),
    (None, "https://example.com/unnumbered", "twice"),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


def make_warc_record(
    block=b"hello", version="WARC/1.0", ending=b"\r\n\r\n", **header_overrides
):
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:uuid:0>",
        "WARC_Date": "2024-01-01T00:00:00Z",
        "Content_Length": len(block),
    } | header_overrides
    lines = [
        f"{name.replace('_', '-')}: {v}" for name, v in headers.items() if v is not None
    ]
    return "\r\n".join([version, *lines, "", ""]).encode() + block + ending


def test_pages_are_archived_as_responses_or_revisits_of_first_copy(spark, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            n
            for n, _, other_html in PAGES
            if (other_html or "") == (html or "") and n is not None
        )
        type_and_ref = (
            ("response", None) if page_id in (first_id, None) else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *type_and_ref, None] += 1
    result_df = archive_pages(spark, str(tmp_path)).drop("url")
    assert Counter(map(tuple, result_df.collect())) == expected


def test_payloads_and_headers_round_trip_in_standard_warc_zst_format(spark, tmp_path):
    folder = tmp_path / "archives"
    write_archives(
        make_pages_df(spark, PAGES),
        str(folder),
        NOW,
        min_revisit_bytes=6,
        archive_bytes=9000,
    )
    rows = read_archives(spark, str(folder)).toArrow().to_pylist()
    records = {row["page_id"]: row for row in rows}
    for page_id, _, html in PAGES:
        payload = None if page_id in range(150, 200) else (html or "").encode()
        assert (records[page_id]["payload"], records[page_id]["captured_at"]) == (
            payload,
            NOW,
        )
    assert records[200]["url"] == "about:blank"
    assert records[201]["url"] == "https://example.com/a%20b%0D%0AWARC-Type:%20forged"

    files = list(folder.glob("*.warc.zst"))
    decompressed = b""
    for archive in (file.read_bytes() for file in files):
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        decompressed += decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
    assert len(files) > 2 and decompressed.count(b"\r\nWARC-Record-ID: ") == len(PAGES)


def test_reports_invalid_records_and_continues_reading(spark, tmp_path):
    expected_errors = {
        make_warc_record(version="WARC/9"): "version",
        make_warc_record(WARC_Date=None): "no warc-date",
        make_warc_record(WARC_Date="yesterday"): "isoformat",
        make_warc_record(WARC_Type="response"): "no warc-target-uri",
        make_warc_record(Content_Length=4): "Content-Length",
        make_warc_record(Content_Length=99): "Content-Length",
        make_warc_record(Content_Length="-4"): "Content-Length",
        make_warc_record(ending=b""): "Content-Length",
        make_warc_record() + make_warc_record(): "Content-Length",
        make_warc_record(Note="a\r\nb"): "colon",
        make_warc_record(WARC_Payload_Digest="sha1:" + "A" * 32): "digest",
        make_warc_record(b"0" * 5000): "expands",
    }
    hex_digest = f"sha1:{hashlib.sha1(b'hello').hexdigest()}"
    valid = make_warc_record(Note="folded\r\n line", WARC_Payload_Digest=hex_digest)
    frames = [
        zstandard.compress(record)
        for invalid in expected_errors
        for record in (invalid, valid)
    ]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames))
    rows = (
        read_archives(spark, str(tmp_path), most_record_bytes=4000)
        .orderBy("offset")
        .collect()
    )
    assert [row.frame_bytes for row in rows] == list(map(len, frames))
    assert all(
        message in row.error
        for row, message in zip(rows[::2], expected_errors.values())
    )
    assert {(row.error, bytes(row.payload)) for row in rows[1::2]} == {(None, b"hello")}


@pytest.mark.parametrize("is_compressed", [False, True])
def test_reads_compressed_and_uncompressed_dictionaries(is_compressed):
    records = [make_warc_record(generate_text(n).encode()) for n in range(200)] + [
        make_warc_record(b"0" * 400_000)
    ]
    dictionary = zstandard.train_dictionary(4096, records[:200])
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if is_compressed
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = b"".join(map(compressor.compress, records))
    archive = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes + frames
    assert [frame.content for frame in read_frames(archive, 10**6)] == records
    assert all(frame.error for frame in read_frames(frames, 10**6))
    assert [frame.error for frame in read_frames(archive[:50], 10**6)] == [
        "bad dictionary: cut off"
    ]


def test_corrupt_frame_does_not_affect_other_records():
    records = [make_warc_record(generate_text(n).encode()) for n in range(100)]
    [archive] = compress_archives(records, 10**6)
    corrupt_archive = bytearray(archive[:-5])
    corrupt_archive[list(read_frames(archive, 10**6))[40].offset + 30] ^= 1
    contents = [frame.content for frame in read_frames(bytes(corrupt_archive), 10**6)]
    assert contents == [*records[:40], None, *records[41:99], None]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "archives"), NOW)
    assert (
        build_record_index(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )
