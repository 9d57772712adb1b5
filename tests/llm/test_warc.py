"""Test WARC archives for lossless round trips and format compatibility with other tools."""

from __future__ import annotations

import base64
import hashlib
import struct
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest
import zstandard

from chainloom.llm import queries, warc, warc_format
from tests.llm.corpus import generate_text, read_rows, write_table
from tests.support import create_df, sort_rows, collect_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, key INT, payload INT"
# Synthetic test data, including a page body and a URL that mimic WARC records.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    *[(9, "http://b.example/", "<p>same</p>")] * 2,
    (None, None, "<p>same</p>"),
    (2, "http://c.example/", None),
    (3, "", ""),
    (
        4,
        "http://d.example/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n日本語\x00",
    ),
    (5, "http://e.example/", generate_text(Random(1), 200_000)),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_query_returns_one_response_record_per_distinct_payload(
    spark, sample_dir, tmp_path
):
    sample_pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    pages = [
        (page_id + 100, *rest) for page_id, *rest in sample_pages
    ] + EDGE_CASE_PAGES
    columns = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    response_page_ids, expected = {}, []
    for page_id, _, html in sort_rows(pages)[::-1]:
        payload = (html or "").encode()
        record_type = "revisit" if payload in response_page_ids else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest(payload),
                record_type,
                response_page_ids.get(payload),
            )
        )
        response_page_ids.setdefault(payload, page_id)
    result_df = queries.archived_pages(
        spark, write_table(tmp_path, "pages", columns, pages)
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    manifest_df = warc.write_archives(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
        archive_dir,
        5,
        archive_bytes=1000,
    )
    assert collect_rows(manifest_df, "sum(pages)") == [(len(EDGE_CASE_PAGES),)]
    records = warc.read_archives(spark, archive_dir).collect()
    records_by_id = {record.record_id: record for record in records}
    restored = [
        (r.page_id, records_by_id[r.refers_to_record or r.record_id].payload)
        for r in records
    ]
    assert sort_rows(restored) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert len(records_by_id) == len(EDGE_CASE_PAGES)
    assert sort_rows((r.page_id,) for r in records if r.refers_to == 9) == [
        (None,),
        (1,),
        (9,),
    ]
    assert "http://d.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit" in {
        r.url for r in records
    }


def test_archive_starts_with_dictionary_and_supports_random_access(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    warc.write_archives(
        pages_df, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    (archive_path,) = tmp_path.glob("*.warc.zst")
    content = archive_path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()

    size_without_dictionary = 0
    for offset, payload in collect_rows(
        warc.read_archives(spark, str(tmp_path)), "offset", "payload"
    ):
        frame_header = zstandard.get_frame_parameters(content[offset:])
        assert (
            frame_header.has_checksum and frame_header.dict_id == dictionary.dict_id()
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(content[offset:])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            payload + b"\r\n\r\n"
        )
        assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in record
        size_without_dictionary += len(zstandard.compress(record))
    assert len(content) < 0.85 * size_without_dictionary


@pytest.mark.parametrize(
    "block", [b"", Random(2).randbytes(100_000), bytes(10**7)], ids=len
)
def test_single_record_round_trips_and_truncated_archive_raises(block):
    record = warc_format.serialize_record({"WARC-Type": "resource"}, block)
    archive = memoryview(warc_format.compress_archive([record], level=3))
    assert [content for _, content in warc_format.read_frames(archive)] == [record]
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc_format.read_frames(archive[:-3]))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_archives(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path)
    ).isEmpty()
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()
