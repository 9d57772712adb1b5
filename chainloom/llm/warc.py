"""Write and read web pages as dictionary-compressed WARC files.

Each task writes the archives for its own partition. Payloads are deduplicated: each is stored
once, and duplicates become revisit records, which are built from digests to avoid shuffling
payloads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import __version__
from chainloom.execution import ScratchSpace
from chainloom.functions.sql import aliased_columns
from chainloom.llm import blobs, warc_format
from chainloom.llm.frames import repartition_work, drop_or_deduplicate_keys
from chainloom.llm.tasks import Batches, map_batches, split_batches
from chainloom.operators.joins import lookup

ARCHIVE_BYTES = 64 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder.

    Returns a manifest with each archive's `name`, number of `pages` and `size`. Each archive holds
    about `archive_bytes` before compression. Empty input produces no archives.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among rows with identical
    payloads of at least `min_revisit_bytes`, the row with the largest id becomes the response
    record. All others, including exact duplicates of that row, become revisit records. Null ids
    sort lowest, and ties are broken by the larger URL. A null URL is written as about:blank, and
    invalid URL characters are percent-encoded.
    """
    pages = pages.select(
        pages["page_id"].cast("bigint"),
        F.make_valid_utf8(pages["url"]).alias("url"),
        F.coalesce(pages["html"], F.lit("")).cast("binary").alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        digests = pages.select(
            F.struct("page_id", "url", _page_key(pages).alias("key")).alias("page"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha1("payload")).alias("sha1"),
            F.length("payload").cast("bigint").alias("size"),
            F.xxhash64("payload").alias("second_hash"),
        )
        digests = scratch.keep(
            "digests", digests.filter(F.col("size") >= min_revisit_bytes)
        )
        revisits = scratch.keep("revisits", _find_revisits(digests))
        revisit_keys = revisits.selectExpr(
            "page.key", "page.key = original.key AS keep_one"
        ).distinct()
        responses = drop_or_deduplicate_keys(
            pages, _page_key(pages), scratch.keep("surplus", revisit_keys)
        )
        records = responses.unionByName(
            revisits.selectExpr(
                "page.page_id",
                "page.url",
                "X'' AS payload",
                "row",
                "sha1",
                "size",
                "original",
            ),
            allowMissingColumns=True,
        )
        write_partition = partial(_write_archives, folder, date, archive_bytes, level)
        manifest = map_batches(
            records, write_partition, "name STRING, pages BIGINT, size BIGINT"
        )
        manifest.write.parquet(f"{folder}/_manifest")
    return _read_manifest(pages.sparkSession, folder)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/_manifest/*.parquet")


def _page_key(pages: DataFrame) -> Column:
    return F.struct(
        pages["page_id"], F.xxhash64(pages["url"], pages["payload"]).alias("hash")
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the rows that duplicate another row's payload, each with its `original` page.

    SHA-1 collisions can be crafted, so payloads must also match on a second hash.
    """
    payload_key = ["sha1", "size", "second_hash"]
    originals = (
        digests.groupBy(*payload_key)
        .agg(*aliased_columns(first="max(struct(page, row))", copies="count(*)"))
        .filter("copies > 1")
    )
    duplicates = lookup(digests, originals, payload_key, "inner").filter(
        "row != first.row"
    )
    return duplicates.selectExpr(
        "page", "row", "sha1", "size", "first.page AS original"
    )


def _write_archives(
    folder: str, date: str, archive_bytes: int, level: int, batches: Batches
) -> Batches:
    rows = (
        row for batch in split_batches(batches, "payload") for row in batch.to_pylist()
    )
    for records in _group_into_archives(
        (_build_page_record(row, date) for row in rows), archive_bytes
    ):
        content = warc_format.compress_archive(
            [_build_warcinfo_record(records[0], date), *records], level
        )
        name = blobs.write_blob(folder, ".warc.zst", content)
        yield pa.record_batch(
            {"name": [name], "pages": [len(records)], "size": [len(content)]}
        )


def _group_into_archives(
    records: Iterable[bytes], archive_bytes: int
) -> Iterator[list[bytes]]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= archive_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _record_id(*key_parts: object) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_URL, safe=_URL_SAFE_CHARACTERS)


def _build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(warc_format.compute_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    block = f"software: chainloom/{__version__}\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.serialize_record(headers, block.encode())


def _build_page_record(row: dict, date: str) -> bytes:
    original = row["original"]
    payload = row["payload"]
    digest = (
        warc_format.format_digest(row["sha1"])
        if original
        else warc_format.compute_digest(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, digest, row["page_id"], row["url"], row["row"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": row["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, digest, original["page_id"], original["url"], None
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    payload_bytes = row["size"] if original else len(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return warc_format.serialize_record(
        headers, warc_format.serialize_message("HTTP/1.1 200 OK", http_headers, payload)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the archives listed in a folder's manifest.

    Each row has `archive`, `offset`, `record_id`, `record_type`, `page_id` and `url`, plus the
    `payload_bytes` and unprefixed `payload_digest` of the full payload. Responses include the
    `payload`; revisits reference the response's page and record ids in `refers_to` and
    `refers_to_record`. A corrupt archive fails the job.
    """

    def read_partition(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            for rows in batched(_read_archive_rows(folder, name), 1000):
                yield pa.RecordBatch.from_pylist(list(rows), _RECORD_SCHEMA)

    names = _read_manifest(spark, folder).select("name")
    schema = ", ".join(
        f"{field.name} {field.type}" for field in _RECORD_SCHEMA
    ).replace("int64", "long")
    return map_batches(repartition_work(names, names.count()), read_partition, schema)


def _read_archive_rows(folder: str, name: str) -> Iterator[dict]:
    archive = memoryview(blobs.read_blob(f"{folder}/{name}"))
    for offset, record in warc_format.read_frames(archive):
        headers, block = warc_format.parse_record(record)
        record_type = headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = warc_format.parse_message(block)
        digest = headers["warc-payload-digest"]
        if record_type == "response" and warc_format.compute_digest(payload) != digest:
            raise ValueError(
                f"the record at {offset} of {name} doesn't match its digest"
            )
        page_id = headers.get("page-id")
        refers_to = headers.get("refers-to-page-id")
        yield {
            "archive": name,
            "offset": offset,
            "record_id": headers["warc-record-id"],
            "record_type": record_type,
            "page_id": page_id and int(page_id),
            "url": headers["warc-target-uri"],
            "payload": payload if record_type == "response" else None,
            "payload_bytes": (
                len(payload)
                if record_type == "response"
                else int(http_headers["content-length"])
            ),
            "payload_digest": digest.removeprefix("sha1:"),
            "refers_to": refers_to and int(refers_to),
            "refers_to_record": headers.get("warc-refers-to"),
        }
