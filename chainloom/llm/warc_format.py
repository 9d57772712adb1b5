"""WARC 1.1 records in Zstandard archives, per the IIPC's "Zstandard Compression for WARC Files".

An archive starts with a skippable frame containing a dictionary trained on the archive's records.
Each record is compressed as a separate frame, so it can be read independently.
"""

from __future__ import annotations

import base64
import hashlib
import math
import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_HEADER_TERMINATOR = b"\r\n\r\n"

_DICTIONARY_BYTES = 112 * 2**10
_SAMPLE_BYTES = 32 * 2**10
_TRAINING_BYTES = 4 * 2**20
_MIN_SAMPLES = 16
_READ_BYTES = 2**14


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def compute_digest(content: bytes) -> str:
    return format_digest(hashlib.sha1(content).digest())


def serialize_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    return serialize_message("WARC/1.1", all_headers, block + _HEADER_TERMINATOR)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    headers, body = parse_message(record)
    content_length = int(headers["content-length"])
    if not record.startswith(b"WARC/") or body[content_length:] != _HEADER_TERMINATOR:
        raise ValueError("a frame doesn't hold exactly one WARC record")
    return headers, body[:content_length]


def compress_archive(records: Sequence[bytes], level: int) -> bytes:
    dictionary = _train_dictionary(records, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    frame_header = _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
    return b"".join([frame_header, compressed_dict, *map(compressor.compress, records)])


def _train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly spaced record chunks, repeating them if there are too few."""
    chunks = [
        memoryview(record)[start : start + _SAMPLE_BYTES]
        for record in records
        for start in range(0, len(record), _SAMPLE_BYTES)
    ]
    total_bytes = sum(map(len, records))
    samples = list(map(bytes, chunks[:: math.ceil(total_bytes / _TRAINING_BYTES)]))
    samples *= math.ceil(_MIN_SAMPLES / len(samples))
    dict_size = min(max(total_bytes // 50, 1024), _DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def read_frames(
    archive: memoryview, offset: int | None = None
) -> Iterator[tuple[int, bytes]]:
    """Yield (frame offset, decompressed record) pairs, starting at `offset` or the first record."""
    magic, dict_size = _FRAME_HEADER.unpack_from(archive)
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary frame")
    first_record_offset = _FRAME_HEADER.size + dict_size
    dictionary = bytes(archive[_FRAME_HEADER.size : first_record_offset])
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    start = first_record_offset if offset is None else offset
    while start < len(archive):
        decoder = decompressor.decompressobj()
        chunks = []
        end = start
        while not decoder.eof:
            if end == len(archive):
                raise ValueError("the archive ends within a record")
            chunks.append(decoder.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        yield start, b"".join(chunks)
        start = end - len(decoder.unused_data)
