"""Blob storage that tasks read and write in a shared directory, using Arrow file systems.

Files are content-addressed and become visible only when complete, so writes are idempotent when a
task is retried after executor loss. Readers locate files through a manifest that Spark commits.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Mapping
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(location)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            parts.path if parts.scheme else location
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def write_blob(folder: str, suffix: str, content: bytes | pa.Buffer) -> str:
    """Write `content` to `folder` and return the file name."""
    filesystem, path = _resolve_filesystem(folder)
    filename = hashlib.sha256(content).hexdigest()[:32] + suffix
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{filename}")
    return filename


def read_blob(location: str) -> pa.Buffer:
    """Read a file into a buffer, memory-mapping it if locally mounted and fetching it otherwise."""
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        return file.read_buffer()


def write_arrays(folder: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write flattened numeric arrays to one uncompressed Arrow file and return the file name."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, values.size], values.ravel())
            for name, values in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return write_blob(folder, ".arrow", sink.getvalue())


def read_arrays(location: str) -> dict[str, np.ndarray]:
    """Read arrays saved by `write_arrays` as zero-copy views, so mapped files load on demand."""
    batch = pa.ipc.open_file(read_blob(location)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
