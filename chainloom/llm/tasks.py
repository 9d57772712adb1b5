"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.execution import new_temp_path
from chainloom.files import HadoopFileSystem
from chainloom.llm.arrays import lengths_to_offsets, run_starts

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20
_ARCHIVE_NAME = "chainloom-tasks.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed."""
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files("chainloom"), "chainloom"
            ):
                archive.writestr(name, source)
        path = f"{new_temp_path(spark, 'library')}/{_ARCHIVE_NAME}"
        HadoopFileSystem(spark, path).write(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each group. The caller must bound the group size."""
    ship_library(df.sparkSession)

    def apply_to_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    return df.groupBy(key).applyInArrow(apply_to_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func` to each cogroup. The caller must bound the group size."""
    ship_library(left.sparkSession)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def make_text_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[pa.Array], np.ndarray]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a text column.

    Each task calls `func_factory` once and applies the returned function to each slice of texts.
    """
    ship_library(spark)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [func(texts[row_slice]) for row_slice in slices_by_bytes(texts)]
                )
            )

    return F.arrow_udf(evaluate, return_type)


def sanitize_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slices_by_bytes(values: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of at most `size` bytes, not counting each slice's last value."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    boundaries = run_starts(starts // size)[1:].tolist()
    return [slice(start, end) for start, end in pairwise([0, *boundaries, len(values)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Batches:
    """Split batches so each holds about `size` bytes of `column`, which must not contain nulls."""
    for batch in batches:
        for row_slice in slices_by_bytes(batch[column], size):
            yield batch[row_slice]
