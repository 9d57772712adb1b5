"""Helpers for fault-tolerant intermediate results and concurrent Spark actions."""

from __future__ import annotations

import ctypes
import gc
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chainloom.files import PARQUET_CODEC, HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="chainloom-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputation when a plan reuses them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def release_job_resources(spark: SparkSession) -> None:
    """Release finished jobs' broadcasts and shuffle files between the steps of a long pipeline.

    Spark cleans them up only when their references are garbage collected, which can take half an
    hour. The C allocator likewise retains the memory of freed arrays until `malloc_trim` is called.
    """
    gc.collect()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    spark.sparkContext._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block; lost partitions are recomputed.

    The cache is materialized eagerly so that concurrent readers don't each compute it.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


class ScratchSpace:
    """Context manager for temporary Parquet tables in the shared directory, deleted on exit.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, which
    matters in iterative jobs.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")
        self._files = HadoopFileSystem(spark, self._folder)
        self._tables: dict[str, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove(self._folder)

    def folder(self, name: str) -> str:
        """Return a unique path for temporary files that are deleted on exit."""
        return f"{self._folder}/{name}-{uuid.uuid4().hex}"

    def keep(
        self, name: str, rows: DataFrame, folder_by: str | None = None
    ) -> DataFrame:
        """Write `rows` to Parquet and read them back, replacing any earlier table named `name`."""
        path = self.folder(name)
        rows.write.parquet(path, partitionBy=folder_by, compression=PARQUET_CODEC)
        if name in self._tables:
            self._files.remove(self._tables[name])
        self._tables[name] = path
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a `submit` function that runs Spark actions in a thread pool.

    Actions inherit the caller's job group. Exiting the context waits for them to finish.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently over a few items so small jobs don't leave cores idle."""
    with in_background(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]
