"""Append-only tables with one directory per load."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from chainloom.files import (
    PARQUET_CODEC,
    HadoopFileSystem,
    conform_to_schema,
    read_parquet,
)
from chainloom.functions.sql import digest, aliased_columns
from chainloom.operators.dedup import Key
from chainloom.operators.joins import estimate_size_bytes, lookup
from chainloom.operators.ordering import with_running_total
from chainloom.storage.keys import KEY_HASH_FIELD, new_first_copies, with_key_hash

COMPACTED_FILE_BYTES = 128 * 2**20


def generate_load_name(prefix: str) -> str:
    """Generate a unique name for a load that does not need to be identified on retry."""
    return f"{prefix}-{uuid.uuid4().hex}"


class _CommitMarker(NamedTuple):
    """Fields in the name of the empty marker file that makes a completed directory visible."""

    number: int
    next_id: int
    folder: str


class LoadTable:
    """An append-only table in which each load writes only to its own directory.

    A load becomes visible on commit and is immutable afterwards. Writes are idempotent by load
    name, so rerunning a job that failed before recording its progress creates no duplicates.
    Loads must run one at a time, but `compact` may run concurrently with them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)

    def read(self) -> DataFrame:
        """Read all committed loads. A missing table is read as empty."""
        return read_parquet(self.spark, self.schema, self.current_paths())

    def write(self, load_name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the named load unless it is already committed, and read the load back."""
        if not self._parts(load_name):
            self._add(load_name, df)
        return self._read(self._parts(load_name))

    def next_id(self) -> int:
        """Return an ID greater than every stored `id`."""
        return max((commit.next_id for commit in self._commits()), default=1)

    def current_paths(self) -> list[str]:
        """Return the active data directories. Other data directories can be safely deleted."""
        compactions, loads = self._visible()
        return [f"{self.path}/{commit.folder}" for commit in [*compactions, *loads]]

    def compact(
        self, sort_columns: Sequence[str], target_file_bytes: int = COMPACTED_FILE_BYTES
    ) -> None:
        """Merge the loads since the last compaction into a few files sorted by `sort_columns`.

        Readers see the original loads until the compacted directory is committed.
        """
        _, loads = self._visible()
        if len(loads) < 2:
            return
        df = self._read(loads)
        num_files = min(
            math.ceil(estimate_size_bytes(df) / target_file_bytes), len(df.inputFiles())
        )
        folder = f"compacted={loads[0].number}-{uuid.uuid4().hex}"
        self._save(
            df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
                *sort_columns
            ),
            folder,
        )
        self._publish(loads[-1]._replace(folder=folder))

    def _add(self, load_name: str, df: DataFrame) -> None:
        last_commit = max(self._commits(), default=_CommitMarker(0, 1, ""))
        commit = _CommitMarker(
            last_commit.number + 1,
            last_commit.next_id,
            f"{_folder(load_name)}.{last_commit.number + 1}",
        )
        self._save(df, commit.folder)
        if self.schema.startswith("id "):
            next_id_expr = f"greatest(max(id) + 1, {last_commit.next_id})"
            commit = commit._replace(
                next_id=self._read([commit]).selectExpr(next_id_expr).first()[0]
            )
        self._publish(commit)

    def _save(self, df: DataFrame, folder: str) -> None:
        path = f"{self.path}/{folder}"
        self._as_stored(df).write.parquet(
            path, mode="overwrite", compression=PARQUET_CODEC
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema)

    def _publish(self, commit: _CommitMarker) -> None:
        self._files.touch(f"{self.path}/_commits/{','.join(map(str, commit))}")

    def _commits(self) -> list[_CommitMarker]:
        marker_fields = (
            name.split(",") for name in self._files.names(f"{self.path}/_commits")
        )
        return sorted(
            _CommitMarker(*map(int, numbers), folder)
            for *numbers, folder in marker_fields
        )

    def _visible(self) -> tuple[list[_CommitMarker], list[_CommitMarker]]:
        """Return the contiguous sequence of compactions and the loads they do not yet cover."""
        commits, compactions, last_compacted = self._commits(), [], 0
        for commit in commits:
            if commit.folder.startswith(f"compacted={last_compacted + 1}-"):
                compactions.append(commit)
                last_compacted = commit.number
        loads = (commit for commit in commits if commit.folder.startswith("load="))
        return compactions, [
            commit for commit in loads if commit.number > last_compacted
        ]

    def _parts(self, load_name: str) -> list[_CommitMarker]:
        return [
            c for c in self._commits() if c.folder == f"{_folder(load_name)}.{c.number}"
        ]

    def _read(self, commits: Sequence[_CommitMarker]) -> DataFrame:
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        return read_parquet(self.spark, self.schema, paths)


def _folder(load_name: str) -> str:
    return f"load={quote(load_name, safe='')}"


class KeyedTable(LoadTable):
    """An insert-only table that keeps the first row written for each key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Key) -> None:
        super().__init__(spark, path, schema)
        self.key = key

    def insert(
        self,
        load_name: str,
        df: DataFrame,
        order: str = "id",
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Insert the first row by `order` for each new key in `df`, and return the load's rows.

        `transform` may add columns to the new rows. Rerunning a load, even with different input,
        keeps its stored rows and appends the rest. Rows with null keys are matched by content.
        """
        paths = self.current_paths()
        stored = (
            read_parquet(self.spark, f"{self.schema}, {KEY_HASH_FIELD}", paths)
            if paths
            else None
        )
        with new_first_copies(df, self.key, order, stored) as new_rows:
            if self.key.nullable and (previous_commits := self._parts(load_name)):
                has_null_key = f"NOT {self.key.complete}"
                new_null_key_rows = _subtract_stored_rows(
                    df.filter(has_null_key),
                    self._read(previous_commits).filter(has_null_key),
                    order,
                )
                new_rows = new_rows.filter(self.key.complete).unionByName(
                    new_null_key_rows
                )
            self._add(load_name, transform(new_rows))
        return self._read(self._parts(load_name))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return with_key_hash(super()._as_stored(df), self.key)


def _subtract_stored_rows(df: DataFrame, stored: DataFrame, order: str) -> DataFrame:
    """Return the multiset difference `df` - `stored` by content, removing the earliest matches."""
    common_columns = [name for name in df.columns if name in stored.columns]
    content_hash = digest(
        name for name in common_columns if name not in ("id", "run_id")
    )
    stored_counts = stored.groupBy(*aliased_columns(_content=content_hash)).agg(
        *aliased_columns(_stored="count(*)")
    )
    hashed = df.selectExpr("*", f"{content_hash} AS _content")
    numbered = with_running_total(hashed, ["_content"], [order], "1")
    remaining = lookup(numbered, stored_counts, ["_content"]).filter(
        "running_total > coalesce(_stored, 0)"
    )
    return remaining.select(*df.columns)
