"""Snapshot tables that are fully overwritten on each write: models, token file and job marks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chainloom.files import (
    PARQUET_CODEC,
    HadoopFileSystem,
    MissingInputError,
    conform_to_schema,
    create_empty_df,
)
from chainloom.sources.schemas import TOKEN_METADATA_SCHEMA

_VERSION_MARKER_PREFIX = "_VERSION_"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SnapshotTable:
    """A double-buffered table whose writes alternate between two directories.

    A write goes to the inactive directory and commits by adding the next version marker.
    Until then readers see the previous snapshot, and the write itself can safely read from it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        names = self._files.names(self._folder(0)) + self._files.names(self._folder(1))
        versions = [
            int(name.removeprefix(_VERSION_MARKER_PREFIX))
            for name in names
            if name.startswith(_VERSION_MARKER_PREFIX)
        ]
        return max(versions, default=0)

    def read(self, required: bool = False) -> DataFrame:
        """Read the current snapshot. A missing table reads as empty, or raises if `required`."""
        if paths := self.current_paths():
            return self._load(paths)
        if required:
            raise MissingInputError(self.path)
        return create_empty_df(self.spark, self.schema)

    def write(self, df: DataFrame) -> None:
        self._save(conform_to_schema(df, self.schema), self._folder(self.version() + 1))
        self.publish()

    def stage(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back. Other readers see it only after `publish`."""
        staging_dir = self._folder(self.version() + 1)
        self._save(conform_to_schema(df, self.schema), staging_dir)
        return self._load([staging_dir])

    def publish(self) -> None:
        version = self.version() + 1
        self._files.touch(f"{self._folder(version)}/{_VERSION_MARKER_PREFIX}{version}")

    def current_paths(self) -> list[str]:
        version = self.version()
        return [self._folder(version)] if version else []

    def _folder(self, version: int) -> str:
        return f"{self.path}/copy-{version % 2}"

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, mode="overwrite", compression=PARQUET_CODEC)


class TokenFile(SnapshotTable):
    """Token metadata as CSV with a header. An empty field is null and `""` is an empty string.

    Until the first write, the table reads any seed CSV files placed in its root directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, TOKEN_METADATA_SCHEMA)

    def current_paths(self) -> list[str]:
        return super().current_paths() or [
            f"{self.path}/{name}"
            for name in self._files.names(self.path)
            if name.endswith(".csv")
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        # Spark also reads `""` as null unless `nullValue` is set to a different string.
        return self.spark.read.csv(
            paths,
            schema=self.schema,
            multiLine=True,
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
            **_CSV_DIALECT,
        )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.csv(path, mode="overwrite", **_CSV_DIALECT)
