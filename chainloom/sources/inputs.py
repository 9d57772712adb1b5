"""Read input tables, each stored as a `<name>.parquet` file or directory under one root."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chainloom.files import MissingInputError, create_empty_df
from chainloom.functions.events import has_transfer_prefix
from chainloom.operators.dedup import deduplicate, deduplicate_and_filter
from chainloom.sources.schemas import (
    INPUT_SCHEMAS,
    LOGS,
    RAW_TABLES,
    RAW_TABLES_BY_NAME,
    RawRows,
    RawTable,
)

log = logging.getLogger(__name__)


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet table at `path` using the schema for `name` in `INPUT_SCHEMAS`."""
    try:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
    except AnalysisException as error:
        raise MissingInputError(path) from error


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, required: bool = True) -> DataFrame:
        """Read a table in `INPUT_SCHEMAS`. A missing table is read as empty unless `required`."""
        try:
            return read_input(self.spark, name, self.path(name))
        except MissingInputError:
            if required:
                raise
            log.warning("%s is absent and taken as empty", self.path(name))
            return create_empty_df(self.spark, INPUT_SCHEMAS[name])

    def raw(self, table: RawTable, required: bool = True) -> DataFrame:
        """Read a raw table, including duplicates."""
        return self.table(f"raw_{table.name}", required)

    def all_raw(self, required: bool = True) -> RawRows:
        return {table: self.raw(table, required) for table in RAW_TABLES}

    def landed(self, name: str) -> DataFrame:
        """Read a model source by name: token_metadata or deduplicated rows of a raw table."""
        if name == "token_metadata":
            return self.table(name)
        if name == "transfer_logs":
            return deduplicate_and_filter(
                self.raw(LOGS), LOGS.key, has_transfer_prefix("topics")
            )
        table = RAW_TABLES_BY_NAME[name]
        return deduplicate(self.raw(table), table.key)
