"""Data lake layout: locations of the batch jobs' tables under one root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import ALL_BLOCKS, CHUNK_BLOCKS, BlockRange
from chainloom.execution import new_temp_path
from chainloom.functions.events import has_transfer_prefix
from chainloom.sources.schemas import (
    RAW_TABLES,
    RAW_TABLES_BY_NAME,
    TOKEN_KEY,
    TOKEN_METADATA_SCHEMA,
    RawRows,
    RawTable,
)
from chainloom.storage import schemas
from chainloom.storage.loads import KeyedTable, LoadTable
from chainloom.storage.marks import HighWaterMarkStore
from chainloom.storage.partitioned import RangePartitionedTable
from chainloom.storage.snapshots import SnapshotTable, TokenFile

# Derived rows are much narrower than raw rows, so a partition of the same size holds more blocks.
DERIVED_PARTITION_BLOCKS = 5_000
# Directory for models materialized as tables.
FACTS = "facts"


@dataclass(frozen=True)
class Lake:
    """The tables that the jobs read and write. Each is created on its first write."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared temporary directory."""
        return cls(spark, new_temp_path(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def built_table(self, name: str, template: DataFrame) -> SnapshotTable:
        """Return a full-refresh derived table. A failed build keeps the last good snapshot."""
        return SnapshotTable(
            self.spark, self.path(name), template.schema.toNullable().toDDL()
        )

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the next snapshot of a full-refresh table and read it back."""
        table = self.built_table(name, df)
        table.write(df)
        return table.read()

    def raw(self, table: RawTable) -> RangePartitionedTable:
        """Return the table of extracted rows, including duplicates, partitioned by chunk."""
        path = self.path(f"raw/{table.name}")
        return RangePartitionedTable(
            self.spark, path, table.schema, CHUNK_BLOCKS, table.block_column
        )

    def read_raw(self, block_range: BlockRange = ALL_BLOCKS) -> RawRows:
        return {table: self.raw(table).read_range(block_range) for table in RAW_TABLES}

    def reserve_raw_ids(self, count: int) -> int:
        """Reserve `count` consecutive unused raw row IDs and return the first."""
        counter = SnapshotTable(
            self.spark, self.path("control/raw_ids"), "next_id BIGINT"
        )
        first_id = counter.read().first().next_id if counter.version() else 1
        counter.write(self.spark.sql(f"SELECT {first_id + count}L AS next_id"))
        return first_id

    def cleaned(self, name: str) -> RangePartitionedTable:
        block_column = "number" if name == "blocks" else "block_number"
        return self._derived(
            f"cleaned/{name}", schemas.CLEANED_SCHEMAS[name], block_column
        )

    @property
    def enriched_transfers(self) -> RangePartitionedTable:
        return self._derived(
            "enriched/token_transfers", schemas.ENRICHED_TRANSFERS_SCHEMA
        )

    @property
    def unified_transfers(self) -> RangePartitionedTable:
        return self._by_run("unified/transfers", schemas.UNIFIED_TRANSFERS_SCHEMA)

    @property
    def dim_transactions(self) -> RangePartitionedTable:
        return self._by_run(
            "warehouse/dim_transactions", schemas.DIM_TRANSACTIONS_SCHEMA
        )

    @property
    def fact_transfers(self) -> RangePartitionedTable:
        return self._by_run("warehouse/fact_transfers", schemas.FACT_TRANSFERS_SCHEMA)

    def landing(self, table: RawTable) -> KeyedTable:
        """Return the deduplicated landing table, which keeps the first extracted row per key."""
        return KeyedTable(
            self.spark, self.path(f"landing/{table.name}"), table.schema, table.key
        )

    def read_landing(self) -> RawRows:
        return {table: self.landing(table).read() for table in RAW_TABLES}

    def landed(self, name: str) -> DataFrame:
        """Read a landing table by name. These tables are the sources for the models."""
        if name == "token_metadata":
            return self.token_table.read()
        if name == "transfer_logs":
            return self.landed("logs").filter(has_transfer_prefix("topics"))
        return self.landing(RAW_TABLES_BY_NAME[name]).read()

    @property
    def token_table(self) -> KeyedTable:
        path = self.path("landing/token_metadata")
        return KeyedTable(self.spark, path, TOKEN_METADATA_SCHEMA, TOKEN_KEY)

    @property
    def token_file(self) -> TokenFile:
        return TokenFile(self.spark, self.path("token_metadata"))

    @property
    def token_queue(self) -> KeyedTable:
        """The tokens that had no metadata when first seen, each with its source log."""
        path = self.path("control/token_queue")
        return KeyedTable(self.spark, path, schemas.TOKEN_QUEUE_SCHEMA, TOKEN_KEY)

    @property
    def feed_files(self) -> LoadTable:
        """Index of the highest block number in each feed file."""
        schema = "file STRING, size BIGINT, highest BIGINT"
        return LoadTable(self.spark, self.path("control/feed_files"), schema)

    @property
    def marks(self) -> HighWaterMarkStore:
        return HighWaterMarkStore(self.spark, self.path("control/marks"))

    @property
    def run_reports(self) -> LoadTable:
        """Validation reports, with one row each time a run is validated for the warehouse."""
        return LoadTable(
            self.spark, self.path("control/run_reports"), schemas.RUN_REPORTS_SCHEMA
        )

    @property
    def run_ledger(self) -> LoadTable:
        """Audit log of the token file and fact changes made by each full run of the staged job."""
        return LoadTable(
            self.spark, self.path("control/run_ledger"), schemas.RUN_LEDGER_SCHEMA
        )

    def _by_run(self, name: str, schema: str) -> RangePartitionedTable:
        return self._derived(name, f"{schema}, run_id BIGINT")

    def _derived(
        self, name: str, schema: str, block_column: str = "block_number"
    ) -> RangePartitionedTable:
        return RangePartitionedTable(
            self.spark, self.path(name), schema, DERIVED_PARTITION_BLOCKS, block_column
        )
