"""Explicit schemas and keys for the input tables, so no job relies on schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainloom.operators.dedup import Key


@dataclass(frozen=True)
class RawTable:
    """One of the four tables that block messages are flattened into."""

    name: str
    fields: str
    key: Key
    block_column: str = "block_number"

    @property
    def schema(self) -> str:
        """The DDL schema: `id` (ingestion order), `run_id` (the ingesting run), then `fields`."""
        return f"id BIGINT, run_id BIGINT, {self.fields}"

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.fields.split(",")]


BLOCKS = RawTable(
    "blocks",
    "number BIGINT, timestamp BIGINT, hash STRING, gas_used STRING, gas_limit STRING",
    Key(("number",)),
    block_column="number",
)
TRANSACTIONS = RawTable(
    "transactions",
    "hash STRING, block_number BIGINT, transaction_index BIGINT, from_address STRING, "
    "to_address STRING, value STRING, gas STRING, gas_price STRING",
    Key(("hash",)),
)
TRACES = RawTable(
    "traces",
    "transaction_hash STRING, block_number BIGINT, trace_address STRING, call_type STRING, "
    "error STRING, from_address STRING, to_address STRING, value STRING",
    Key(("transaction_hash", "trace_address"), nullable=True),
)
LOGS = RawTable(
    "logs",
    "transaction_hash STRING, block_number BIGINT, log_index BIGINT, address STRING, "
    "data STRING, topics STRING",
    Key(("transaction_hash", "log_index"), nullable=True),
)
RAW_TABLES = (BLOCKS, TRANSACTIONS, TRACES, LOGS)
RAW_TABLES_BY_NAME = {table.name: table for table in RAW_TABLES}
RawRows = dict[RawTable, DataFrame]

TOKEN_KEY = Key(("token_address",))
TOKEN_METADATA_SCHEMA = (
    "token_address STRING, token_name STRING, symbol STRING, decimals INT, "
    "total_supply STRING, supply_source STRING"
)

INPUT_SCHEMAS = {
    **{f"raw_{table.name}": table.schema for table in RAW_TABLES},
    "block_feed": "line_id BIGINT, received_at TIMESTAMP_NTZ, line STRING",
    "extract_runs": "run_id BIGINT, job_name STRING, first_block BIGINT, last_block BIGINT, "
    "updated_at TIMESTAMP_NTZ",
    "token_metadata": TOKEN_METADATA_SCHEMA,
    "metadata_calls": "call_id BIGINT, token_address STRING, call_name STRING, success BOOLEAN, "
    "return_data STRING",
    "token_requests": "token_address STRING",
    "address_labels": "address STRING, label STRING",
}

BLOCK_MESSAGE_SCHEMA = """STRUCT<
    header: STRUCT<
        number: BIGINT, timestamp: BIGINT, hash: STRING, gasUsed: STRING, gasLimit: STRING>,
    transactions: ARRAY<STRUCT<
        transactionIndex: BIGINT, hash: STRING, `from`: STRING, `to`: STRING, value: STRING,
        gas: STRING, gasPrice: STRING>>,
    traces: ARRAY<STRUCT<
        transactionIndex: BIGINT, traceAddress: ARRAY<BIGINT>, error: STRING, callFrom: STRING,
        callTo: STRING, callValue: STRING, callType: STRING>>,
    logs: ARRAY<STRUCT<
        transactionIndex: BIGINT, logIndex: BIGINT, address: STRING, data: STRING,
        topics: ARRAY<STRING>>>>"""
