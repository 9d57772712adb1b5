"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import TRANSFER_SIGNATURE
from chainloom.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(38)": pa.decimal128(38, 0),
}
Rows = Sequence[Mapping | tuple]


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls."""
    fields = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame; `schema` is either a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting DataFrame columns."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in result.columns))
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def list_data_files(data_dir: str) -> set[str]:
    """List data files recursively. File names are unique, so comparing them detects rewrites."""
    return {str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("part-*")}


def address(number: int) -> str:
    return f"0x{number:040x}"


def word(number: int) -> str:
    return f"0x{number:064x}"


def make_transfer_topics(sender: int, receiver: int) -> list[str]:
    return [TRANSFER_SIGNATURE, word(sender), word(receiver)]


def make_transfer_log(
    log_id: int, token: int = 1, value: int = 1, **overrides: object
) -> dict:
    """Build a raw Transfer log from address 1 to address 2, in its own transaction."""
    return {
        "id": log_id,
        "run_id": 1,
        "transaction_hash": word(log_id),
        "block_number": 1,
        "log_index": 0,
        "address": address(token),
        "data": word(value),
        "topics": json.dumps(make_transfer_topics(1, 2)),
        **overrides,
    }


def abi_encode_string(text: bytes) -> str:
    """ABI-encode a string return value as an offset word, a length word and the padded bytes."""
    return word(32) + word(len(text))[2:] + (text + bytes(-len(text) % 32)).hex()


def make_block_message(number: int, **overrides: object) -> dict:
    """Build a block message with one transaction that makes a native and a token transfer.

    Use `overrides` to set `hash`, `data` or `token`.
    """
    values = {"hash": word(number), "data": word(5), "token": 1, **overrides}
    call_addresses = {"callFrom": address(1), "callTo": address(2)}
    return {
        "header": {
            "number": number,
            "timestamp": 1_700_000_000 + number,
            "hash": word(number),
        },
        "transactions": [
            {
                "transactionIndex": 0,
                "hash": values["hash"],
                "from": address(1),
                "gas": "0x10",
            }
        ],
        "traces": [
            {
                "transactionIndex": 0,
                "callType": "call",
                "callValue": "0x7",
                **call_addresses,
            }
        ],
        "logs": [
            {
                "transactionIndex": 0,
                "logIndex": 0,
                "address": address(values["token"]),
                "data": values["data"],
                "topics": make_transfer_topics(1, 2),
            }
        ],
    }


def feed(spark: SparkSession, messages: Sequence[dict]) -> DataFrame:
    """Create a block feed DataFrame with one JSON line per message."""
    lines = [
        {"line_id": n, "line": json.dumps(message)}
        for n, message in enumerate(messages)
    ]
    return create_df(spark, "block_feed", lines)
