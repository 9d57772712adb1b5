"""Audits of the raw tables' schemas, keys and numeric string columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from chainloom.execution import run_concurrently
from chainloom.functions.quantities import classify_quantity_format, to_decimal, to_long
from chainloom.functions.sql import (
    digest,
    aliased_columns,
    quote_identifier,
    text_literal,
)
from chainloom.sources.schemas import (
    BLOCKS,
    LOGS,
    TRACES,
    TRANSACTIONS,
    RawRows,
    RawTable,
)

log = logging.getLogger(__name__)

_QUANTITY_CONVERTERS = {
    BLOCKS: {"gas_used": to_long, "gas_limit": to_long},
    TRANSACTIONS: {"value": to_decimal, "gas": to_long, "gas_price": to_long},
    TRACES: {"value": to_decimal},
    LOGS: {"data": to_decimal},
}
_UNREADABLE_REPORT_SQL = """
    SELECT :name AS table_name, string(NULL) AS column_name, int(NULL) AS position,
        'unreadable' AS data_type, bigint(NULL) AS row_count, bigint(NULL) AS null_count"""


def schema_audit(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """Return one row per column in each named Parquet dataset's merged schema, with its null count.

    A dataset whose schema can't be read produces a single row with the data_type `unreadable`.
    """

    def audit_dataset(name: str) -> DataFrame:
        try:
            return _profile_columns(
                name, spark.read.parquet(datasets[name], mergeSchema=True)
            )
        except (PySparkException, Py4JJavaError) as error:
            log.warning("%s can't be read: %s", name, str(error).splitlines()[0])
            return spark.sql(_UNREADABLE_REPORT_SQL, args={"name": name})

    return reduce(DataFrame.union, run_concurrently(spark, audit_dataset, datasets))


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = ", ".join(
        f"""struct(
            {text_literal(field.name)} AS column_name,
            {position} AS position,
            {text_literal(field.dataType.simpleString())} AS data_type,
            count(*) AS row_count,
            count(*) - count({quote_identifier(field.name)}) AS null_count)"""
        for position, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({column_stats}) AS found").selectExpr(
        f"{text_literal(table_name)} AS table_name", "inline(found)"
    )


def key_uniqueness(raw: RawRows) -> DataFrame:
    """Count each table's duplicate keys and how many of them have conflicting rows."""
    return reduce(
        DataFrame.union,
        (_summarize_duplicate_keys(table, df) for table, df in raw.items()),
    )


def _summarize_duplicate_keys(table: RawTable, df: DataFrame) -> DataFrame:
    key_not_null = table.key.complete
    return (
        df.selectExpr(*table.key.columns, f"{digest(table.columns)} AS content")
        .groupBy(*table.key.columns)
        .agg(
            *aliased_columns(copies="count(*)", disagree="min(content) != max(content)")
        )
        .selectExpr(
            f"'raw_{table.name}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            f"coalesce(sum(copies) FILTER (WHERE NOT {key_not_null}), 0) AS null_key_rows",
            f"count_if({key_not_null}) AS distinct_keys",
            f"count_if({key_not_null} AND copies > 1) AS repeated_keys",
            f"count_if({key_not_null} AND disagree) AS conflicting_keys",
            f"coalesce(sum(copies - 1) FILTER (WHERE {key_not_null}), 0) AS surplus_rows",
        )
    )


def quantity_audit(raw: RawRows) -> DataFrame:
    """Count hex, decimal, missing, unparseable and overflowing values per numeric string column."""
    formats = reduce(
        DataFrame.union,
        (_classify_quantity_formats(table, df) for table, df in raw.items()),
    )
    return formats.groupBy("table_name", "column_name", "form").agg(
        *aliased_columns(row_count="count(*)", first_id="min(id)")
    )


def _classify_quantity_formats(table: RawTable, df: DataFrame) -> DataFrame:
    converters = _QUANTITY_CONVERTERS[table]
    formats = df.selectExpr(
        "id",
        f"'raw_{table.name}' AS table_name",
        *(
            f"{classify_quantity_format(name, convert(name))} AS {name}"
            for name, convert in converters.items()
        ),
    )
    return formats.unpivot(
        ["id", "table_name"], list(converters), "column_name", "form"
    )
