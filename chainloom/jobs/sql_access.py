"""Expose the lake's tables to analysts through the Spark SQL catalog."""

from __future__ import annotations

from pyspark.sql.types import StructType

from chainloom.files import HadoopFileSystem
from chainloom.functions.catalog import register_sql_functions
from chainloom.functions.sql import quote_identifier
from chainloom.jobs.models import define_models
from chainloom.plans.models import MODELS
from chainloom.sources.schemas import RAW_TABLES
from chainloom.storage.lake import FACTS, Lake


def register_sql_catalog(lake: Lake) -> None:
    """Register the staging views, the SQL functions and the current snapshot of each table.

    The directory `facts/tokens` becomes `facts.tokens`, and likewise for `landing` and `warehouse`.
    Uncommitted loads and builds are excluded, and tables that were never written appear empty.
    """
    tables = [*map(lake.landing, RAW_TABLES), lake.token_table]
    tables += [lake.dim_transactions, lake.fact_transfers]
    for name, df in define_models(lake).items():
        if MODELS[name].materialized == "view":
            df.createOrReplaceTempView(name)
        elif MODELS[name].materialized == "table":
            tables.append(lake.built_table(f"{FACTS}/{MODELS[name].table}", df))
    for table in tables:
        _register_table_view(lake, table.path, table.schema, table.current_paths())
    register_sql_functions(lake.spark)


def _register_table_view(
    lake: Lake, path: str, schema: str, data_dirs: list[str]
) -> None:
    *_, database, name = path.split("/")
    query = f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))"
    if data_dirs:
        relative_paths = ",".join(
            data_dir.removeprefix(f"{path}/") for data_dir in data_dirs
        )
        path_glob = (
            f"{HadoopFileSystem(lake.spark, path).qualified(path)}/{{{relative_paths}}}"
        )
        columns = ", ".join(StructType.fromDDL(schema).names)
        query = f"SELECT {columns} FROM parquet.{quote_identifier(path_glob)}"
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    lake.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
