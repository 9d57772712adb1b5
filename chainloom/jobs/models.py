"""Materialize the models as views and tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from chainloom.execution import in_background
from chainloom.operators.joins import lookup, lookup_in_place
from chainloom.plans.models import MODELS, JoinFunction
from chainloom.storage.lake import FACTS, Lake
from chainloom.storage.snapshots import SnapshotTable

Source = Callable[[str], DataFrame]


def build_models(
    lake: Lake, source: Source | None = None, select: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Build all models, or the selected ones, in dependency order and return them by name.

    Each model and its upstream staging views are registered as temporary views. Table models are
    also written under `facts/`, where downstream models read them. Unselected tables are inlined.
    Readers see the last successful build of every table until all the new ones are complete.

    `source` resolves source names to DataFrames and defaults to the lake's landing tables.
    """
    selected = select or [
        name for name in MODELS if MODELS[name].materialized != "inline"
    ]
    staged_tables: list[SnapshotTable] = []
    views: dict[str, DataFrame] = {}

    def materialize(name: str, df: DataFrame) -> DataFrame:
        model = MODELS[name]
        if name in selected and model.materialized == "table":
            staged_tables.append(
                table := lake.built_table(f"{FACTS}/{model.table}", df)
            )
            df = table.stage(df)
        if name in selected or model.materialized == "view":
            views[name] = df
        return df

    source = source or lake.landed
    built_models = _run_in_dependency_order(
        lake.spark, selected, source, lookup_in_place, materialize
    )
    for table in staged_tables:
        table.publish()
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return built_models


def define_models(lake: Lake) -> dict[str, DataFrame]:
    """Return every model as a lazy plan over the landing tables, without materializing it."""
    return _run_in_dependency_order(
        lake.spark, MODELS, lake.landed, lookup, lambda _, df: df
    )


def _run_in_dependency_order(
    spark: SparkSession,
    names: Collection[str],
    source: Source,
    join_fn: JoinFunction,
    materialize_fn: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Define each named or upstream model once its inputs are ready, and apply `materialize_fn`."""
    futures: dict[str, Future] = {}

    def resolve(name: str) -> DataFrame:
        if name not in MODELS:
            return source(name)
        inputs = [futures[dep].result() for dep in MODELS[name].inputs]
        return materialize_fn(name, MODELS[name].over(inputs, join_fn))

    with in_background(spark) as submit:
        for name in TopologicalSorter(_resolve_dependencies(names)).static_order():
            futures[name] = submit(resolve, name)
    return {name: futures[name].result() for name in names}


def _resolve_dependencies(names: Collection[str]) -> dict[str, list[str]]:
    """Return the dependency graph of the named models and all their upstream models."""
    graph = {name: MODELS[name].inputs for name in names}
    upstream = {dep for inputs in graph.values() for dep in inputs if dep in MODELS}
    return {**_resolve_dependencies(upstream), **graph} if upstream else graph


def build_model_report(built_models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per built model with its materialization type and row count."""
    counts = (
        df.selectExpr(
            f"'{name}' AS model_name",
            f"'{MODELS[name].materialized}' AS materialized",
            "count(*) AS row_count",
        )
        for name, df in built_models.items()
    )
    return reduce(DataFrame.union, counts)
