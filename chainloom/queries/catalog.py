"""Catalog of queries by name and their DuckDB SQL definitions."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from chainloom.queries import (
    audits,
    estimates,
    feed,
    loading,
    models,
    reports,
    stages,
    streams,
    tokens,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("chainloom.queries") / "sql"
_SHARED_TERMS_FILE = "_terms.sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        feed,
        stages,
        models,
        tokens,
        loading,
        audits,
        reports,
        estimates,
        streams,
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def with_shared_terms(statement: str) -> str:
    """Prepend the shared SQL definitions to a statement. The input tables must exist as views."""
    return f"{(_SQL_DIR / _SHARED_TERMS_FILE).read_text(encoding='utf-8')}FROM (\n{statement})"


def load_sql_definitions() -> dict[str, str]:
    """Load the independent SQL reference implementation of each query with an exact result."""
    return {
        file.name.removesuffix(".sql"): with_shared_terms(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name != _SHARED_TERMS_FILE
    }
