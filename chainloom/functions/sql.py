"""Shared helpers for building SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `agg`."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_column_no_pushdown(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that downstream filters don't re-evaluate it.

    Predicate pushdown inlines a column's expression into the filters that use it. Spark can't push
    them through a generator, so the value is wrapped in a single-element array and exploded.
    """
    computed_df = rows.selectExpr("*", f"{expression} AS _once")
    return computed_df.selectExpr(
        "* EXCEPT (_once)", f"explode(array(_once)) AS {name}"
    )


def exact_sum(amount: str, condition: str = "true") -> str:
    """Sum non-negative amounts matching `condition`; 0 if none match, null at 10^38 or above."""
    return f"try_sum(IF({condition}, {amount}, 0))"


def digest(columns: Iterable[str]) -> str:
    """Hash the column values with SHA-256, to compare wide rows without shuffling them."""
    return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"


def text_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
