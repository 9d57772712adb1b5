"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainloom.operators.ordering import top_n_per_group


@dataclass(frozen=True)
class Key:
    """The columns that identify a row.

    A `nullable` key follows SQL UNIQUE semantics: rows with a null key column are never duplicates.
    Any other key follows PRIMARY KEY semantics: rows with a null key column are rejected.
    """

    columns: tuple[str, ...]
    nullable: bool = False

    @property
    def complete(self) -> str:
        """SQL predicate that is true when all key columns are non-null."""
        return (
            "(" + " AND ".join(f"{column} IS NOT NULL" for column in self.columns) + ")"
        )

    @property
    def accepted(self) -> str:
        """SQL predicate that is true when a row satisfies the key's nullability constraint."""
        return "true" if self.nullable else self.complete


def deduplicate(
    df: DataFrame, key: Key, order_by: str = "id", within: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the smallest `order_by` for each combination of `key` and `within`.

    `order_by` must be unique per row. If the key is nullable, rows with a null key column are also
    grouped by `order_by`, which retains all of them and avoids skew on null keys.
    """
    partition_by = [*within, *key.columns]
    if key.nullable:
        partition_by.append(f"IF({key.complete}, NULL, {order_by})")
    else:
        df = df.filter(key.complete)
    return top_n_per_group(df, partition_by, order_by, count=1, rank="_copy").drop(
        "_copy"
    )


def deduplicate_and_filter(
    df: DataFrame, key: Key, condition: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the smallest id for each key, then filter by `condition`.

    The filter can't run before the shuffle, because a later duplicate must not replace a first row
    that fails it. Instead, failing rows have their non-key columns nulled to reduce shuffle size.
    """
    key_cols = {"id", *within, *key.columns}
    masked_df = df.selectExpr("*", f"{condition} AS _wanted").selectExpr(
        *(c if c in key_cols else f"IF(_wanted, {c}, NULL) AS {c}" for c in df.columns),
        "_wanted",
    )
    return deduplicate(masked_df, key, within=within).filter("_wanted").drop("_wanted")
