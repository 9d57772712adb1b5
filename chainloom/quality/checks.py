"""Row-level data quality checks, evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.sql import aliased_columns, text_literal


@dataclass(frozen=True)
class Check:
    """A row check that fails if SQL `fails_when` is true (null passes); `counter` is its count column."""

    name: str
    fails_when: str
    counter: str


FACT_CHECKS = (
    Check(
        "no negative transfer values",
        "transfer_value_normalized < 0",
        "negative_values",
    ),
    Check("no null transaction hashes", "transaction_hash IS NULL", "null_hashes"),
)


class ValidationError(ValueError):
    """Raised when validation fails; `failures` maps each failed check to its failing row count."""

    def __init__(self, table: str, failures: dict[str, int]) -> None:
        summary = "; ".join(
            f"{name}: {count} failing rows" for name, count in failures.items()
        )
        super().__init__(f"{table} was not loaded. {summary}")
        self.failures = failures


def count_failures(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return checked_rows and each check's failure count per group."""
    count_exprs = {check.counter: f"count_if({check.fails_when})" for check in checks}
    return df.groupBy(*group_by).agg(
        *aliased_columns(checked_rows="count(*)", **count_exprs)
    )


def build_check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with checked_rows, failing_rows and passed, even for empty input."""
    stack_args = ", ".join(
        f"{text_literal(check.name)}, {check.counter}" for check in checks
    )
    return (
        count_failures(df, checks)
        .selectExpr(
            "*", f"stack({len(checks)}, {stack_args}) AS (check_name, failing_rows)"
        )
        .selectExpr(
            "check_name", "checked_rows", "failing_rows", "failing_rows = 0 AS passed"
        )
    )


def require_valid(df: DataFrame, checks: Sequence[Check], table: str) -> None:
    """Validate `df` before a load, raising a `ValidationError` that lists any failed checks."""
    failed_checks = build_check_report(df, checks).filter("NOT passed").collect()
    if failed_checks:
        raise ValidationError(
            table, {row.check_name: row.failing_rows for row in failed_checks}
        )


def split_by_checks(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows; the latter appear once per failed check_name."""
    fails_any = " OR ".join(f"({check.fails_when}) IS TRUE" for check in checks)
    failed_names = F.array(
        *(F.when(F.expr(check.fails_when), check.name) for check in checks)
    )
    invalid_df = df.filter(fails_any).withColumn(
        "check_name", F.explode(F.array_compact(failed_names))
    )
    return df.filter(f"NOT ({fails_any})"), invalid_df
