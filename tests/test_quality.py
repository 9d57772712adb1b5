"""Tests for data quality checks and audits on invalid input."""

from __future__ import annotations

import pytest

from chainloom.quality.audits import schema_audit
from chainloom.quality.checks import (
    Check,
    ValidationError,
    build_check_report,
    require_valid,
    split_by_checks,
)
from tests.support import create_df, collect_rows

CHECKS = [
    Check("isn't negative", "n < 0", "negatives"),
    Check("is even", "n % 2 != 0", "odd"),
]


@pytest.fixture
def numbers(spark):
    return create_df(spark, "n INT", [(None,), (-1,), (2,), (3,)])


def test_report_includes_every_check_and_treats_null_as_passing(numbers):
    expected = [("is even", 4, 2, False), ("isn't negative", 4, 1, False)]
    assert collect_rows(build_check_report(numbers, CHECKS)) == expected


def test_validation_error_lists_every_failed_check(numbers):
    require_valid(numbers.filter("n = 2"), CHECKS, "numbers")
    with pytest.raises(ValidationError, match="numbers was not loaded") as exc_info:
        require_valid(numbers, CHECKS, "numbers")
    assert exc_info.value.failures == {"isn't negative": 1, "is even": 2}


def test_invalid_rows_are_quarantined_once_per_failed_check(numbers):
    valid_df, invalid_df = split_by_checks(numbers, CHECKS)
    assert collect_rows(valid_df) == [(None,), (2,)]
    assert collect_rows(invalid_df) == [
        (-1, "is even"),
        (-1, "isn't negative"),
        (3, "is even"),
    ]


def test_schema_audit_merges_partition_schemas_and_reports_unreadable_datasets(
    spark, tmp_path
):
    create_df(spark, "a STRING", [("",), (None,)]).write.parquet(
        str(tmp_path / "grown/part=1")
    )
    create_df(spark, "a STRING, b BIGINT", [("x", 1)]).write.parquet(
        str(tmp_path / "grown/part=2")
    )
    # Simulate a corrupt dataset with a non-Parquet file.
    (tmp_path / "broken").write_text("this is plain text")
    datasets = {name: str(tmp_path / name) for name in ("absent", "broken", "grown")}
    assert collect_rows(schema_audit(spark, datasets)) == [
        ("absent", None, None, "unreadable", None, None),
        ("broken", None, None, "unreadable", None, None),
        ("grown", "a", 1, "string", 3, 1),
        ("grown", "b", 2, "bigint", 3, 2),
        ("grown", "part", 3, "int", 3, 0),
    ]
