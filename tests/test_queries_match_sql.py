"""Compare each query that has an exact result with its reference SQL, run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from chainloom.queries.catalog import discover_queries, load_sql_definitions
from tests.support import assert_same_rows, run_sql

SQL_DEFINITIONS = load_sql_definitions()
DATA_DIR_FIXTURES = ("sample_dir", "irregular_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future of its Spark and DuckDB results.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_spark_and_duckdb(name, data_dir):
        return discover_queries()[name](spark, data_dir).toArrow(), run_sql(
            data_dir, SQL_DEFINITIONS[name]
        )

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in test_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dir_fixture): pool.submit(
            run_spark_and_duckdb, name, request.getfixturevalue(dir_fixture)
        )
        for name, dir_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


def get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_reference_sql(results, name, folder):
    actual, expected = results[name, folder].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    assert folder != "sample_dir" or actual.num_rows > 0
