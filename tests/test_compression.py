"""Test that stored hex strings compress well regardless of the session's codec."""

from __future__ import annotations

from chainloom.execution import ScratchSpace
from chainloom.operators.joins import estimate_size_bytes
from chainloom.storage.loads import LoadTable
from tests.support import settings


def test_hex_hashes_compress_to_near_binary_size(spark, lake):
    hashes_df = spark.range(0, 10_000, 1, 1).selectExpr("sha2(string(id), 256) AS hash")
    snappy_conf = {"spark.sql.parquet.compression.codec": "snappy"}
    with settings(spark, snappy_conf), ScratchSpace(spark) as scratch:
        loaded_df = LoadTable(spark, lake.path("loaded"), "hash STRING").write(
            "initial", hashes_df
        )
        for df in (
            loaded_df,
            lake.replace_table("built", hashes_df),
            scratch.keep("kept", hashes_df),
        ):
            assert estimate_size_bytes(df) < 40 * 10_000
