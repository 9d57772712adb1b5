"""Tests for block and token lookup joins that avoid shuffling the left side."""

from __future__ import annotations

import pytest

from chainloom.jobs.models import build_models
from chainloom.operators import joins
from chainloom.sources.schemas import BLOCKS, LOGS, TRACES
from chainloom.storage.snapshots import SnapshotTable
from tests.support import assert_same_rows, create_df, settings
from tests.test_plans import NO_BROADCASTS, get_executed_plan

NUMBERS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 19_000_001, 2**63 - 1]


def test_fact_tables_are_built_without_shuffle_join(spark, lake, monkeypatch):
    row = {
        "id": 1,
        "number": 1,
        "block_number": 1,
        "value": "1",
        "token_address": "0xa",
    }
    for table in (BLOCKS, TRACES, LOGS):
        lake.landing(table).insert("initial", create_df(spark, table.schema, [row]))
    lake.token_table.write("initial", create_df(spark, "token_metadata", [row]))
    plans, original_stage = [], SnapshotTable.stage

    def capture_plan_and_stage(table, df):
        plans.append(get_executed_plan(df))
        return original_stage(table, df)

    monkeypatch.setattr(SnapshotTable, "stage", capture_plan_and_stage)
    with settings(spark, NO_BROADCASTS):
        build_models(lake, select=["fct_native_transfers", "fct_token_transfers"])
    assert sorted(plan.count("BroadcastHashJoin") for plan in plans) == [1, 2]
    assert not any("SortMergeJoin" in plan for plan in plans)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("repeats", [[], [(64, 7)]])
def test_paged_lookup_matches_standard_join(spark, how, repeats):
    df = create_df(
        spark, "id BIGINT, n BIGINT", list(enumerate([*NUMBERS, 2, 3, 64, 500]))
    )
    lookup_rows = [(n, index) for index, n in enumerate(NUMBERS)] + [
        (2, None),
        *repeats,
    ]
    lookup_df = create_df(spark, "n BIGINT, v BIGINT", lookup_rows)
    assert_same_rows(
        joins.lookup_in_place(df, lookup_df, ["n"], how), df.join(lookup_df, "n", how)
    )


@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_table_above_size_threshold_is_not_broadcast(spark, monkeypatch, key):
    monkeypatch.setattr(joins, "BROADCAST_TABLE_BYTES", 500)
    df = spark.range(200).selectExpr(f"{key} AS k")
    lookup_df = spark.range(100).selectExpr(f"{key} AS k", "id AS v")
    with settings(spark, NO_BROADCASTS):
        joined_df = joins.lookup_in_place(df, lookup_df, ["k"])
        assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
