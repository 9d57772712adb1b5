"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest

from chainloom.chain import BlockRange
from chainloom.jobs import extraction
from chainloom.jobs.models import define_models
from chainloom.operators.joins import lookup
from chainloom.queries.catalog import discover_queries
from chainloom.sources.feed import parse_messages_in_range
from chainloom.sources.inputs import Inputs
from chainloom.storage.lake import Lake
from tests.support import settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    with settings(
        spark, {**NO_BROADCASTS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda name: get_executed_plan(
            discover_queries()[name](spark, sample_dir)
        )


@pytest.mark.parametrize(
    "name",
    [
        "flatten_traces",
        "fact_transfers",
        "dim_transactions",
        "decode_token_metadata",
        "exact_transfer_amounts",
        "plan_backfill_chunks",
        "daily_asset_volume",
        "daily_gas_market",
        "rolling_active_senders",
        "settled_native_transfers",
    ],
)
def test_plan_has_no_python_udf_single_partition_cross_join_or_broadcast(plan, name):
    assert not re.findall("Python|SinglePartition|Cartesian|Broadcast", plan(name))


def test_partial_deduplication_runs_before_shuffle(plan):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit .* Partial", plan("clean_transactions")
    )


def test_flatten_logs_does_not_shuffle(plan):
    assert "Exchange" not in plan("flatten_logs")


def test_id_offsets_follow_feed_order_without_sorting_payloads(spark, sample_dir):
    feed_df = Inputs(spark, sample_dir).table("block_feed")
    plan_text = get_executed_plan(
        extraction._compute_id_offsets(
            parse_messages_in_range(feed_df, BlockRange(first=5))
        )
    )
    projection_pattern = (
        r"Project \[line_id#\w+, message_index#\w+, greatest\(.*\) AS ids#\w+\]"
    )
    assert re.search(
        rf"Exchange rangepartitioning.*\n.*{projection_pattern}", plan_text
    )
    assert re.search(r"Generate posexplode.*\n.*Filter .*regexp_extract_all", plan_text)


@pytest.fixture
def model_plan(spark, lake, sample_dir, monkeypatch):
    """Yield a function that plans a single model from raw tables with auto-broadcast disabled."""
    monkeypatch.setattr(
        Lake, "landed", lambda _, name: Inputs(spark, sample_dir).landed(name)
    )
    with settings(spark, NO_BROADCASTS):
        yield lambda name: get_executed_plan(define_models(lake)[name])


def test_non_transfer_payloads_are_nulled_before_shuffle(model_plan):
    plan_text = model_plan("fct_token_transfers")
    _, _, pre_shuffle_plan = plan_text.partition(
        "Exchange hashpartitioning(transaction_hash"
    )
    for column in ("data", "topics"):
        assert re.search(
            rf"if \(_wanted#\d+\) {column}#\d+ else null AS {column}", pre_shuffle_plan
        )


def test_token_mart_joins_metadata_after_aggregation(model_plan):
    plan_text = model_plan("mart_daily_token_activity")
    join_keys = re.findall(r"SortMergeJoin \[\w+#\w+, (\w+)", plan_text)
    assert join_keys == ["token_address", "block_number"]
    assert plan_text.index("SortMergeJoin") < plan_text.index("HashAggregate")


def test_json_is_parsed_once_per_row(plan):
    assert plan("token_balances").count("from_json(") == 1


def test_token_discovery_pushes_down_filter_and_prunes_columns(plan):
    (scan,) = [
        line
        for line in plan("discover_missing_tokens").splitlines()
        if "raw_logs" in line
    ]
    assert "StringStartsWith(topics" in scan
    assert (
        "ReadSchema: struct<block_number:bigint,address:string,topics:string>" in scan
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
    )
    lookup_df = spark.range(90_000).selectExpr("id DIV 2 AS k").groupBy("k").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCASTS | skew_conf):
        totals_df = lookup(skewed_df, lookup_df, ["k"]).groupBy("k").sum("v", "count")
        totals_df.toArrow()
    assert "skew=true" in get_executed_plan(totals_df)
