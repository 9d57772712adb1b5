"""Tests for analytics reports, using small inputs with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date

from chainloom.analytics import activity, calls, holdings
from chainloom.chain import NATIVE_ASSET
from chainloom.plans import cleaning
from tests.support import (
    address,
    create_df,
    collect_rows,
    settings,
    make_transfer_log,
    make_transfer_topics,
)


def traces(spark, rows):
    """Build cleaned call traces from (transaction_hash, trace_address, error) tuples.

    Each call has a value of 1 and a sequential ID starting at 0.
    """
    fields = ("transaction_hash", "trace_address", "error")
    raw_traces = [
        {"id": trace_id, "call_type": "call", "value": "1", **dict(zip(fields, row))}
        for trace_id, row in enumerate(rows)
    ]
    return cleaning.clean_traces(create_df(spark, "raw_traces", raw_traces))


def create_transfers_df(spark, rows):
    """Build token transfers from (token, sender, receiver, value, block) tuples."""
    logs = [
        make_transfer_log(
            log_id,
            token,
            value,
            topics=json.dumps(make_transfer_topics(sender, receiver)),
            block_number=block,
        )
        for log_id, (token, sender, receiver, value, block) in enumerate(rows)
    ]
    return cleaning.token_transfers(create_df(spark, "raw_logs", logs))


def test_successful_transfer_is_reverted_only_by_failed_ancestor(spark):
    settled = [
        ("a", path, None) for path in ("[]", "[10]", "[ 1 ]", "[0, 1]", "junk", None)
    ]
    settled += [("b", "[1, 0]", ""), (None, "[0]", None)]
    reverted = [("a", "[1,0]", None), ("a", "[1, -2, 7]", None), ("c", "[0]", None)]
    failed = [
        ("a", "[1]", "x"),
        ("b", "junk", "x"),
        ("c", "[]", "x"),
        (None, "[]", "x"),
    ]
    result_df = calls.settled_native_transfers(
        traces(spark, settled + reverted + failed)
    )
    assert collect_rows(result_df, "trace_id", "depth") == list(
        enumerate([0, 1, 1, 2, None, None, 2, 1])
    )


def test_failure_propagates_down_deep_call_tree_across_partitions(spark):
    nested_calls = [
        ("a", json.dumps([0] * depth), "x" if depth == 300 else None)
        for depth in range(1024)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(
            calls.settled_native_transfers(traces(spark, nested_calls)), "depth"
        )
    assert actual == [(depth,) for depth in range(300)]


def test_balances_keep_38_digit_precision_and_are_null_on_overflow(spark):
    large_value = int("1234567890" * 3 + "12345678") * 5
    transfers_df = create_transfers_df(
        spark,
        [
            (1, 1, 2, large_value, 1),
            (2, 0, 2, large_value, 1),
            (2, 0, 2, large_value, 1),
        ],
    )
    balances_df = holdings.token_balances(
        transfers_df, create_df(spark, "token_metadata", [])
    )
    assert collect_rows(balances_df, "token_address", "holder", "sent", "balance") == [
        (address(1), address(1), large_value, -large_value),
        (address(1), address(2), 0, large_value),
        (address(2), address(2), 0, None),
    ]
    assert collect_rows(holdings.top_token_holders(transfers_df), "token_address") == [
        (address(1),)
    ]


def test_daily_holder_counts_reflect_closing_balances(spark):
    transfers_df = create_transfers_df(
        spark, [(1, 0, 1, 10, 0), (1, 1, 2, 4, 1), (1, 1, 2, 6, 3), (1, 2, 2, 9, 3)]
    )
    blocks_df = spark.range(4).selectExpr(
        "id AS block_number",
        "timestamp_seconds(id * 86400) AS block_timestamp",
        "date_from_unix_date(int(id)) AS activity_date",
    )
    history_df = holdings.daily_balance_history(transfers_df, blocks_df)
    second_holder_df = history_df.filter(f"holder = '{address(2)}'")
    columns = ("net_change", "closing_balance", "next_date")
    assert collect_rows(second_holder_df, *columns) == [
        (4, 4, date(1970, 1, 4)),
        (6, 10, None),
    ]
    counts = [row[2:] for row in collect_rows(holdings.daily_token_holders(history_df))]
    assert counts == [(1, 0, 1), (1, 0, 2), (0, 1, 1)]


def test_activity_profile_total_is_null_when_a_daily_sum_overflows(spark):
    transfers_df = spark.sql(
        f"""SELECT from_address, to_address, '{NATIVE_ASSET}' AS asset,
            CAST(value AS DECIMAL(38, 0)) AS value, block_number
        FROM VALUES ('a', 'b', '9e37', 1L), ('a', 'b', '9e37', 1L), ('a', 'b', '5', 2L),
            ('b', 'a', '7', 3L), ('c', 'c', '1', NULL)
            AS t(from_address, to_address, value, block_number)"""
    )
    date_expr = "make_date(2024, 1, int(id)) AS activity_date"
    blocks_df = spark.range(1, 3).selectExpr("id AS block_number", date_expr)
    assert collect_rows(activity.address_activity_profile(transfers_df, blocks_df)) == [
        ("a", 3, 1, 1, 0, None, 7, 1, 3, 2),
        ("b", 1, 3, 1, 0, 7, None, 1, 3, 2),
        ("c", 1, 1, 0, 0, 1, 1, None, None, 0),
    ]
