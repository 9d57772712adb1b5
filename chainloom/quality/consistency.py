"""Consistency checks across stored tables and against more recent chain data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.functions.events import has_failed
from chainloom.functions.sql import aliased_columns
from chainloom.operators.joins import lookup
from chainloom.plans.inventory import row_origins
from chainloom.plans.ledger import with_block_columns
from chainloom.plans.tokens import decode_token_metadata
from chainloom.sources.schemas import RawRows


def orphan_rows(
    blocks: DataFrame, transactions: DataFrame, traces: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count deduplicated rows with a missing or mismatched parent, per table and block."""
    parent_keys = ("transaction_hash", "block_number")
    child_counts = (
        traces.selectExpr("'raw_traces' AS table_name", *parent_keys)
        .union(logs.selectExpr("'raw_logs'", *parent_keys))
        .groupBy("table_name", *parent_keys)
        .agg(*aliased_columns(siblings="count(*)"))
    )
    parents = transactions.selectExpr(
        "hash AS transaction_hash",
        "block_number AS parent_block",
        "true AS parent_found",
    )
    row_counts = (
        lookup(child_counts, parents, ["transaction_hash"])
        .selectExpr(
            "table_name", "block_number", "siblings", "parent_found", "parent_block"
        )
        .union(
            transactions.selectExpr(
                "'raw_transactions'", "block_number", "1", "true", "NULL"
            )
        )
        .groupBy("table_name", "block_number")
        .agg(
            *aliased_columns(
                row_count="sum(siblings)",
                without_transaction="sum(IF(parent_found, 0, siblings))",
                misplaced="sum(IF(parent_block != block_number, siblings, 0))",
            )
        )
    )
    return (
        with_block_columns(
            row_counts, blocks.selectExpr("block_number", "true AS block_found")
        )
        .selectExpr(
            "table_name",
            "block_number",
            "IF(block_found, 0, row_count) AS without_block",
            "without_transaction",
            "misplaced",
        )
        .filter("without_block + without_transaction + misplaced > 0")
    )


def competing_blocks(raw_blocks: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Find block numbers with multiple hashes and count their transactions seen in other blocks."""
    competing_blocks = (
        raw_blocks.filter("number IS NOT NULL AND hash IS NOT NULL")
        .groupBy(*aliased_columns(block_number="number"))
        .agg(
            *aliased_columns(
                hash_count="count(DISTINCT hash)",
                first_hash="min_by(hash, id)",
                latest_hash="max_by(hash, id)",
            )
        )
        .filter("hash_count > 1")
    )
    transaction_blocks = raw_transactions.selectExpr("hash", "block_number").dropna()
    moved_transactions = (
        transaction_blocks.groupBy("hash")
        .agg(*aliased_columns(has_moved="min(block_number) != max(block_number)"))
        .filter("has_moved")
    )
    moved_counts = (
        lookup(transaction_blocks, moved_transactions, ["hash"], "left_semi")
        .groupBy("block_number")
        .agg(*aliased_columns(moved="count(DISTINCT hash)"))
    )
    return competing_blocks.join(moved_counts, "block_number", "left").selectExpr(
        *competing_blocks.columns, "coalesce(moved, 0) AS moved_transactions"
    )


def superseded_rows(raw_blocks: DataFrame, landed_rows: RawRows) -> DataFrame:
    """Count the `landed_rows` that belong to a superseded block version, per table and block.

    Loads are first-write-wins per key, so these rows remain after a chain reorg until their range
    is reloaded. Each row is attributed to the latest version of its block landed by the same run.
    """
    versions = (
        raw_blocks.filter("number IS NOT NULL AND hash IS NOT NULL")
        .groupBy("run_id", *aliased_columns(block_number="number"))
        .agg(*aliased_columns(hash="max_by(hash, id)", id="max(id)"))
    )
    latest = versions.groupBy("block_number").agg(
        *aliased_columns(latest_hash="max_by(hash, id)")
    )
    superseded = lookup(versions, latest, ["block_number"]).filter(
        "hash != latest_hash"
    )
    row_counts = (
        row_origins(landed_rows).groupBy("table_name", "run_id", "block_number").count()
    )
    return (
        row_counts.join(superseded, ["run_id", "block_number"])
        .groupBy("table_name", "block_number", "latest_hash")
        .agg(*aliased_columns(superseded_rows="sum(count)"))
    )


def top_call_mismatches(transactions: DataFrame, traces: DataFrame) -> DataFrame:
    """Find transactions whose top-level call is missing or differs in value, sender or receiver.

    Native transfers are derived only from traces, so they are missing or incorrect for these
    transactions. Contract creation transactions have no call and are excluded.
    """
    top_level_calls = traces.filter("trace_address = '[]'").selectExpr(
        "transaction_hash AS hash", "struct(from_address, to_address, value) AS call"
    )
    mismatch_reason = """CASE
        WHEN call IS NULL THEN 'no top call'
        WHEN coalesce(value, 0) != call.value THEN 'other value'
        WHEN NOT lower(from_address) <=> lower(call.from_address) THEN 'other sender'
        WHEN NOT lower(to_address) <=> lower(call.to_address) THEN 'other receiver'
    END"""
    return (
        transactions.filter("to_address IS NOT NULL")
        .join(top_level_calls, "hash", "left")
        .selectExpr(
            "hash AS transaction_hash",
            "block_number",
            f"{mismatch_reason} AS problem",
            "value",
            "call.value AS call_value",
        )
        .filter("problem IS NOT NULL")
    )


def token_metadata_drift(metadata: DataFrame, metadata_calls: DataFrame) -> DataFrame:
    """Find stored token metadata fields that differ from the latest contract call results.

    Loads never update existing metadata, so stored values can become stale.
    """
    fields = ("token_name", "symbol", "decimals", "total_supply")
    latest_metadata = decode_token_metadata(
        metadata_calls, default_decimals=None
    ).selectExpr("token_address", "struct(*) AS answer")
    pairs = ", ".join(
        f"'{field}', string({field}), string(answer.{field})" for field in fields
    )
    return (
        metadata.selectExpr("lower(token_address) AS token_address", *fields)
        .join(latest_metadata, "token_address")
        .selectExpr(
            "token_address",
            f"stack({len(fields)}, {pairs}) AS (field, stored, answered)",
        )
        .filter("answered IS NOT NULL AND NOT stored <=> answered")
    )


def native_transfer_reconciliation(traces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate positive-value traces by day and category: valid transfer, failed or not a call."""
    category = f"""CASE
        WHEN NOT call_type <=> 'call' THEN 'not_a_call'
        WHEN {has_failed("error")} THEN 'failed'
        ELSE 'counted'
    END"""
    categorized = traces.filter("value > 0").selectExpr(
        "block_number", "value", f"{category} AS category"
    )
    return (
        with_block_columns(categorized, blocks)
        .groupBy("activity_date", "category")
        .agg(*aliased_columns(trace_count="count(*)", total_value="try_sum(value)"))
    )
