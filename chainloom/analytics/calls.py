"""Reports on transaction call trees, call failures and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.chain import TRANSFER_SIGNATURE
from chainloom.functions.events import parse_trace_address, has_failed, parse_topics
from chainloom.functions.sql import with_column_no_pushdown, aliased_columns
from chainloom.operators.ordering import with_running_total
from chainloom.plans.cleaning import IS_NATIVE_TRANSFER

_FAILED = has_failed("error")


def settled_native_transfers(traces: DataFrame) -> DataFrame:
    """Return native transfers that were not reverted by a failed ancestor call.

    With paths encoded like `.1.0.`, a call's descendants sort contiguously between its path
    suffixed with `!` and its path suffixed with `~`. Each failed call emits +1 at the first
    boundary and -1 at the second, so a running total gives each call's number of failed ancestors.
    This avoids a self-join, regardless of the size or depth of the call tree.
    """
    transfers_and_failures = traces.filter(
        f"{IS_NATIVE_TRANSFER} OR ({_FAILED} AND transaction_hash IS NOT NULL)"
    )
    boundary_markers = f"""IF(
        {_FAILED},
        array(struct('!' AS suffix, 1 AS step), struct('~' AS suffix, -1 AS step)),
        array(struct('' AS suffix, 0 AS step)))"""
    calls = (
        with_column_no_pushdown(
            transfers_and_failures, "path", parse_trace_address("trace_address")
        )
        .selectExpr("*", f"inline({boundary_markers})")
        .filter("step = 0 OR path IS NOT NULL")
        .selectExpr(
            "id AS trace_id",
            "transaction_hash",
            "block_number",
            "lower(from_address) AS from_address",
            "lower(to_address) AS to_address",
            "value",
            "array_size(path) AS depth",
            "concat_ws('.', '', CAST(path AS ARRAY<STRING>), suffix) AS place",
            "step",
        )
    )
    return (
        with_running_total(calls, [], ["transaction_hash", "place", "trace_id"], "step")
        .filter("step = 0 AND running_total = 0")
        .drop("place", "step", "running_total", "group_total")
    )


def transaction_summary(
    transactions: DataFrame, traces: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Return each transaction's status and its call, log and transfer counts.

    Traces and logs are aggregated to one row per transaction hash first to avoid join fan-out.
    """
    trace_stats = traces.groupBy("transaction_hash").agg(
        *aliased_columns(
            trace_count="count(*)",
            max_depth=f"max(array_size({parse_trace_address('trace_address')}))",
            failed=f"bool_or({_FAILED}) FILTER (WHERE trace_address = '[]')",
            native_transfer_count=f"count_if({IS_NATIVE_TRANSFER})",
        )
    )
    return (
        transactions.selectExpr("hash AS transaction_hash", "block_number")
        .join(trace_stats, "transaction_hash", "left")
        .join(_log_counts(raw_logs), "transaction_hash", "left")
        .selectExpr(
            "transaction_hash",
            "block_number",
            "coalesce(trace_count, 0) AS trace_count",
            "coalesce(log_count, 0) AS log_count",
            "max_depth",
            "failed",
            "coalesce(native_transfer_count, 0) AS native_transfer_count",
            "coalesce(token_transfer_count, 0) AS token_transfer_count",
            "coalesce(token_count, 0) AS token_count",
        )
    )


def _log_counts(raw_logs: DataFrame) -> DataFrame:
    """Count distinct logs, Transfer events and tokens per transaction in a single pass.

    Among duplicates of a Transfer event, the one with the lowest id is used.
    """
    is_transfer = f"get({parse_topics('topics')}, 0) <=> '{TRANSFER_SIGNATURE}'"
    transfer_expr = f"IF({is_transfer}, struct(id, lower(address) AS token), NULL)"
    return (
        raw_logs.filter("transaction_hash IS NOT NULL")
        .selectExpr("*", f"{transfer_expr} AS transfer")
        .groupBy(
            "transaction_hash",
            "log_index",
            *aliased_columns(own="IF(log_index IS NULL, id, NULL)"),
        )
        .agg(*aliased_columns(transfer="min(transfer)"))
        .groupBy("transaction_hash")
        .agg(
            *aliased_columns(
                log_count="count(*)",
                token_transfer_count="count(transfer)",
                token_count="count(DISTINCT transfer.token)",
            )
        )
    )


def event_signature_usage(logs: DataFrame) -> DataFrame:
    """Return log count, contract count and top emitter per event signature and topic count."""
    non_null_contract_filter = "FILTER (WHERE contract IS NOT NULL)"
    return (
        logs.selectExpr(
            f"{parse_topics('topics')} AS words", "lower(address) AS address"
        )
        .groupBy(
            *aliased_columns(
                signature="lower(get(words, 0))",
                topic_count="array_size(words)",
                contract="nullif(address, '')",
            )
        )
        .agg(*aliased_columns(logs="count(*)"))
        .groupBy("signature", "topic_count")
        .agg(
            *aliased_columns(
                log_count="sum(logs)",
                contract_count="count(contract)",
                top_contract=f"min_by(contract, struct(-logs, contract)) {non_null_contract_filter}",
                top_contract_logs=f"coalesce(max(logs) {non_null_contract_filter}, 0)",
            )
        )
    )


def contract_call_failures(traces: DataFrame) -> DataFrame:
    """Return call, caller and failure counts and the most common error per called address.

    To aggregate in a single pass, every call is counted under its caller, and failed calls are
    exploded into a second row that is counted under their error.
    """
    return (
        traces.filter("to_address IS NOT NULL")
        .selectExpr(
            "*", f"explode(IF({_FAILED}, array(false, true), array(false))) AS by_error"
        )
        .groupBy(
            *aliased_columns(
                to_address="lower(to_address)",
                caller="IF(by_error, NULL, lower(from_address))",
                error="IF(by_error, error, NULL)",
            )
        )
        .agg(*aliased_columns(calls="count(*)"))
        .groupBy("to_address")
        .agg(
            *aliased_columns(
                call_count="sum(IF(error IS NULL, calls, 0))",
                caller_count="count(caller)",
                failed_count="sum(IF(error IS NULL, 0, calls))",
                failure_rate="failed_count / call_count",
                top_error="min_by(error, struct(-calls, error)) FILTER (WHERE error IS NOT NULL)",
            )
        )
    )
