"""Schema definitions for the derived tables written by jobs."""

_LINEAGE_FIELDS = "id BIGINT, run_id BIGINT"
_PAYMENT_FIELDS = "from_address STRING, to_address STRING, value DECIMAL(38, 0)"

_BLOCK_FIELDS = (
    "number BIGINT, timestamp BIGINT, hash STRING, gas_used BIGINT, gas_limit BIGINT"
)
_TRANSACTION_FIELDS = (
    f"hash STRING, block_number BIGINT, transaction_index BIGINT, {_PAYMENT_FIELDS}, "
    "gas BIGINT, gas_price BIGINT"
)
TRACE_FIELDS = (
    "transaction_hash STRING, block_number BIGINT, trace_address STRING, call_type STRING, "
    f"error STRING, {_PAYMENT_FIELDS}"
)
TOKEN_TRANSFER_FIELDS = (
    "transaction_hash STRING, block_number BIGINT, log_index BIGINT, token_address STRING, "
    f"{_PAYMENT_FIELDS}"
)
CLEANED_SCHEMAS = {
    "blocks": f"{_LINEAGE_FIELDS}, {_BLOCK_FIELDS}",
    "transactions": f"{_LINEAGE_FIELDS}, {_TRANSACTION_FIELDS}",
    "traces": f"{_LINEAGE_FIELDS}, {TRACE_FIELDS}, value_missing BOOLEAN",
    "token_transfers": f"{_LINEAGE_FIELDS}, {TOKEN_TRANSFER_FIELDS}",
}

ENRICHED_TRANSFERS_SCHEMA = (
    f"{_LINEAGE_FIELDS}, {TOKEN_TRANSFER_FIELDS}, token_name STRING, symbol STRING, decimals INT, "
    "total_supply STRING, supply_source STRING, transfer_value_normalized DOUBLE"
)
UNIFIED_TRANSFERS_SCHEMA = (
    f"transaction_hash STRING, block_number BIGINT, {_PAYMENT_FIELDS}, token_address STRING, "
    "symbol STRING, decimals INT, transfer_type STRING, transfer_value_normalized DOUBLE"
)
FACT_TRANSFERS_SCHEMA = f"{UNIFIED_TRANSFERS_SCHEMA}, block_timestamp TIMESTAMP"
DIM_TRANSACTIONS_SCHEMA = f"{_TRANSACTION_FIELDS}, gas_used BIGINT, block_timestamp TIMESTAMP, gas_efficiency DOUBLE"
RUN_REPORTS_SCHEMA = (
    "run_id BIGINT, first_block BIGINT, last_block BIGINT, status STRING, negative_values BIGINT, "
    "null_hashes BIGINT, fact_rows BIGINT, transaction_rows BIGINT, checked_at TIMESTAMP"
)
RUN_LEDGER_SCHEMA = (
    "run_id BIGINT, tokens_added BIGINT, status STRING, failed_check STRING, failing_rows BIGINT, "
    "facts_deleted BIGINT, facts_added BIGINT, facts_after BIGINT, checked_at TIMESTAMP"
)
TOKEN_QUEUE_SCHEMA = (
    "token_address STRING, line_id BIGINT, block_number BIGINT, transaction_hash STRING, "
    "source STRING"
)

DAILY_TOKEN_ACTIVITY_SCHEMA = (
    "activity_date DATE, token_address STRING, symbol STRING, total_transfers BIGINT, "
    "unique_senders BIGINT, unique_receivers BIGINT"
)
DAILY_NETWORK_ACTIVITY_SCHEMA = (
    "activity_date DATE, total_blocks BIGINT, total_transactions BIGINT, "
    "unique_active_users BIGINT, total_gas_provided DECIMAL(38, 0)"
)
