"""Analytics models over the landing tables: staging views, facts, a dimension and marts.

A model is a function whose parameters are named after its upstream sources and models.
The sources are blocks, transactions, traces, logs and token_metadata, each deduplicated by key.
The transfer_logs source contains the logs whose topics start with the Transfer signature.
Models that join a large table with blocks or tokens also take `join`, the join function to use.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from chainloom.functions.events import extract_address_suffix, parse_topics
from chainloom.functions.quantities import to_decimal, to_long
from chainloom.functions.sql import aliased_columns
from chainloom.functions.times import block_time, utc_day
from chainloom.operators.joins import lookup

ModelDefinition = Callable[..., DataFrame]
JoinFunction = Callable[..., DataFrame]
Materialization = Literal["view", "inline", "table"]

ACTIVITY_DATE = f"{utc_day('block_timestamp')} AS activity_date"
# Maps each metric of the token mart to the column whose distinct values it counts.
TOKEN_ACTIVITY_COUNTS = {
    "total_transfers": "transaction_hash",
    "unique_senders": "from_address",
    "unique_receivers": "to_address",
}


@dataclass(frozen=True)
class Model:
    """A model definition and its materialization: a view, a table or inlined downstream."""

    define: ModelDefinition
    materialized: Materialization
    table: str | None = None
    key: tuple[str, ...] = ()

    @property
    def inputs(self) -> list[str]:
        return [
            name for name in inspect.signature(self.define).parameters if name != "join"
        ]

    def over(self, inputs: list[DataFrame], join: JoinFunction) -> DataFrame:
        """Build the model's DataFrame from its `inputs`."""
        accepts_join = "join" in inspect.signature(self.define).parameters
        return self.define(*inputs, join=join) if accepts_join else self.define(*inputs)


MODELS: dict[str, Model] = {}


def model(
    materialized: Materialization, table: str | None = None, key: tuple[str, ...] = ()
) -> Callable[[ModelDefinition], ModelDefinition]:
    """Register a function as a model under its name; table models also specify `table` and `key`."""

    def register(definition: ModelDefinition) -> ModelDefinition:
        MODELS[definition.__name__] = Model(definition, materialized, table, key)
        return definition

    return register


@model("view")
def stg_blocks(blocks: DataFrame) -> DataFrame:
    """Stage blocks with parsed timestamps and numeric gas columns."""
    return blocks.selectExpr(
        "number AS block_number",
        f"{block_time('timestamp')} AS block_timestamp",
        "hash AS block_hash",
        f"{to_long('gas_used')} AS gas_used",
        f"{to_long('gas_limit')} AS gas_limit",
    )


@model("view")
def stg_transactions(transactions: DataFrame) -> DataFrame:
    """Stage transactions with numeric amounts; eth_value is in the coin's smallest unit."""
    return transactions.selectExpr(
        "hash AS transaction_hash",
        "block_number",
        "transaction_index",
        "from_address",
        "to_address",
        f"{to_decimal('value')} AS eth_value",
        f"{to_long('gas')} AS gas_provided",
        f"{to_long('gas_price')} AS gas_price",
    )


@model("view")
def stg_traces(traces: DataFrame) -> DataFrame:
    """Stage traces with their landing table id; unparseable values become null."""
    return traces.selectExpr(
        "id AS trace_id",
        "transaction_hash",
        "block_number",
        "trace_address",
        "call_type",
        "error AS trace_error",
        "from_address",
        "to_address",
        f"{to_decimal('value')} AS eth_value",
    )


@model("view")
def stg_logs(logs: DataFrame) -> DataFrame:
    """Stage logs with their landing table id, leaving data and topics unparsed."""
    return logs.selectExpr(
        "id AS log_id",
        "transaction_hash",
        "block_number",
        "log_index",
        "address AS contract_address",
        "data",
        "topics",
    )


@model("view")
def stg_token_metadata(token_metadata: DataFrame) -> DataFrame:
    """Stage token metadata; total_supply stays a string because it can have 78 digits."""
    return token_metadata.selectExpr(
        "token_address",
        "token_name",
        "symbol",
        "decimals",
        "total_supply",
        "supply_source",
    )


@model("inline")
def int_native_transfers(stg_traces: DataFrame) -> DataFrame:
    """Select traces with a positive value, including failed and delegate calls."""
    return stg_traces.filter("eth_value > 0").selectExpr(
        "trace_id",
        "transaction_hash",
        "block_number",
        "from_address",
        "to_address",
        "eth_value",
    )


@model("inline")
def int_transfer_logs(transfer_logs: DataFrame) -> DataFrame:
    """Extract the addresses of Transfer logs, preserving their case and the raw amount."""
    return with_parties(stg_logs(transfer_logs)).selectExpr(
        "log_id",
        "transaction_hash",
        "block_number",
        "log_index",
        "contract_address AS token_address",
        "from_address",
        "to_address",
        "data AS raw_amount",
    )


@model("inline")
def int_token_transfers(
    int_transfer_logs: DataFrame,
    stg_token_metadata: DataFrame,
    *,
    join: JoinFunction = lookup,
) -> DataFrame:
    """Enrich Transfer logs with their token's symbol and decimals."""
    tokens = stg_token_metadata.select("token_address", "symbol", "decimals")
    joined = join(int_transfer_logs, tokens, ["token_address"])
    return joined.selectExpr(*int_transfer_logs.columns, "symbol", "decimals")


@model("table", "tokens", key=("token_address",))
def dim_tokens(stg_token_metadata: DataFrame) -> DataFrame:
    """Return all known tokens, including those with no transfers."""
    return stg_token_metadata


@model("table", "native_transfers", key=("trace_id",))
def fct_native_transfers(
    int_native_transfers: DataFrame,
    stg_blocks: DataFrame,
    *,
    join: JoinFunction = lookup,
) -> DataFrame:
    """Enrich positive-value traces with their block timestamp."""
    block_timestamps = stg_blocks.select("block_number", "block_timestamp")
    return join(int_native_transfers, block_timestamps, ["block_number"]).selectExpr(
        "trace_id",
        "transaction_hash",
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "eth_value",
    )


@model("table", "token_transfers", key=("log_id",))
def fct_token_transfers(
    int_transfer_logs: DataFrame,
    stg_blocks: DataFrame,
    stg_token_metadata: DataFrame,
    *,
    join: JoinFunction = lookup,
) -> DataFrame:
    """Enrich Transfer logs with their block timestamp and token metadata.

    The metadata is joined last so that Spark can eliminate that join when a mart inlines this model.
    """
    block_timestamps = stg_blocks.select("block_number", "block_timestamp")
    timestamped_logs = join(int_transfer_logs, block_timestamps, ["block_number"])
    return int_token_transfers(
        timestamped_logs, stg_token_metadata, join=join
    ).selectExpr(
        "log_id",
        "transaction_hash",
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "token_address",
        "raw_amount",
        "symbol",
        "decimals",
    )


@model("table", "daily_network_activity", key=("activity_date",))
def mart_daily_network_activity(
    stg_blocks: DataFrame, stg_transactions: DataFrame, *, join: JoinFunction = lookup
) -> DataFrame:
    """Aggregate blocks, transactions, distinct senders and gas provided for each day with a block.

    Blocks are unioned in as separate rows, so only one distinct aggregation is needed.
    """
    block_dates = stg_blocks.selectExpr("block_number", ACTIVITY_DATE)
    return (
        join(stg_transactions, block_dates, ["block_number"], "inner")
        .unionByName(block_dates, allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(
            *aliased_columns(
                total_blocks="count_if(transaction_hash IS NULL)",
                total_transactions="count(transaction_hash)",
                unique_active_users="count(DISTINCT from_address)",
                total_gas_provided="sum(CAST(gas_provided AS DECIMAL(28, 0)))",
            )
        )
    )


@model("table", "daily_token_activity", key=("activity_date", "token_address"))
def mart_daily_token_activity(
    fct_token_transfers: DataFrame, stg_token_metadata: DataFrame
) -> DataFrame:
    """Count the distinct transactions, senders and receivers of transfers per day and token."""
    dated_transfers = fct_token_transfers.selectExpr("*", ACTIVITY_DATE)
    return count_token_activity(dated_transfers, stg_token_metadata)


def count_token_activity(transfers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the token mart. Spark shuffles by the counted values first, avoiding hot-token skew."""
    count_exprs = {
        name: f"count(DISTINCT {column})"
        for name, column in TOKEN_ACTIVITY_COUNTS.items()
    }
    activity = transfers.groupBy("activity_date", "token_address").agg(
        *aliased_columns(**count_exprs)
    )
    return with_symbol(activity, metadata)


def with_symbol(activity: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the token's symbol after the activity_date and token_address columns."""
    metric_cols = activity.drop("activity_date", "token_address").columns
    return lookup(activity, metadata, ["token_address"]).selectExpr(
        "activity_date", "token_address", "symbol", *metric_cols
    )


def with_parties(logs: DataFrame) -> DataFrame:
    """Replace topics with from_address and to_address, the suffixes of the second and third topics."""
    return logs.selectExpr(
        "* EXCEPT (topics)", f"{parse_topics('topics')} AS words"
    ).selectExpr(
        "* EXCEPT (words)",
        f"{extract_address_suffix('get(words, 1)')} AS from_address",
        f"{extract_address_suffix('get(words, 2)')} AS to_address",
    )
