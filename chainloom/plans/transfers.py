"""Native and token transfers, and the warehouse tables that add their block timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainloom.chain import NATIVE_ASSET, NATIVE_DECIMALS
from chainloom.functions.quantities import to_long, to_whole_units
from chainloom.functions.times import block_time
from chainloom.operators.dedup import deduplicate
from chainloom.operators.joins import lookup
from chainloom.plans.cleaning import IS_NATIVE_TRANSFER
from chainloom.sources.schemas import BLOCKS

_PAYMENT_COLUMNS = (
    "transaction_hash",
    "block_number",
    "from_address",
    "to_address",
    "value",
)
_METADATA_COLUMNS = ("symbol", "decimals", "transfer_value_normalized")


def enrich_transfers(transfers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add each token's metadata, null for unknown tokens, and the amount in whole tokens."""
    return lookup(transfers, metadata, ["token_address"]).selectExpr(
        *transfers.columns,
        *(column for column in metadata.columns if column != "token_address"),
        f"{to_whole_units('value', 'decimals')} AS transfer_value_normalized",
    )


def internal_transfers(traces: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select successful native transfers from typed traces, in the unified schema.

    A transaction's own transfer is its top-level call, so transactions needn't be added separately.
    """
    return traces.filter(IS_NATIVE_TRANSFER).selectExpr(
        *_PAYMENT_COLUMNS,
        f"'{NATIVE_ASSET}' AS token_address",
        f"'{NATIVE_ASSET}' AS symbol",
        f"{NATIVE_DECIMALS} AS decimals",
        "'internal' AS transfer_type",
        f"{to_whole_units('value', str(NATIVE_DECIMALS))} AS transfer_value_normalized",
        *extra_cols,
    )


def erc20_transfers(transfers: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Project token transfers to the unified schema, omitting any missing metadata columns."""
    metadata_cols = [
        column for column in _METADATA_COLUMNS if column in transfers.columns
    ]
    return transfers.selectExpr(
        *_PAYMENT_COLUMNS,
        "token_address",
        *metadata_cols,
        "'erc20' AS transfer_type",
        *extra_cols,
    )


def unify_transfers(
    traces: DataFrame, transfers: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Union native and token transfers, filling missing token metadata columns with null."""
    return internal_transfers(traces, extra_cols).unionByName(
        erc20_transfers(transfers, extra_cols), allowMissingColumns=True
    )


def canonical_blocks(blocks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return timestamp and gas of the first raw block per number, so forks cause no join fan-out."""
    return deduplicate(blocks, BLOCKS.key, within=within).selectExpr(
        *within,
        "number AS block_number",
        f"{to_long('gas_used')} AS gas_used",
        f"{block_time('timestamp')} AS block_timestamp",
    )


def dim_transactions(
    transactions: DataFrame, blocks: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Enrich cleaned transactions with block timestamp and block gas used / transaction gas limit."""
    joined = lookup(
        transactions, canonical_blocks(blocks, within), [*within, "block_number"]
    )
    return joined.selectExpr(
        *transactions.columns,
        "gas_used",
        "block_timestamp",
        "try_divide(gas_used, gas) AS gas_efficiency",
    )


def fact_transfers(
    transfers: DataFrame, blocks: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Enrich unified transfers with their raw block's timestamp, null if the block is missing."""
    joined = lookup(
        transfers, canonical_blocks(blocks, within), [*within, "block_number"]
    )
    return joined.selectExpr(*transfers.columns, "block_timestamp")
