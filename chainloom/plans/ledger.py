"""The cleaned, deduplicated view of the whole chain that reports are built on."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import NATIVE_ASSET, NATIVE_DECIMALS
from chainloom.functions.events import has_transfer_prefix
from chainloom.operators.dedup import deduplicate, deduplicate_and_filter
from chainloom.operators.joins import lookup
from chainloom.plans import cleaning
from chainloom.plans.models import ACTIVITY_DATE, stg_blocks
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import BLOCKS, LOGS, TRACES, TRANSACTIONS, RawTable

HAS_PARTIES = "from_address IS NOT NULL AND to_address IS NOT NULL"
IS_ASSET_TRANSFER = "value > 0 AND asset IS NOT NULL"


class Ledger:
    """Lazy DataFrames over the raw tables returned by `read_raw`, across all runs."""

    def __init__(self, read_raw: Callable[[RawTable], DataFrame]) -> None:
        self._raw = read_raw

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> Ledger:
        """Create a ledger from a directory of input tables."""
        return cls(Inputs(spark, input_dir).raw)

    @cached_property
    def blocks(self) -> DataFrame:
        """Staged blocks, deduplicated by block number, with an activity_date column."""
        staged = stg_blocks(deduplicate(self._raw(BLOCKS), BLOCKS.key))
        return staged.selectExpr("*", ACTIVITY_DATE)

    @cached_property
    def transactions(self) -> DataFrame:
        """Typed transactions, deduplicated by hash."""
        return cleaning.clean_transactions(self._raw(TRANSACTIONS))

    @cached_property
    def traces(self) -> DataFrame:
        """Typed traces, one row per call, including failed calls."""
        return cleaning.clean_traces(self._raw(TRACES))

    @cached_property
    def paying_traces(self) -> DataFrame:
        """Traces that are native transfers, without address normalization."""
        return cleaning.paying_traces(self._raw(TRACES))

    @cached_property
    def logs(self) -> DataFrame:
        """Deduplicated raw logs of all event types."""
        return deduplicate(self._raw(LOGS), LOGS.key)

    @cached_property
    def logs_with_transfer_prefix(self) -> DataFrame:
        """Deduplicated logs whose topics string starts with the Transfer signature."""
        return deduplicate_and_filter(
            self._raw(LOGS), LOGS.key, has_transfer_prefix("topics")
        )

    @cached_property
    def token_transfers(self) -> DataFrame:
        """Decoded Transfer logs, with lowercase addresses."""
        return cleaning.token_transfers(self._raw(LOGS))

    @cached_property
    def native_transfers(self) -> DataFrame:
        """Successful native coin transfers, with lowercase addresses."""
        return self.paying_traces.selectExpr(
            "id",
            "transaction_hash",
            "block_number",
            f"'{NATIVE_ASSET}' AS asset",
            "lower(from_address) AS from_address",
            "lower(to_address) AS to_address",
            "value",
        )

    @cached_property
    def transfers(self) -> DataFrame:
        """Native and token transfers. A token's asset is its address; id is the trace or log id."""
        token_transfers = self.token_transfers.withColumnRenamed(
            "token_address", "asset"
        )
        return self.native_transfers.union(
            token_transfers.selectExpr(*self.native_transfers.columns)
        )


def with_block_columns(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the columns of each row's block, or nulls if the block is missing."""
    return lookup(df, blocks, ["block_number"])


def join_timestamped_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Inner join `df` with the blocks that have a timestamp."""
    return lookup(
        df, blocks.filter("block_timestamp IS NOT NULL"), ["block_number"], "inner"
    )


def with_asset_units(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the symbol and decimals of each row's asset, null for unknown tokens."""
    tokens = metadata.selectExpr("token_address AS asset", "symbol", "decimals")
    is_native = f"asset = '{NATIVE_ASSET}'"
    return lookup(df, tokens, ["asset"]).selectExpr(
        *df.columns,
        f"IF({is_native}, asset, symbol) AS symbol",
        f"IF({is_native}, {NATIVE_DECIMALS}, decimals) AS decimals",
    )


def explode_transfer_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sender and a recipient row: address, counterparty, outgoing."""
    return transfers.selectExpr(
        "* EXCEPT (from_address, to_address)",
        "stack(2, from_address, to_address, true, to_address, from_address, false) "
        "AS (address, counterparty, outgoing)",
    )
