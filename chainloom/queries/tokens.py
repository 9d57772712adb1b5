"""Token metadata queries: discovery, decoding, loading and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.chain import ALL_BLOCKS
from chainloom.jobs import metadata
from chainloom.plans import tokens
from chainloom.plans.ledger import Ledger
from chainloom.plans.transfers import enrich_transfers
from chainloom.sources.inputs import Inputs
from chainloom.sources.schemas import LOGS
from chainloom.storage.lake import Lake


def discover_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested or transferred tokens that have no metadata yet."""
    inputs = Inputs(spark, data_dir)
    return tokens.find_missing_tokens(
        tokens.filter_transfer_logs(inputs.raw(LOGS)),
        inputs.table("token_metadata"),
        inputs.table("token_requests"),
    )


def decode_token_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the latest contract call results into one metadata row per token."""
    return tokens.decode_token_metadata(Inputs(spark, data_dir).table("metadata_calls"))


def refresh_token_metadata_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing tokens to the CSV token file and return its rows with an `is_new` flag."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.token_file.write(inputs.table("token_metadata"))
    new_tokens = metadata.refresh_token_file(
        lake,
        inputs.table("metadata_calls"),
        Ledger(inputs.raw).token_transfers,
        inputs.table("token_requests"),
        ALL_BLOCKS,
    )
    new_flags = new_tokens.selectExpr("token_address", "true AS is_new")
    return (
        lake.token_file.read()
        .join(new_flags, "token_address", "left")
        .fillna({"is_new": False})
    )


def load_token_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return tokens that appear in the logs but are missing from the token table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.token_table.write("initial", inputs.table("token_metadata"))
    logs = Ledger(inputs.raw).logs_with_transfer_prefix
    return metadata.load_token_table(lake, inputs.table("metadata_calls"), logs)


def late_metadata_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored transfers with late-arriving token metadata and return the updated rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    existing_metadata = inputs.table("token_metadata")
    transfers = Ledger(inputs.raw).token_transfers
    lake.enriched_transfers.replace_range(
        enrich_transfers(transfers, existing_metadata)
    )
    return metadata.backfill_late_metadata(
        lake, inputs.table("metadata_calls"), existing_metadata
    ).selectExpr(
        "id AS log_id",
        "token_address",
        "value",
        "symbol",
        "decimals",
        "transfer_value_normalized",
    )


def exact_transfer_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's 256-bit amount as exact strings, in base units and token units."""
    inputs = Inputs(spark, data_dir)
    return tokens.exact_transfer_amounts(
        inputs.raw(LOGS), inputs.table("token_metadata")
    )
