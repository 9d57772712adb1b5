"""Incremental updates to the daily token activity mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainloom.execution import ScratchSpace
from chainloom.functions.events import has_transfer_prefix
from chainloom.functions.sql import aliased_columns
from chainloom.functions.times import block_time, utc_day
from chainloom.jobs.metadata import refresh_symbols
from chainloom.operators.dedup import deduplicate
from chainloom.operators.joins import lookup
from chainloom.plans.ledger import with_block_columns
from chainloom.plans.models import count_token_activity, with_parties
from chainloom.sources.schemas import BLOCKS, LOGS
from chainloom.storage.keys import KEY_HASH_FIELD, prefilter_by_key_hash, with_key_hash
from chainloom.storage.lake import Lake
from chainloom.storage.partitioned import (
    DatePartitionedTable,
    PartitionValue,
    RangePartitionedTable,
)
from chainloom.storage.schemas import DAILY_TOKEN_ACTIVITY_SCHEMA

_BLOCKS_PER_PARTITION = 100_000
_BLOCK_DATES_SCHEMA = "id BIGINT, block_number BIGINT, activity_date DATE"
_DATED_LOGS_SCHEMA = (
    "id BIGINT, transaction_hash STRING, log_index BIGINT, block_number BIGINT, "
    "is_transfer BOOLEAN, token_address STRING, from_address STRING, to_address STRING, "
    f"activity_date DATE, {KEY_HASH_FIELD}"
)


class IncrementalTokenActivity:
    """Maintains the mart and the deduplicated logs behind it, both partitioned by date.

    Distinct counts aren't additive, so each load recomputes the affected dates from those logs.
    Non-Transfer logs are also stored, without their payload, because they take precedence over a
    later Transfer log with the same key.
    """

    def __init__(self, lake: Lake) -> None:
        self._spark = lake.spark
        base_path = lake.path("incremental")
        self.mart = DatePartitionedTable(
            lake.spark, f"{base_path}/daily_token_activity", DAILY_TOKEN_ACTIVITY_SCHEMA
        )
        self._logs = DatePartitionedTable(
            lake.spark, f"{base_path}/logs", _DATED_LOGS_SCHEMA
        )
        self._blocks = RangePartitionedTable(
            lake.spark,
            f"{base_path}/blocks",
            _BLOCK_DATES_SCHEMA,
            _BLOCKS_PER_PARTITION,
        )

    def update(
        self, blocks_df: DataFrame, logs_df: DataFrame, metadata: DataFrame
    ) -> list[PartitionValue]:
        """Apply a load of raw blocks and logs, and return the rewritten date partitions.

        Loads may arrive out of order or be replayed. The mart is written first, then the logs, then
        the blocks, so an interrupted load detects its remaining changes on retry.
        """
        incoming_df = logs_df.selectExpr(
            "id",
            *LOGS.key.columns,
            "block_number",
            f"{has_transfer_prefix('topics')} AS is_transfer",
            "IF(is_transfer, address, NULL) AS token_address",
            "IF(is_transfer, topics, NULL) AS topics",
        )
        with ScratchSpace(self._spark) as scratch:
            block_upserts_df = scratch.keep("blocks", self._winning_blocks(blocks_df))
            log_upserts_df = scratch.keep(
                "logs", self._winning_logs(with_parties(incoming_df))
            )
            affected_dates = self._touched_days(
                self._dated(log_upserts_df, block_upserts_df), block_upserts_df
            )
            if affected_dates:
                candidates_df = self._logs.read(affected_dates).unionByName(
                    log_upserts_df, allowMissingColumns=True
                )
                current_df = self._dated(
                    candidates_df.drop("activity_date"), block_upserts_df
                )
                current_df = scratch.keep("current", deduplicate(current_df, LOGS.key))
                activity_df = count_token_activity(
                    current_df.filter("is_transfer"), metadata
                )
                self.mart.overwrite(activity_df, affected_dates)
                self._logs.merge(with_key_hash(current_df, LOGS.key), affected_dates)
            self._blocks.replace_blocks(block_upserts_df, block_upserts_df)
        refresh_symbols(self.mart, metadata)
        return affected_dates

    def _stored_blocks(self, df: DataFrame) -> DataFrame:
        """Read the stored block partitions that cover the block numbers in `df`."""
        return self._blocks.read(self._blocks.folders_of(df))

    def _winning_blocks(self, blocks_df: DataFrame) -> DataFrame:
        """Return blocks with a new number or a lower id, with the date of any row they replace."""
        incoming_df = deduplicate(blocks_df, BLOCKS.key).selectExpr(
            "id",
            "number AS block_number",
            f"{utc_day(block_time('timestamp'))} AS activity_date",
        )
        stored_df = self._stored_blocks(
            blocks_df.withColumnRenamed("number", "block_number")
        )
        return _filter_new_or_earlier(incoming_df, stored_df, ["block_number"])

    def _winning_logs(self, logs_df: DataFrame) -> DataFrame:
        """Return logs with a new key or a lower id, with the date of any row they replace."""
        stored_df = prefilter_by_key_hash(self._logs.read(), logs_df, LOGS.key).filter(
            LOGS.key.complete
        )
        return _filter_new_or_earlier(
            deduplicate(logs_df, LOGS.key), stored_df, LOGS.key.columns
        )

    def _dated(self, logs_df: DataFrame, block_upserts_df: DataFrame) -> DataFrame:
        blocks_df = self._stored_blocks(logs_df).unionByName(
            block_upserts_df.drop("stored_id", "stored_day")
        )
        block_dates_df = blocks_df.groupBy("block_number").agg(
            *aliased_columns(activity_date="min_by(activity_date, id)")
        )
        return with_block_columns(logs_df, block_dates_df)

    def _touched_days(
        self, log_upserts_df: DataFrame, block_upserts_df: DataFrame
    ) -> list[PartitionValue]:
        """Return the dates that gain or lose a log through a log upsert or a block date change."""
        redated_blocks_df = block_upserts_df.filter("NOT activity_date <=> stored_day")
        previous_dates = self._logs.folders_of(
            redated_blocks_df.selectExpr("stored_day AS activity_date")
        )
        blocks_with_logs_df = (
            self._logs.read(previous_dates).select("block_number").distinct()
        )
        replaced_date = "IF(stored_id IS NULL, activity_date, stored_day)"
        date_changes_df = (
            redated_blocks_df.join(blocks_with_logs_df, "block_number")
            .selectExpr("array(activity_date, stored_day) AS days")
            .union(log_upserts_df.selectExpr(f"array(activity_date, {replaced_date})"))
        )
        affected_dates_df = date_changes_df.selectExpr(
            "explode(CAST(days AS ARRAY<STRING>))"
        ).distinct()
        return [row[0] for row in affected_dates_df.collect()]


def _filter_new_or_earlier(
    incoming_df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    existing_df = stored_df.selectExpr(
        *join_keys, "id AS stored_id", "activity_date AS stored_day"
    )
    return lookup(incoming_df, existing_df, join_keys).filter(
        "stored_id IS NULL OR id < stored_id"
    )
