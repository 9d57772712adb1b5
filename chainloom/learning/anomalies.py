"""Anomaly detection on transfer amounts, per sender and asset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainloom.execution import checkpointed
from chainloom.functions.quantities import to_whole_units
from chainloom.functions.sql import aliased_columns
from chainloom.operators.joins import lookup
from chainloom.plans.ledger import (
    IS_ASSET_TRANSFER,
    with_asset_units,
    with_block_columns,
)

# Weight of the prior, as a pseudo-count of transfers.
_PRIOR_WEIGHT = 2
# Prior standard deviation of an asset's log amounts, about a factor of 20.
_PRIOR_STDDEV = 3
# Minimum standard deviation of log amounts, about 28%.
_MIN_STDDEV = 0.25


def transfer_anomaly_scores(
    transfers: DataFrame, blocks: DataFrame, metadata: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute an anomaly_score for every transfer with a positive amount and a non-null sender.

    The score is the absolute z-score of the log amount against the sender's other transfers of
    the asset. Statistics are leave-one-out, so an outlier can't skew its own baseline. Estimates
    for senders with little history shrink toward the asset's, and a wide prior keeps transfers of
    rarely used assets from being flagged.

    source_id is the trace ID for native transfers and the log ID for token transfers.
    """
    asset_transfers = checkpointed(
        transfers.filter(
            f"{IS_ASSET_TRANSFER} AND from_address IS NOT NULL"
        ).selectExpr("*", "ln(double(value)) AS size")
    )
    sender_stats = asset_transfers.groupBy("asset", "from_address").agg(
        *aliased_columns(
            sender_n="count(*)",
            sender_sum="sum(size)",
            sender_squares="sum(size * size)",
        )
    )
    asset_stats = sender_stats.groupBy("asset").agg(
        *aliased_columns(
            **{
                f"asset_{stat}": f"sum(sender_{stat})"
                for stat in ("n", "sum", "squares")
            }
        )
    )
    baseline_stats = lookup(sender_stats, asset_stats, ["asset"])
    asset_variance = _shrink_toward_prior(
        "asset", "variance", prior=str(_PRIOR_STDDEV**2)
    )
    variance = _shrink_toward_prior("sender", "variance", prior=asset_variance)
    scored = (
        lookup(asset_transfers, baseline_stats, ["asset", "from_address"])
        .selectExpr(
            "*", *_leave_one_out_stats("sender"), *_leave_one_out_stats("asset")
        )
        .selectExpr(
            "*",
            f"{_shrink_toward_prior('sender', 'mean', prior='asset_mean')} AS expected",
            f"(size - expected) / sqrt({variance} + {_MIN_STDDEV**2}D) AS deviation",
        )
    )
    return with_asset_units(with_block_columns(scored, blocks), metadata).selectExpr(
        "asset",
        "id AS source_id",
        "transaction_hash",
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "symbol",
        "value",
        f"{to_whole_units('value', 'decimals')} AS amount",
        f"{to_whole_units('exp(expected)', 'decimals')} AS typical_amount",
        "sender_others AS sender_history",
        "abs(deviation) AS anomaly_score",
        f"CASE WHEN deviation >= {threshold} THEN 'unusually large' "
        f"WHEN deviation <= -{threshold} THEN 'unusually small' END AS finding",
    )


def _leave_one_out_stats(group: str) -> list[str]:
    """Build SQL for the leave-one-out count, mean and variance of the group's log amounts.

    If the group has only one transfer, the mean falls back to that transfer's log amount.
    """
    other_count = f"({group}_n - 1)"
    mean = f"coalesce(try_divide({group}_sum - size, {other_count}), size)"
    mean_square = f"try_divide({group}_squares - size * size, {other_count})"
    return [
        f"{other_count} AS {group}_others",
        f"{mean} AS {group}_mean",
        f"greatest({mean_square} - pow({mean}, 2), 0) AS {group}_variance",
    ]


def _shrink_toward_prior(group: str, stat: str, prior: str) -> str:
    """Build SQL that shrinks a group's mean or variance toward `prior`, more for small groups."""
    weighted_sum = f"{group}_others * {group}_{stat} + {_PRIOR_WEIGHT} * {prior}"
    return f"(({weighted_sum}) / ({group}_others + {_PRIOR_WEIGHT}))"
