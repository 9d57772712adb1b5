"""Assign records to shards by key using weighted rendezvous hashing."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.frames import numbered

Weights = Mapping[int, float]

_FRACTION_BITS = 52


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Weights) -> Column:
    """Return the shard for `key`, given a mapping of shard ids to weights.

    Each shard gets an exponentially distributed score derived from the key's hash, with a rate
    equal to its weight, and the shard with the lowest score is selected. Keys are therefore
    distributed in proportion to the weights, and adding, removing or reweighting a shard only moves
    keys into or out of that shard.

    Keys are hashed as strings, so widening an integer type does not change assignments. Null is
    treated like any other key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    shard_structs = ", ".join(
        f"struct({int(shard)} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )

    def score_shard(entry: Column) -> Column:
        hashed = F.xxhash64(key.cast("string"), entry["shard"])
        uniform = (
            F.shiftrightunsigned(hashed, 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        score = -F.ln(uniform) / entry["weight"]
        return F.struct(score.alias("wait"), entry["shard"].alias("shard"))

    return F.array_min(F.transform(F.expr(f"array({shard_structs})"), score_shard))[
        "shard"
    ]


def assign_shards(df: DataFrame, weights: Weights, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a zero-based row number within the shard, ordered by key hash.

    Assignment depends only on the key: rows with the same key always share a shard, while rows with
    the same text may not. Every row gets its own slot, including duplicates, and rows with the same
    key get consecutive slots. Existing `shard` and `slot` columns are replaced. Empty input
    produces empty output.
    """
    sharded = df.withColumn("shard", shard_for_key(df[key], weights))
    sort_keys = [F.xxhash64(sharded[key].cast("string")), sharded[key]]
    return numbered(sharded, "slot", sharded["shard"], sort_keys)


def write_shards(
    df: DataFrame, weights: Weights, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, splitting large shards across tasks."""
    sharded = df.withColumn("shard", shard_for_key(df[key], weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def find_shard_moves(
    df: DataFrame, old_weights: Weights, new_weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the key, `from_shard` and `to_shard` of each row that resharding would move."""
    return df.select(
        key,
        shard_for_key(df[key], old_weights).alias("from_shard"),
        shard_for_key(df[key], new_weights).alias("to_shard"),
    ).filter("from_shard != to_shard")
