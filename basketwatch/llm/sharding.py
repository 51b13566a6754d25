"""Weighted rendezvous hashing: each shard gets a score for a record's key, and the highest score wins.

A score depends only on the key and that shard. Adding a shard or increasing its weight therefore only moves records
into that shard, and removing a shard only moves its own records (Thaler and Ravishankar, 1998; weighting from
Schindelhauer and Schomaker, 2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.arrays import let
from basketwatch.operators.skew import rank_within_groups


def assign_shard(key: str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard for the ``key`` column, distributing keys in proportion to ``weights``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so widening the key
    type does not change the assignment. Equal keys go to the same shard, and null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return F.struct(
                (-weight / F.log(uniform)).alias("bid"), shard.alias("shard")
            )

        return F.array_max(
            F.transform(F.lit([float(weight) for weight in weights]), score_shard)
        ).shard

    return let(_key_hash(key), select_shard)


def _key_hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def with_shards(
    df: DataFrame, key: str, weights: Sequence[float], ties: Sequence[str] = ()
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Slots are ordered by key hash, which gives each shard a reproducible pseudo-random order. Rows with equal keys are
    ordered by the ``ties`` columns; remaining ties get consecutive slots in arbitrary order. Numbering uses a range
    sort, so neither a shard nor a hot key has to fit in one task. Empty input returns an empty DataFrame.
    """
    sort_key = F.struct(_key_hash(key), key, *ties, F.monotonically_increasing_id())
    sharded_df = df.drop("shard", "slot").select(
        F.struct("*").alias("record"),
        assign_shard(key, weights).alias("shard"),
        sort_key.alias("order"),
    )
    return rank_within_groups(sharded_df, ["shard"], ["order"]).select(
        "record.*", "shard", (F.col("rank") - 1).alias("slot")
    )


def find_moved_rows(
    df: DataFrame, key: str, weights: Sequence[float], new_weights: Sequence[float]
) -> DataFrame:
    """Return the rows that change shard under ``new_weights``, with their ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": assign_shard(key, weights),
        "new_shard": assign_shard(key, new_weights),
    }
    return df.withColumns(shard_columns).filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    df: DataFrame, key: str, weights: Sequence[float], output_dir: str
) -> None:
    """Write Parquet partitioned by shard to a new ``output_dir``. Spark splits large shards into multiple files."""
    sharded_df = df.withColumn("shard", assign_shard(key, weights)).hint(
        "rebalance", "shard"
    )
    sharded_df.write.partitionBy("shard").parquet(output_dir)
