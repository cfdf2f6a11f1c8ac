"""Weighted rendezvous sharding: each record goes to the shard that bids highest for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import written


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key`` among ``len(weights)`` shards, as an int from 0.

    Every shard draws a number from the key and its own index, scaled by its
    weight; the highest wins. A further shard only adds one bid, so it takes
    keys for itself and moves none between the others. Null is a key like any
    other. A shard of weight 0 takes nothing.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative and one must be positive")
    bidders = F.array(*[
        F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0
    ])

    def bid(bidder: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, bidder["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((bidder["weight"] / -F.log(draw)).alias("bid"), bidder["shard"].alias("shard"))

    return F.array_max(F.transform(bidders, bid))["shard"]


def place_in_shards(
    df: DataFrame, key: str, weights: Sequence[float], columns: Sequence[Column] = (), grown_weight: float = 1.0
) -> DataFrame:
    """Each row's ``key``, the given ``columns``, its ``shard``, its ``slot`` there and its ``grown_shard``.

    Slots run from 0 without gaps in each shard. ``grown_shard`` is where the
    row would go with one more shard of ``grown_weight``. Equal keys share a
    shard, repeated rows get slots of their own, and an empty table gives an
    empty result. Only ``key`` and ``columns`` are read.

    Slots are numbered inside each input split and shifted by the counts of
    the splits before it, so no task handles a whole shard.
    """
    placed = df.select(
        F.col(key), *columns,
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, grown_weight]).alias("grown_shard"),
        F.spark_partition_id().alias("_split"), F.monotonically_increasing_id().alias("_row"),
    )
    placed = written(placed, "sharding")
    earlier = Window.partitionBy("shard").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        placed.groupBy("shard", "_split").agg(F.count("*").alias("_n"))
        .select("shard", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_split").orderBy("_row")) - 1
    return (
        placed.withColumn("_within", within)
        .join(bases, ["shard", "_split"])
        .withColumn("slot", (F.col("_base") + F.col("_within")).cast("long"))
        .drop("_split", "_row", "_within", "_base")
    )
