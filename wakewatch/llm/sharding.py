"""Rendezvous hashing: each record goes to the shard that scores highest for its key.

A shard's score depends on the key and that shard alone, so a new shard takes records only into itself, and a
removed one gives its records to the others.  Shards receive records in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard for a key: the one with the greatest `-weight / ln(u)`, u uniform by key and shard.

    Equal keys share a shard.  A null key is a key of its own.  The weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    once = F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0null")))

    def score(shard: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(once, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(2.0**53)
        return F.struct((F.lit(-float(weights[shard])) / F.log(uniform)).alias("score"), F.lit(-shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return -F.greatest(*map(score, range(len(weights))))["shard"]


def with_slots(records: DataFrame, shard: str, order: Sequence[str], slot: str = "slot", rows_at_once: int = 100_000) -> DataFrame:
    """Number the records of each shard from 0 without gaps.

    A shard can hold any share of the records, so numbering works on blocks: `order` is hashed into blocks of
    about `rows_at_once` records, blocks are counted, and each record's number is that of its block's start plus
    its place within the block.  Records with equal `order` values fall into one block; give columns that tell
    records apart.
    """
    blocks = max(1, -(-records.count() // rows_at_once))
    cut = records.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(max(blocks, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))))))
    sizes = cut.groupBy(shard, "__block").agg(F.count(F.lit(1)).alias("__size"))
    before = F.sum("__size").over(Window.partitionBy(shard).orderBy("__block")) - F.col("__size")
    starts = sizes.select(shard, "__block", before.alias("__before"))
    place = F.row_number().over(Window.partitionBy(shard, "__block").orderBy(*order)) - 1
    return cut.withColumn(slot, place.cast("bigint")).join(starts, [shard, "__block"]).withColumn(slot, F.col(slot) + F.col("__before")).drop("__block", "__before")


def shard_records(records: DataFrame, weights: Sequence[float], key: str = "doc_id", order: Sequence[str] = ()) -> DataFrame:
    """Add `shard` and `slot` to the records (columns of those names are replaced).

    `order` names columns that tell records with equal keys apart; repeated rows may swap slots among themselves.
    """
    return with_slots(records.withColumn("shard", rendezvous_shard(F.col(key), weights)), "shard", [key, *order])


def changed_shard(key: Column, before: Sequence[float], after: Sequence[float]) -> Column:
    """Whether a key moves when the shards' weights change from `before` to `after`."""
    return rendezvous_shard(key, before) != rendezvous_shard(key, after)
