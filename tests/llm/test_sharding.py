"""Laws of rendezvous sharding on keys the test makes up."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wakewatch.llm import sharding


def keys(spark, n=6000):
    return spark.range(n).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("clash"))


def test_new_shard_takes_records_only_into_itself(spark):
    key = F.col("doc_id")
    moves = keys(spark).select(sharding.rendezvous_shard(key, [1.0] * 5).alias("a"), sharding.rendezvous_shard(key, [1.0] * 6).alias("b")).collect()
    assert all(m.a == m.b or m.b == 5 for m in moves)
    assert 0.12 < sum(m.a != m.b for m in moves) / len(moves) < 0.21


def test_shares_follow_weights(spark):
    counts = Counter(r[0] for r in keys(spark).select(sharding.rendezvous_shard(F.col("doc_id"), [1.0, 2.0, 3.0])).collect())
    assert all(abs(counts[k] / 1000 - weight) < 0.2 for k, weight in enumerate([1, 2, 3]))


def test_slots_have_no_gaps(spark):
    """With a null key, a key that holds a third of all rows, and small numbering blocks."""
    rows = keys(spark, 500).select("doc_id", F.col("doc_id").alias("n"))
    hot = spark.range(250).select(F.lit(7).cast("bigint").alias("doc_id"), (F.col("id") + 1000).alias("n"))
    nulls = spark.range(3).select(F.lit(None).cast("bigint").alias("doc_id"), F.col("id").alias("n"))
    placed = sharding.with_slots(
        rows.union(hot).union(nulls).withColumn("shard", sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 3)), "shard", ["doc_id", "n"], rows_at_once=40
    ).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert len(placed) == 753 and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert sharding.shard_records(keys(spark).limit(0), [1.0, 1.0]).count() == 0
