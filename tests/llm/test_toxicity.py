"""Held-out accuracy of the toxicity classifier on texts made up for the test."""

import random

from pyspark.sql import functions as F

from wakewatch.llm import toxicity

RUDE = ["blorgface", "snerkwit", "grubnose"]  # invented insults


def labelled(spark, n, seed):
    dice, rows = random.Random(seed), []
    for k in range(n):
        words = ["".join(dice.choice("aeioulnrst") for _ in range(dice.randint(2, 8))) for _ in range(dice.randint(20, 120))]
        toxic = int(dice.random() < 0.3)
        for _ in range(toxic * dice.randint(1, 4)):
            words.insert(dice.randrange(len(words)), dice.choice(RUDE) + dice.choice(["", "s", "!"]))
        rows.append((k, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_accuracy(spark):
    odd = spark.createDataFrame([(None, None, None), (1, None, 0), (2, "", 0), (3, "x", 7)], "doc_id bigint, text string, toxic int")
    model = toxicity.train(labelled(spark, 900, 1).union(odd), tasks=2)
    scored = labelled(spark, 400, 2).withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert sum((r.score >= 0.3) == r.toxic for r in scored) / len(scored) > 0.97
    rows = odd.union(labelled(spark, 1, 3).select("doc_id", F.repeat("text", F.lit(2000)), "toxic"))
    assert all(0 <= r[0] <= 1 for r in rows.select(toxicity.toxicity(F.col("text"), model)).collect())


def test_without_both_classes(spark):
    clean = labelled(spark, 30, 1).where("toxic = 0")
    for rows in (clean, clean.limit(0)):
        model = toxicity.train(rows, tasks=2)
        assert all(0 < r[0] <= 0.5 for r in clean.select(toxicity.toxicity(F.col("text"), model)).collect())


def test_fit_gets_no_table_of_counts(spark, monkeypatch):
    frame, received = type(spark.range(0)), []
    collect = frame.collect

    def measured(self):
        rows = collect(self)
        received.append(sum(len(v) if isinstance(v, (bytes, bytearray)) else 8 for r in rows for v in r))
        return rows

    monkeypatch.setattr(frame, "collect", measured)
    toxicity.train(labelled(spark, 300, 1), tasks=4)
    assert 0 < sum(received) < 200_000
