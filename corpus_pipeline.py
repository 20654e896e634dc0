"""Training corpus from raw documents: quality rules, toxicity, near-duplicates, personal data, packing.

`run(spark, folder)` applies the stages to the folder's documents.  Each stage takes (spark, docs, folder), works on
all rows that the one before kept, and is written as Parquet before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.llm import packing, pii, quality, set_join, toxicity
from wakewatch.llm.queries import tokenizer_file
from wakewatch.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rule and the thresholds of their language and source."""
    path = scratch_path(spark, "pipeline_measured")
    quality.measure(docs).write.parquet(path)
    measured = spark.read.parquet(path)
    return quality.judge(measured, quality.thresholds(measured)).where("kept").select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.3, by a model trained on the labelled ones among them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.3)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat an id, one stays; rows without an id are kept, as nothing tells them apart.
    """
    path = scratch_path(spark, "pipeline_classes")
    set_join.near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct().write.parquet(path)
    kept = docs.join(spark.read.parquet(path), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the packed pieces."""
    path, docs = scratch_path(spark, "pipeline"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/stage={number}")
        docs = spark.read.parquet(f"{path}/stage={number}")
    return docs
