"""The corpus operators as queries on a folder of tables: each reads whole tables and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.llm import hard_negatives as negatives
from wakewatch.llm import packing, phrases, pii, ppm, quality, sentence_bpe, set_join, sharding, token_files, toxicity, vector_links, warc
from wakewatch.session import scratch_path


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of a quarter of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the class that near copies of five-word shingles link them to, and their number of links."""
    return set_join.near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, and how many there are of each kind."""
    found = _table(spark, folder, "documents").select("doc_id", pii.personal_data("text").alias("found"))
    counts = [pii.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    plain = pii.span_list(F.filter("found", lambda s: ~s["disguised"]))
    return found.select("doc_id", *counts, F.sha2(plain, 256).alias("base_sha256"), pii.span_list(F.col("found")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and the page it repeats."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path, date="1970-01-01T00:00:00Z")
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every document's text and whether it is kept under the thresholds of its language and source."""
    path = scratch_path(spark, "measured_documents")
    quality.measure(_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    judged = quality.judge(measured, quality.thresholds(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 equal shards by key, with the shard that each would have among 17."""
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    records = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    records = records.withColumn("grown_shard", sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 17))
    placed = sharding.shard_records(records, [1.0] * 16, order=["size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document's SentencePiece ids and of the text decoded from them."""
    coded = sentence_bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as a token table, then read back: place, length and checksum of each one's ids."""
    path = scratch_path(spark, "token_table")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    stored = token_files.read_token_files(spark, path)
    digests = stored.select("doc_id", "part", "part_start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))
    return token_files.with_corpus_start(digests, stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their number of near copies under the same label, and the one that stays for each group."""
    return vector_links.near_vectors(_table(spark, folder, "embeddings"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document by a PPM model, and by its words alone, learnt from four fifths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    scored = ppm.score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together far more often than apart."""
    return phrases.collocations(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding and its nearest ones of the same label: those of other labels that come close to them.

    Components become whole steps of 1/256; every seventh vector takes the next label.
    """

    def steps(x: Column) -> Column:
        return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(256 * x.cast("double")).cast("double"))

    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select("vec_id", label.alias("label"), F.transform("embedding", steps).alias("embedding"))
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumns({name: F.col(name).cast("bigint") for name in ("positive_score", "negative_score")})
