"""Live feed sources and sinks: Kafka topics and watched text folders, as streaming DataFrames.

Both sources give the feed layout used by the parsers (`msg_id, topic, received_at, line`), so
`wakewatch.sources.feed` and the streaming jobs work on either.  The Kafka connector must be on the
cluster's classpath; `msg_id` is then derived from partition and offset, which is unique and stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Offsets per partition assumed below 2^40 when partition and offset are packed into one msg_id.
_OFFSET_BITS = 40


def decode_kafka(records: DataFrame) -> DataFrame:
    """Kafka records (`topic, partition, offset, timestamp, value`) as feed rows."""
    return records.select(
        (F.col("partition").cast("long") * F.lit(1 << _OFFSET_BITS) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("line"),
    )


def kafka_feed(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to comma-separated `topics` on `servers`; one feed row per record."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )
    return decode_kafka(raw)


def text_feed(spark: SparkSession, path: str, topic: str, files_per_batch: int | None = None) -> DataFrame:
    """Watch a folder of text files; each line of a new file is a feed row of `topic`.

    `msg_id` is a hash of the file's name and the line's number, so equal lines stay apart and a file that is read again
    gives the same ids.  A task reads a file as a whole: for large archives use `wakewatch.sources.archives`.
    """
    r = spark.readStream.format("text").option("wholetext", True)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    files = r.load(path).select(F.input_file_name().alias("_file"), F.regexp_replace("value", r"\n\z", "").alias("_text"))
    lines = files.where("_text <> ''").select("_file", F.posexplode(F.split("_text", "\n", -1)).alias("_line_no", "line"))
    return lines.select(
        F.xxhash64("_file", "_line_no").alias("msg_id"), F.lit(topic).alias("topic"),
        F.current_timestamp().alias("received_at"), "line",
    )


def kafka_records(lines: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows to write with the Kafka sink: string `key` and `value` columns."""
    return lines.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def write_kafka(lines: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed lines (e.g. `export_gridded_feed`) to a Kafka topic (batch write)."""
    kafka_records(lines).write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()
