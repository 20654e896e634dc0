"""Token tables in ORC: documents as rows of token ids in ascending order of their key.

Each task writes one file of consecutive keys.  ORC stores the ids run-length encoded, keeps an index entry for
every few thousand rows and a Bloom filter on the document key, so a reader can take stripes in parallel and
skip those that can't hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakewatch.llm.ragged import flat_list, list_array, offsets_of
from wakewatch.llm.word_bpe import word_bpe


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    stripe_bytes: int = 64 << 20,
    index_rows: int = 5_000,
) -> None:
    """Encode every text, close it with `end_id`, and write the token table to the new folder `path`.

    Columns: the key, `part` (number of the file), `part_start` (ids before the document in its file),
    `n_tokens` and `ids`.  Null texts count as empty.  Rows with a null key come first; rows that share a key are
    ordered by text and stay in one file.  Other columns of `docs` aren't stored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_bpe(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, flat, lengths in encoder.encode(batch.column(1), end_id):
                starts = before + offsets_of(lengths)
                before = int(starts[-1])
                n = len(lengths)
                columns = [batch.column(0)[rows], np.full(n, part, np.int32), starts[:-1], lengths, list_array(flat, lengths)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["key", "part", "part_start", "n_tokens", "ids"])

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    table = ordered.mapInArrow(encoded, f"key {kind}, part int, part_start bigint, n_tokens bigint, ids array<int>")
    writer = table.withColumnRenamed("key", key).write.option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
    writer.option("orc.row.index.stride", index_rows).option("orc.bloom.filter.columns", key).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; filters on the key skip files, stripes and row groups by their statistics."""
    return spark.read.orc(path)


def with_corpus_start(tokens: DataFrame, all_tokens: DataFrame) -> DataFrame:
    """Add `start`, the number of ids of the whole table before each document.

    `all_tokens` is the whole table; only its counts are read, and they meet as one row for each file.
    """
    sizes = all_tokens.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("part_tokens"))
    before = F.coalesce(F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return tokens.join(sizes.select("part", before.alias("part_before")), "part").withColumn("start", F.col("part_before") + F.col("part_start")).drop("part_before")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of ids written as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc(column: pa.Array) -> pa.Array:
        flat, offsets = flat_list(column)
        data = memoryview(flat.astype("<u4").tobytes())
        return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())

    return crc(ids)
