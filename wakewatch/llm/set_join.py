"""Near-duplicate texts by a chosen-path join on sets of five-word shingles.

Every set samples a few of its shingles and goes to one bucket for each; sets that share a sampled shingle meet.
Buckets that stay large are split again by further sampled shingles, on a path that starts from the bucket.
Several independent runs make it unlikely that a similar pair never meets.  Within a bucket all sets are compared
exactly, in blocks.  Texts with equal sets are one class and take part once.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.llm.blocks import in_blocks, map_places, meeting, smallest_linked
from wakewatch.llm.ragged import text_parts
from wakewatch.operators.graph import connected_components
from wakewatch.session import scratch_path

WORDS = 5
BRANCHES = 2  # sampled shingles of a set in each bucket
DEPTH = 3  # how often a bucket can be split
# Chance that one run brings a pair of the least similarity together, splits included.
MEETS_IN_A_RUN = 0.9
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Distinct hashes of the text's runs of five words, ascending; a shorter text is one run of its words."""
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(hashes) - WORDS + 1)
    state = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(hashes))):
        state = _mixed(state + MULTIPLIER) ^ hashes[k : k + n]
    return np.unique(_mixed(state))


def path_keys(tokens: np.ndarray, runs: int) -> list[np.ndarray]:
    """Keys of the set's buckets at each depth; the children of key k are keys 2k and 2k + 1 of the next depth."""
    nodes, levels = _mixed(np.arange(1, runs + 1, dtype=np.uint64) * MULTIPLIER), []
    for _ in range(DEPTH):
        order = _mixed(tokens[None, :] ^ nodes[:, None])
        least = np.sort(np.partition(order, BRANCHES - 1, axis=1)[:, :BRANCHES], axis=1) if len(tokens) > 1 else np.repeat(order, BRANCHES, axis=1)
        nodes = _mixed(least + nodes[:, None]).ravel()
        levels.append(nodes)
    return levels


def token_sets(docs: DataFrame, runs: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its set: an id, its size, its shingles in 32 bits each, and its bucket keys."""
    kind = docs.schema[key].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch.column(1), 4_000_000):
                sets = [shingles(t) for t in texts]
                keys = [np.concatenate(path_keys(s, runs)).view(np.int64) for s in sets]
                columns = [
                    batch.column(0)[part],
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int32()),
                    pa.array([(s >> np.uint64(32)).astype("<u4").tobytes() for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "set_id", "size", "tokens", "keys"])

    return docs.select(key, text).mapInArrow(build, f"key {kind}, set_id binary, size int, tokens binary, keys array<bigint>")


def _children(bucket: Column, begin: int) -> Column:
    """The two buckets that a set goes to when `bucket` is split; their keys lie from `begin` on in its list."""
    at = [bucket["k"] * 2 + branch for branch in range(BRANCHES)]
    return F.array(*[F.struct(k.alias("k"), F.get("keys", k + begin).alias("node"), bucket["n"].alias("parent")) for k in at])


def buckets(sets: DataFrame, runs: int, most: int) -> DataFrame:
    """`row` and `met`: the buckets of at least two sets that each set ends in, with their sizes.

    A bucket of over `most` sets is split unless it has reached the last depth or its own split from a larger one
    left it nearly whole, as among near copies.  Buckets with the same members get the same id.
    """
    ends, begin = [], 0
    placed = sets.select("row", F.posexplode(F.slice("keys", 1, BRANCHES * runs)).alias("k", "node"), F.lit(float("inf")).alias("parent"))
    for depth in range(1, DEPTH + 1):
        sizes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("row") % (1 << 40)).alias("members")).where("n > 1")
        met = placed.join(sizes, "node")
        final = F.lit(True) if depth == DEPTH else (F.col("n") <= most) | F.col("n").between(0.75 * F.col("parent"), F.col("parent"))
        ends.append(met.where(final).select("row", F.struct(F.xxhash64("n", "members").alias("id"), "n").alias("bucket")))
        begin += runs * BRANCHES**depth
        if depth < DEPTH:
            # Members of large buckets fetch their keys once, whatever the number of such buckets they are in.
            large = met.where(~final).groupBy("row").agg(F.collect_list(F.struct("k", F.col("n").cast("double").alias("n"))).alias("large"))
            placed = large.join(sets, "row").select("row", F.inline(F.flatten(F.transform("large", lambda bucket: _children(bucket, begin)))))
    return functools.reduce(DataFrame.union, ends).groupBy("row").agg(F.sort_array(F.collect_set("bucket")).alias("met"))


def _overlaps(tokens: list[np.ndarray]) -> np.ndarray:
    """Number of common tokens for each pair of sets."""
    lengths = [len(t) for t in tokens]
    kinds, which, often = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    shared = np.cumsum(often > 1) - 1
    keep = often[which] > 1
    owner, token = np.repeat(np.arange(len(tokens)), lengths)[keep], shared[which[keep]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    total = np.zeros((len(tokens), len(tokens)), np.float32)
    step = 8192
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, step):
        a, b = np.searchsorted(token, [first, first + step])
        present = np.zeros((len(tokens), min(step, int(token[b - 1]) - first + 1)), np.float32)
        present[owner[a:b], token[a:b] - first] = 1
        total += present @ present.T
    return total


def similar_sets(members: DataFrame, similarity: float, most: int) -> DataFrame:
    """Compare the sets of each bucket: `row`, `links` (documents of similar sets) and `near` (a similar row, or itself).

    Each pair counts in the first bucket that both sets are in.  `near` joins the rows of a comparison to the
    smallest one that they are connected with, so that components need no list of all pairs.
    """

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows, size, side, copies = (batch.column(c).to_numpy() for c in ("row", "size", "side", "copies"))
        common = _overlaps([np.frombuffer(t.as_buffer(), "<u4") for t in batch.column("tokens")])
        linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
        linked &= meeting(side)
        if not linked.any():
            return None
        ids = batch.column("met_ids").to_pylist()
        a, b = np.nonzero(linked)
        here = batch.column("bucket")[0].as_py()
        earlier = _meet_earlier(ids, here, a, b)
        links = np.bincount(a[~earlier], copies[b[~earlier]], minlength=len(rows)).astype(np.int64)
        near = smallest_linked(linked, rows)
        found = linked.any(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(rows[found]), pa.array(links[found]), pa.array(near[found])], ["row", "links", "near"])

    spread = members.select("row", "size", "copies", "tokens", F.col("met.id").alias("met_ids"), F.explode("met").alias("b"))
    dealt = in_blocks(spread.select("*", F.col("b.id").alias("bucket"), F.col("b.n").alias("n")).drop("b"), "bucket", F.col("n"), "row", most)
    return map_places(dealt, compare, "row bigint, links bigint, near bigint")


def _meet_earlier(ids: list[list[int]], here: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs a, b of sets that meet in bucket `here`: whether both are in a bucket with a smaller id too."""
    smaller = [[i for i in own if i < here] for own in ids]
    kinds = {i: k for k, i in enumerate(sorted({i for own in smaller for i in own}))}
    if not kinds:
        return np.zeros(len(a), bool)
    member = np.zeros((len(ids), len(kinds)), np.float32)
    for row, own in enumerate(smaller):
        member[row, [kinds[i] for i in own]] = 1
    return (member @ member.T)[a, b] > 0


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, most: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with `class_id` and `n_links`.

    `n_links` counts the other documents whose shingle sets have at least this Jaccard similarity, copies included.
    `class_id` is the smallest key that links lead to, the document's own included; null if there is none.
    Null and empty texts are copies of one another.  Rows with null or repeated keys are documents of their own.
    Shingles are compared by 32 bits, which can add one to the overlap of about one pair in 20,000.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "near_duplicates")
    runs = max(1, math.ceil(math.log(1 - recall) / math.log(1 - MEETS_IN_A_RUN)))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    documents = stored(token_sets(docs, runs, key, text).withColumn("row", F.monotonically_increasing_id()), "documents")
    classes = documents.groupBy("set_id").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("key").alias("first_key"))
    classes = stored(classes, "classes")
    one_each = classes.select("row", "copies")
    met = stored(buckets(documents.select("row", "keys").join(one_each, "row"), runs, most), "met")
    members = documents.select("row", "size", "tokens").join(met.join(one_each, "row"), "row")
    similar = stored(similar_sets(members, similarity, most), "similar")
    components = connected_components(similar.select(F.col("row").alias("src"), F.col("near").alias("dst")))
    links = similar.groupBy("row").agg(F.sum("links").alias("links"))
    joined = classes.join(links, "row", "left").join(components.withColumnRenamed("node", "row"), "row", "left")
    joined = joined.withColumn("component", F.coalesce("component", "row"))
    smallest = joined.groupBy("component").agg(F.min("first_key").alias("class_id"))
    known = joined.join(smallest, "component").select("set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return documents.select("key", "set_id").join(known, "set_id").select(F.col("key").alias(key), "class_id", "n_links")
