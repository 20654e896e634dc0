"""Hard negatives for contrastive training, found with a packed R-tree.

Vectors are packed into tiles by sort-tile-recursive cuts: slabs of equal counts along one coordinate, cut again along the
next.  Each task meets one tile with a block of questions, packs the tile into small leaves the same way, and notes the
bounding box of each.  A box limits every coordinate and so the inner product of its vectors with a question.  Questions
take leaves best first, skip those outside their window of scores, and stop at those that can't reach their worst
result so far.  Results are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.llm.blocks import map_places
from wakewatch.llm.ragged import flat_list
from wakewatch.session import scratch_path

LEAF = 32
LAST = np.iinfo(np.int64).max


def tile_order(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Order in which every `leaf` consecutive vectors lie close together: halved along one coordinate after the other.

    Each cut takes the coordinate that spreads most; equal vectors stay in ascending order of their rows.
    """
    parts, done = [np.argsort(rows, kind="stable")], []
    while parts:
        part = parts.pop()
        if len(part) <= leaf:
            done.append(part)
            continue
        own = vectors[part]
        part = part[np.argsort(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], kind="stable")]
        half = leaf * math.ceil(len(part) / leaf / 2)
        parts += [part[half:], part[:half]]
    return np.concatenate(done)


def search_tile(batch: pa.RecordBatch, most: int, same_label: bool) -> pa.RecordBatch | None:
    """The best `most` rows of a tile for each question, by score, then by key and row."""
    values, offsets = flat_list(batch.column("vector"))
    vectors = values[offsets[0] : offsets[-1]].reshape(batch.num_rows, -1)
    asks = batch.column("question").is_valid().to_numpy(zero_copy_only=False)
    if asks.all() or not asks.any():
        return None
    column = lambda name, which: batch.column(name).filter(pa.array(which)).to_numpy(zero_copy_only=False)
    rows, keys, labels = (column(name, ~asks) for name in ("row", "key", "label"))
    # Rows in ascending order of key and row stand for ties.
    ranked = np.lexsort([rows, keys])
    place = np.empty(len(rows), np.int64)
    place[ranked] = np.arange(len(rows))
    order = tile_order(vectors[~asks], place)
    leaves = math.ceil(len(order) / LEAF)
    padded = np.concatenate([order, np.full(leaves * LEAF - len(order), order[-1])]).reshape(leaves, LEAF)
    filled = (np.arange(leaves * LEAF) < len(order)).reshape(leaves, LEAF)
    inside = vectors[~asks][padded]
    low, high, first = inside.min(axis=1), inside.max(axis=1), place[padded].min(axis=1)

    own = vectors[asks]
    own_row, own_label, least, top = (column(name, asks) for name in ("row", "label", "least", "top"))
    up, down = np.maximum(own, 0), np.minimum(own, 0)
    above, below = up @ high.T + down @ low.T, up @ low.T + down @ high.T
    above = np.where((100 * above >= least[:, None]) & (100 * below <= top[:, None]), above, -np.inf)
    queue = np.lexsort([np.broadcast_to(first, above.shape), -above], axis=1)
    score, found = np.full((len(own), most), -np.inf), np.full((len(own), most), LAST)
    active = np.arange(len(own))
    for step in range(leaves):
        leaf = queue[active, step]
        reach, worst = above[active, leaf], score[active, -1]
        going = (reach > worst) | (reach == worst) & (reach > -np.inf) & (first[leaf] < found[active, -1])
        active, leaf, worst = active[going], leaf[going], worst[going]
        if not len(active):
            break
        product, by_leaf = np.empty((len(active), LEAF)), np.argsort(leaf, kind="stable")
        for who in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            product[who] = own[active[who]] @ inside[leaf[who[0]]].T
        # Few products matter once a question has found its results; only those are looked at more closely.
        ask, k = np.nonzero((product >= worst[:, None]) & (100 * product >= least[active, None]) & (100 * product <= top[active, None]))
        at, value = padded[leaf[ask], k], product[ask, k]
        fits = filled[leaf[ask], k] & ((labels[at] == own_label[active[ask]]) == same_label) & (rows[at] != own_row[active[ask]])
        fits &= (value > worst[ask]) | (place[at] < found[active[ask], -1])
        hits, which = np.unique(active[ask[fits]], return_inverse=True)
        scores = np.concatenate([score[hits], np.full((len(hits), LEAF), -np.inf)], axis=1)
        places = np.concatenate([found[hits], np.full((len(hits), LEAF), LAST)], axis=1)
        scores[which, most + k[fits]], places[which, most + k[fits]] = value[fits], place[at[fits]]
        best = np.lexsort([places, -scores], axis=1)[:, :most]
        score[hits], found[hits] = np.take_along_axis(scores, best, axis=1), np.take_along_axis(places, best, axis=1)
    a, b = np.nonzero(found < LAST)
    at = ranked[found[a, b]]
    return pa.RecordBatch.from_arrays([pa.array(column("question", asks)[a]), pa.array(rows[at]), pa.array(keys[at]), pa.array(score[a, b])], ["question", "row", "key", "score"])


def packed_tiles(vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Add `tile`: groups of at most about `tile_rows` vectors of one length that lie close in their first two coordinates."""
    slabs = max(1, math.ceil(math.sqrt(vectors.count() / tile_rows)))
    cuts = [k / slabs for k in range(1, slabs)]

    def cut(df: DataFrame, by: list[str], coordinate: int, name: str) -> DataFrame:
        if not cuts:
            return df.withColumn(name, F.lit(0))
        value = F.coalesce(F.get("vector", F.lit(coordinate)), F.lit(0.0))
        ends = df.groupBy(*by).agg(F.percentile_approx(value, cuts).alias("ends"))
        return df.join(ends, by).withColumn(name, F.size(F.filter("ends", lambda end: end < value))).drop("ends")

    tiled = cut(cut(vectors, ["size"], 0, "slab"), ["size", "slab"], 1, "cell")
    # Equal vectors can't be told apart by coordinates; a tile that is still too large is split by rows.
    sizes = tiled.groupBy("size", "slab", "cell").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / (2 * tile_rows)))
    return tiled.join(sizes, ["size", "slab", "cell"]).withColumn("tile", F.xxhash64("size", "slab", "cell", part)).drop("slab", "cell", "n")


def _best_rows(tiles: DataFrame, questions: DataFrame, blocks: int, most: int, same_label: bool) -> DataFrame:
    """`question` and `best`, its best `most` rows over all tiles, best first."""
    columns = ["place", "question", "row", "key", "label", "vector", "least", "top"]
    none = F.lit(None)
    meets = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = meets.withColumns({"place": F.xxhash64("tile", "block"), "question": none.cast("bigint"), "least": none.cast("double"), "top": none.cast("double")})
    asked = questions.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).join(tiles.select("size", "tile").distinct(), "size")
    asked = asked.withColumn("place", F.xxhash64("tile", "block"))
    found = map_places(rows.select(*columns).union(asked.select(*columns)), lambda batch: search_tile(batch, most, same_label), "question bigint, row bigint, key bigint, score double")
    order = F.struct((-F.col("score")).alias("less"), "key", "row")
    # Two steps, so that no task gathers what all tiles have for a question.
    some = found.groupBy("question", F.pmod("row", F.lit(64)).alias("part")).agg(F.slice(F.sort_array(F.collect_list(order)), 1, most).alias("best"))
    return some.groupBy("question").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, most).alias("best"))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, top_percent: int = 95,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", tile_rows: int = 4096, block_rows: int = 2048,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives, but clearly less.

    Rows score by their inner product with the anchor, ties by the smaller key.  An anchor's positives are its best
    `positives` other rows of the same label.  For each of them come the best `negatives` rows of other labels whose
    score lies between `least_percent` and `top_percent` of the positive's: `anchor_id`, `positive_id`, `rank` from 1,
    `negative_id`, `positive_score`, `negative_score`.

    Rows with a null key, label or vector, or with a null or non-finite component take no part; vectors of different
    lengths don't meet.  Rows that share a key are rows of their own.  Scores are exact for vectors of whole numbers.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "hard_negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    whole = vectors.select(F.col(key).cast("bigint").alias("key"), F.xxhash64(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).isNotNull().alias("labelled"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = whole.where(F.col("labelled") & F.col("key").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True)) & (F.size("vector") > 0))
    rows = stored(sound.drop("labelled").withColumns({"row": F.monotonically_increasing_id(), "size": F.size("vector")}), "rows")
    tiles = stored(packed_tiles(rows.drop("anchor"), tile_rows), "tiles")
    asking = rows.where("anchor").drop("anchor")
    blocks = max(1, math.ceil(asking.count() / block_rows))
    first = asking.withColumns({"question": F.col("row"), "least": F.lit(-math.inf), "top": F.lit(math.inf)})
    near = stored(_best_rows(tiles, first, blocks, positives, same_label=True).select(F.col("question").alias("row"), F.posexplode("best").alias("k", "positive")), "positives")
    near = near.select("row", (F.col("row") * positives + F.col("k")).alias("question"), F.col("positive.key").alias("positive_id"), (-F.col("positive.less")).alias("positive_score"))
    windows = asking.join(near, "row").withColumns({"least": least_percent * F.col("positive_score"), "top": top_percent * F.col("positive_score")})
    found = _best_rows(tiles, windows, blocks, negatives, same_label=False).select("question", F.posexplode("best").alias("k", "negative"))
    return windows.select("question", F.col("key").alias("anchor_id"), "positive_id", "positive_score").join(found, "question").select(
        "anchor_id", "positive_id", (F.col("k") + 1).alias("rank"), F.col("negative.key").alias("negative_id"), "positive_score", (-F.col("negative.less")).alias("negative_score")
    )
