"""Near-duplicate embeddings by NN-descent.

Random hyperplanes cut each label's vectors into small leaves, whose members give every vector its first
neighbours.  Then neighbours of neighbours are compared and the lists improved.  Where links fill a list, it is
enlarged to everything that its links lead to: the members of each connected group are compared with one another,
in blocks.  While an audit of sampled vectors against all others misses too many of their links, the lists are
improved again, and links between groups are sought in new and larger leaves, at last among all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.llm.blocks import in_blocks, map_places, meeting, smallest_linked
from wakewatch.operators.graph import connected_components
from wakewatch.session import scratch_path

PLANES = 40


def unit_vectors(vectors: DataFrame, vector: str, label: str) -> DataFrame:
    """Comparable vectors: `row`, `space` (label and dimension), and `unit` (doubles of length 1)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, units, sizes = [], [], []
            for r, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = np.array(values.as_py(), np.float64)
                scale = np.abs(v).max(initial=0.0)
                if not np.isfinite(scale) or not scale:
                    continue
                v = v / scale
                v /= np.sqrt(v @ v)
                row.append(r)
                units.append(v.tobytes())
                sizes.append(len(v))
            yield pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(units, pa.binary()), pa.array(sizes, pa.int32())], ["row", "unit", "size"])

    whole = vectors.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    found = whole.select("row", vector).mapInArrow(build, "row bigint, unit binary, size int")
    return found.join(whole.select("row", F.col(label).alias("label")), "row").select("row", F.xxhash64("label", "size").alias("space"), "unit")


def _leaves(units: DataFrame, trees: int, leaf: int, turn: int) -> DataFrame:
    """`row`, `unit`, `leaf` and its size `n`: each tree cuts a space into leaves of about `leaf` vectors, by other planes in each turn."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for unit in batch.column("unit"):
                v = np.frombuffer(unit.as_buffer(), np.float64)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([len(v), turn]).standard_normal((trees * PLANES, len(v)))
                sides = (planes[len(v)] @ v > 0).reshape(trees, PLANES)
                codes.append((sides @ (1 << np.arange(PLANES))).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))], ["row", "space", "unit", "codes"])

    bits = units.groupBy("space").agg(F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / leaf))).cast("int").alias("bits"))
    coded = units.select("row", "space", "unit").mapInArrow(code, "row bigint, space bigint, unit binary, codes array<bigint>")
    cut = coded.join(bits, "space").select("row", "unit", "space", "bits", F.posexplode("codes").alias("tree", "code"))
    leaves = cut.select("row", "unit", F.xxhash64("space", "tree", F.expr(f"code & (shiftleft(1L, least(bits, {PLANES})) - 1)")).alias("leaf"))
    return leaves.join(leaves.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "leaf")


def _cosines(batch: pa.RecordBatch) -> np.ndarray:
    units = np.array([np.frombuffer(u.as_buffer(), np.float64) for u in batch.column("unit")])
    return units @ units.T


def _neighbours(dealt: DataFrame, most: int) -> DataFrame:
    """`row`, `other` and their cosine: the best `most` of a place for each row, if better than its list's last."""

    def best(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows, least = batch.column("row").to_numpy(), batch.column("least").to_numpy()
        cosine = np.where(meeting(batch.column("side").to_numpy()), _cosines(batch), -2.0)
        near = np.argsort(-cosine, axis=1, kind="stable")[:, :most]
        value = np.take_along_axis(cosine, near, axis=1)
        a, b = np.nonzero(value > least[:, None])
        if not len(a):
            return None
        return pa.RecordBatch.from_arrays([pa.array(rows[a]), pa.array(rows[near[a, b]]), pa.array(value[a, b])], ["row", "other", "cosine"])

    return map_places(dealt, best, "row bigint, other bigint, cosine double")


def _lists(found: DataFrame, most: int) -> DataFrame:
    """The best `most` neighbours of each row as `near`, best first."""
    ranked = F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False)
    return found.groupBy("row").agg(F.slice(ranked, 1, most).alias("near"))


def _bridges(units: DataFrame, groups: DataFrame, threshold: float, trees: int, leaf: int, few: int, most: int, turn: int) -> DataFrame:
    """Links between groups: `row` and `other`, the smallest row that links within a leaf lead to.

    About `few` members stand for each connected group, others in each turn, so that large groups don't crowd the leaves.
    """

    def smallest(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.column("row").to_numpy()
        other = smallest_linked((_cosines(batch) >= threshold) & meeting(batch.column("side").to_numpy()), rows)
        return pa.RecordBatch.from_arrays([pa.array(rows[other < rows]), pa.array(other[other < rows])], ["row", "other"])

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    known = units.join(groups.join(sizes, "component").select(F.col("node").alias("row"), "members"), "row", "left")
    chosen = known.where(F.pmod(F.xxhash64("row", F.lit(turn)), F.coalesce("members", F.lit(1))) < few)
    return map_places(in_blocks(_leaves(chosen, trees, leaf, turn), "leaf", F.col("n"), "row", most), smallest, "row bigint, other bigint")


def _exact_links(units: DataFrame, groups: DataFrame, threshold: float, most: int) -> DataFrame:
    """`row` and `links`: how many members of its connected group each row has at least this cosine with."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked = (_cosines(batch) >= threshold) & meeting(batch.column("side").to_numpy())
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(linked.sum(axis=1))], ["row", "links"])

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = units.select("row", "unit").join(groups.withColumnRenamed("node", "row"), "row").join(sizes, "component")
    return map_places(in_blocks(members, "component", F.col("n"), "row", most), count, "row bigint, links bigint").groupBy("row").agg(F.sum("links").alias("links"))


def _audit(units: DataFrame, links: DataFrame, threshold: float, sampled: int) -> float:
    """Share of its true links that was found for a vector, on average over those of about `sampled` vectors that have any.

    The sampled vectors are compared with all others.  Of two averages the lower one counts: in one each vector weighs
    the same, in the other each group of near copies, so that neither large nor small groups hide what others miss.
    """
    n = units.count()
    chosen = units.where(F.pmod(F.xxhash64("row", F.lit(5)), F.lit(1_000_000)) < 1_000_000 * min(1.0, sampled / max(n, 1)))
    rows = chosen.join(links, "row", "left").select("row", "space", "unit", F.coalesce("links", F.lit(0)).alias("links")).collect()
    asked: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for space in {r.space for r in rows}:
        those = [r for r in rows if r.space == space]
        asked[space] = np.array([r.row for r in those]), np.array([np.frombuffer(r.unit, np.float64) for r in those])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {space: np.zeros(len(row), np.int64) for space, (row, _) in asked.items()}
        for batch in batches:
            spaces = batch.column("space").to_numpy()
            for space in np.intersect1d(spaces, list(asked)).tolist():
                units = [np.frombuffer(batch.column("unit")[k].as_buffer(), np.float64) for k in np.flatnonzero(spaces == space).tolist()]
                totals[space] += (np.array(units) @ asked[space][1].T >= threshold).sum(axis=0)
        for space, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(asked[space][0]), pa.array(total)], ["row", "n"])

    counted = units.select("space", "unit").mapInArrow(count, "row bigint, n bigint").groupBy("row").agg(F.sum("n").alias("n"))
    true = {r.row: r.n - 1 for r in counted.collect()}  # less each with itself
    linked = [r for r in rows if true[r.row] > 0]
    if not linked:
        return 1.0
    shares = [min(1.0, r.links / true[r.row]) for r in linked]
    return float(min(np.mean(shares), np.average(shares, weights=[1 / (1 + true[r.row]) for r in linked])))


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.98, neighbours: int = 8, trees: int = 4, leaf: int = 48, most: int = 256,
    sampled: int = 400, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Every vector's key with `n_links`, `component_id` and `kept`.

    Vectors link if their labels are equal and their cosine is at least `threshold`.  `component_id` is the smallest
    key that links lead to, the vector's own included; `kept` marks the vectors that carry it.  Null, zero and
    non-finite vectors and those without a label link with nothing.  Rows that share a key are vectors of their own.
    Rounds of refinement end when the audit finds `recall` of a vector's links on average, or when all vectors have been compared.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "near_vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = stored(vectors.select(F.col(key).alias("key"), vector, label).withColumn("row", F.monotonically_increasing_id()), "rows")
    units = stored(unit_vectors(named, vector, label), "units")
    first = in_blocks(_leaves(units, trees, leaf, 0).withColumn("least", F.lit(-1.5)), "leaf", F.col("n"), "row", 2 * leaf, turn=0)
    lists, rounds, few = stored(_lists(_neighbours(first, neighbours), neighbours), "lists=0"), 0, 4
    bridges, total, whole = spark.createDataFrame([], "row bigint, other bigint"), units.count(), False
    while True:
        edges = lists.select("row", F.explode("near").alias("to")).select("row", "to.*")
        if rounds:
            linked = edges.where(F.col("cosine") >= threshold).select("row", "other").union(bridges)
            groups = connected_components(linked, "row", "other")
            links = stored(_exact_links(units, groups, threshold, most), f"links={rounds}")
            if whole or _audit(units, links, threshold, sampled) >= recall:
                break
            # Both sizes double with each round, until each vector is compared with all of its space.
            few, wide = 2 * few, leaf << rounds
            whole = min(few, wide) >= total
            bridges = bridges.union(stored(_bridges(units, groups, threshold, trees, wide, few, most, rounds), f"bridges={rounds}"))
        # Whoever is on a list, or has the pivot on its own, meets the others there.
        pairs = edges.select(F.col("row").alias("pivot"), F.col("other").alias("row")).union(edges.select(F.col("other").alias("pivot"), "row")).union(lists.select(F.col("row").alias("pivot"), "row")).distinct()
        least = lists.select("row", F.when(F.size("near") >= neighbours, F.element_at("near", -1)["cosine"]).otherwise(-1.5).alias("least"))
        sizes = pairs.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"))
        met = pairs.join(sizes, "pivot").join(units.select("row", "unit").join(least, "row"), "row")
        better = _neighbours(in_blocks(met, "pivot", F.col("n"), "row", 2 * leaf, turn=rounds + 1), neighbours)
        rounds += 1
        lists = stored(_lists(better.union(edges.select("row", "other", "cosine")), neighbours), f"lists={rounds}")
    known = named.select("key", "row").join(groups.withColumnRenamed("node", "row"), "row", "left").join(links, "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = known.groupBy("component").agg(F.min("key").alias("component_id"))
    return known.join(smallest, "component").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    )
