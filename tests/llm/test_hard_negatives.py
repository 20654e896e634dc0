"""Hard negatives against scoring every pair, on vectors that the test makes up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakewatch.llm.hard_negatives import hard_negatives, tile_order

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def made_up_rows():
    """Clusters, a large group of equal vectors, ties, repeated keys, and rows that take no part."""
    dice = np.random.default_rng(2)
    centres = dice.integers(-20, 20, (6, 4))
    rows = [(k, (centres[k % 6] + dice.integers(-6, 7, 4)).astype(float).tolist(), k % 3) for k in range(400)]
    rows += [(k, [9.0, 9.0, 1.0, 0.0], k % 2) for k in range(400, 700)]
    rows += [(50, [1.0, 2.0, 3.0, 4.0], 1), (50, [1.0, 2.0, 3.0, 4.0], 1), (900, [5.0, 5.0], 1), (901, [4.0, 4.0], 2), (950, [5.0, 5.0], 1)]
    return rows + [(1000, None, 1), (1001, [1.0, None, 1.0, 1.0], 1), (1050, [1.0, float("nan"), 1.0, 1.0], 1), (1100, [1.0] * 4, None), (1150, [float("inf")] * 4, 1), (1200, [], 1), (1250, [0.0] * 4, 2)]


def scored_plainly(rows):
    rows = [(i, k, v, label) for i, (k, v, label) in enumerate(rows) if v and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, key, v, label in rows:
        if key % 50:
            continue
        scored = sorted((-float(np.dot(v, w)), k, j, other) for j, k, w, other in rows if j != i and len(w) == len(v))
        for less, positive, *_ in [s for s in scored if s[3] == label][:5]:
            fitting = [s for s in scored if s[3] != label and 50 * -less <= 100 * -s[0] <= 95 * -less]
            out += [(key, positive, rank, s[1], -less, -s[0]) for rank, s in enumerate(fitting[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile_rows, block_rows", [(4096, 1024), (60, 5)])
def test_equals_all_pairs(spark, tile_rows, block_rows):
    rows = made_up_rows()
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives(vectors, vectors.vec_id % 50 == 0, tile_rows=tile_rows, block_rows=block_rows)
    assert sorted(tuple(r) for r in found.collect()) == scored_plainly(rows)


def test_empty_table_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(False)).collect() == []


def test_leaves_hold_neighbours():
    vectors = np.repeat(np.arange(8.0), 32)[np.random.default_rng(1).permutation(256)][:, None]
    order = tile_order(vectors, np.arange(256))
    assert sorted(order.tolist()) == list(range(256))
    assert all(len(set(vectors[order[k : k + 32], 0])) == 1 for k in range(0, 256, 32))
