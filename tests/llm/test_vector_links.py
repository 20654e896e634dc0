"""Links between embeddings against comparing all pairs, on vectors the test makes up."""

import numpy as np

from wakewatch.llm.vector_links import near_vectors


def test_links_equal_all_pairs(spark):
    dice = np.random.default_rng(1)
    centres = dice.standard_normal((300, 24))
    near = [c + 0.12 * dice.standard_normal(24) for c in centres[:60] for _ in range(2)]
    large = [centres[0] + 0.08 * dice.standard_normal(24) for _ in range(150)]
    vectors = np.array([*centres, *near, *large, centres[5], centres[5] * 3]).astype(np.float32)
    labels = [int(k % 7 == 0) for k in range(len(vectors))]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in range(50):
        group = np.array([min([group[k], *group[row]]) for k, row in enumerate(linked)])
    rows = [(k, v.tolist(), labels[k], "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf")] * 24]
    rows += [(1000 + k, v, 0, "x") for k, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, row string").repartition(3)
    found = {r.vec_id: r for r in near_vectors(table, leaf=16, most=40).collect()}
    assert len(found) == len(rows)
    assert all(r.n_links == 0 and r.kept and r.component_id == k for k, r in found.items() if k >= 1000)
    links = sum(found[k].n_links for k in range(len(vectors)))
    assert 0.98 * linked.sum() <= links <= linked.sum()
    assert all(found[k].n_links <= linked[k].sum() for k in range(len(vectors)))
    assert np.mean([found[k].component_id == group[k] for k in range(len(vectors))]) > 0.98


def test_large_groups_stay_whole(spark):
    """1,000 vectors equal but for tiny noise among others, and near vectors whose own copies would fill any short list."""
    dice = np.random.default_rng(2)
    equal = dice.standard_normal(24) + 1e-7 * dice.standard_normal((1000, 24))
    centre = dice.standard_normal(24)
    copied = np.repeat(centre + 0.12 * dice.standard_normal((50, 24)), 20, axis=0)
    vectors = [*equal, *dice.standard_normal((2000, 24)), *copied]
    rows = [(k, v.tolist(), int(k >= 3000)) for k, v in enumerate(vectors)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert {(found[k].component_id, found[k].n_links) for k in range(1000)} == {(0, 999)}
    assert {found[k].component_id for k in range(3000, 4000)} == {3000}


def test_large_group_hides_no_pairs(spark):
    """Nearly all links lie in one group of 2,000; those of 1,500 separate pairs count as much."""
    dice = np.random.default_rng(3)
    large = dice.standard_normal(24) + 0.05 * dice.standard_normal((2000, 24))
    ones = dice.standard_normal((1500, 24))
    vectors = np.array([*large, *ones, *(ones + 0.3 * dice.standard_normal(ones.shape))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors(table, sampled=len(vectors)).collect()}
    assert np.mean([found[k] / true[k] for k in np.flatnonzero((true > 0) & (true < 4))]) >= 0.98


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
