"""The Jaccard join against comparing all pairs, on texts the test makes up."""

import random

from wakewatch.llm import set_join


def made_up_texts():
    """Originals, copies, near copies, a passage that many texts share, a large group of near copies, and extremes."""
    dice = random.Random(3)
    word = lambda: "".join(dice.choice("abcdefgh") for _ in range(4))
    passage, texts = [word() for _ in range(25)], [None, "", " ", "one", "one two", "one two", "a b c d e", "a b c d e f", "z " * 50_000]
    for k in range(60):
        base = [word() for _ in range(dice.randint(10, 150))]
        texts.append(" ".join(base + passage * (k % 2)))
        for _ in range(dice.randint(0, 3)):
            changed = list(base)
            for _ in range(dice.randint(0, 4)):
                changed[dice.randrange(len(changed))] = word()
            texts.append(" ".join(changed + passage * (k % 2)))
    large = [word() for _ in range(60)]
    texts += [" ".join([*large, word()]) for _ in range(90)] + [" ".join(large)] * 40
    return texts


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_links_equal_all_pairs(spark):
    texts = made_up_texts()
    sets = [shingle_set(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    while (new := [min([group[i], *(group[j] for j in near)]) for i, near in enumerate(linked)]) != group:
        group = new
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, row string").repartition(3)
    for most in (16, 200):  # small blocks and buckets, too
        found = {r.doc_id: (r.class_id, r.n_links) for r in set_join.near_duplicates(docs, most=most).collect()}
        assert found == {k: (group[k], len(linked[k])) for k in range(len(texts))}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "x y")], "doc_id bigint, text string")
    found = sorted(map(tuple, set_join.near_duplicates(docs).collect()), key=str)
    assert found == [(7, 7, 2), (7, 7, 2), (None, 7, 2), (None, None, 0)]
    assert set_join.near_duplicates(docs.limit(0)).count() == 0
