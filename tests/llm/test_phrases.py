"""Collocations against a plain count of every phrase, and the guarantee of the counters behind them."""

import re
from collections import Counter

import numpy as np
import pytest

from wakewatch.llm.phrases import FrequentHashes, collocations


def counted_plainly(rows, least, covered, top):
    """The same report from Python dictionaries."""
    seen, total = {}, Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    seen.setdefault(lang or "und", Counter())[tuple(words[i : i + n])] += 1
    out = []
    for lang, f in seen.items():
        found = []
        frequent = [p for p in f if f[p] >= least and len(p) > 1]
        around = Counter()
        for p in frequent:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], f[p])
        for p in frequent:
            if around[p] and 100 * around[p] >= covered * f[p]:
                continue
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top", [(2, 1000), (30, 2000), (4, 3)])
def test_equals_plain_counts(spark, data_dir, least, top):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(120).collect()]
    # Made up for the test: odd texts, ties, repeated rows, unknown languages and words that only blanks part.
    rows += [("New York, new\tYORK  new york; New.York", None), ("", "en"), (None, "en"), (" ,.\n", None), ("É é É é", "fr"), ("a" * 5000 + " b " + "a" * 5000 + " b", None)]
    rows += [("one two three four five", "xx")] * 40 + [("b a b a b a", "xx")] * 12
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("text", "lang", "1 as phrase", "2 as n")
    found = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
    assert found == counted_plainly(rows, least, 80, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_no_frequent_hash_is_lost():
    rng = np.random.default_rng(3)
    often = np.repeat(np.arange(50, dtype=np.uint32), 30)
    rare = rng.permutation(np.arange(1000, 200_000, dtype=np.uint32))
    both = rng.permutation(np.concatenate([often, rare]))
    summary = FrequentHashes(len(both), 30)
    for part in np.array_split(both, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    assert summary.lost and set(range(50)) <= set(summary.frequent().tolist())
