"""The language model against a trie of Python dictionaries, and on texts of a kind that it has not seen."""

import math
import re
import random

import pytest
from pyspark.sql import functions as F

from wakewatch.llm.ppm import score_texts

ORDER = 5


def plain_model(texts):
    """Counts of what follows each context of up to five symbols."""
    after = {}
    for text in texts:
        symbols = [-1] * ORDER + list(text) + [256]
        for i in range(ORDER, len(symbols)):
            for n in range(ORDER + 1):
                counts = after.setdefault(tuple(symbols[i - n : i]), {})
                counts[symbols[i]] = counts.get(symbols[i], 0) + 1
    return after


def chance(after, context, symbol):
    """Chance of a symbol, escaping to ever shorter contexts and leaving out what longer ones have ruled out."""
    out, excluded = 1.0, set()
    for n in range(ORDER, -1, -1):
        left = {s: c for s, c in after.get(context[ORDER - n :], {}).items() if s not in excluded}
        if left:
            total = sum(left.values()) + len(left)
            if symbol in left:
                return out * left[symbol] / total
            out *= len(left) / total
            excluded |= set(left)
    return out / (255 - len(excluded))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "").encode()


def made_up_rows():
    """Made up for the test: repeated rows, empty and odd texts, one long word, and a null key."""
    dice = random.Random(5)
    words = ["the", "cat", "The", "dog", "sat", "Été", "on", "mat,", "x" * 70]
    rows = [(k, " ".join(dice.choices(words, k=dice.randint(0, 30))), k % 5 != 1) for k in range(60)]
    return rows + [(70, None, True), (71, "", False), (72, " \t\n\x0b", True), (73, "never seen: ☃ qqq", False), (None, "the cat", None), (74, "same", True), (74, "same", True), (75, "a" * 3000, True)]


@pytest.mark.parametrize("block_bytes", [32_000_000, 500])
def test_equals_plain_trie(spark, block_bytes):
    rows = made_up_rows()
    taught = [lower(t) for _, t, learn in rows if learn]
    after, counts = plain_model(taught), {}
    for text in taught:
        for word in [*re.findall(rb"[^ \t-\r]+", text), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    expected = []
    for key, text, learn in rows:
        symbols = [-1] * ORDER + list(lower(text)) + [256]
        score = sum(math.log10(chance(after, tuple(symbols[i - ORDER : i]), symbols[i])) for i in range(ORDER, len(symbols)))
        tokens = [*re.findall(rb"[^ \t-\r]+", lower(text)), None]
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        expected.append((key or -1, len(tokens), sum(t in counts for t in tokens), total, base, score))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ok boolean").withColumn("score", F.lit("clash")).repartition(3)
    found = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in score_texts(docs, F.col("ok"), block_bytes=block_bytes).collect())
    assert len(found) == len(expected)
    for got, want in zip(found, sorted(expected)):
        assert got[:4] == want[:4] and got[4:] == pytest.approx(want[4:], rel=1e-5)


def test_chances_add_up_to_one():
    after = plain_model([b"abracadabra", b"abba", b""])
    for context in ((-1,) * 5, tuple(b"cadab"), tuple(b"zzzab"), tuple(b"zzzzz")):
        assert sum(chance(after, context, s) for s in [*range(254), 256]) == pytest.approx(1)


def test_without_training_or_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id int, text string")
    found = {r.doc_id: (r.score, r.base_score, r.train_tokens, r.n_known) for r in score_texts(docs, F.lit(False)).collect()}
    assert found[1] == (pytest.approx(-3 * math.log10(255)), 0, 0, 0) and found[2] == (pytest.approx(-math.log10(255)), 0, 0, 0)
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
