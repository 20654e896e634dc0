"""Personal data spans against the plain patterns, and disguised identifiers.  All identifiers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from wakewatch.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits))))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_spans_equal_the_patterns():
    dice = random.Random(1)
    alphabets = ["ab@.-", "0123.", "12 -", "+1 ().-2", "a1@. +-", "4111 1-"]
    for _ in range(6000):
        text = "".join(dice.choice(a) for a in [dice.choice(alphabets)] for _ in range(dice.randint(0, 40)))
        expected = sorted((kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if accepted(kind, m[0]))
        assert sorted(pii.identifiers(text)) == expected, text
        assert sorted((s["kind"], s["start"], s["end"]) for s in pii.find_spans(text) if not s["disguised"]) == expected


def test_disguises_map_back():
    cases = {
        "write to joe.b [at] example (dot) com today": ("email", "joe.b [at] example (dot) com"),
        "or joe at mail dot example dot org.": ("email", "joe at mail dot example dot org"),
        "or jane at mail dot example dot ca today": ("email", "jane at mail dot example dot ca"),
        "or jane at example dot co dot jp, please": ("email", "jane at example dot co dot jp"),
        "or jane at example dot it": ("email", "jane at example dot it"),
        "Ask ｊoe@exаmple.com now": ("email", "ｊoe@exаmple.com"),
        "card ４１１１ １１１１ １１１１ １１１１ ok": ("card", "４１１１ １１１１ １１１１ １１１１"),
        "call plus one five five five, one two three four five six seven!": ("phone", "plus one five five five, one two three four five six seven"),
        "host 10․0․0․7": ("ip", "10․0․0․7"),
    }
    for text, (kind, found) in cases.items():
        assert [(s["kind"], text[s["start"] : s["end"]], s["disguised"]) for s in pii.find_spans(text)] == [(kind, found, True)]


def test_prose_stays_clean():
    for text in ("Look at the dot product of one two three.", "We met at noon (at home).", "Look at this dot in the middle.", "look at this dot", "We looked at the dot it made, at each dot is a name.", "un deux trois, soleil", "Привет, мир", "κόσμε 12"):
        assert pii.find_spans(text) == []


def test_redaction(spark):
    rows = [(1, "a joe@x.com b 10.0.0.7", "c"), (2, None, "c"), (3, "", None), (4, "clean " * 30_000, "c"), (1, "a joe@x.com b 10.0.0.7", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found string")
    redacted = sorted(((r.doc_id, r.text) for r in pii.redact(docs).collect()), key=str)
    assert redacted[:2] == [(1, "a [EMAIL] b [IP]")] * 2 and redacted[2] == (2, None) and redacted[3] == (3, "")
    spans = docs.select("doc_id", pii.span_list(pii.personal_data(F.col("text"))).alias("s")).where("doc_id < 3").distinct()
    assert {tuple(r) for r in spans.collect()} == {(1, "email:2:11,ip:14:22"), (2, "")}
    assert pii.redact(docs.limit(0)).count() == 0


def test_many_identifiers_take_seconds():
    """100,000 made-up addresses in one text, one of them disguised."""
    import time

    text = " ".join(f"user{k}@mail{k}.example" for k in range(100_000)) + " jane [at] mail [dot] example"
    began = time.process_time()
    found = pii.find_spans(text)
    assert time.process_time() - began < 20
    assert len(found) == 100_001 and sum(span["disguised"] for span in found) == 1
