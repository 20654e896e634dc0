"""Quality counts against plain Python, and thresholds on groups that the test makes up."""

import random
import re
from collections import Counter

from wakewatch.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {k + step for k, w in enumerate(windows) if often[w] > 1 for step in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    dice = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a a a", "a a a a", "x y z " * 3000, "ä\x0b#|  b\r\nä\x0b#|  b\r\n", " b", "\x1cq \x85 r"]
    texts += ["".join(dice.choice(["a ", "b ", "c\n", "d#", "\t", "é"]) for _ in range(dice.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, n_words string")
    for r in quality.measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id]), texts[r.doc_id]


def prose(dice, n=80):
    return " ".join("".join(dice.choice("abcdefghij") for _ in range(dice.randint(3, 8))) for _ in range(n))


def test_thresholds_follow_their_group(spark):
    """Tables full of bars are normal in one source and junk in another; a small source follows its language."""
    dice = random.Random(4)
    barred = lambda: prose(dice).replace(" ", " | ")
    rows = [(k, prose(dice), "en", "prose") for k in range(300)] + [(1000 + k, barred(), "en", "tables") for k in range(300)]
    rows += [(2000, barred(), "en", "prose"), (2001, barred(), "xx", None), (2002, "short", "en", "prose"), (2003, None, None, None), (2004, prose(dice), None, "new")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    measured = quality.measure(docs)
    kept = {r.doc_id: r.kept for r in quality.judge(measured, quality.thresholds(measured)).collect()}
    assert all(kept[k] for k in [*range(300), *range(1000, 1300), 2001, 2004])
    assert not any(kept[k] for k in (2000, 2002, 2003))
    assert len(kept) == len(rows)


def test_ranges_follow_the_spread(spark):
    """Documents whose words vary in length from text to text get a wider range than those that are all alike."""
    dice = random.Random(6)
    varied = lambda: " ".join("".join(dice.choice("abcdefghij") for _ in range(size)) for size in [dice.randint(2, 14)] * 80)
    rows = [(prose(dice), "even") for _ in range(300)] + [(varied(), "varied") for _ in range(300)] + [(prose(dice), "small") for _ in range(3)]
    measured = quality.measure(spark.createDataFrame([(t, "en", s) for t, s in rows], "text string, lang string, source string"))
    width = {r.source: r.bounds.mean_word.high - r.bounds.mean_word.low for r in quality.thresholds(measured).collect()}
    assert 2 * width["even"] < width["small"] < 1.2 * width["varied"]


def test_one_more_document_changes_little(spark):
    """A source's range moves smoothly from that of its language to its own."""
    dice = random.Random(7)
    rows = [(prose(dice), "prose") for _ in range(300)] + [(prose(dice).replace(" ", " | "), "tables") for _ in range(120)]
    measured = quality.measure(spark.createDataFrame([(t, "en", s) for t, s in rows], "text string, lang string, source string")).persist()
    high = []
    for n in (20, 60, 61, 120):
        tables = measured.where("source = 'tables'").limit(n)
        found = quality.thresholds(measured.where("source = 'prose'").union(tables)).where("source = 'tables'").first()
        high.append(found.bounds.symbol_share.high)
    assert abs(high[2] - high[1]) < 0.05
    measured.unpersist()


def test_each_measure_rejects(spark):
    """Documents made up to pass the base rule and stand out in one measure each, among clean ones."""
    dice = random.Random(5)
    lines = [prose(dice, 12) for _ in range(10)]
    odd = {
        "mean_word": " ".join(prose(dice, 4).replace(" ", "") for _ in range(80)),
        "symbol_share": prose(dice).replace(" ", " | "),
        "repeat_share": prose(dice, 58) + " again and again" * 14,
        "dup_line_share": "\n".join(f"{line}\nnext" for line in lines),
    }
    clean = [prose(dice) for _ in range(300)] + ["\n".join([lines[0], *lines, "next", "next"])]
    docs = spark.createDataFrame([(str(k), t, "en", "prose") for k, t in [*enumerate(clean), *odd.items()]], "doc_id string, text string, lang string, source string")
    measured = quality.measure(docs)
    judged = quality.judge(measured, quality.thresholds(measured)).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == set(odd)


def test_empty_table(spark):
    measured = quality.measure(spark.createDataFrame([], "text string, lang string, source string"))
    assert quality.judge(measured, quality.thresholds(measured)).count() == 0
