"""Finding personal data, plain or disguised, with spans in the original text.

Plain identifiers are matched as written.  Then small transducers rewrite the text: look-alike characters become
ASCII, spelled digits become digits, and `[at]`, `(dot)` and their kin become `@` and `.`.  Each rewritten
character remembers the source characters it stands for, so identifiers found in the rewritten text map back to
the original.  Spans count code points; their end is exclusive.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())])
)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Around each @, so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                end = domain.end()
                yield "email", start, end
        at = text.find("@", max(at + 1, end))


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Plain identifiers: leftmost matches of each kind that don't overlap; those that fail their check are dropped."""
    yield from _emails(text)
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                yield "phone", m.start(), m.end()


@dataclass
class Rewritten:
    """A text with, for each character, the source range it stands for."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> Rewritten:
        return cls(text, np.arange(len(text)), np.arange(1, len(text) + 1))

    def replaced(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """With ranges of characters replaced, given in order as (start, end, new text)."""
        texts, starts, ends, after = [], [], [], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            texts += [self.text[after:a], new]
            starts += [self.starts[after:a], np.repeat(self.starts[a:b][:1], len(new))]
            ends += [self.ends[after:a], np.repeat(self.ends[a:b][-1:], len(new))]
            after = b
        return Rewritten("".join(texts), np.concatenate(starts), np.concatenate(ends))


# Look-alikes of ASCII letters in Greek and Cyrillic, letter below letter.
LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοινρ",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXoivp",
    strict=True,
))
DASHES_AND_DOTS = {"‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", "․": ".", "。": ".", "·": ".", " ": " ", " ": " ", " ": " "}
INVISIBLE = "­​‌‍⁠﻿"


def _ascii_forms() -> dict[int, str]:
    """Other characters that stand for one ASCII character: digits of any script and compatibility forms."""
    forms = {}
    for code in [*range(0x370, 0x3000), *range(0xA620, 0xABFA), *range(0xFE50, 0xFFF0), *range(0x1D400, 0x1D800), *range(0x1F100, 0x1F190)]:
        char = chr(code)
        plain = str(unicodedata.digit(char)) if unicodedata.category(char) == "Nd" else unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and " " < plain < "\x7f":
            forms[code] = plain
    return forms | {ord(k): v for k, v in (LOOK_ALIKES | DASHES_AND_DOTS).items()}


ASCII_FORMS = _ascii_forms()
DISGUISED_CHARS = frozenset([*INVISIBLE, *map(chr, ASCII_FORMS)])

NUMBER_WORDS = {
    word: str(digit)
    for names in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(names.split())
}
_NUMBER = "(?:" + "|".join(sorted(NUMBER_WORDS, key=len, reverse=True)) + ")"
# Four or more digits, at least the first two of them spelled; "plus" before them is a phone number's sign.
SPELLED = re.compile(rf"\b(?:plus[ -]+)?{_NUMBER}[ .,-]+{_NUMBER}(?:[ .,-]+(?:{_NUMBER}|[0-9]))+\b", re.I)
SPELLED_BEGINS = re.compile(rf"[\s(:;.,-]{_NUMBER}[ .,-]+{_NUMBER}")  # quick to search for in lower case
SPELLED_PART = re.compile(rf"(plus[ -]+)|({_NUMBER})|[ .,-]+", re.I)

AT = re.compile(r"[\[({<]\s*(?:at|@|arroba|arobase)\s*[\])}>]\s*", re.I)
DOT = re.compile(r"[\[({<]\s*(?:dot|\.|punkt|point|punto)\s*[\])}>]\s*", re.I)
# Bare words count only where the address ends in a common or a country's top-level domain, so that prose stays prose.
COMMON_ENDS = "com|org|net|edu|gov|info|io|eu|de|fr|es|uk|us|biz|mil|app|dev|xyz|online"
COUNTRY_ENDS = "|".join("""
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm
    cn co cr cu cv cw cx cy cz dj dk dm do dz ec ee eg er et fi fj fk fm fo ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn
    hr ht hu id ie il im in iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk
    ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro
    rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uy uz va
    vc ve vg vi vn vu wf ws ye yt za zm zw
""".split())
# Many country endings are words too: "look at this dot in the middle" is no address.
POINTING = rf"(?:the|this|that|each|every|any|one|a|my|your|his|her|its|our|their) +dot +(?!(?:{COMMON_ENDS})\b)"
BARE = re.compile(rf"(?<=[A-Za-z0-9])( +at +)(?!{POINTING})[A-Za-z0-9-]+(?:(?: +dot +|\.)[A-Za-z0-9-]+)*( +dot +)(?:{COMMON_ENDS}|{COUNTRY_ENDS})\b", re.I)
BARE_DOT = re.compile(r" +dot +", re.I)


def _spelled_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    if not SPELLED_BEGINS.search(" " + text.lower()):
        return edits
    for run in SPELLED.finditer(text):
        for m in SPELLED_PART.finditer(text, run.start(), run.end()):
            new = "+" if m[1] else NUMBER_WORDS[m[2].lower()] if m[2] else "." if "." in m[0] else " "
            edits.append((m.start(), m.end(), new))
    return edits


def _address_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for pattern, new in ((AT, "@"), (DOT, ".")):
        for m in pattern.finditer(text):
            start = m.start()
            while start and text[start - 1] == " ":
                start -= 1
            edits.append((start, m.end(), new))
    for m in BARE.finditer(text) if " dot " in text.lower() else ():
        edits.append((*m.span(1), "@"))
        edits += [(*d.span(), ".") for d in BARE_DOT.finditer(text, m.end(1), m.end())]
    edits.sort()
    return [e for k, e in enumerate(edits) if not k or e[0] >= edits[k - 1][1]]


def undisguised(text: str) -> Rewritten | None:
    """The text after all transducers, or None if none applies."""
    plain = None
    if not text.isascii() and not DISGUISED_CHARS.isdisjoint(set(text)):
        plain = Rewritten.of(text)
        plain.text = text.translate(ASCII_FORMS)
        plain = plain.replaced([(k, k + 1, "") for k, c in enumerate(plain.text) if c in INVISIBLE])
    for edits_of in (_spelled_edits, _address_edits):
        if edits := edits_of(plain.text if plain else text):
            plain = (plain or Rewritten.of(text)).replaced(edits)
    return plain


def find_spans(text: str | None) -> list[dict]:
    """All spans of a text by start, then kind.  A disguised one is dropped where a plain one of its kind overlaps."""
    if not text:
        return []
    found = [(start, KINDS.index(kind), end, False) for kind, start, end in identifiers(text)]
    if plain := undisguised(text):
        # Plain spans of a kind don't overlap, so only the last one that begins before an end can reach a new span.
        known = [sorted((start, end) for start, k, end, _ in found if k == kind) for kind in range(len(KINDS))]
        for kind, a, b in identifiers(plain.text):
            k, start, end = KINDS.index(kind), int(plain.starts[a]), int(plain.ends[b - 1])
            before = bisect.bisect_left(known[k], (end,))
            if not before or known[k][before - 1][1] <= start:
                found.append((start, k, end, True))
    return [{"kind": KINDS[k], "start": start, "end": end, "disguised": hidden} for start, k, end, hidden in sorted(found)]


@F.arrow_udf(SPANS)
def personal_data(texts: pa.Array) -> pa.Array:
    """Spans of emails, IP addresses, card and phone numbers in a text column; none for null and empty texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    return pa.array([find_spans(t.as_py()) for t in texts], kind)


@F.arrow_udf(T.StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        text, parts, after = text.as_py(), [], 0
        for span in found.as_py() or []:
            if span["start"] >= after:
                parts += [text[after : span["start"]], f"[{span['kind'].upper()}]"]
            after = max(after, span["end"])
        out.append("".join([*parts, text[after:]]) if parts else text)
    return pa.array(out, pa.string())


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with each identifier replaced by its kind in brackets; overlapping ones by the first one's kind.

    Null texts stay null; all columns and rows are kept.
    """
    return docs.withColumn(text, _without_spans(F.col(text), personal_data(F.col(text))))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def span_list(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
