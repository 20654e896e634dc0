"""Collocations: phrases whose words occur together far more often than apart.

A phrase of a few words counts as frequent from a least number of occurrences on.  A first pass over the texts finds
all that can be frequent with Misra-Gries summaries: hashes of phrases are dealt to partitions, and each partition keeps
a limited number of counters, more than its mass divided by the least number, so that no frequent phrase can drop out.
What survives sets bits in a filter of fixed size.  A second pass counts the phrases that pass the filter exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.llm.byte_words import LINE_BREAKS, STEP, Words, find_words, mixed
from wakewatch.llm.ragged import gather, offsets_of, text_parts
from wakewatch.session import scratch_path

BREAKS = b".,;:!?" + LINE_BREAKS
BYTES_AT_ONCE = 3_000_000
PARTITION_BYTES = 8_000_000
MOST_PARTITION_BITS = 16
FILTER_BITS = 27
UNKNOWN_LANGUAGE = "und"


class FrequentHashes:
    """A Misra-Gries summary of 32-bit hashes.

    With more than `mass / least - 1` counters, where `mass` is the number of all occurrences, every hash that occurs
    `least` times or more keeps a counter, in whatever order and portions counts are added.
    """

    def __init__(self, mass: int, least: int):
        self.capacity, self.least = mass // least + 1, least
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.lost = 0  # how much a counter can lack

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.waiting]])
        counts = np.concatenate([self.counts, *[c for _, c in self.waiting]])
        self.waiting.clear()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            cut = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            self.lost += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def frequent(self) -> np.ndarray:
        """Hashes that may occur `least` times: all that do are among them."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.least]


def _phrases(words: Words, languages: np.ndarray, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the first words of all phrases within pieces, and a hash of language and words."""
    state = words.hash ^ languages[words.text]
    at = np.arange(len(state))
    for n in range(1, most_words + 1):
        if n > 1:
            at = at[: np.searchsorted(at, len(words.hash) - n + 1)]
            at = at[words.piece[at] == words.piece[at + n - 1]]
            state[at] = mixed(state[at] * STEP + words.hash[at + n - 1])
        yield at, state[at] if n > 1 else mixed(state)


def _language_hashes(languages: list[str]) -> np.ndarray:
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(x) for x in languages], np.uint64)


def frequent_filter(docs: DataFrame, least: int, most_words: int) -> np.ndarray:
    """Bits by the leading bits of a phrase's hash: set for every phrase that occurs `least` times or more."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_PARTITION_BITS, max(1, int(size // PARTITION_BYTES).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_parts(batch.column(0), BYTES_AT_ONCE):
                found = _phrases(find_words(texts, BREAKS), _language_hashes(batch.column(1)[rows].to_pylist()), most_words)
                hashes = np.concatenate([h for _, h in found]) >> np.uint64(32 - bits)
                hashes.sort()
                first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                counts, hashes = np.diff(first, append=len(hashes)), hashes[first]
                cuts = np.searchsorted(hashes, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
                mass = np.diff(offsets_of(counts)[cuts])
                full = np.flatnonzero(mass)
                # The masses lie in rows of their own, which a partition's task reads first.
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(mass[full]), pa.nulls(len(full), pa.binary()), pa.nulls(len(full), pa.binary())], ["part", "mass", "keys", "times"])
                parts: list[tuple] = []
                for p in full.tolist():
                    own, often = hashes[cuts[p] : cuts[p + 1]].astype(np.uint32), counts[cuts[p] : cuts[p + 1]]
                    parts += [(p, 0, own[often == 1].tobytes(), None), (p, 0, own[often > 1].tobytes(), often[often > 1].astype(np.uint32).tobytes())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*parts), [pa.int32(), pa.int64(), pa.binary(), pa.binary()])]
                if parts:
                    yield pa.RecordBatch.from_arrays(columns, ["part", "mass", "keys", "times"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def finished() -> pa.RecordBatch:
            marks = np.zeros(1 << (FILTER_BITS - bits), bool)
            if summary:
                marks[summary.frequent() >> np.uint32(32 - FILTER_BITS + bits)] = True
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

        for batch in batches:
            for p, more, keys, times in zip(*[batch.column(c) for c in ("part", "mass", "keys", "times")]):
                if p.as_py() != part:
                    if part is not None:
                        yield finished()
                    part, mass, summary = p.as_py(), 0, None
                if not keys.is_valid:
                    mass += more.as_py()
                    continue
                summary = summary or FrequentHashes(mass, least)
                found = np.frombuffer(keys.as_buffer(), np.uint32)
                # Most phrases occur once in a run of texts; those come without a count.
                summary.add(found, np.frombuffer(times.as_buffer(), np.uint32) if times.is_valid else np.ones(len(found), np.uint8))
        if part is not None:
            yield finished()

    counted = docs.select("text", "lang").mapInArrow(count, "part int, mass bigint, keys binary, times binary")
    dealt = counted.repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull())
    marks = np.zeros((1 << bits, 1 << (FILTER_BITS - bits - 3)), np.uint8)
    for row in dealt.mapInArrow(summarise, "part int, marks binary").collect():
        marks[row.part] = np.frombuffer(row.marks, np.uint8)
    return marks.ravel()


def _phrase_texts(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Phrases from their first to their last words, joined by single blanks."""
    lengths = words.end - words.start + 1
    at = offsets_of(lengths)
    spaced = gather(words.data, words.start, lengths).copy()
    spaced[at[1:] - 1] = ord(" ")
    size = at[last + 1] - at[first] - 1
    data = gather(spaced, at[first], size)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets_of(size)), pa.py_buffer(data.tobytes())).cast(pa.string())


def phrase_counts(docs: DataFrame, least: int, most_words: int) -> DataFrame:
    """`lang`, `phrase`, `f`: exact counts of all phrases of up to `most_words` words that occur `least` times or more.

    The empty phrase has the number of all words of its language.
    """
    passing = docs.sparkSession.sparkContext.broadcast(frequent_filter(docs, least, most_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = passing.value
        for batch in batches:
            for rows, texts in text_parts(batch.column(0), BYTES_AT_ONCE):
                names = batch.column(1)[rows].to_pylist()
                words = find_words(texts, BREAKS)
                hashes, first, last = [], [], []
                for n, (at, found) in enumerate(_phrases(words, _language_hashes(names), most_words)):
                    place = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    passed = np.flatnonzero(marks[place >> 3] & (128 >> (place & 7)))
                    found, begin, often = np.unique(found[passed], return_index=True, return_counts=True)
                    first.append(at[passed[begin]])
                    last.append(first[-1] + n)
                    hashes.append(often)
                begin = np.concatenate(first)
                langs = pa.array(names, pa.string()).take(pa.array(words.text[begin]))
                yield pa.RecordBatch.from_arrays([langs, _phrase_texts(words, begin, np.concatenate(last)), pa.array(np.concatenate(hashes))], ["lang", "phrase", "f"])
                totals = np.bincount(words.text, minlength=len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([""] * len(names), pa.string()), pa.array(totals)], ["lang", "phrase", "f"])

    counted = docs.select("text", "lang").mapInArrow(count, "lang string, phrase string, f bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))


def _run(words: Column, begin: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def _best(scored: DataFrame, top: int, groups: int = 64) -> DataFrame:
    """The first `top` phrases of each language with their rank; a language's phrases are first thinned out in groups."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    dealt = scored.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(groups)))
    ahead = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
    return ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("group")


def collocations(docs: DataFrame, least: int = 30, most_words: int = 4, covered_percent: int = 80, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    Words are runs without blanks and tabs, A-Z in lower case; phrases of 2 to `most_words` words don't cross punctuation or
    line breaks.  `a` counts the phrase, `l` and `r` its parts at the weakest cut, `n` all words of the language; the
    score is 2,000,000 a / (l + r), rounded down.  A phrase is left out where one longer phrase around it has at least
    `covered_percent` of its occurrences.  Null texts count as empty, null languages as "und"; ties go by count, then by
    the phrase's bytes.  Other columns don't matter.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    path = scratch_path(docs.sparkSession, "phrases")
    phrase_counts(docs, least, most_words).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    phrases = counts.where("phrase <> ''")
    split = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    cut = split.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _run(F.col("words"), F.lit(1), F.col("k")).alias("left"), _run(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    parts = cut.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    parts = parts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    # Counts can reach 64 bits, so the quotient is taken of decimals.
    score = F.expr("cast(a as decimal(20,0)) * cast(2000000 as decimal(7,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = parts.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut")).groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: _run(F.col("words"), at, n))))
    around = split.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    best = _best(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
