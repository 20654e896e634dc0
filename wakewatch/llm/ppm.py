"""Language-model scores by prediction by partial matching (PPM) over the bytes of texts.

The model is a trie of byte contexts of up to five bytes, each with counts of the bytes that followed it in the training
texts.  A byte is predicted from the longest known context; where it never followed that one, the model escapes to the
next shorter context, leaving out the bytes that the longer one has already ruled out.

The trie grows with the corpus, so no task holds all of it.  Texts are dealt to blocks, and each block asks once for every
context and byte that occurs in it.  Questions and training counts meet in branches of the trie, dealt by the latest bytes
of the context, and the answers return to the blocks, which add them up for each text.  Counts of words, for a
baseline that knows words only, take the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.llm.byte_words import LINE_BREAKS, KeyCounts, find_words, sorted_counts
from wakewatch.llm.ragged import text_parts
from wakewatch.session import scratch_path

ORDER = 5
# Two bytes that UTF-8 never uses: the context before a text, and the symbol that ends it.
BEFORE, END = 0xFE, 0xFF
SYMBOLS = 255
WINDOW = 1_000_000
BYTES_AT_ONCE = 1_000_000
BRANCH_SHIFT = np.uint64(36)  # branches are told apart by the latest byte of a context and half of the one before
WORD_BRANCHES = 1 << 13  # branch numbers from here on hold words
WORD_BITS = 10
END_OF_TEXT = np.uint64(1)  # stands for the token that ends a text, among the hashes of words
TOTALS = -1  # the block that totals are sent to


def grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of the texts' symbols: each symbol with the five bytes before it in one number, and its text.

    The latest byte of the context comes first in the number, so that sorting puts related contexts side by side.
    """
    before = bytes([BEFORE]) * ORDER
    data = np.frombuffer(b"".join(before + t.encode("utf-8", "replace").lower() + bytes([END]) for t in texts), np.uint8)
    text = 0
    for first in range(ORDER, len(data), WINDOW):
        last = min(first + WINDOW, len(data))
        found = data[first:last].astype(np.uint64)
        for back in range(1, ORDER + 1):
            found |= data[first - back : last - back].astype(np.uint64) << np.uint64(8 * (ORDER + 1 - back))
        symbols = data[first:last]
        ends = symbols == END
        owner = text + np.cumsum(ends) - ends
        text += int(ends.sum())
        real = symbols != BEFORE
        yield found[real], owner[real]


class _Level:
    """All contexts of one length: what follows them, and what an escape from them costs."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.first = np.flatnonzero(np.diff(keys >> np.uint64(8), prepend=~(keys[:1] >> np.uint64(8))))
        self.contexts = keys[self.first] >> np.uint64(8)
        self.total, self.kinds = self.sums(counts), np.diff(self.first, append=len(keys))
        # What longer contexts rule out of this one, by longer context; set by `Trie`.
        self.ruled_out = np.zeros(0, np.int64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first) if len(self.first) else values

    def find(self, wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Places of `wanted` in the sorted array `among`, -1 where missing."""
        at = np.minimum(np.searchsorted(among, wanted), len(among) - 1)
        return np.where(among[at] == wanted, at, -1) if len(among) else np.full(len(wanted), -1)


class Trie:
    """A branch of the trie: contexts of all lengths that end with the same bytes, and the two shortest lengths whole."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray):
        self.levels = [_Level(keys, counts)]
        for length in range(ORDER - 1, 1, -1):
            longer = self.levels[-1]
            keys = (longer.keys >> np.uint64(16) << np.uint64(8)) | (longer.keys & np.uint64(255))
            self.levels.append(_Level(*sorted_counts(keys, longer.counts)))
        for table in (pairs.ravel(), pairs.sum(axis=0)):
            keys = np.flatnonzero(table)
            self.levels.append(_Level(keys.astype(np.uint64), table[keys]))
        for longer, shorter in zip(self.levels, self.levels[1:]):
            keys = (longer.keys >> np.uint64(16) << np.uint64(8)) | (longer.keys & np.uint64(255))
            shorter.ruled_out = longer.sums(shorter.counts[np.searchsorted(shorter.keys, keys)]) if len(keys) else np.zeros(0, np.int64)

    def log10(self, wanted: np.ndarray) -> np.ndarray:
        """Logarithm of the chance of each context's next byte."""
        out, open_, longer, context = np.zeros(len(wanted)), np.arange(len(wanted)), None, np.full(len(wanted), -1)
        for length, level in zip(range(ORDER, -1, -1), self.levels):
            if not len(open_):
                return out
            symbol = wanted[open_] & np.uint64(255)
            here = wanted[open_] >> np.uint64(8 * (ORDER + 1 - length)) if length else np.zeros(len(open_), np.uint64)
            at = level.find(here, level.contexts)
            total, kinds = (np.where(at >= 0, x[at], 0) if len(x) else np.zeros(len(at), np.int64) for x in (level.total, level.kinds))
            if longer is not None and len(longer.contexts):
                seen = context >= 0
                total = total - np.where(seen, level.ruled_out[context], 0)
                kinds = kinds - np.where(seen, longer.kinds[context], 0)
            found = level.find(here << np.uint64(8) | symbol, level.keys)
            known = found >= 0
            share = np.where(known, level.counts[found] if len(level.counts) else 0, kinds)
            out[open_] += np.log10(np.where(total > 0, share, 1) / np.where(total > 0, total + kinds, 1))
            open_, context, longer = open_[~known], at[~known], level
        out[open_] -= np.log10(SYMBOLS - len(self.levels[-1].keys))
        return out


class Answers:
    """Values by 64-bit key, for keys that are all known; most are found by one look at a hash table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(4, len(keys).bit_length() + 2))
        self.slots = np.zeros(1 << int(64 - self.shift), np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _pair_counts(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Bytes of all texts, and how often each byte follows each other one in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, pairs = 0, np.zeros(1 << 16, np.int64)
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for part, texts in text_parts(batch.column("text"), BYTES_AT_ONCE):
                size += sum(map(len, texts))
                for found, _ in grams([t for t, known in zip(texts, learn[part]) if known]):
                    pairs += np.bincount((found >> np.uint64(32) & np.uint64(0xFF00) | found & np.uint64(255)).astype(np.int64), minlength=1 << 16)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array([TOTALS, *at.tolist()], pa.int32()), pa.array([size, *pairs[at].tolist()], pa.int64())], ["pair", "n"])

    found = {r.pair: r.n for r in rows.select("text", "learn").mapInArrow(count, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    size, pairs = found.pop(TOTALS, 0), np.zeros(1 << 16, np.int64)
    pairs[list(found)] = list(found.values())
    return size, pairs.reshape(256, 256)


def _ask(block: pa.Table) -> pa.Table:
    """What a block's training texts teach (with `counts`), and what all of its texts ask for, by branch."""
    found = {(kind, learn): KeyCounts() for kind in (grams, find_words) for learn in (True, False)}
    for batch in block.to_batches():
        known = batch.column("learn").to_numpy(zero_copy_only=False)
        for part, texts in text_parts(batch.column("text"), BYTES_AT_ONCE):
            for learn in (True, False):
                own = [t for t, k in zip(texts, known[part]) if k == learn]
                for keys, _ in grams(own):
                    found[grams, learn].add(keys)
                found[find_words, learn].add(find_words(own, LINE_BREAKS).hash)
                found[find_words, learn].add(np.full(len(own), END_OF_TEXT))
    number, rows = block.column("block")[0].as_py(), []
    for kind, branch_of in ((grams, lambda keys: keys >> BRANCH_SHIFT), (find_words, lambda keys: (keys >> np.uint64(64 - WORD_BITS)) + np.uint64(WORD_BRANCHES))):
        taught, other = found[kind, True].merged(), found[kind, False].merged()
        for keys, counts in (taught, (np.union1d(taught[0], other[0]), None)):
            branch = branch_of(keys).astype(np.int64)
            first = np.flatnonzero(np.diff(branch, prepend=-1))
            for a, b in zip(first.tolist(), np.append(first[1:], len(keys)).tolist()):
                rows.append((int(branch[a]), number, keys[a:b].tobytes(), None if counts is None else counts[a:b].tobytes()))
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["branch", "block", "keys", "counts"])


def _answer(pairs: np.ndarray):
    """Reads each branch's training counts, then answers its questions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, taught, known = None, KeyCounts(), None
        for batch in batches:
            out: list[tuple] = []
            for b, block, keys, counts in zip(*[batch.column(c) for c in ("branch", "block", "keys", "counts")]):
                if b.as_py() != branch:
                    branch, taught, known = b.as_py(), KeyCounts(), None
                keys = np.frombuffer(keys.as_buffer(), np.uint64)
                if counts.is_valid:
                    taught.add(keys, np.frombuffer(counts.as_buffer(), np.int64))
                    continue
                if known is None:
                    known = Trie(*taught.merged(), pairs) if branch < WORD_BRANCHES else _Level(*taught.merged())
                    if branch >= WORD_BRANCHES:
                        out.append((TOTALS, True, b"", np.array([taught.counts.sum(), len(taught.keys)], np.float64).tobytes()))
                if branch < WORD_BRANCHES:
                    values = known.log10(keys)
                else:
                    at = known.find(keys, known.keys)
                    values = np.where(at >= 0, known.counts[at], 0) if len(known.keys) else np.zeros(len(keys))
                out.append((block.as_py(), branch >= WORD_BRANCHES, keys.tobytes(), values.astype(np.float64 if branch >= WORD_BRANCHES else np.float32).tobytes()))
            if out:
                kinds = [pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], ["block", "words", "keys", "found"])

    return run


def _add_up(kind: pa.DataType):
    """Sums of the answers for each text of a block; the block of totals returns those instead."""
    names = ["key", "learn", "n_tokens", "n_known", "base", "score"]
    kinds = [kind, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def joined(answers: pa.Table, words: bool, kind: type) -> Answers:
        own = [r for r in zip(answers.column("words").to_pylist(), answers.column("keys"), answers.column("found")) if r[0] == words]
        return Answers(*[np.concatenate([np.zeros(0, t), *[np.frombuffer(r[at].as_buffer(), t) for r in own]]) for at, t in ((1, np.uint64), (2, kind))])

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        if not block.num_rows:
            n, kinds_of_words = sum(np.frombuffer(f.as_buffer(), np.float64) for f in answers.column("found"))
            return pa.table([pa.array([v], k) for v, k in zip([None, None, int(n), int(kinds_of_words), None, None], kinds)], names)
        chance, often = joined(answers, False, np.float32), joined(answers, True, np.float64)
        ended = float(often(np.array([END_OF_TEXT]))[0])
        for batch in block.to_batches():
            for part, texts in text_parts(batch.column("text"), BYTES_AT_ONCE):
                n, score = len(texts), np.zeros(len(texts))
                for found, text in grams(texts):
                    score += np.bincount(text, chance(found), minlength=n)
                words = find_words(texts, LINE_BREAKS)
                count = often(words.hash) if len(words.hash) else np.zeros(0)
                base = np.bincount(words.text, np.log10(count + 0.5), minlength=n) + np.log10(ended + 0.5)
                columns = [batch.column("key")[part], batch.column("learn")[part], np.bincount(words.text, minlength=n) + 1, np.bincount(words.text, count > 0, minlength=n).astype(np.int64) + (ended > 0), base, score]
                out.append(pa.table([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names))
        return pa.concat_tables(out).cast(pa.schema(list(zip(names, kinds))))

    return run


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", block_bytes: int = 32_000_000) -> DataFrame:
    """Score every text by a PPM model of the texts for which `learn` is true.

    Columns: the key, `learn`, `score` (log10 of the chance that the model gives the whole text, its end included),
    and for a baseline of single words `n_tokens` (words and the end), `n_known` (those that training has), `train_tokens`
    and `base_score` (log10 of their chance by training counts, each raised by one half).  A-Z are lower-cased.
    Null texts count as empty, a null `learn` as false; repeated rows count and return as often as they occur.
    Without training texts all symbols are equally likely.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark, kind = docs.sparkSession, docs.schema[key].dataType
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size, pairs = _pair_counts(rows)
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(1 + size // block_bytes))).groupBy("block")
    asked = blocks.applyInArrow(_ask, "branch int, block bigint, keys binary, counts binary")
    dealt = asked.repartition("branch").sortWithinPartitions("branch", F.col("counts").isNull())
    answers = dealt.mapInArrow(_answer(pairs), "block bigint, words boolean, keys binary, found binary")
    scored = blocks.cogroup(answers.groupBy("block")).applyInArrow(_add_up(to_arrow_type(kind)), f"key {kind.simpleString()}, learn boolean, n_tokens bigint, n_known bigint, base double, score double")
    path = scratch_path(spark, "scored_texts")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    totals = scored.where("learn is null").agg(F.sum("n_tokens"), F.sum("n_known")).first()
    tokens, distinct = totals[0] or 0, totals[1] or 0
    base = F.col("base") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (distinct + 1)))
    return scored.where("learn is not null").select(F.col("key").alias(key), "learn", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
