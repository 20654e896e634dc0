"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Training counts, over labelled texts, in how many texts of either class each hashed n-gram occurs.  The log ratio
of the two rates scales the n-gram's feature (present or not), and logistic regression weighs the scaled features
that tell the classes apart best.  Scoring reads whole texts and looks up hashed n-grams in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.llm.ragged import offsets_of, text_parts

ORDERS = (3, 4, 5, 6)
BITS = 18
BUCKETS_AT_ONCE = 1 << 12
BYTES_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 1_000


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the hash bucket of the n-gram that begins at each character, and the texts' offsets.

    Texts are lower-cased and laid end to end, each closed by zeros, which keep n-grams within one text.
    """
    rows = [t.lower() + "\0" * ORDERS[-1] for t in texts]
    offsets = offsets_of(np.fromiter(map(len, rows), np.int64, len(rows)))
    chars = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
    state = np.zeros(len(chars), np.uint32)
    for k in range(ORDERS[-1]):
        state = state[: len(chars) - k] * np.uint32(0x01000193) + chars[k:] * np.uint32(0x9E3779B1)
        if k + 1 in ORDERS:
            mixed = state ^ (state >> np.uint32(15))
            yield (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS), offsets


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # by bucket: number of the feature, 0 for none
    weights: np.ndarray  # by feature: log odds that its presence adds
    intercept: float

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and feature that occur, each once."""
        pairs = []
        for buckets, offsets in ngram_buckets(texts):
            found = self.features[buckets]
            at = np.flatnonzero(found)
            text = np.searchsorted(offsets, at, "right") - 1
            pairs.append(np.unique(text * len(self.weights) + found[at]))
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.weights))

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        for part, rows in text_parts(texts, BYTES_AT_ONCE):
            text, feature = self.present(rows)
            odds = self.intercept + np.bincount(text, self.weights[feature], minlength=len(rows))
            out[part] = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        return out


def fit_logistic(marks: np.ndarray, scale: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights of the scaled features and intercept that minimise the mean log loss plus half the penalised squares.

    `marks` has a bit for each text and feature; only a block of texts is spread out to numbers at a time.  Newton's
    method; each step is halved until the loss falls, and steps end once they no longer lower it.
    """
    ridge = np.full(len(scale) + 1, penalty)
    ridge[-1] = 1e-9
    weights = np.zeros(len(ridge))

    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first in range(0, len(labels), ROWS_AT_ONCE):
            present = np.unpackbits(marks[first : first + ROWS_AT_ONCE], axis=1, count=len(scale))
            rows = np.ones((len(present), len(ridge)), np.float32)
            np.multiply(present, scale.astype(np.float32), out=rows[:, :-1])
            yield rows, labels[first : first + ROWS_AT_ONCE]

    def loss(w: np.ndarray) -> float:
        total = 0.0
        for rows, own in blocks():
            odds = rows @ w.astype(np.float32)
            total += float(np.sum(np.logaddexp(0, odds) - own * odds))
        return total / len(labels) + float(ridge @ (w * w)) / 2

    now = loss(weights)
    for _ in range(steps):
        slope, curve = ridge * weights, np.diag(ridge + 1e-7)
        for rows, own in blocks():
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights.astype(np.float32), -50, 50)))
            slope += rows.T @ (chance - own).astype(np.float32) / len(labels)
            curve += rows.T @ (rows * (chance * (1 - chance))[:, None].astype(np.float32)) / len(labels)
        step = np.linalg.solve(curve, slope)
        while (new := loss(weights - step)) > now and np.abs(step).max() > 1e-6:
            step /= 2
        if now - new < 1e-6:
            break
        weights, now = weights - step, new
    return weights[:-1], float(weights[-1])


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", most_rows: int = 20_000, n_features: int = 1_024, penalty: float = 0.001, tasks: int = 16) -> ToxicityModel:
    """Fit the classifier on rows whose label is 0 or 1; others are ignored, and null texts count as empty.

    At most about `most_rows` texts are used, picked by a hash of the text; repeats of a text with the same label
    count once.  Tasks count n-grams, choose the most telling ones and mark each text's features; only those choices and
    marks, `n_features` bits for a text, reach the fit.  Without rows of both classes the model gives every text the share of class 1 (one half without
    any row).
    """
    rows = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = min(1.0, most_rows / max(sum(sizes.values()), 1))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = picked.dropDuplicates(["text", "label"]).repartition(tasks).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of each class that hold each bucket, in ranges of buckets."""
        counts = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label, np.unique(np.concatenate([b for b, _ in ngram_buckets([text.as_py()])]))] += 1
        for first in range(0, 1 << BITS, BUCKETS_AT_ONCE):
            yield pa.RecordBatch.from_pydict({"first": [first], "counts": [counts[:, first : first + BUCKETS_AT_ONCE].tobytes()]})

    try:
        kinds = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        clean, toxic = kinds.get(0, 0), kinds.get(1, 0)
        if not clean or not toxic:
            odds = np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))
            return ToxicityModel(np.zeros(1 << BITS, np.int16), np.zeros(1), float(odds))

        def most_telling(parts: pa.Table) -> pa.Table:
            """The buckets of one range that tell the classes apart best."""
            counts = sum(np.frombuffer(c.as_buffer(), np.int32).reshape(2, -1) for c in parts["counts"])
            ratio = np.log((counts[1] + 1) / (toxic + 2)) - np.log((counts[0] + 1) / (clean + 2))
            telling = np.abs(counts[1] / toxic - counts[0] / clean) * np.abs(ratio)
            best = np.argsort(-telling, kind="stable")[:n_features]
            return pa.table({"bucket": best + parts["first"][0].as_py(), "ratio": ratio[best], "telling": telling[best]})

        ranges = sample.mapInArrow(count, "first bigint, counts binary").groupBy("first")
        told = ranges.applyInArrow(most_telling, "bucket bigint, ratio double, telling double")
        best = sorted((r.bucket, r.ratio) for r in told.orderBy(F.desc("telling"), "bucket").limit(n_features).collect())
        chosen = np.array([bucket for bucket, _ in best])
        features = np.zeros(1 << BITS, np.int16)
        features[chosen] = np.arange(1, len(chosen) + 1)
        scale = np.array([0.0, *(ratio for _, ratio in best)])
        unweighted = ToxicityModel(features, np.zeros(len(scale)), 0.0)

        @F.arrow_udf("binary")
        def marks(texts: pa.Array) -> pa.Array:
            out = []
            for _, rows in text_parts(texts, BYTES_AT_ONCE):
                present = np.zeros((len(rows), len(scale)), bool)
                present[unweighted.present(rows)] = True
                out += [bits.tobytes() for bits in np.packbits(present, axis=1)]
            return pa.array(out, pa.binary())

        marked = sample.select(marks("text").alias("marks"), "label").orderBy("marks", "label").collect()
        bits = np.frombuffer(b"".join(r.marks for r in marked), np.uint8).reshape(len(marked), -1)
        weights, intercept = fit_logistic(bits, scale, np.array([r.label for r in marked], float), penalty)
        return ToxicityModel(features, weights * scale, intercept)
    finally:
        sample.unpersist()


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; higher means that label 1 is likelier.  Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)
