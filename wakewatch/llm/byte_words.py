"""Words of many texts at once: their places in one array of bytes, and a 64-bit hash of each."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from wakewatch.llm.ragged import offsets_of

LINE_BREAKS = b"\n\x0b\x0c\r"
WINDOW = 1 << 20
LONG_WORD = 1024
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))


UP, DOWN = _powers(STEP, WINDOW + LONG_WORD), _powers(BACK, WINDOW + LONG_WORD)


@dataclass(frozen=True)
class Words:
    """The words of joined texts: `data[start:end]` each, the text and the piece that it lies in, and its hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    hash: np.ndarray


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word: a polynomial in its bytes, taken from running sums over windows of the data."""
    out = np.empty(len(start), np.uint64)
    for first in range(0, len(data), WINDOW):
        a, b = np.searchsorted(start, [first, first + WINDOW])
        if a < b:
            values = BYTE_VALUES[data[first : first + WINDOW + LONG_WORD]]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * UP[: len(values)])])
            begin, stop = start[a:b] - first, np.minimum(end[a:b] - first, len(values))
            out[a:b] = (total[stop] - total[begin]) * DOWN[begin]
    for k in np.flatnonzero(end - start > LONG_WORD).tolist():
        out[k] = xxhash.xxh3_64_intdigest(data[start[k] : end[k]].tobytes())
    return mixed(out)


def find_words(texts: list[str], breaks: bytes) -> Words:
    """Words of texts in which A-Z are lower-cased: runs without blanks, tabs and `breaks`, which also end a piece."""
    rows = [t.encode("utf-8", "replace").lower() for t in texts]
    joined = b"\n".join(rows) + b"\n"
    kinds = bytearray(256)
    for mark in b" \t":
        kinds[mark] = 1
    for mark in breaks:
        kinds[mark] = 2
    data, kind = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(bytes(kinds)), np.uint8)
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(offsets_of(np.fromiter((len(r) + 1 for r in rows), np.int64, len(rows))), start, "right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == 2), start)
    return Words(data, start, end, text, piece, hash_words(data, start, end))


def sorted_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class KeyCounts:
    """Counts by 64-bit key that grow in portions; memory stays near that of the distinct keys."""

    def __init__(self) -> None:
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self.waiting.append(np.unique(keys, return_counts=True) if counts is None else (keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(1 << 19, len(self.keys)):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in ascending order, and their counts."""
        if self.waiting:
            self.keys, self.counts = sorted_counts(np.concatenate([self.keys, *[k for k, _ in self.waiting]]), np.concatenate([self.counts, *[c for _, c in self.waiting]]))
            self.waiting.clear()
        return self.keys, self.counts
