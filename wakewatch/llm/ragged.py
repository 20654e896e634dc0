"""Flat numpy arrays with row lengths: the working form of token lists inside a task."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices `values[start:start + length]`, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """0 and the running total: where each row begins and the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def text_parts(texts: pa.Array, most_bytes: int) -> Iterator[tuple[slice, list[str]]]:
    """Consecutive runs of texts of about `most_bytes`, as Python strings; a larger text stands alone.

    Null counts as empty.  Only one run is held as strings at a time.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    begin = total = 0
    for end, size in enumerate([*sizes, most_bytes]):
        if end > begin and (total + size > most_bytes or end == len(sizes)):
            yield slice(begin, end), ["" if t is None else t for t in texts.slice(begin, end - begin).to_pylist()]
            begin, total = end, 0
        total += size


def list_array(flat: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and row lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), pa.array(flat, pa.int32()))


def flat_list(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and row offsets of an Arrow list column without nulls (a slice keeps its own range)."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


# What a remembered word takes besides its characters and ids.
WORD_BYTES = 140


class WordIds:
    """Token ids of words, each word encoded once.

    `encode_new` turns a list of new words into flat ids and a length for each.  The memory is emptied when it
    holds more than about `most_bytes`, so that it stays bounded on any corpus; results don't depend on it.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_bytes: int = 64_000_000):
        self.encode_new, self.most_bytes = encode_new, most_bytes
        self.clear()

    def clear(self) -> None:
        self.new: list[str] = []
        self.slots = _Slots(self.new)
        self.flat, self.starts, self.lengths = array("i"), array("q"), array("q")
        self.bytes = 0

    def encode_each(self, words: Iterable[str], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of `n` words, and the number of ids of each."""
        if self.bytes > self.most_bytes:
            self.clear()
        at = np.fromiter(map(self.slots.__getitem__, words), np.int64, n)
        if self.new:
            ids, lengths = self.encode_new(self.new)
            self.bytes += WORD_BYTES * len(self.new) + sum(map(len, self.new)) + 4 * len(ids)
            self.starts.frombytes((len(self.flat) + np.cumsum(lengths) - lengths).astype(np.int64).tobytes())
            self.lengths.frombytes(lengths.astype(np.int64).tobytes())
            self.flat.frombytes(ids.astype(np.int32).tobytes())
            self.new.clear()
        if not n:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        lengths = np.frombuffer(self.lengths, np.int64)[at]
        flat = np.frombuffer(self.flat, np.int32) if len(self.flat) else np.zeros(0, np.int32)
        return gather(flat, np.frombuffer(self.starts, np.int64)[at], lengths), lengths

    def encode(self, rows: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all rows (each a list of words), and the number of ids of each row."""
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        flat, lengths = self.encode_each(chain.from_iterable(rows), int(counts.sum()))
        return flat, np.diff(offsets_of(lengths)[offsets_of(counts)])


class _Slots(dict):
    """Word to slot number; an unknown word gets the next slot and is noted in `new`."""

    def __init__(self, new: list[str]):
        self.new = new

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        self.new.append(word)
        return slot
