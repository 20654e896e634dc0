"""Packing documents into training sequences in their order, with cuts chosen by dynamic programming.

The documents of a task form one stream of tokens.  Sequences end where a document or a sentence ends; of all
ways to cut, the one with the least padding plus cut penalties is taken.  The best predecessor of a cut is the
least of `cost + position` within one sequence length, which a monotone queue gives in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wakewatch.llm.ragged import offsets_of
from wakewatch.llm.word_bpe import WordBpe, word_bpe


@dataclass(frozen=True)
class Costs:
    """What a cut costs, in tokens of padding."""

    sentence: float = 8.0  # a document continues in the next sequence, from a new sentence
    inside: float = 64.0  # a sentence is torn
    inside_step: int = 128  # sentences over four times this long can be torn, at its multiples


def best_cuts(positions: np.ndarray, penalties: np.ndarray, limit: int) -> list[int]:
    """Indexes of the cuts that end the sequences, the last position included.

    `positions` ascend from above 0 with no gap over `limit`; a sequence from cut i to cut j costs
    `limit - (positions[j] - positions[i])` of padding plus the penalty of j.
    """
    place, penalty = [0, *positions.tolist()], [0.0, *penalties.tolist()]
    cost, before = [0.0] * len(place), [0] * len(place)
    queue: deque[tuple[float, int]] = deque()  # cost + position, rising; and the cut
    for j in range(1, len(place)):
        value = cost[j - 1] + place[j - 1]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j - 1))
        here = place[j]
        while here - place[queue[0][1]] > limit:
            queue.popleft()
        value, before[j] = queue[0]
        cost[j] = value + limit - here + penalty[j]
    cuts, j = [], len(place) - 1
    while j:
        cuts.append(j - 1)
        j = before[j]
    return cuts[::-1]


@dataclass
class Stream:
    """Tokens of documents that wait to be packed."""

    tokens: list[np.ndarray] = field(default_factory=list)
    keys: list[pa.Array] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)  # whole documents
    begun: int = 0  # tokens of the first document that are already packed
    size: int = 0

    def add(self, keys: pa.Array, flat: np.ndarray, lengths: np.ndarray) -> None:
        self.keys.append(keys)
        self.tokens.append(flat)
        self.lengths.append(lengths)
        self.size += len(flat)


def sentence_ends(encoder: WordBpe) -> np.ndarray:
    """For each id, whether a sentence can end with it: a word's end that holds a full stop, ! or ?."""
    ends = np.zeros(encoder.size, bool)
    for piece, i in encoder.library.get_vocab().items():
        ends[i] = piece.endswith("</w>") and any(c in ".!?" for c in piece[:-4])
    return ends


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    costs: Costs = Costs(),
    key: str = "doc_id",
    text: str = "text",
    tokens_at_once: int = 2_000_000,
) -> DataFrame:
    """Encode every text, close it with `end_id`, and pack all into sequences of at most `length` tokens.

    Returns one row for each piece of a document: the key, `start` (its document's ids before it), `length`,
    `ids` (little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id` and `offset` (place in the
    sequence).  Sequences keep the order in which a task reads its documents; each task's last one may be short.
    A task cuts about `tokens_at_once` tokens at a time and carries the rest on, so memory doesn't grow with the
    partition.  Null texts count as empty and take one token; null and repeated keys are packed row by row.
    An empty table gives no rows.  Other columns of `docs` aren't returned.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(stream: Stream, is_end: np.ndarray, last: bool) -> tuple[Stream, pa.RecordBatch | None, int]:
        """The rest that stays open, the finished pieces, and the number of sequences."""
        tokens, keys, lengths = np.concatenate(stream.tokens), pa.concat_arrays(stream.keys), np.concatenate(stream.lengths)
        doc_at = offsets_of(lengths) - stream.begun
        places = np.union1d(np.flatnonzero(is_end[tokens]) + 1, doc_at[1:])
        gaps = np.diff(places, prepend=0)
        long = gaps > min(4 * costs.inside_step, length)
        torn = [np.arange(end - gap + costs.inside_step, end, costs.inside_step) for end, gap in zip(places[long], gaps[long])]
        torn = np.concatenate(torn) if torn else places[:0]
        places = np.union1d(places, torn)
        penalties = np.where(np.isin(places, torn), costs.inside, np.where(np.isin(places, doc_at), 0.0, costs.sentence))
        edges = np.concatenate([[0], places[best_cuts(places, penalties, length)]])
        if not last:
            edges = edges[:-1]
        stop = edges[-1]
        begins = np.union1d(edges[:-1], doc_at[(doc_at > 0) & (doc_at < stop)])
        rest = Stream()
        if stop < len(tokens):
            open_doc = int(np.searchsorted(doc_at, stop, "right")) - 1
            rest.add(keys[open_doc:], tokens[stop:], lengths[open_doc:])
            rest.begun = int(stop - doc_at[open_doc])
        if not len(begins) or not stop:
            return rest, None, 0
        doc = np.searchsorted(doc_at, begins, "right") - 1
        sequence = np.searchsorted(edges, begins, "right") - 1
        sizes = np.diff(begins, append=stop)
        data = pa.py_buffer(tokens[:stop].astype("<u4").tobytes())
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer((4 * np.append(begins, stop)).astype(np.int64)), data]).cast(pa.binary())
        columns = [keys.take(pa.array(doc)), begins - doc_at[doc], sizes, ids, lengths[doc], sequence, begins - edges[sequence]]
        names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return rest, pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names), len(edges) - 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_bpe(tokenizer)
        is_end, stream, number = sentence_ends(encoder), Stream(), TaskContext.get().partitionId() << 33

        def finish(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal stream, number
            stream, pieces, n = cut(stream, is_end, last)
            if pieces is not None:
                at = pieces.schema.get_field_index("sequence_id")
                yield pieces.set_column(at, "sequence_id", pa.array(pieces.column(at).to_numpy() + number))
            number += n

        for batch in batches:
            for rows, flat, lengths in encoder.encode(batch.column(1), end_id):
                stream.add(batch.column(0)[rows], flat, lengths)
                if stream.size >= tokens_at_once:
                    yield from finish(last=False)
        if stream.size:
            yield from finish(last=True)
        encoder.clear()  # the worker may serve other stages next

    schema = f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(key, text).mapInArrow(packed, schema).withColumnRenamed("key", key)
