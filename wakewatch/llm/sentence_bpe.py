"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

All new words of a batch lie in one flat array of symbols.  In each round every word finds its best-ranked
neighbouring pair, merges that pair's occurrences from the left, and the array is compacted; words without a
mergeable pair leave.  A round merges a further occurrence only while no pair that an earlier merge created
ranks as high, so the ids are those of one-at-a-time merging.

Supported are BPE models without text normalisation rules, with byte fallback and with the usual space marks,
as `load_model` checks.
"""

from __future__ import annotations

import codecs
import functools
import re
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.llm.ragged import WordIds, flat_list, gather, list_array, offsets_of, text_parts

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
NEVER = np.iinfo(np.int32).max
BYTES_AT_ONCE = 2_000_000
SLOT_BITS = 20
IDS_AT_ONCE = 400_000
LONG_WORD = 64
LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for each byte that is not part of a character."""
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _replace_byte)


def _slot(pairs: np.ndarray) -> np.ndarray:
    """Hash of symbol pairs in `SLOT_BITS` bits."""
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


class SentenceBpe:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        byte_ids = [i for i in range(n) if model.is_byte(i)]
        if len(byte_ids) != 256 or any(model.is_unused(i) for i in range(n)) or model.encode("ﬁ ", out_type=str)[-1:] != [SPACE]:
            raise ValueError(f"{path}: needs a BPE model with byte fallback and without normalisation")
        self.byte_ids = np.array(byte_ids, np.int32)
        # Symbols: the piece ids, then code points that are no piece themselves.
        self.symbol = {p: i for i, p in enumerate(pieces) if not special[i]}
        scores = np.array([model.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = {}
        for piece, i in self.symbol.items():
            for cut in range(1, len(piece)):
                left, right = self._of(piece[:cut]), self._of(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.rank = rank[self.merged].astype(np.int32)
        # Where the pair of each hash lies; -1 where several pairs share a hash, which a binary search then tells apart.
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        slot, first, often = np.unique(_slot(self.pairs), return_index=True, return_counts=True)
        self.slots[slot] = np.where(often > 1, -1, first)
        # A line break that no longer piece holds can end a word, which makes words repeat more often.
        own_line = not any("\n" in p and len(p) > 1 for p in self.symbol)
        word = f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if own_line else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        # Characters that some piece holds side by side: a merge can't cross any other pair.
        self.beside = np.unique([ord(a) << 32 | ord(b) for piece in self.symbol for a, b in zip(piece, piece[1:])])
        # So do letters before punctuation that no piece joins to letters.
        joined = {b for piece in self.symbol for a, b in zip(piece, piece[1:]) if a in LETTERS}
        marks = re.escape("".join(m for m in punctuation if m not in joined))
        self.splitter = re.compile(f"{SPACE}*[{LETTERS}]+(?=[{marks}])|{word}" if marks else word)
        self.words = WordIds(self._encode_new)
        # Bytes of each id; the second half serves a text's first id, which loses its leading space.
        text = [b"" if model.is_control(i) else UNKNOWN_TEXT.encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(byte_ids):
            text[i] = bytes([value])
        text += [t[1:] if t[:1] == b" " and not special[i] else t for i, t in enumerate(text)]
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_at = offsets_of(np.array([len(t) for t in text]))

    def _of(self, part: str) -> int | None:
        found = self.symbol.get(part)
        return self.size + ord(part) if found is None and len(part) == 1 else found

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; `NEVER` where the model has no such piece."""
        key = left << 32 | right
        at = self.slots[_slot(key)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.pairs, key[shared]), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], NEVER), self.merged[at]

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words by merge rounds, and their lengths."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        kinds, which = np.unique(chars, return_inverse=True)
        symbols = np.array([self._of(chr(c)) for c in kinds.tolist()], np.int64)[which]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, piece = self._pairs_at(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            if (ended := best == NEVER).any():
                done.append((symbols[ended], word[ended]))
                left = ~ended
                symbols, word, rank, piece, best = symbols[left], word[left], rank[left], piece[left], best[left]
                if not len(symbols):
                    break
            at = self._merges(symbols, word, rank, piece, best)
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # where the merged symbols lie after compaction
            symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            rank[changed], piece[changed] = self._pairs_at(symbols, word, changed)
        symbols = np.concatenate([s for s, _ in done]) if done else symbols
        word = np.concatenate([w for _, w in done]) if done else word
        order = np.argsort(word, kind="stable")
        return self._ids(symbols[order], word[order], len(words))

    def _pairs_at(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that begin at positions `at`."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, piece = self._look_up(symbols[at], symbols[after])
        return np.where((after > at) & (word[at] == word[after]), rank, NEVER), piece

    def _merges(self, symbols, word, rank, piece, best) -> np.ndarray:
        """Positions of this round's merges: each word's best pair, as far as single merges would take it now."""
        at = np.flatnonzero(rank == best)
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of overlapping occurrences, every other one
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        if np.diff(word[at]).all():
            return at
        # Neighbours as they are when a merge happens: those to the left already merged, those to the right not.
        joined = np.diff(at, prepend=-3) == 2
        before = np.where(joined, piece[np.roll(at, 1)], symbols[at - 1])
        last = len(symbols) - 1
        new_left = np.where((at > 0) & (word[at - 1] == word[at]), self._look_up(before, piece[at])[0], NEVER)
        after = np.minimum(at + 2, last)
        new_right = np.where((at + 2 <= last) & (word[after] == word[at]), self._look_up(piece[at], symbols[after])[0], NEVER)
        stops = np.minimum(new_left, new_right) <= best[at]
        earlier = np.cumsum(stops) - stops
        begin = np.flatnonzero(np.diff(word[at], prepend=-1))
        return at[earlier == np.repeat(earlier[begin], np.diff(begin, append=len(at)))]

    def _ids(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, with characters that are no piece spelled as the ids of their UTF-8 bytes."""
        if (symbols >= self.size).any():
            kinds, which = np.unique(symbols, return_inverse=True)
            spelled = [[s] if s < self.size else self.byte_ids[list(chr(s - self.size).encode("utf-8", "replace"))].tolist() for s in kinds.tolist()]
            lengths = np.array([len(s) for s in spelled])
            word = np.repeat(word, lengths[which])
            symbols = gather(np.array([i for s in spelled for i in s]), (np.cumsum(lengths) - lengths)[which], lengths[which])
        return symbols.astype(np.int32), np.bincount(word, minlength=n_words)

    def _words(self, text: str) -> list[str]:
        """The text cut where no merge can cross, which keeps all but the most regular words short."""
        words = self.splitter.findall(text and SPACE + text.replace(" ", SPACE))
        if not words or max(map(len, words)) <= LONG_WORD:
            return words
        out = []
        for word in words:
            if len(word) > LONG_WORD:
                chars = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
                pairs = chars[:-1] << 32 | chars[1:]
                cuts = np.flatnonzero(self.beside[np.minimum(np.searchsorted(self.beside, pairs), len(self.beside) - 1)] != pairs) + 1
                out += [word[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)])]
            else:
                out.append(word)
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        out = [list_array(*self.words.encode(list(map(self._words, rows)))) for _, rows in text_parts(texts, BYTES_AT_ONCE)]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of rows of ids, decoded in runs of rows so that memory follows the run, not the array."""
        ids = ids.fill_null([]) if ids.null_count else ids
        runs = np.unique((ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()) // IDS_AT_ONCE, return_index=True)[1].tolist()
        return pa.concat_arrays([self._decode(ids.slice(a, b - a)) for a, b in zip(runs, [*runs[1:], len(ids)])] or [pa.array([], pa.large_string())])

    def _decode(self, ids: pa.Array) -> pa.Array:
        flat, offsets = flat_list(ids)
        tokens = flat[offsets[0] : offsets[-1]].copy()
        begins = offsets[:-1] - offsets[0]
        tokens[begins[np.diff(offsets) > 0]] += self.size
        lengths = (self.text_at[1:] - self.text_at[:-1]).astype(np.int32)[tokens]
        ends = offsets_of(lengths)[offsets - offsets[0]]
        # A single row can be long, so its bytes are gathered piece by piece.
        steps = range(0, len(tokens), IDS_AT_ONCE)
        data = b"".join(gather(self.text, self.text_at[tokens[k : k + IDS_AT_ONCE]], lengths[k : k + IDS_AT_ONCE]).tobytes() for k in steps)
        try:
            data.decode()
        except UnicodeDecodeError:
            return pa.array([data[a:b].decode("utf-8", "replace_each_byte") for a, b in zip(ends[:-1], ends[1:])], pa.large_string())
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


@functools.cache
def load_model(path: str) -> SentenceBpe:
    """The encoder for a model file, kept for the life of the worker."""
    return SentenceBpe(path)


def encode(text: Column, model: str) -> Column:
    """Ids of a text column as array<int>; null and empty texts give an empty array.

    `model` is the path of a SentencePiece BPE model that every worker can open.
    """

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        return load_model(model).encode(texts)

    return piece_ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text of an array<int> column of ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def piece_text(column: pa.Array) -> pa.Array:
        return load_model(model).decode(column).cast(pa.string())

    return piece_text(ids)


def encode_documents(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """The documents with `ids` and the text decoded from them as `decoded`; columns of those names are replaced."""
    return docs.withColumn("ids", encode(F.col(text), model)).withColumn("decoded", decode(F.col("ids"), model))
