"""Encoding with a word-level BPE file of the `tokenizers` library, each distinct word once per worker.

The file's rules drop white space and never join characters across it, so a text's ids are those of its words
in order.  Words of plain letters with closing punctuation go straight to the BPE model, their letters in lower case and
once only, whatever follows them; all others take the library's full path, with its normaliser and splitter.
"""

from __future__ import annotations

import functools
import re
from array import array
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa

from wakewatch.llm.ragged import WordIds, text_parts

# Letters whose lower case and composed form are one character each.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]*")
BYTES_AT_ONCE = 1_000_000
MOST_MARKS = 10_000  # remembered runs of punctuation


class WordBpe:
    """Encoder for files whose rules compose characters, lower-case them and part words at white space and punctuation."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.size = self.library.get_vocab_size()
        letters = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
        # Lower case, composed letters, and words that end at white space and before punctuation.
        probe = [" ".join(part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(t))) for t in ("É\nB!?", "é b !?")] if self.library.normalizer and self.library.pre_tokenizer else [0, 1]
        if probe[0] != probe[1]:
            raise ValueError(f"{path}: needs a BPE file that lower-cases texts and parts words at white space and punctuation")
        # Characters that stand for bytes in the vocabulary, as the library's own byte-level step gives them.
        self.byte_form = {ord(c): "".join(p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(c)) for c in letters}
        self.marks: dict[str, list[int]] = {"": []}
        self.stems = WordIds(self._encode_stems, most_bytes=40_000_000)
        self.words = WordIds(self._encode_new, most_bytes=16_000_000)

    def clear(self) -> None:
        """Forget all words."""
        self.stems.clear()
        self.words.clear()

    def _ids(self, text: str) -> list[int]:
        return [t.id for t in self.library.model.tokenize(text if text.isascii() else text.translate(self.byte_form))]

    def _encode_stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, lengths = array("i"), np.zeros(len(stems), np.int64)
        for k, stem in enumerate(stems):
            if stem:
                ids = self._ids(stem)
                flat.extend(ids)
                lengths[k] = len(ids)
        return np.array(flat, np.int32), lengths

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        stems, rest, other = [], [], []
        for k, word in enumerate(words):
            stem = word.rstrip(punctuation)
            if stem.isascii() and stem.isalpha() or LETTERS.fullmatch(stem):
                marks = word[len(stem) :]
                stems.append(stem.lower())
                if marks not in self.marks:
                    if len(self.marks) > MOST_MARKS:
                        self.marks = {"": []}
                    self.marks[marks] = self._ids(marks)
                rest.append(self.marks[marks])
            else:
                other.append(k)
                stems.append("")
                rest.append([])
        for k, found in zip(other, self.library.encode_batch_fast([words[k] for k in other], add_special_tokens=False)):
            rest[k] = found.ids
        ids, counts = self.stems.encode_each(stems, len(stems))
        more = np.fromiter(map(len, rest), np.int64, len(rest))
        # Each word's letters come before its punctuation.
        return np.insert(ids, np.repeat(np.cumsum(counts), more), np.fromiter(chain.from_iterable(rest), np.int32, int(more.sum()))), counts + more

    def encode(self, texts: pa.Array, end_id: int | None = None):
        """(slice of rows, flat ids, lengths) for runs of texts; `end_id` closes each text.  Null counts as empty."""
        for part, rows in text_parts(texts, BYTES_AT_ONCE):
            flat, lengths = self.words.encode([t.replace("\n", " ").split(" ") for t in rows])
            if end_id is not None:
                flat, lengths = np.insert(flat, np.cumsum(lengths), end_id), lengths + 1
            yield part, flat, lengths


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """The encoder for a file, kept for the life of the worker."""
    return WordBpe(path)
