"""Token ids, token tables and packing against the tokenizer libraries themselves."""

import json
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wakewatch.llm import packing, sentence_bpe, token_files
from wakewatch.llm.word_bpe import word_bpe
from wakewatch.session import scratch_path

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str | None]:
    """Made-up texts: random mixes of alphabets that provoke overlapping merges, and extremes."""
    dice = random.Random(7)
    alphabets = ["ab ", " ", "the in an", "aA1.\n  ", "é́日本 ﬁ\x00😀", "0123 ▁", "it's DON'T!?"]
    mixed = ["".join(dice.choice(a) for _ in range(dice.randint(0, 60))) for a in alphabets for _ in range(60)]
    return [None, "", " ", "a" * 3000, " " * 70, "ananas" * 400, "ΑΣ. İstanbul a\x1cb <|endoftext|>x </s>", "Plain words, twice. " * 2000, "dogs' it's. (x). A$$$ b,c É.É're ***", *mixed]


def test_sentence_pieces_equal_the_library():
    texts, library = odd_texts(), SentencePieceProcessor(model_file=PIECES)
    ids = sentence_bpe.load_model(PIECES).encode(pa.array(texts))
    expected = [library.encode(t or "") for t in texts]
    assert ids.to_pylist() == expected
    assert sentence_bpe.load_model(PIECES).decode(ids).to_pylist() == [library.decode(i) for i in expected]


def test_decoding_any_ids_equals_the_library():
    dice, library = random.Random(3), SentencePieceProcessor(model_file=PIECES)
    rows = [[dice.randrange(300 if dice.random() < 0.5 else 32_000) for _ in range(9)] for _ in range(500)] + [[]]
    decoded = sentence_bpe.load_model(PIECES).decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(r) for r in rows]


def test_long_words_and_many_ids_take_seconds():
    dice, library, own = random.Random(4), SentencePieceProcessor(model_file=PIECES), sentence_bpe.load_model(PIECES)
    texts = ["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000)), "", "日本語" * 50_000, "plain words " * 100_000]
    began = time.process_time()
    ids = own.encode(pa.array(texts))
    decoded = own.decode(ids)
    assert time.process_time() - began < 20
    assert ids.to_pylist() == [library.encode(t) for t in texts] and decoded.to_pylist() == [library.decode(i) for i in ids.to_pylist()]


def test_word_ids_need_known_rules(tmp_path):
    """A file that keeps capitals is refused, as its ids would differ."""
    with open(WORDS) as file:
        rules = json.load(file)
    rules["normalizer"] = None
    (tmp_path / "capitals.json").write_text(json.dumps(rules))
    with pytest.raises(ValueError):
        word_bpe(str(tmp_path / "capitals.json"))


def test_word_ids_equal_the_library():
    texts, library = odd_texts(), Tokenizer.from_file(WORDS)
    found = [flat[end - n : end].tolist() for _, flat, lengths in word_bpe(WORDS).encode(pa.array(texts)) for end, n in zip(np.cumsum(lengths), lengths)]
    assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def documents(spark, texts):
    """Rows with a clashing extra column, a null key and a repeated row."""
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no key", "x"), rows[9]], "doc_id bigint, text string, ids string").repartition(3)


def expected_ids(texts, end_id):
    library = Tokenizer.from_file(WORDS)
    found = {k: [*library.encode(t or "", add_special_tokens=False).ids, end_id] for k, t in enumerate(texts)}
    return {**found, None: [*library.encode("no key", add_special_tokens=False).ids, end_id]}


def test_token_files_round_trip(spark):
    texts = odd_texts()
    path = scratch_path(spark, "test_tokens")
    token_files.write_token_files(documents(spark, texts), path, WORDS, end_id=1)
    stored = token_files.read_token_files(spark, path)
    rows = token_files.with_corpus_start(stored, stored).withColumn("crc", token_files.ids_crc32(F.col("ids"))).orderBy("start").collect()
    expected = expected_ids(texts, 1)
    before = 0
    for row in rows:
        assert row.ids == expected[row.doc_id]
        assert (row.start, row.n_tokens) == (before, len(row.ids))
        assert row.crc == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        before += len(row.ids)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(keys) == len(texts) + 2


@pytest.mark.parametrize("at_once", [500, 2_000_000])
def test_packing_keeps_every_token_once(spark, at_once):
    texts = odd_texts()
    pieces = packing.pack_documents(documents(spark, texts), WORDS, end_id=2, length=256, tokens_at_once=at_once).collect()
    expected = expected_ids(texts, 2)
    sequences, by_document = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        by_document[p.doc_id].append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert sum(p.length for p in parts) <= 256
    for key, ids in expected.items():
        copies = 2 if key == 9 else 1
        parts = sorted(by_document[key], key=lambda p: p.start)
        assert sum(p.length for p in parts) == copies * len(ids)
        assert all(np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length] and p.doc_tokens == len(ids) for p in parts)
    used = sum(p.length for p in pieces)
    assert used / (256 * len(sequences)) > 0.9


def test_cuts_are_the_cheapest():
    """Against trying every set of cuts."""
    dice = random.Random(5)
    for _ in range(150):
        places = np.cumsum([dice.randint(1, 9) for _ in range(dice.randint(1, 9))])
        penalties = np.array([dice.choice([0, 3, 8]) for _ in places], float)

        def cost(cuts):
            edges = [0, *places[cuts]]
            return sum(12 - (b - a) for a, b in zip(edges, edges[1:])) + penalties[cuts].sum() if max(np.diff(edges)) <= 12 else np.inf

        n = len(places)
        choices = [[k for k in range(n) if k == n - 1 or mask >> k & 1] for mask in range(1 << (n - 1))]
        assert cost(packing.best_cuts(places, penalties, 12)) == min(map(cost, choices))


def test_empty_tables(spark):
    none = documents(spark, odd_texts()).limit(0)
    path = scratch_path(spark, "test_tokens")
    token_files.write_token_files(none, path, WORDS, end_id=1)
    assert packing.pack_documents(none, WORDS, end_id=2).count() == 0
    assert sentence_bpe.encode_documents(none, PIECES).count() == 0
