"""Encoding, grammar-compressed shards and packing: exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from waybill.llm import packing, token_files
from waybill.llm.encoding import WordwiseEncoder, tokenizer_file

ODD = [None, "", "  ", "a  b\n c", "don't, he's.", "ΑΣ ß İ", "x\x1cy\xa0z", "<|endoftext|> A", "é., 1. ...", "word " * 3000]


@pytest.mark.parametrize("name, blank_joins", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_give_the_ids_of_the_whole_text(name, blank_joins):
    contents, r = tokenizer_file(name), random.Random(1)
    whole = Tokenizer.from_str(contents)
    encoder = WordwiseEncoder(contents, blank_joins)
    pieces = [" ", " ", " ", "\n", "\t", "The", "THE,", "İ", "Σ", "'s", "...", "é.", "1.", "\xa0", "日本", "🙂", "́"]
    for text in [t or "" for t in ODD] + ["".join(r.choices(pieces, k=30)) for _ in range(500)]:
        assert encoder.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name, blank_joins", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_new_words_are_encoded_together(name, blank_joins, monkeypatch):
    contents, calls = tokenizer_file(name), []
    encoder = WordwiseEncoder(contents, blank_joins)
    text = "\n".join(" ".join(f"word{i}x{j}, a|b{j}" for j in range(20)) for i in range(20))
    monkeypatch.setattr(encoder._words, "encode", lambda t, encode=encoder._words.encode: calls.append(t) or encode(t))
    assert encoder.ids(text).tolist() == Tokenizer.from_str(contents).encode(text, add_special_tokens=False).ids
    # Only the words that hold the separator may need calls of their own.
    assert len(calls) < 25


def test_pair_replacement_round_trip():
    r = np.random.default_rng(2)
    for ids in (np.zeros(0, int), np.zeros(1000, int), r.integers(0, 5, 5000), np.tile(r.integers(0, 50_000, 300), 40)):
        grammar = token_files.compress(ids.astype(np.uint32))
        assert np.array_equal(token_files.expand(grammar), ids)
        for start, stop in ((0, 10), (37, 901), (len(ids) // 2, len(ids))):
            assert np.array_equal(token_files.expand(grammar, start, min(stop, len(ids))), ids[start:stop])
    assert len(grammar.sequence) < len(ids) / 4


def test_pairs_at_every_position_count():
    # Invented ids: one pair of neighbours repeats, but never at a multiple of 8; all others are unique.
    ids = np.arange(100, 100 + 80_000, dtype=np.uint32)
    ids[3::80], ids[4::80] = 7, 9
    grammar = token_files.compress(ids)
    assert grammar.rules.tolist() == [[7, 9]]
    assert len(grammar.sequence) == len(ids) - 1000
    assert np.array_equal(token_files.expand(grammar), ids)


def test_shards_and_sequences_hold_all_ids(spark):
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    encoder = WordwiseEncoder(tokenizer_file("byte_bpe_50k.json"), True)
    start, expected = 0, []
    for i, text in enumerate(ODD):
        ids = [*encoder.ids(text or "").tolist(), 0]
        expected.append((i * 3, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    shards = token_files.write_shards(docs, tokenizer_file("byte_bpe_50k.json"))
    assert sorted(map(tuple, token_files.read_documents(shards).collect())) == expected
    packed = packing.pack(docs.union(docs), tokenizer_file("word_bpe_49k.json"), size=64).toPandas()
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed["offset"] == packed.groupby("sequence_id")["length"].cumsum() - packed["length"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    none = docs.where("doc_id < 0")
    assert packing.pack(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_best_fit_places_each_piece_once():
    r = random.Random(4)
    counts = {r.randint(1, 100): r.randint(1, 50) for _ in range(40)}
    filled, ranks = {}, {}
    for length, low, high, each, first, offset in packing.best_fit(counts, 100):
        for nth in range(high - low):
            at = offset + nth % each * length
            filled.setdefault(first + nth // each, []).append((at, at + length))
        ranks.setdefault(length, []).extend(range(low, high))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(places, places[1:]))
    assert len(filled) <= sum(k * n for k, n in counts.items()) / 100 * 1.1 + 1
