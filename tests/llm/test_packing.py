from __future__ import annotations

import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from spendmeter.llm.packing import WordTokenizer, pack, pack_documents, sequences, sum_of_squares, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = {
    1: None, 2: "", 3: " \n ", 4: "Hello, World! It's 2024... don't 'S", 5: "É é É H̱ ẖx ΣΑΣ ß ŉ",
    6: "日本語 テキスト।　x y", 7: "<|endoftext|> a<|startoftext|>b", 8: "a.b,c 'll'LL 1a2b ,,.. x-y_z", 9: "word " * 9000,
    10: "x" * 20000, 11: "😀👍🏽 ok\x0b\x0cthen next\u0085end", 12: "Hello, World! It's 2024... don't 'S",
}


def expected_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_match_the_tokenizer_and_fill_sequences(make_docs):
    pieces = token_pieces(make_docs(TEXTS), FILE)
    packed = pack(pieces).collect()
    for doc_id, text in TEXTS.items():
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = expected_ids(text)
        assert [i for r in own for i in r.ids] == ids
        assert [r.start for r in own] == list(range(0, len(ids), 4096))
        assert all(r.length == len(r.ids) for r in own) and all(r.length == 4096 for r in own[:-1])
        assert own[0].ids_crc32 == zlib.crc32(np.array(own[0].ids, "<u4").tobytes())
    check_sequences(packed)


def test_known_words_cost_little_more_than_splitting_the_text():
    text = "one, two. " * 400_000
    column, tokenizer = pa.chunked_array([[text]]), WordTokenizer(FILE)
    ids, _ = tokenizer.encode(column)
    assert ids.tolist() == expected_ids("one, two.")[:-1] * 400_000

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    encoding, splitting = zip(*[(seconds(lambda: tokenizer.encode(column)), seconds(text.split)) for _ in range(7)])
    assert min(encoding) < 6 * min(splitting)


def check_sequences(packed):
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 for n in used.values())
    return len(used)


def test_uses_few_sequences(spark, sf001):
    packed = pack_documents(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    least = -(-sum(r.length for r in packed) // 4096)
    assert check_sequences(packed) <= 1.03 * least


def test_sequences_hold_their_pieces(make_docs):
    packed = pack(token_pieces(make_docs({1: "one two", 2: "three"}), FILE))
    assert sorted(sequences(packed).first().ids) == sorted(expected_ids("one two") + expected_ids("three"))


def test_empty_and_clashing_columns(make_docs, spark):
    assert pack_documents(make_docs({})).count() == 0
    row = pack(spark.createDataFrame([(5, "a")], "length int, offset string")).first()
    assert (row.length, row.offset) == (5, 0)


@pytest.mark.parametrize("capacity", [1, 7, 100])
def test_bins_hold_what_they_can(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    bins, offsets = sum_of_squares(lengths, capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    for b in np.unique(bins):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all()
