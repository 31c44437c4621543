from __future__ import annotations

import os

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spendmeter.llm.subword_dropout import PieceCodec, decode_pieces, encode_pieces, piece_report

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = {1: "Hello  world", 2: " a   b ", 3: "é 日本語 😀\n\tx", 4: "", 5: None, 6: "<0x0A></s><unk>", 7: "internationalisation " * 30, 8: "aaaa" * 500, 9: "   ", 10: "́e\x00z"}


def test_without_dropout_ids_are_the_librarys(spark, make_docs, sf001):
    library = SentencePieceProcessor(model_file=FILE)
    texts = TEXTS | {r.doc_id + 100: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 9 = 0").collect()}
    for r in encode_pieces(make_docs(texts), FILE, dropout=0).collect():
        assert r.piece_ids == library.encode(r.text or ""), r.text


def test_every_seed_decodes_to_the_text(make_docs):
    docs = make_docs(TEXTS | {20: "a ▁ b▁"}).withColumn("decoded", F.lit(1))
    seen = set()
    for seed in range(3):
        encoded = encode_pieces(docs, FILE, dropout=0.3, seed=seed)
        rows = decode_pieces(encoded, FILE).collect()
        assert all(r.decoded == (r.text or "") for r in rows)
        seen.add(str(sorted((r.doc_id, r.piece_ids) for r in rows)))
        assert seen >= {str(sorted((r.doc_id, r.piece_ids) for r in encoded.collect()))}
    assert len(seen) == 3


def test_a_word_is_split_in_varied_ways(make_docs):
    word = "internationalisation"
    rows = encode_pieces(make_docs({i: word for i in range(2000)} | {5000: f"{word} " * 2000}), FILE).collect()
    assert len({tuple(r.piece_ids) for r in rows if r.doc_id < 5000}) > 20
    ids = {r.doc_id: r.piece_ids for r in rows}[5000]
    assert len(set(zip(ids, ids[1:], ids[2:]))) > 50
    whole = encode_pieces(make_docs({1: "the"}), FILE, dropout=0).first().piece_ids
    the = [r.piece_ids == whole for r in encode_pieces(make_docs({i: "the" for i in range(4000)}), FILE).collect()]
    assert 0.6 < sum(the) / len(the) < 0.95


def test_dropping_every_merge_leaves_characters(make_docs):
    assert len(encode_pieces(make_docs({1: "abc"}), FILE, dropout=1.0).first().piece_ids) == 4


def test_the_table_decodes_to_itself(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.sha2("text", 256).alias("own"))
    assert piece_report(spark, sf001).join(docs, "doc_id").where("own = decoded_sha256").count() == docs.count()


def test_arrays_split_like_one_agenda_per_word():
    """Every word occurrence against its own agenda, with the merges that its draws skip."""
    import numpy as np
    import pyarrow as pa

    codec = PieceCodec(FILE, 0.3)
    words = pa.array([" internationalisation", " the", " ▁é\n日", " wonderful", " x" + "yz" * 40])
    which = np.arange(2000) % len(words)
    keys = np.random.default_rng(1).integers(0, 2**63, 2000).astype(np.uint64)
    ids, starts, sizes, number = codec._split_all(words, which, keys)
    for i, word in enumerate(words.take(pa.array(which)).to_pylist()):
        skipped = set((np.cumsum(codec._steps(keys[i], np.arange(3 * len(word)))) - 1).tolist())
        at = number[i]
        assert ids[starts[at] : starts[at] + sizes[at]].tobytes() == codec.split(word, skipped)[0]


def test_empty_table_and_very_long_word(make_docs):
    assert encode_pieces(make_docs({1: "a"}).limit(0), FILE).count() == 0
    word = "abcdefghij" * 30_000
    assert decode_pieces(encode_pieces(make_docs({1: word}), FILE), FILE).first().decoded == word
