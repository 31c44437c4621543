from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from spendmeter.llm.language import BLOCK, CrossParser, document_languages, language_samples, predict_language


def phrases(text, sample):
    """The greedy parse, by searching the sample for each phrase."""
    count, i = 0, 0
    while i < len(text):
        n = 1
        while i + n < len(text) and text[i : i + n + 1] in sample:
            n += 1
        count, i = count + 1, i + n
    return count


def test_counts_phrases_like_a_plain_search():
    import pyarrow as pa

    rng = random.Random(1)
    samples = tuple((x, "".join(rng.choices("ab cé", k=300)).strip()) for x in "xy")
    parser = CrossParser(samples)
    texts = ["".join(rng.choices("ab céz", k=k)) for k in (1, 5, 80, 700, 3000)]
    got = parser.entropy(pa.chunked_array([texts]))
    for text, row in zip(texts, got):
        letters = " ".join(text.split(" ") if text.strip() else [""]).encode()
        while b"  " in letters:
            letters = letters.replace(b"  ", b" ")
        for k, (_, sample) in enumerate(samples):
            plain = sample.encode()
            while b"  " in plain:
                plain = plain.replace(b"  ", b" ")
            count = sum(phrases(letters[i : i + BLOCK], plain) for i in range(0, len(letters), BLOCK))
            assert math.isclose(row[k], count * parser.bits[k] / len(letters))


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, sf001).join(docs, "doc_id")
    assert got.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98
    assert got.where("score < 0 or score > 1 or score is null").count() == 0


def test_texts_without_letters_and_without_labels(make_docs):
    docs = make_docs({1: None, 2: "", 3: "12 !!", 4: "plain words", 5: "日本語"}).withColumn("score", F.lit("old"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(docs, (("en", "some plain words"),)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4] == got[5] == ("en", 1.0)
    assert language_samples(docs) == ()
    assert {r.lang_pred for r in predict_language(docs, ()).collect()} == {"und"}
    assert predict_language(docs.limit(0), (("en", "a"),)).count() == 0


def test_every_label_is_learned(spark, monkeypatch):
    """Each language writes with its own four letters. The rarest of 41 labels is found, over several groups of languages."""
    rng = random.Random(2)
    letters = [chr(0x4E00 + i) for i in range(200)]

    def text(lang):
        return " ".join("".join(rng.choices(letters[4 * lang : 4 * lang + 4], k=5)) for _ in range(40))

    rows = [(lang * 100 + i, text(lang), f"l{lang:02d}") for lang in range(41) for i in range(1 if lang == 17 else 3)]
    monkeypatch.setattr("spendmeter.llm.language.TOGETHER", 15)
    samples = language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(samples) == 41
    docs = spark.createDataFrame([(lang, text(lang)) for lang in (0, 17, 40)] + [(50, None)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in predict_language(docs, samples).collect()}
    assert got == {0: ("l00", True), 17: ("l17", True), 40: ("l40", True), 50: ("und", False)}
