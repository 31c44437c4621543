"""The addresses here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def texts(spark):
    rows = [(i, " ".join(f"wort{(i * 31 + k * (i + 3)) % 4999}" for k in range(60)), "de", "s", 1) for i in range(20)]
    rows += [(50, rows[3][1], "de", "s", 1), (51, rows[4][1].replace("wort", "Wort", 1), None, None, None)]
    passage = " ".join(f"teil{k}" for k in range(55))
    rows += [(60, "anfang " + passage + " ende eins", "de", "s", 1), (61, " ".join(f"zwei{k}" for k in range(99)) + " " + passage, "de", "s", 1)]
    rows += [(70, None, "de", "s", 1), (71, "12 34", None, "s", 1), (72, "schreib an jo.doe@mail.example.com bitte", "de", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_each_stage_takes_effect(spark, texts):
    kept, docs = {}, texts
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        kept[name] = docs
        if name != "packing":
            assert docs.schema.simpleString() == texts.schema.simpleString()
    ids = {name: {r.doc_id for r in df.collect()} for name, df in kept.items()}
    assert ids["language"] == {r.doc_id for r in texts.collect()} - {70, 71}
    assert ids["near_duplicates"] == ids["language"] - {50, 51}
    assert ids["packing"] == ids["personal_data"] == ids["near_duplicates"]
    left = {r.doc_id: r.text for r in kept["personal_data"].collect()}
    assert "teil0" in left[60] and "teil" not in left[61] and left[61].startswith("zwei0 ")
    assert left[72] == "schreib an <email> bitte"


def test_a_table_without_labels_keeps_its_texts(spark, texts):
    kept = corpus_pipeline.keep_known_languages(spark, texts.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in texts.collect()} - {70, 71}


def test_rows_with_one_id_are_kept_once(spark, texts):
    kept = corpus_pipeline.keep_one_of_similar(spark, texts.union(texts.where("doc_id < 5")), "")
    assert kept.schema.simpleString() == texts.schema.simpleString()
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.doc_id for r in texts.collect()} - {50, 51})


def test_runs_over_the_documents_table(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0.5 * documents < packed.select("doc_id").distinct().count() <= documents
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_other_columns_come_through_unchanged(spark, texts):
    extra = {c: F.concat(F.lit(f"{c} of "), F.col("doc_id")) for c in ("score", "kept", "spans", "masked", "n_words", "n_removed", "lang_pred", "own_1")}
    docs = texts.withColumns(extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, None).checkpoint()
        assert docs.columns == [*texts.columns, *extra]
    rows = docs.collect()
    assert rows and all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in extra)


def test_empty_documents_table(spark, texts, out_dir):
    texts.limit(0).write.parquet(f"{out_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0
