"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, as it leaves them; the last one
returns where each piece of each document lies in the packed sequences. ``run`` applies them to the ``documents`` table
and writes every stage's result before the next reads it, so a failure costs one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.llm.language import held_out, language_samples, predict_language
from spendmeter.llm.packing import pack_documents
from spendmeter.llm.personal_data import find_personal_data, learn_field
from spendmeter.llm.repeated_windows import remove_repeated_windows
from spendmeter.llm.similar_documents import similar_groups


def _aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Give all columns but id and text names that no operator adds; returns the table and the new name of each column."""
    names = {c: c if c in ("doc_id", "text") else f"own_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), names


def _with_text(found: DataFrame, names: dict[str, str], text: Column) -> DataFrame:
    """The original columns again, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col(own)).alias(c) for c, own in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language and label those without a label.

    Without labels to learn from, only texts that are null or have no letter go.
    """
    samples = language_samples(docs.where(~held_out()))
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own, names = _aside(docs)
    found = predict_language(own, samples).where("lang_pred <> 'und'")
    return found.select(*[(F.coalesce(c, "lang_pred") if name == "lang" else F.col(c)).alias(name) for name, c in names.items()])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id; of rows with one id, the least."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if not repeated.isEmpty():
        rest = [c for c in docs.columns if c not in ("doc_id", "text")]
        least = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", *rest)).alias("row"))
        least = least.select(*[F.col(c) if c == "doc_id" else F.col("row")[c].alias(c) for c in docs.columns])
        docs = docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(least).checkpoint()
    others = similar_groups(docs).where("doc_id <> group_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document left without words goes, the others keep their layout."""
    own, names = _aside(docs)
    cut = remove_repeated_windows(own).where("n_removed = 0 or kept <> ''")
    return _with_text(cut, names, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    own, names = _aside(docs)
    return _with_text(find_personal_data(own, learn_field(docs)), names, F.col("masked"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; results go to a new folder in the cluster's checkpoint folder."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
