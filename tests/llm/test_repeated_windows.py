from __future__ import annotations

import random
import re

from spendmeter.llm.repeated_windows import remove_repeated_windows


def brute_force(rows, width):
    """For each row: number of words, of removed words, and the words left."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words):
        for i in range(len(w) - width + 1):
            key = tuple(w[i : i + width])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i : i + width])] < doc_id:
                gone.update(range(i, i + width))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def result(df):
    return sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in df.collect())


def test_matches_brute_force(spark, make_docs):
    rng = random.Random(5)
    vocabulary = ["a", "bé", "ccc", "日本", "d d", "x" * 60, "x" * 61]
    rows = []
    for i in range(80):
        words = rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 12, 40]))
        rows.append((i * 7 % 80, "".join(w + rng.choice([" ", "\n", " \t ", "\x0b"]) for w in words)))
    rows += [(100, None), (101, ""), (102, "  "), (103, rows[3][1]), (104, rows[3][1])]
    assert result(remove_repeated_windows(make_docs(rows), 4)) == brute_force(rows, 4)


def test_repeats_inside_one_document_stay(make_docs):
    text = " ".join("one two three four five".split() * 5)
    assert result(remove_repeated_windows(make_docs({1: text, 2: text, 3: "one two"}), 5)) == [
        (1, 25, 0, text), (2, 25, 25, ""), (3, 2, 0, "one two")]


def test_repeated_and_null_ids(make_docs):
    text = " ".join(f"w{i}" for i in range(20))
    got = remove_repeated_windows(make_docs([(5, text), (5, text), (None, text)])).collect()
    assert sorted((r.doc_id or -1, r.n_removed) for r in got) == [(-1, 20), (5, 0), (5, 0)]


def test_keeps_other_columns_and_empty_tables(make_docs):
    from pyspark.sql import functions as F

    docs = make_docs({1: "a b"}).withColumn("kept", F.lit(1)).withColumn("bits", F.lit("x"))
    row = remove_repeated_windows(docs).first()
    assert (row.kept, row.bits, row.text) == ("a b", "x", "a b")
    assert remove_repeated_windows(docs.limit(0)).count() == 0
