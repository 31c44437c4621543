from __future__ import annotations

import random

from spendmeter.llm import similar_documents
from spendmeter.llm.components import connected_groups
from spendmeter.llm.similar_documents import similar_groups


def brute_force(rows, similarity=0.8):
    """The smallest id connected to each document by pairs of similar shingle sets."""
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def made_rows(seed, groups, copies):
    rng = random.Random(seed)
    rows = [(10_000, None), (10_001, ""), (10_002, " \n"), (10_003, "a b"), (10_004, "a  b"), (10_005, "a b c")]
    for g in range(groups):
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(rng.choice([1, 2, copies])):
            changed = [f"x{rng.random()}" if rng.random() < 0.02 else w for w in text]
            rows.append((len(rows) * 37 % 9973, " ".join(changed)))
    return rows


def test_groups_match_brute_force(make_docs):
    rows = made_rows(1, 40, 8)
    got = {r.doc_id: r for r in similar_groups(make_docs(rows)).collect()}
    assert {i: r.group_id for i, r in got.items()} == brute_force(rows)
    assert got[10_004].class_id == 10_003 and got[10_000].n_links == 0


def test_large_buckets_are_split(make_docs, monkeypatch):
    monkeypatch.setattr(similar_documents, "BUCKET_SETS", 10)
    rows = made_rows(2, 6, 60)
    assert {r.doc_id: r.group_id for r in similar_groups(make_docs(rows)).collect()} == brute_force(rows)


def test_buckets_are_split_until_they_are_small(make_docs, monkeypatch):
    monkeypatch.setattr(similar_documents, "BUCKET_SETS", 3)
    common = "these five words come first"
    texts = [f"{common} " + " ".join(f"w{i}_{k}" for k in range(6)) for i in range(150)]
    rows = [(i, text + " end" * (i % 2)) for i, text in enumerate(t for text in texts for t in (text, text))]
    assert {r.doc_id: r.group_id for r in similar_groups(make_docs(rows)).collect()} == brute_force(rows)


def test_many_copies_of_one_text_are_one_class(make_docs):
    text = "the same words stand in every one of these texts"
    rows = [(i * 31 + 5, f"{text} once" if i == 700 else text) for i in range(1500)]
    found = similar_groups(make_docs(rows)).collect()
    assert len(found) == 1500 and {r.group_id for r in found} == {5}
    assert {(r.class_id, r.n_links) for r in found} == {(5, 1), (700 * 31 + 5, 1)}


def near_copies(seed, n, changes):
    """An original in the middle of the id range and copies of it that are similar to it but not to each other."""
    rng = random.Random(seed)
    text = [f"w{k}" for k in range(204)]
    rows = {n // 2: " ".join(text)}
    for i in set(range(n)) - set(rows):
        at = {10 + 48 * k + rng.randrange(40) for k in range(changes)}
        rows[i] = " ".join(f"x{i}_{k}" if k in at else w for k, w in enumerate(text))
    return rows


def test_every_pair_of_blocks_is_compared(make_docs, monkeypatch):
    monkeypatch.setattr(similar_documents, "BUCKET_SETS", 20)
    monkeypatch.setattr(similar_documents, "BLOCK_SETS", 30, raising=False)
    rows = similar_groups(make_docs(near_copies(3, 300, 4))).collect()
    assert len(rows) == 300 and {r.group_id for r in rows} == {0}


def test_links_count_every_similar_text(make_docs, monkeypatch):
    rows = near_copies(4, 500, 1)
    assert {r.n_links for r in similar_groups(make_docs(rows)).collect()} == {499}
    monkeypatch.setattr(similar_documents, "BLOCK_SETS", 60)
    assert {r.n_links for r in similar_groups(make_docs(rows)).collect()} == {499}


def test_repeated_and_null_ids(make_docs):
    text = "one two three four five six seven"
    rows = similar_groups(make_docs([(3, text), (3, text), (None, text), (2, text), (4, None)])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.group_id) for r in rows] == [(2, 2), (3, 2), (4, 4)]
    assert similar_groups(make_docs([])).count() == 0


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(i * 7 % 101, (i + 1) * 7 % 101) for i in range(100)] + [(500, 501)], "a long, b long")
    groups = {r.id: r.group for r in connected_groups(links).collect()}
    assert len(groups) == 103 and set(groups.values()) == {0, 500}
