from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spendmeter.llm.conversation_trie import TernaryTree, _middle_first, conversation_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, key string"


def expected(conversations):
    """All nodes from sets of prefixes."""
    rows = {i: tuple((r or "", t or "") for r, t in turns or ()) for i, turns in conversations if i is not None}
    nodes = {turns[:d] for turns in rows.values() for d in range(len(turns) + 1)}
    members = {p: sorted(i for i, turns in rows.items() if turns[: len(p)] == p) for p in nodes}
    out = set()
    for p in nodes:
        below = [q for q in nodes if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = sum(not any(len(r) > len(q) and r[: len(q)] == q for r in below) for q in below)
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        ends = ",".join(str(i) for i in members[p] if rows[i] == p)
        out.add((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [3, 40, 1000])
def test_nodes_match_sets_of_prefixes(spark, shard):
    rng = random.Random(shard)
    turns = [("user", "a"), ("user", "äö"), ("assistant", "a"), (None, "bcd"), ("x", None), ("", "x")]
    rows = [(i * 7 % 307, [rng.choice(turns) for _ in range(rng.randrange(6))], "k") for i in range(100)]
    rows += [(1000 + i, turns[:3], None) for i in range(60)] + [(2000, None, None), (None, turns, None), (2001, [turns[0]] * 300, "")]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), shard).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == expected([r[:2] for r in rows])


def test_few_conversations(spark):
    table = spark.createDataFrame([(5, [], None)], SCHEMA)
    assert [tuple(r) for r in conversation_trie(table).collect()] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]
    assert conversation_trie(table.limit(0)).count() == 0


def test_role_and_text_are_kept_apart(spark):
    table = spark.createDataFrame([(1, [("ab", "c")], None), (2, [("a", "bc")], None)], SCHEMA)
    assert conversation_trie(table).where("depth = 1").count() == 2


def test_very_long_texts(spark):
    table = spark.range(2).select(F.col("id").alias("conv_id"), F.array(F.struct(F.lit("user").alias("role"), F.repeat(F.lit("lang "), 400_000).alias("text"))).alias("turns"))
    assert conversation_trie(table).where("depth = 0").first().saved_tokens == 2_000_000


def test_middle_first_insertion_keeps_siblings_balanced():
    tree = TernaryTree()
    for i in _middle_first(1023):
        tree.insert([i])

    def height(node):
        return 1 + max(height(tree.low[node]), height(tree.high[node])) if node else 0

    assert height(tree.following[0]) == 10
