"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from spendmeter.llm.personal_data import KINDS, find_personal_data, learn_field, pattern_spans, personal_data_report

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(digits[::-1]))
            good = [True, kind == 1 and all(int(p) < 256 for p in m[0].split(".")), 13 <= len(digits) <= 19 and sum(map(int, double)) % 10 == 0, 9 <= len(digits) <= 15]
            if good[kind]:
                found.append((kind, *m.span()))
    return found


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(2)
    for alphabet in ("ab@.-_ 1", "0123456789", "0123456789 -", "12. ", "+12 (.)-", "é@a.b+1 ", "12.5+@ -"):
        for _ in range(1500):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "+1" + "(" * 300_000, "1." * 100_000, "a@" * 100_000):
        pattern_spans(text)


def test_a_megabyte_of_numbers_or_letters_takes_seconds(make_docs):
    docs = make_docs({1: "123 " * 250_000 + "7a", 2: "x" * 1_000_000 + "1", 3: "x" * 1_000_000 + "@y 5"})
    assert find_personal_data(docs, learn_field(docs)).where("size(spans) = 0").count() == 3


def test_a_similar_mention_far_away_gets_the_same_label(make_docs):
    filler = " some plain words" * 200
    texts = {i: f"call +1 (988) 555-{i:04d} now" for i in range(1000, 1200)}
    texts |= {i: f"order {i}{i}7 and 12{i} 88{i}" for i in range(2000, 2200)}
    texts[1] = "é call +1 (988) 555-2485" + filler + " or (988) 555-2485 again"
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in find_personal_data(docs, learn_field(docs)).where("doc_id = 1 or doc_id >= 2000").collect()}
    assert [(s.kind, s.by_pattern) for s in rows[1].spans] == [("phone", True), ("phone", False)]
    assert rows[1].masked == "é call <phone>" + filler + " or <phone> again"
    assert all(not r.spans and r.masked == r.text for i, r in rows.items() if i >= 2000)


def test_repeats_are_found_however_many_and_in_any_corpus(make_docs):
    texts = {i: f"call +1 (988) 555-{i:04d} now" for i in range(1000, 1200)}
    texts |= {i: f"order {i}{i}7 and 12{i} 88{i}" for i in range(2000, 2200)}
    texts |= {i: f"ring (977) 444-{i:04d} now" for i in range(3000, 4000)}
    texts[1] = "call +1 (988) 555-2485" + " or (988) 555-2485 again" * 10
    texts[2] = "(988) 555-2486 or " * 10 + "+1 (988) 555-2486"
    for pairs in (0, 20_000):
        more = {5000: "+1 (955) 333-1234 or " * pairs} if pairs else {}
        field = learn_field(make_docs(texts | more))
        rows = {r.doc_id: r for r in find_personal_data(make_docs(texts), field).collect()}
        assert rows[1].masked == "call <phone>" + " or <phone> again" * 10
        assert rows[2].masked == "<phone> or " * 10 + "<phone>"
        assert all(not r.spans for i, r in rows.items() if i >= 2000)


def test_null_and_empty_texts(make_docs):
    docs = make_docs({1: None, 2: "", 3: "é"})
    rows = find_personal_data(docs, learn_field(docs)).orderBy("doc_id").collect()
    assert [(r.spans, r.masked) for r in rows] == [([], None), ([], ""), ([], "é")]
    assert find_personal_data(docs.limit(0), learn_field(docs.limit(0))).count() == 0


def test_report_holds_what_the_patterns_find(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in personal_data_report(spark, sf001).collect():
        base = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for k, _, _ in base) for i in range(4)]
        assert {f"{KINDS[k]}:{s}:{e}" for k, s, e in base} <= set(r.spans.split(","))
