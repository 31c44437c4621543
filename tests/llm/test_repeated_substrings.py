from __future__ import annotations

import random
from collections import Counter

from spendmeter.llm.repeated_substrings import remove_repeated_substrings


def brute_force(rows, width=200):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - width + 1):
            if counts[t[i : i + width]] > 1:
                gone[i : i + width] = b"\x01" * width
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((doc_id, bytes(b for i, b in enumerate(t) if not gone[i]), len(t), sum(gone), spans))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in df.collect()), key=str)


def test_matches_brute_force(make_docs):
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    passages = [noise(n) for n in (190, 199, 200, 201, 230, 330, 700)]
    rows = [(i, noise(rng.randrange(300)) + rng.choice(passages) + noise(rng.randrange(300)) + rng.choice(passages)) for i in range(60)]
    for i in range(60, 100):  # near copies, and passages cut at any place
        text = list(rows[i % 7][1])
        text[rng.randrange(len(text))] = "X"
        a = rng.randrange(200)
        rows.append((i, "".join(text) + noise(5) + passages[-1][a : a + rng.randrange(190, 420)]))
    rows += [(200, None), (201, ""), (202, "a" * 199), (203, "a" * 201), (204, "ab" * 300), (205, "ba" * 150), (206, rows[0][1]), (206, rows[0][1])]
    assert result(remove_repeated_substrings(make_docs(rows))) == brute_force(rows)


def test_repeats_within_one_text_and_empty_tables(make_docs):
    text = "".join(random.Random(4).choices("abcdef", k=250))
    rows = [(1, text + "-" + text), (2, "z" * 199)]
    assert result(remove_repeated_substrings(make_docs(rows))) == brute_force(rows)
    assert remove_repeated_substrings(make_docs([])).count() == 0
