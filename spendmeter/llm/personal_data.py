"""Find e-mail and IP addresses, card numbers and phone numbers in texts.

Patterns with their checks (digit counts, the Luhn sum, parts up to 255) find what is written in a standard form. A
skip-chain conditional random field then judges the number groups and ``@`` words that no pattern accepts, such as a
phone number without its country code: each is a node, linked to the one before it and to a similar one of the
document, however far away: one that a pattern accepts, if there is any, so that repeats don't outvote it. Loopy belief propagation passes evidence along both kinds of links, so that mentions of
one number get one label. What the patterns found is fixed evidence there and always stays.

The field is learned from the corpus itself: how often each shape of number, each pair of neighbours and each pair of
similar mentions carries which label of the patterns. These counts cover all documents and come to a few hundred rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.llm.flat_text import flat, giving_back, in_parts

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, end int, by_pattern boolean>>"
_OTHER = len(KINDS)
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A possessive run of digits, begun where the run begins: the same matches as without, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"(?<![\w.+-])\(?[0-9][0-9().-]*+(?:\x20\(?[0-9][0-9().-]*+)*+")
_AT_WORD = re.compile(r"(?<!\S)[^\s@]*+@\S*+")
_IN_WORD = re.compile(r"\w")
_HAS = np.zeros(256, bool)
_HAS[[*range(48, 58), 64]] = True


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) in code points of what the patterns accept, by kind and start.

    Matches of one kind are leftmost and don't overlap; one that fails its check is dropped and not tried again in part.
    """
    found = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Runs of numbers that don't end within a word, and words with an ``@``. A run that does is passed over whole, as every
    part of it ends there too; so the time taken grows with the text, not with its square."""
    yield from (m.span() for m in _NUMBERS.finditer(text) if not _IN_WORD.match(text, m.end()))
    yield from (m.span() for m in _AT_WORD.finditer(text))


class _Mentions:
    """The nodes and links of the field over many texts: ``doc``, ``start``, ``end``, ``label`` (``_OTHER`` if no
    pattern accepts it), ``shape``, and for each node the one ``before`` it and a ``similar`` one, or -1. The one before
    is left out if it is similar, as it says nothing new then."""

    def __init__(self, texts: pa.ChunkedArray):
        data, offsets = flat(texts)
        docs = np.unique(np.searchsorted(offsets, np.flatnonzero(_HAS[data]), "right") - 1)
        self.found: dict[int, list[tuple[int, int, int]]] = {}
        nodes, before, similar = [], [], []
        for doc in docs.tolist():
            text = texts[doc].as_py()
            spans = self.found[doc] = pattern_spans(text)
            taken = sorted((start, end) for _, start, end in spans)
            own = [(start, end, kind) for kind, start, end in spans]
            k = 0
            for start, end in sorted(_candidates(text)):
                while k < len(taken) and taken[k][1] <= start:
                    k += 1
                if k == len(taken) or taken[k][0] >= end:
                    own.append((start, end, _OTHER))
            own.sort()
            shapes = [self._shape(text[start:end]) for start, end, _ in own]
            accepted: dict[str, int] = {}
            for i in reversed(range(len(own))):
                if own[i][2] < _OTHER:
                    accepted[shapes[i][1]] = len(nodes) + i
            last: dict[tuple[str, bool], int] = {}
            for i, ((start, end, label), (shape, key)) in enumerate(zip(own, shapes)):
                before.append(len(nodes) - 1 if i and not (key and key == shapes[i - 1][1]) else -1)
                known = label < _OTHER
                other = last.get((key, known), -1)
                similar.append(-1 if not key else other if known else accepted.get(key, other))
                last[key, known] = len(nodes)
                nodes.append((doc, start, end, label, shape))
        self.doc, self.start, self.end, self.label, self.shape = np.array(nodes, np.int64).reshape(-1, 5).T
        self.before, self.similar = np.array(before, np.int64), np.array(similar, np.int64)

    @staticmethod
    def _shape(mention: str) -> tuple[int, str]:
        """What a mention looks like, without the marks that the patterns decide by, and what similar ones share."""
        digits = re.sub("[^0-9]", "", mention)
        if "@" in mention:
            name, _, domain = mention.partition("@")
            return 1 + (len(name) > 1) + 2 * (len(domain) > 3), name.strip(".,;:()<>").lower() if len(name) > 3 else ""
        groups = min(4, len(re.findall("[0-9]+", mention)))
        return 8 + min(len(digits), 20) * 16 + groups * 2 + ("." in mention), digits[-7:] if len(digits) > 6 else ""


def learn_field(docs: DataFrame, text_col: str = "text") -> dict[str, np.ndarray]:
    """Log potentials of the field: by shape, for neighbours and for similar mentions.

    Patterns miss mentions, so a shape that they never accept still keeps a small chance of each kind. Similar mentions
    are taken to agree a thousand times as often as not before any are seen; this assumption grows with the counts, so
    that a large corpus doesn't shift the balance between the labels.
    """

    @giving_back
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in (p for b in batches for p in in_parts(b, text_col)):
            m = _Mentions(part[text_col])
            counts.update(("shape", a, b) for a, b in zip(m.shape.tolist(), m.label.tolist()))
            for name, other in (("before", m.before), ("similar", m.similar)):
                linked = other >= 0
                if name == "similar":  # whether a mention that no pattern accepts is one is what the field has to find out
                    linked &= (m.label < _OTHER) & (m.label[other] < _OTHER)
                counts.update((name, a, b) for a, b in zip(m.label[other[linked]].tolist(), m.label[linked].tolist()))
        what, a, b = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_pydict({"what": pa.array(what, pa.string()), "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "n": pa.array(list(counts.values()), pa.int64())})

    rows = docs.select(text_col).mapInArrow(count, "what string, a int, b int, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()
    tables = {"shape": np.full((8 + 21 * 16, _OTHER + 1), 0.1), "before": np.ones((_OTHER + 1,) * 2), "similar": 1 + 999 * np.eye(_OTHER + 1)}
    tables["shape"][:, _OTHER] = 1  # a shape never seen is no personal data
    tables["similar"] *= 1 + sum(r["n"] for r in rows if r["what"] == "similar") / 1000
    for r in rows:
        tables[r["what"]][r["a"], r["b"]] += r["n"]
    field = {"shape": np.log(0.9 * tables["shape"] / tables["shape"].sum(axis=1, keepdims=True) + 0.02)}
    for name in ("before", "similar"):
        joint = tables[name] / tables[name].sum()
        field[name] = np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))
    return field


def _beliefs(m: _Mentions, field: dict[str, np.ndarray], rounds: int = 8) -> np.ndarray:
    """Each node's label probabilities after ``rounds`` of loopy belief propagation."""
    own = field["shape"][m.shape].copy()
    fixed = np.flatnonzero(m.label < _OTHER)
    own[fixed] = -50
    own[fixed, m.label[fixed]] = 0
    # Every link both ways: a message from one node to another.
    source, target, pair = [], [], []
    for name, other in (("before", m.before), ("similar", m.similar)):
        later = np.flatnonzero(other >= 0)
        source += [other[later], later]
        target += [later, other[later]]
        pair += [np.broadcast_to(p, (len(later), *p.shape)) for p in (field[name], field[name].T)]
    source, target, pair = map(np.concatenate, (source, target, pair))
    back = np.empty(len(source), np.int64)  # the message the other way
    at = 0
    for other in (m.before, m.similar):
        n = int((other >= 0).sum())
        back[at : at + n], back[at + n : at + 2 * n] = np.arange(at + n, at + 2 * n), np.arange(at, at + n)
        at += 2 * n
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + pair, axis=1)
        messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
    total = own
    np.add.at(total, target, messages)
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def find_personal_data(docs: DataFrame, field: dict[str, np.ndarray], least: float = 0.9, text_col: str = "text") -> DataFrame:
    """Add ``spans``, by kind in the order of ``KINDS`` and then by start, and ``masked``: the text with each span (or
    run of overlapping ones) replaced by its kind in angle brackets.

    Positions count code points, the end is exclusive. ``least`` is the probability from which on the field's own
    finds count. Input columns named ``spans`` or ``masked`` are replaced. A null text has no spans and stays null.
    """
    names = [c for c in docs.columns if c not in ("spans", "masked")]

    @giving_back
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_parts(b, text_col)):
            m = _Mentions(part[text_col])
            spans = {doc: [(k, s, e, True) for k, s, e in found] for doc, found in m.found.items()}
            if len(m.doc):
                belief = _beliefs(m, field)
                kind = belief[:, :_OTHER].argmax(axis=1)
                for i in np.flatnonzero((m.label == _OTHER) & (belief[np.arange(len(kind)), kind] >= least)).tolist():
                    spans[int(m.doc[i])].append((int(kind[i]), int(m.start[i]), int(m.end[i]), False))
            texts = part[text_col]
            masked = {doc: _mask(texts[doc].as_py(), found) for doc, found in spans.items() if found}
            rows = [[dict(zip(("kind", "start", "end", "by_pattern"), (KINDS[k], *rest))) for k, *rest in sorted(spans.get(i, ()))] for i in range(len(part))]
            kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
            if masked:
                changed = np.isin(np.arange(len(part)), list(masked))
                texts = pc.replace_with_mask(texts, pa.array(changed), pa.array([masked[i] for i in sorted(masked)], texts.type))
            yield pa.RecordBatch.from_pydict({n: part[n] for n in names} | {"spans": pa.array(rows, pa.list_(kinds)), "masked": texts})

    added = T.StructType.fromDDL(f"spans {SPANS}, masked string")
    return docs.select(*names).mapInArrow(find, T.StructType([*(docs.schema[n] for n in names), *added]))


def _mask(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    out, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e, _ in spans):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many mentions of each kind the patterns find, a digest of those, and all spans as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, learn_field(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
