"""Removal of word windows that an earlier document already has.

Every run of 13 words is hashed (Rabin-Karp) and counted across the corpus. A window that also starts in a document
with a smaller id is repeated; overlapping repeated windows merge into maximal intervals, and their words go.

The work is dealt out twice. Documents are grouped into slices of a few megabytes, whose windows are hashed together;
the hashes are grouped into buckets by value, where equal ones meet. A slice sends each distinct hash once, so a
passage found in a third of all documents costs each bucket one entry per slice. A bucket answers with one bit per
hash, in the order it got them, and the slice applies the answers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.llm.flat_text import find_words, flat, giving_back, hash_windows, hash_words, to_strings

SLICE_BYTES = 6 << 20
BUCKET_WINDOWS = 1_000_000
_LAST = np.iinfo(np.int64).max
_SENT = "_slice int, _bucket int, hashes binary, ids binary, counts binary"


class _Windows:
    """The word windows of one slice, its documents in order of id; the same each time it is built."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, width: int, buckets: int):
        ids = np.asarray(table[id_col].cast(pa.int64()).fill_null(_LAST))
        self.data, self.offsets = flat(table[text_col])
        order = np.lexsort((np.asarray(table["_text"]), ids))
        self.starts, self.ends, self.first_word = find_words(self.data, self.offsets)
        counts = np.maximum(np.diff(self.first_word) - width + 1, 0)[order]
        ends = np.cumsum(counts)
        #: The first word of each window.
        self.at = np.arange(counts.sum()) + np.repeat(self.first_word[:-1][order] - ends + counts, counts)
        self.doc = np.repeat(ids[order], counts)
        hashes = hash_windows(hash_words(self.data, self.starts, self.ends), width)[self.at]
        by_hash = np.lexsort((self.doc, hashes)) if len(np.unique(ids)) < len(ids) else np.argsort(hashes, kind="stable")
        ordered = hashes[by_hash]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        #: For each window, the first equal one of the slice.
        self.same = np.empty(len(ordered), np.int64)
        self.same[by_hash] = by_hash[new][np.cumsum(new) - 1] if len(ordered) else by_hash
        sent = np.flatnonzero(self.same == np.arange(len(ordered)))
        bucket = (hashes[sent] % np.uint64(buckets)).astype(np.int32)
        by_bucket = np.argsort(bucket, kind="stable")
        #: The windows to send, by bucket.
        self.sent, self.hashes = sent[by_bucket], hashes[sent[by_bucket]]
        self.buckets, starts = np.unique(bucket[by_bucket], return_index=True)
        self.bounds = np.append(starts, len(sent))


def _send(id_col: str, text_col: str, width: int, buckets: int):
    @giving_back
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        windows = _Windows(table, id_col, text_col, width, buckets)
        rows = []
        for k, bucket in enumerate(windows.buckets):
            part = slice(windows.bounds[k], windows.bounds[k + 1])
            doc = windows.doc[windows.sent[part]]
            new = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            counts = np.diff(np.append(new, len(doc))).astype(np.uint32)
            rows.append((key[0].as_py(), int(bucket), windows.hashes[part].tobytes(), doc[new].tobytes(), counts.tobytes()))
        names = ("_slice", "_bucket", "hashes", "ids", "counts")
        types = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types)})

    return send


@giving_back
def _answer(table: pa.Table) -> pa.Table:
    """For each list of a bucket: which of its hashes also occur in a document with a smaller id."""
    lists = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
    hashes = np.concatenate(lists)
    doc = np.concatenate([
        np.repeat(np.frombuffer(i.as_py(), np.int64), np.frombuffer(c.as_py(), np.uint32))
        for i, c in zip(table["ids"], table["counts"])
    ])
    order = np.argsort(hashes, kind="stable")
    ordered, doc_ordered = hashes[order], doc[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    smallest = np.repeat(np.minimum.reduceat(doc_ordered, starts), np.diff(np.append(starts, len(order))))
    repeated = np.empty(len(order), bool)
    repeated[order] = smallest < doc_ordered
    bits = [np.packbits(x).tobytes() for x in np.split(repeated, np.cumsum([len(x) for x in lists])[:-1])]
    return pa.table({"_slice": table["_slice"], "_bucket": table["_bucket"], "bits": pa.array(bits, pa.binary())})


def _cut(id_col: str, text_col: str, width: int, buckets: int, names: list[str]):
    @giving_back
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        w = _Windows(docs, id_col, text_col, width, buckets)
        repeated = np.zeros(len(w.at), bool)
        bits = dict(zip(answers["_bucket"].to_pylist(), answers["bits"]))
        for k, bucket in enumerate(w.buckets):
            sent = w.sent[w.bounds[k] : w.bounds[k + 1]]
            repeated[sent] = np.unpackbits(np.frombuffer(bits[bucket].as_py(), np.uint8), count=len(sent))
        repeated = repeated[w.same] | (w.doc[w.same] < w.doc)

        edges = np.zeros(len(w.starts) + width + 1, np.int32)
        edges[w.at[repeated]] += 1
        edges[w.at[repeated] + width] -= 1
        gone = np.cumsum(edges)[: len(w.starts)] > 0

        # Kept words, each but a text's first with the one white-space byte before it, which becomes a space.
        kept = np.flatnonzero(~gone)
        doc = np.repeat(np.arange(len(docs)), np.diff(w.first_word))[kept]
        later = np.zeros(len(kept), np.int64)
        later[1:] = doc[1:] == doc[:-1]
        data = np.append(w.data, np.uint8(32))
        data[w.starts[kept] - later] = np.where(later, 32, data[w.starts[kept]])
        lengths = w.ends[kept] - w.starts[kept] + later
        mask = np.zeros(len(w.data) + 1, np.int8)
        mask[w.starts[kept] - later] += 1
        np.subtract.at(mask, w.ends[kept], 1)
        data = data[:-1][np.cumsum(mask, dtype=np.int8)[:-1] > 0]
        size = np.bincount(doc, lengths, len(docs)).astype(np.int64)
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), w.first_word[:-1]) if len(docs) else []
        n_words = np.diff(w.first_word)
        columns = {n: docs[n] for n in names}
        columns["kept"] = to_strings(data, np.append(0, np.cumsum(size)))
        columns["n_words"] = pa.array(n_words, pa.int64())
        columns["n_removed"] = pa.array(np.where(n_words > 0, removed, 0), pa.int64())
        return pa.table(columns)

    return cut


def remove_repeated_windows(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts in a document with a smaller id.

    Returns the columns of ``docs`` and ``kept`` (the words left, joined by one space), ``n_words`` and ``n_removed``;
    input columns of these three names are replaced. Words are runs without space or the control characters 9 to 13.
    Windows are judged on the input, not on what is left. Null and empty texts have no words. Rows with the same id
    count as one document and take nothing from each other; a null id counts as larger than any other. An empty table
    gives an empty result.
    """
    names = [c for c in docs.columns if c not in ("kept", "n_words", "n_removed")]
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    slices = max(32, total // SLICE_BYTES)
    buckets = max(64, total // 6 // BUCKET_WINDOWS)
    dealt = docs.select(*names, F.pmod(F.xxhash64(id_col), F.lit(slices)).cast("int").alias("_slice"), F.xxhash64(text_col).alias("_text"))
    sent = dealt.groupBy("_slice").applyInArrow(_send(id_col, text_col, width, buckets), _SENT)
    answers = sent.groupBy("_bucket").applyInArrow(_answer, "_slice int, _bucket int, bits binary")
    schema = T.StructType([docs.schema[n] for n in names])
    schema = schema.add("kept", "string").add("n_words", "long").add("n_removed", "long")
    cut = _cut(id_col, text_col, width, buckets, names)
    return dealt.groupBy("_slice").cogroup(answers.groupBy("_slice")).applyInArrow(cut, schema)


def repeated_windows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier documents and a digest of the words left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_windows(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
