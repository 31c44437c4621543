"""Removal of byte strings that occur more than once anywhere in a corpus, by sorting suffixes.

Two suffixes that share their first 200 bytes are neighbours in sorted order with a common prefix of at least 200. To
sort suffixes of more text than any machine holds, each 200-byte window picks an anchor, the 64-byte string in it with
the smallest hash. Equal windows pick equal anchors, so only suffixes around equal anchors need to be compared, and
anchors found once drop out before any text is sent.

The suffixes that begin at anchors are sorted with the lengths of their common prefixes. From them the order of all
suffixes that begin one byte earlier is induced: sort stably by that byte, and a common prefix grows by one where the
bytes agree. Step by step this reaches every window of the anchor. Spark's shuffles hold the suffixes on disk between
the steps and deal them out by anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.llm.flat_text import flat, hash_windows, mix

WIDTH, ANCHOR = 200, 64
REACH = WIDTH - ANCHOR + 1  # windows that can share an anchor
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20


class _Anchored:
    """The windows of a slice of documents in runs of equal anchor; the same each time it is built."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str):
        self.table = table = table.sort_by([(id_col, "ascending"), ("_text", "ascending")])
        self.data, self.offsets = flat(table[text_col])
        size = np.diff(self.offsets)
        anchors, windows = hash_windows(self.data, ANCHOR), hash_windows(self.data, WIDTH)
        # Each window's smallest anchor, the first of equal ones: hash above, position below.
        least = anchors & ~np.uint64(2**32 - 1) | np.arange(len(anchors), dtype=np.uint64)
        done = 1
        while done < REACH and len(windows):
            step = min(done, REACH - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        counts = np.maximum(size - WIDTH + 1, 0)
        doc = np.repeat(np.arange(len(size)), counts)
        self.windows = np.arange(len(doc)) + np.repeat(self.offsets[:-1] - np.cumsum(counts) + counts, counts)
        anchor = (least[self.windows] & np.uint64(2**32 - 1)).astype(np.int64) if len(doc) else np.empty(0, np.int64)
        new = np.ones(len(doc), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc))[: len(first)] - 1
        self.run = np.cumsum(new) - 1
        self.start, self.end, self.anchor = self.windows[first], self.windows[last] + WIDTH, anchor[first]
        self.key = anchors[self.anchor] if len(first) else np.empty(0, np.uint64)
        #: A run's text is covered by its first and last window.
        text = mix(windows[self.start] + mix(windows[self.end - WIDTH] + (self.end - self.start).astype(np.uint64))) if len(first) else self.key
        _, one, self.same, copies = np.unique(text, return_index=True, return_inverse=True, return_counts=True)
        self.one, self.copied = one, copies > 1
        self.keys, self.key_of, often = np.unique(self.key, return_inverse=True, return_counts=True)
        self.often = often > 1

    def by_bucket(self, keys: np.ndarray, buckets: int):
        """Bucket numbers and, for each, which of ``keys`` belong there."""
        bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        return zip(found.tolist(), np.split(order, starts[1:]))

    def open_runs(self, answers: pa.Table, buckets: int) -> np.ndarray:
        """One of each different run whose anchor occurs elsewhere."""
        repeated = self.often.copy()
        bits = dict(zip(answers["_bucket"].to_pylist(), answers["bits"]))
        for bucket, own in self.by_bucket(self.keys, buckets):
            repeated[own] |= np.unpackbits(np.frombuffer(bits[bucket].as_py(), np.uint8), count=len(own)).astype(bool)
        return self.one[repeated[self.key_of[self.one]]]


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.table({n: pa.array(c, t) for (n, t), c in zip(types.items(), columns)})


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each list of a bucket: which of its anchors are in another list too."""
    lists = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
    _, which, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    bits = [np.packbits(x).tobytes() for x in np.split(counts[which] > 1, np.cumsum([len(x) for x in lists])[:-1])]
    return pa.table({"_slice": table["_slice"], "_bucket": table["_bucket"], "bits": pa.array(bits, pa.binary())})


def repeated_suffixes(data: np.ndarray, start: np.ndarray, anchor: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Of each run of windows (row), which begin ``column`` bytes before the anchor and equal another run's window."""
    n, right = len(start), end - anchor
    padded = np.append(data, np.zeros(WIDTH, np.uint8))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[anchor]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"V{WIDTH}").ravel(), kind="stable")
    common = np.zeros(n + 1, np.int64)  # of each suffix in order and the one before it; 0 at both ends
    differ = suffixes[order[1:]] != suffixes[order[:-1]]
    common[1:n] = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
    found = np.zeros((n, REACH), bool)
    for before in range(REACH):
        if before:
            inside = anchor - before >= start
            order_inside = inside[order]
            byte = np.where(order_inside, data[np.maximum(anchor[order] - before, 0)].astype(np.int16), 256)
            induced = np.argsort(byte, kind="stable")
            agree = (byte[induced[1:]] == byte[induced[:-1]]) & (byte[induced[1:]] < 256)
            pairs = np.stack([induced[:-1] + 1, induced[1:] + 1], axis=1)[agree]
            grown = np.zeros(n + 1, np.int64)
            if len(pairs):
                grown[1:n][agree] = np.minimum.reduceat(common, pairs.ravel())[::2] + 1
            order, common = order[induced], grown
            if not len(pairs):
                break
        # What follows a run in ``data`` takes part in the sorting, but a window that reaches into it is none.
        window = (before + right[order] >= WIDTH) & (anchor[order] - before >= start[order])
        equal = np.cumsum(common[:-1] < WIDTH)
        found[order, before] = window & (np.bincount(equal, window)[equal] > 1)
    return found


def _compare(table: pa.Table) -> pa.Table:
    data = np.frombuffer(b"".join(x.as_py() for x in table["texts"]), np.uint8)
    before, after = (np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table[c]]).astype(np.int64) for c in ("before", "after"))
    end = np.cumsum(before + after)
    found = np.packbits(repeated_suffixes(data, end - before - after, end - after, end), axis=1)
    counts = [len(x.as_py()) // 2 for x in table["before"]]
    bits = [x.tobytes() for x in np.split(found, np.cumsum(counts)[:-1])]
    return pa.table({"_slice": table["_slice"], "_bucket": table["_bucket"], "bits": pa.array(bits, pa.binary())})


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of 200 bytes that also starts anywhere else, in the same text or another.

    Returns ``id_col``, ``kept`` (the bytes left, as binary: a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (the number of maximal removed runs), one row per input row. All copies go, none
    stays. Strings are judged on the input and never cross texts; null texts count as empty.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    slices, buckets = max(32, total // SLICE_BYTES), max(64, total // BUCKET_BYTES)
    dealt = docs.select(id_col, text_col, F.xxhash64(text_col).alias("_text"), F.pmod(F.xxhash64(id_col), F.lit(slices)).cast("int").alias("_slice"))
    answer = "_slice int, _bucket int, bits binary"

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = _Anchored(table, id_col, text_col)
        rows = [(key[0].as_py(), b, own.keys[k].tobytes()) for b, k in own.by_bucket(own.keys, buckets)]
        return _table(rows, _slice=pa.int32(), _bucket=pa.int32(), keys=pa.binary())

    def send_texts(key: tuple[pa.Scalar, ...], table: pa.Table, shared: pa.Table) -> pa.Table:
        own, rows = _Anchored(table, id_col, text_col), []
        runs = own.open_runs(shared, buckets)
        for bucket, k in own.by_bucket(own.key[runs], buckets):
            some = runs[k]
            texts = b"".join(own.data[a:b].tobytes() for a, b in zip(own.start[some], own.end[some]))
            sides = [x.astype(np.uint16).tobytes() for x in (own.anchor[some] - own.start[some], own.end[some] - own.anchor[some])]
            rows.append((key[0].as_py(), bucket, texts, *sides))
        return _table(rows, _slice=pa.int32(), _bucket=pa.int32(), texts=pa.binary(), before=pa.binary(), after=pa.binary())

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Anchored(table, id_col, text_col)
        kinds = np.array(answers["kind"]) if len(answers) else np.empty(0, object)
        shared, found = (answers.filter(pa.array(kinds == kind, pa.bool_())) for kind in ("anchor", "window"))
        runs = own.open_runs(shared, buckets)
        repeated = np.zeros((len(own.one), REACH), bool)
        bits = dict(zip(found["_bucket"].to_pylist(), found["bits"]))
        for bucket, k in own.by_bucket(own.key[runs], buckets):
            packed = np.frombuffer(bits[bucket].as_py(), np.uint8).reshape(len(k), -1)
            repeated[own.same[runs[k]]] = np.unpackbits(packed, axis=1, count=REACH)
        repeated[own.copied] = True
        edges = np.zeros(len(own.data) + 1, np.int32)
        gone = own.windows[repeated[own.same[own.run], own.anchor[own.run] - own.windows]]
        edges[gone] += 1
        edges[gone + WIDTH] -= 1
        removed = np.cumsum(edges)[:-1] > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        first = own.offsets[:-1][np.diff(own.offsets) > 0]
        begins[first] = removed[first]
        n_removed, n_spans = (np.diff(np.append(0, np.cumsum(x))[own.offsets]) for x in (removed, begins))
        size = np.diff(own.offsets)
        bounds = np.append(0, np.cumsum(size - n_removed))
        data = own.data[~removed].tobytes()
        return pa.table({
            id_col: own.table[id_col], "kept": pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
            "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
        })

    anchors = dealt.groupBy("_slice").applyInArrow(send_anchors, "_slice int, _bucket int, keys binary")
    shared = anchors.groupBy("_bucket").applyInArrow(_shared_anchors, answer)
    texts = dealt.groupBy("_slice").cogroup(shared.groupBy("_slice")).applyInArrow(
        send_texts, "_slice int, _bucket int, texts binary, before binary, after binary")
    windows = texts.groupBy("_bucket").applyInArrow(_compare, answer)
    answers = shared.withColumn("kind", F.lit("anchor")).union(windows.withColumn("kind", F.lit("window")))
    schema = T.StructType([docs.schema[id_col]]).add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return dealt.groupBy("_slice").cogroup(answers.groupBy("_slice")).applyInArrow(cut, schema)


def repeated_substrings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat, in how many runs, and a digest of the rest."""
    cut = remove_repeated_substrings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
