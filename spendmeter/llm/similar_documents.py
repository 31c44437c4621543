"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with a chosen-path join.

Each document is the set of its runs of five words. A path picks shared tokens: a document goes down every path whose
random token it holds, with a chance set so that two sets of the wanted similarity are expected to meet more than once.
Large buckets are split on further tokens until they are small or most of their sets are alike, then every pair in a bucket is
compared, and the choice is repeated with new random numbers until the chance to miss a similar pair is below the
target. A bucket too large for one task is cut into blocks, and each pair of blocks is compared in a task of its own.

Documents with the same set of shingles form one class and take part once, so exact copies cost nothing beyond one
aggregation. The copies of one text are dealt to several parts that learn their class and group on their own, so no task
gets all of them. A comparison returns for each set how many similar ones it has and the smallest id that they connect it
with, instead of every pair. A pair counts only in the first bucket that both share, so the sums are complete; the ties
to the smallest ids make up the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.llm.components import connected_groups
from spendmeter.llm.flat_text import find_words, flat, giving_back, hash_windows, hash_words, in_parts, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BUCKET_SETS = 400
BLOCK_SETS = 2000
_MEETINGS = 1.5
_ORDERS = 8
_COPY_PARTS = 256
_COLUMNS = 2048


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 44-bit hashes, all in a row, and the n + 1 offsets of the texts.

    A text of fewer than ``width`` words is one shingle of all its words; one without words has none.
    """
    data, offsets = flat(texts)
    starts, ends, first = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, 0)
    doc = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(len(doc)) + np.repeat(first[:-1] - np.cumsum(sizes) + sizes, sizes)
    hashes = hash_windows(words, width)[at] if len(at) else np.empty(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        own = [mix(hash_windows(words[first[i] : first[i + 1]], int(counts[i])) + np.uint64(counts[i])) for i in short]
        doc, hashes = np.append(doc, short), np.append(hashes, np.concatenate(own))
    keyed = np.unique(doc.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    bounds = np.searchsorted(keyed, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(44))
    return keyed & np.uint64((1 << 44) - 1), bounds


def _chosen(tokens: np.ndarray, bounds: np.ndarray, seed: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """The tokens each set picks: ``rate`` of them on average, and the same ones in similar sets."""
    sizes = np.diff(bounds)
    hashes = mix(tokens + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    picked = np.flatnonzero(hashes / 2.0**64 < np.repeat(rate / np.maximum(sizes, 1), sizes))
    return hashes[picked].astype(np.int64), np.searchsorted(picked, bounds)


def _paths(id_col: str, text_col: str, width: int, similarity: float, repeats: int):
    rate = _MEETINGS / similarity

    @giving_back
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_parts(b, text_col, 4 << 20)):
            tokens, bounds = shingle_sets(part[text_col], width)
            filled = np.flatnonzero(np.diff(bounds))
            mixed = mix(tokens)
            same = [f.reduceat(x, bounds[filled]).view(np.int64) if len(filled) else np.empty(0, np.int64)
                    for f, x in ((np.add, mixed), (np.bitwise_xor, mix(mixed)))]
            runs = [_chosen(tokens, bounds, seed + 1, rate) for seed in range(repeats)]
            keys = [np.concatenate([k[b[i] : b[i + 1]] for k, b in runs]) for i in filled]
            # To split what already met, one token a path will do: the set's smallest under the path's own order.
            deeper = [np.minimum.reduceat(mix(tokens + np.uint64(n + 1 << 50)), bounds[filled]).view(np.int64) if len(filled) else [] for n in range(_ORDERS)]
            yield pa.RecordBatch.from_pydict({
                "id": part[id_col].take(pa.array(filled)).cast(pa.int64()), "set_a": pa.array(same[0]), "set_b": pa.array(same[1]),
                "keys": pa.array(keys, pa.list_(pa.int64())),
                "deeper": pa.array(list(np.stack(deeper, axis=1)), pa.list_(pa.int64())),
            })

    return paths


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left (row) has in common with each on the right (column)."""
    sizes = [np.array([len(s) for s in side], np.int64) for side in (left, right)]
    values, at = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    parts = np.split(at, [sizes[0].sum()])
    both = np.logical_and(*(np.bincount(p, minlength=len(values)) > 0 for p in parts))
    if left is right:
        both &= np.bincount(parts[0], minlength=len(values)) > 1
    column = np.where(both, np.cumsum(both) - 1, -1)
    rows, columns = [], []
    for part, n in zip(parts, sizes):
        held = column[part]
        row, held = np.repeat(np.arange(len(n)), n)[held >= 0], held[held >= 0]
        order = np.argsort(held, kind="stable")
        rows.append(row[order])
        columns.append(held[order])
    total = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(both.sum()), _COLUMNS):
        dense = []
        for row, held, side in zip(rows, columns, (left, right)):
            a, b = np.searchsorted(held, (begin, begin + _COLUMNS))
            dense.append(np.zeros((len(side), min(_COLUMNS, int(both.sum()) - begin)), np.float32))
            dense[-1][row[a:b], held[a:b] - begin] = 1
        total += dense[0] @ dense[1].T
    return total


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets on the left (row) are similar to which on the right (column); none to itself if both are one list."""
    shared = shared_counts(left, right)
    sizes = [np.array([len(s) for s in side], np.float32) for side in (left, right)]
    similar = shared * (1 + similarity) >= similarity * np.add.outer(*sizes) - 1e-3
    if left is right:
        np.fill_diagonal(similar, False)
    return similar


def least_connected(similar: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` sets the first one that similar pairs connect it with; ``left`` and ``right`` number the rows
    and columns of ``similar``."""
    group = np.arange(n)
    for i in np.flatnonzero(similar.any(axis=1)).tolist():
        own, others = group[left[i]], group[right[similar[i]]]
        if (others != own).any():
            tied = np.zeros(n, bool)
            tied[others] = tied[own] = True
            group[tied[group]] = np.flatnonzero(tied)[0]
    return group


def _compare(similarity: float):
    @giving_back
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("id", "ascending")])
        ids, keys, second = np.asarray(table["id"]), np.asarray(table["key"]), np.asarray(table["second"])
        sets = [np.frombuffer(x.as_py(), np.uint32) for x in table["tokens"]]
        met = [np.asarray(x.values) for x in table["met"]]
        bounds = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() + [len(keys)]
        found = [np.empty((3, 0), np.int64)]
        for start, end in zip(bounds, bounds[1:]):
            left, right = np.flatnonzero(second[start:end] <= 0), np.flatnonzero(second[start:end] > 0)
            one = [sets[start + i] for i in left]
            other = [sets[start + i] for i in right]
            if second[start] == 0:
                right, other = left, one
            if not len(left) or not len(right) or end - start < 2:
                continue
            similar = similar_pairs(one, other, similarity)
            if not similar.any():
                continue
            earlier = [met[i][met[i] < keys[start]] for i in range(start, end)]
            one = [earlier[i] for i in left]
            similar &= shared_counts(one, one if right is left else [earlier[i] for i in right]) == 0
            least = least_connected(similar, left, right, end - start)
            links = np.zeros(end - start, np.int64)
            links[left] = similar.sum(axis=1)
            if right is not left:
                links[right] = similar.sum(axis=0)
            linked = np.flatnonzero(links)
            found.append(np.stack([ids[start + least[linked]], ids[start + linked], links[linked]]))
        least, own, links = np.concatenate(found, axis=1)
        return pa.table({"least": pa.array(least), "id": pa.array(own), "n_links": pa.array(links)})

    return compare


def _buckets(classes: DataFrame) -> DataFrame:
    """The sets to compare with each other, as ``key`` of a bucket, ``id`` and the bucket's size ``n``: all that meet on
    a path, split further while too many do. Buckets with the same sets, as near copies make on most paths, come out once."""
    members, ready = classes.select("id", F.explode("keys").alias("key")).distinct(), []
    classes = classes.select("id", "deeper")
    while True:
        sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        met = members.join(sizes, "key").checkpoint()
        ready.append(met.where(F.col("n") <= BUCKET_SETS).select("key", "id"))
        if met.where(F.col("n") > BUCKET_SETS).isEmpty():
            break
        # Two tokens each, so that a similar pair parted by one still meets by the other.
        order = F.pmod("key", F.lit(_ORDERS)).cast("int")
        tokens = F.array(*[F.col("deeper")[(order + k) % _ORDERS] for k in range(2)])
        split = met.where(F.col("n") > BUCKET_SETS).join(classes, "id").select("id", "key", "n", F.posexplode(tokens).alias("nth", "token"))
        split = split.select("id", "key", "n", "nth", F.xxhash64("key", "nth", "token").alias("part")).checkpoint()
        # Where most sets stay together they are near copies of one text, which no token tells apart. Other buckets come out
        # at half their size or less, so this ends.
        alike = split.groupBy("key", "n", "part").count().where("count * 2 > n").select("key").distinct()
        ready.append(split.where("nth = 0").join(alike, "key", "left_semi").select("key", "id"))
        members = split.join(alike, "key", "left_anti").select(F.col("part").alias("key"), "id")
    members = reduce(DataFrame.union, ready).checkpoint()
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"sum_{k}") for k in range(2)])
    return members.join(sizes.where("n > 1").groupBy("n", "sum_0", "sum_1").agg(F.min("key").alias("key")).select("key", "n"), "key")


def _block_pairs(buckets: DataFrame, bins: int) -> DataFrame:
    """Deal the sets of ``buckets`` to the tasks ``bin`` that compare them. A large bucket's sets go to blocks at random,
    and each block meets every other one, with ``second`` -1 and 1 for the two, and itself, with 0."""
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("long")
    dealt = buckets.withColumn("block", F.pmod(F.xxhash64("key", "id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("bin", F.when(blocks == 1, F.pmod("key", F.lit(bins))).otherwise(pair)).withColumn(
        "second", F.signum(F.col("block") - F.col("other")).cast("int")).drop("n", "block", "other")


def similar_groups(docs: DataFrame, similarity: float = SIMILARITY, recall: float = 0.999, width: int = SHINGLE_WORDS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``class_id``, ``group_id`` and ``n_links``.

    Documents of one class have the same shingles; ``class_id`` is the smallest id among them. Classes joined by links
    of at least ``similarity`` form a group, named by its smallest id. ``n_links`` counts the other
    classes that are similar to the document's own; 0 if there are none.
    ``recall`` is the least chance that a similar pair meets in some bucket. Texts without words, null ones included,
    are alone in class and group. Sets are compared by 32-bit hashes of their shingles. Ids must be integers; rows with a null id are left out, repeated ids come out once.
    """
    repeats = math.ceil(math.log(1 - recall) / -_MEETINGS)
    docs = docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
    sets = docs.mapInArrow(_paths(id_col, text_col, width, similarity, repeats), "id long, set_a long, set_b long, keys array<long>, deeper array<long>").checkpoint()
    members = sets.select("id", "set_a", "set_b", F.pmod(F.xxhash64("id"), F.lit(_COPY_PARTS)).alias("part"))
    parts = members.groupBy("set_a", "set_b", "part").agg(F.min("id").alias("least"))
    classes = parts.select("set_a", "set_b", "part", F.min("least").over(Window.partitionBy("set_a", "set_b")).alias("class_id"))
    first = sets.join(classes.select(F.col("class_id").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    buckets = _buckets(first).checkpoint()

    @giving_back
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_parts(b, text_col, 4 << 20)):
            found, bounds = shingle_sets(part[text_col], width)
            found = found.astype(np.uint32)
            raw = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_pydict({"id": part[id_col].cast(pa.int64()), "tokens": pa.array(raw, pa.binary())})

    needed = docs.join(buckets.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi").dropDuplicates([id_col])
    bins = max(64, buckets.count() // 4000)
    sets = needed.mapInArrow(tokens, "id long, tokens binary").join(buckets.groupBy("id").agg(F.collect_list("key").alias("met")), "id")
    links = _block_pairs(buckets.join(sets, "id"), bins).groupBy("bin").applyInArrow(_compare(similarity), "least long, id long, n_links long").checkpoint()
    groups = connected_groups(links.select(F.col("least").alias("a"), F.col("id").alias("b")))
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    grouped = classes.join(groups.join(degrees, "id").withColumnRenamed("id", "class_id"), "class_id", "left")
    found = members.join(grouped, ["set_a", "set_b", "part"]).groupBy("id").agg(*[F.min(c).alias(c) for c in ("class_id", "group", "n_links")])
    return docs.select(F.col(id_col).alias("id")).distinct().join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("group", "class_id", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
