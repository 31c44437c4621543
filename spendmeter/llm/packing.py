"""Pack documents into training sequences of a fixed token length.

Texts become token ids, documents longer than a sequence are cut, and the pieces are packed by the sum-of-squares
rule: count the open sequences by the space left in them, and place each piece where the sum of the squared counts
comes out smallest. That keeps a mixture of gaps open, so later pieces find one that they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.llm.flat_text import SPACE, find_words, flat, giving_back, in_parts, kept, to_strings

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 8000
#: Known words and their ids may take about so many bytes; each takes some 200 beside its letters.
_CACHED_BYTES = 110 << 20
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = ~_LETTER & ~SPACE & (np.arange(256) < 128) & ~np.isin(np.arange(256), np.arange(48, 58))


class WordTokenizer:
    """Token ids of whole columns of texts, for tokenizers that drop white space and mark word ends.

    No token of such a tokenizer spans white space, or a letter and a punctuation mark after it. So texts are cut
    there, each distinct unit is encoded once, and the ids are put together again. Units of letters alone are encoded
    many at a time; each ends with the one token that carries the word-end mark.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.word_end = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.word_end[i] = token.endswith("</w>")
        added = [t.content.encode()[0] for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Bytes that can begin a token matched as it stands, across letters and marks and with its case.
        self.verbatim = np.isin(np.arange(256), added)
        #: The ids of each known unit, as bytes: a small array for each would take twice the memory.
        self.known: dict[str, bytes] = {}
        self.size = 0
        #: Units not seen since the last time ``known`` was full; those that don't come up again are forgotten next.
        self.older: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> None:
        words = [u for u in units if u.isalpha()]
        for i in range(0, len(words), 256):
            some = words[i : i + 256]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.word_end[ids]) + 1
            if len(ends) == len(some):
                raw, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.known.update((w, raw[a:b]) for w, a, b in zip(some, bounds, bounds[1:]))
        rest = [u for u in units if u not in self.known]
        for unit, encoded in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            self.known[unit] = np.array(encoded.ids, np.uint32).tobytes()

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of the texts in them."""
        data, offsets = flat(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends, _ = find_words(data, offsets)
        # Lower case first, as the tokenizer does; a letter that an accent may follow is left to the tokenizer.
        lower = np.where((data >= 65) & (data <= 90) & (np.append(data[1:], 32) < 128), data + 32, data).astype(np.uint8)
        uncut = np.zeros(len(data), bool)
        for word in np.unique(np.searchsorted(starts, np.flatnonzero(self.verbatim[data]), "right")) - 1:
            uncut[starts[word] : ends[word]] = True
        lower = np.where(uncut, data, lower)
        begins = np.append(False, _LETTER[lower[:-1]] & _PUNCTUATION[lower[1:]] & ~uncut[1:])
        begins[starts] = True
        starts = np.flatnonzero(begins)
        solid = ~SPACE[data]
        before = np.cumsum(solid, dtype=np.int32)
        units = to_strings(lower[solid], np.append(before[starts] - 1, before[-1])).dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.size > _CACHED_BYTES // 2:
            self.older, self.known, self.size = self.known, {}, 0
        missing = [u for u in distinct if u not in self.known]
        self.known.update((u, self.older.pop(u)) for u in missing if u in self.older)
        self._learn([u for u in missing if u not in self.known])
        self.size += 200 * len(missing) + 2 * sum(map(len, missing))
        parts = [self.known[u] for u in distinct]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat_ids = np.frombuffer(b"".join(parts), np.uint32)
        which = np.asarray(units.indices)
        ends = np.cumsum(sizes[which])
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends + sizes[which], sizes[which])
        return flat_ids[at], np.append(0, ends)[np.searchsorted(starts, offsets)]


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text and ``end_id`` after them, cut into pieces of at most ``most`` tokens.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``, ``ids`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers). All pieces of a document but its last have
    ``most`` tokens. A null text counts as empty: one piece, with ``end_id`` alone.
    """

    @giving_back
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_parts(b, text_col)):
            ids, offsets = kept(WordTokenizer, tokenizer_file).encode(part[text_col])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lengths = np.diff(offsets)
            counts = -(-lengths // most)
            doc = np.repeat(np.arange(len(part)), counts)
            piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * most
            bounds = np.append(offsets[:-1][doc] + start, len(ids))
            raw = memoryview(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_pydict({
                id_col: part[id_col].take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(np.diff(bounds), pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
            })

    added = T.StructType.fromDDL("piece int, start long, length long, ids array<int>, ids_crc32 long")
    return docs.select(id_col, text_col).mapInArrow(pieces, T.StructType([docs.schema[id_col], *added]))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths of 1 to ``capacity``, longest first; returns each one's bin (from 0) and its offset there."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # of open bins by gap; full bins don't count
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # By how much the sum of squares grows when a bin's gap goes from g to g - size.
        growth = np.where(count[size:] > 0, 2 * (count[: capacity + 1 - size] - count[size:]) + 2, np.iinfo(np.int64).max)
        if count[size]:
            growth[0] = 1 - 2 * count[size]
        gap = size + int(growth.argmin())
        if growth[gap - size] <= (2 * count[capacity - size] + 1 if size < capacity else 0):
            bins[i] = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, bins[i], made = capacity, made, made + 1
        offsets[i] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(bins[i])
            count[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """Assign each piece a ``sequence_id`` and its ``offset`` there, gapless from 0; at most ``capacity`` per sequence.

    Pieces are dealt at random into groups of some thousands, packed independently; with that many, few sequences
    stay open at the end. ``length_col`` must lie between 1 and ``capacity``; input columns named like the two new
    ones are replaced. The input is checkpointed, as it is counted before it is packed. An empty table stays empty.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*names).withColumn("_deal", F.xxhash64(*[c for c, t in pieces.dtypes if c in names and "map" not in t])).checkpoint()
    groups = -(-max(1, pieces.count()) // GROUP_PIECES)

    @giving_back
    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("_deal")
        bins, offsets = sum_of_squares(np.asarray(table[length_col]).astype(np.int64), capacity)
        columns = {n: table[n] for n in names}
        columns["sequence_id"] = pa.array(bins * groups + key[0].as_py(), pa.int64())
        return pa.table(columns | {"offset": pa.array(offsets, pa.int64())})

    schema = T.StructType([pieces.schema[n] for n in names]).add("sequence_id", "long").add("offset", "long")
    return pieces.groupBy(F.pmod("_deal", F.lit(groups)).alias("_group")).applyInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and the token ``ids`` of its pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document goes, without the token ids. The tokenizer defaults to the 49k word
    vocabulary in ``TOKENIZER_DIR``."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(token_pieces(docs, file).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
