"""Encode texts as SentencePiece BPE ids with merge dropout, and decode them again without loss.

A word starts as its characters. An agenda holds the neighbours that make up a piece of the vocabulary, best score
first; each is merged unless a draw says to skip it. Draws are hashes keyed by the seed, the document's id and the
word's place in the text, so a word is split in varied ways over a corpus, while one seed always gives the same ids.
With a dropout of 0 the ids are those of the SentencePiece library.

The agendas of many words are worked off side by side in arrays. Nothing is kept from one part of the texts to the next.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.llm.flat_text import flat, giving_back, in_parts, kept, mix, to_strings

_LONG_WORD = 48
_BLOCK_PARTS = 250_000
#: How much a task works on at once: bytes of text to encode, ids to decode.
_PART_BYTES, _PART_IDS = 1 << 20, 1 << 18
_NEVER = 2**31 - 1
_NORMAL, _BYTE = 1, 6


class PieceCodec:
    """Encodes and decodes whole columns of texts with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, model_file: str, dropout: float):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceProcessor(model_file=model_file).serialized_model_proto())
        self.dropout = dropout
        self.ids = {p.piece.replace("▁", " "): i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.cost = {p.piece.replace("▁", " "): -p.score for p in model.pieces if p.type == _NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        spelled = [p.piece.replace("▁", " ").encode() if p.type == _NORMAL else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b""
                   for p in model.pieces]
        self.lengths = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        #: By code point, the piece that a character is. Below 0 are characters that occur in no piece, to be spelled in
        #: bytes; the number of pieces stands for those that only occur together with others.
        self.of_char = -1 - np.arange(0x110000, dtype=np.int32)
        for char in set("".join(self.ids)):
            self.of_char[ord(char)] = self.ids.get(char, len(spelled))
        # Pairs of pieces that make up another one, and the place of that one in the order of the agenda.
        by_cost = sorted(self.cost, key=self.cost.get)
        self.merged = np.array([self.ids[p] for p in by_cost], np.int32)
        pairs = [(self.ids[p[:k]] * (len(spelled) + 1) + self.ids[p[k:]], place)
                 for place, p in enumerate(by_cost) for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids]
        self.pairs, self.places = np.array(sorted(pairs), np.int64).reshape(-1, 2).T.copy()

    def split(self, word: str, skipped: Container[int]) -> tuple[bytes, int]:
        """The 32-bit ids of one word with the spaces before it, and how many merges came up; those whose number is in
        ``skipped`` are not made."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        cost, nth = self.cost, -1
        agenda = [(cost[p], i, p) for i, p in enumerate(map("".join, zip(word, word[1:]))) if p in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if parts[left] is None or right == len(parts) or len(parts[left]) + len(parts[right]) != len(piece) or parts[left] + parts[right] != piece:
                continue  # one of the two has been merged since
            nth += 1
            if nth in skipped:
                continue
            parts[left], parts[right] = piece, None
            following = after[left] = after[right]
            if following < len(parts):
                before[following] = left
                if (joined := piece + parts[following]) in cost:
                    heapq.heappush(agenda, (cost[joined], left, joined))
            if before[left] >= 0 and (joined := parts[before[left]] + piece) in cost:
                heapq.heappush(agenda, (cost[joined], before[left], joined))
        out: list[int] = []
        for part in parts:
            if part is not None:
                out += [self.ids[part]] if part in self.ids else [self.byte_ids[b] for b in part.encode()]
        return np.array(out, np.int32).tobytes(), nth + 1

    def _steps(self, keys: np.ndarray, nth: np.ndarray | int) -> np.ndarray:
        """How many merges on the ``nth`` next skipped one lies, if each is skipped with the chance of the dropout."""
        if self.dropout >= 1:
            return np.ones(np.broadcast(keys, nth).shape, np.int64)
        drawn = mix(keys + np.asarray(nth, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        chance = ((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
        return 1 + np.minimum(np.log(chance) / np.log1p(-self.dropout), 2.0**40).astype(np.int64)

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where on the agenda the merges of neighbouring pieces stand."""
        pairs = left.astype(np.int64) * (len(self.lengths) + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.places[at], _NEVER).astype(np.int32)

    def _merge(self, parts: np.ndarray, keys: np.ndarray | None) -> np.ndarray:
        """Work off the agendas of words, one per row of pieces with a free column on either side, and leave in ``parts``
        what they are split into. Returns how many merges came up; without ``keys`` none is skipped."""
        n, width = parts.shape
        after, before = (np.tile(np.arange(width, dtype=np.int32) + step, (n, 1)) for step in (1, -1))
        agenda = np.full((n, width), _NEVER, np.int32)
        agenda[:, :-1] = self._places(parts[:, :-1], parts[:, 1:])
        nth, skipped = np.zeros(n, np.int64), np.zeros(n, np.int64)
        next_skip = np.full(n, -1) if keys is None else self._steps(keys, 0) - 1
        rows = np.arange(n)
        while True:
            left = agenda[rows].argmin(axis=1)
            place = agenda[rows, left]
            due = place < _NEVER
            rows, left, place = rows[due], left[due], place[due]
            if not len(rows):
                return nth
            skip = nth[rows] == next_skip[rows]
            nth[rows] += 1
            agenda[rows[skip], left[skip]] = _NEVER
            if keys is not None:
                again = rows[skip]
                skipped[again] += 1
                next_skip[again] += self._steps(keys[again], skipped[again])
            row, i, piece = rows[~skip], left[~skip], self.merged[place[~skip]]
            gone = after[row, i]
            right, ahead = after[row, gone], before[row, i]
            parts[row, i], parts[row, gone], agenda[row, gone] = piece, len(self.lengths), _NEVER
            after[row, i], before[row, right] = right, i
            agenda[row, i] = self._places(piece, parts[row, right])
            agenda[row, ahead] = self._places(parts[row, ahead], piece)

    def _spell_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of their bytes in place of characters without a piece, and count the ids of each word again."""
        odd = ids < 0
        if not odd.any():
            return ids, counts
        chars, which = np.unique(ids[odd], return_inverse=True)
        spelled = [[self.byte_ids[b] for b in chr(-1 - c).encode()] for c in chars.tolist()]
        lengths = np.array([len(x) for x in spelled])
        starts, sizes = np.arange(len(ids)), np.ones(len(ids), np.int64)
        starts[odd], sizes[odd] = len(ids) + (np.cumsum(lengths) - lengths)[which], lengths[which]
        found, ends = _gather(np.append(ids, np.concatenate(spelled).astype(np.int32)), starts, sizes, np.arange(len(ids)))
        return found, np.diff(ends[np.append(0, np.cumsum(counts))])

    def _split_words(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """The ids of words, given by their place in ``chars``, one after the other; their numbers of ids and of merges."""
        none = len(self.lengths)
        counts, merges = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        order, done = np.argsort(sizes, kind="stable"), []
        at = 0
        while at < len(order):
            end = at + max(1, _BLOCK_PARTS // (int(sizes[order[at]]) + 2))
            end = min(end, int(np.searchsorted(sizes[order], sizes[order[at]] + 3, "right")))
            some = order[at:end]
            own, column = sizes[some, None], np.arange(int(sizes[some[-1]]) + 2) - 1
            inside = (column >= 0) & (column < own)
            parts = np.where(inside, chars[np.where(inside, starts[some, None] + column, 0)], none).astype(np.int32)
            merges[some] = self._merge(parts, None if keys is None else keys[some])
            counts[some] = (parts < none).sum(axis=1)
            done.append(parts[parts < none])
            at = end
        ids, counts[order] = self._spell_bytes(np.concatenate(done) if done else np.empty(0, np.int32), counts[order])
        first = np.empty(len(order), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        return ids, first, counts, merges

    def _split_all(self, words: pa.Array, which: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """The different splits of ``words`` as ids, starts and sizes, and which of them each occurrence gets."""
        texts = words.to_pylist()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        chars = self.of_char[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        strange = np.add.reduceat(np.append(chars == len(self.lengths), False), starts) > 0 if len(texts) else np.zeros(0, bool)
        strange |= sizes > _LONG_WORD  # these have an agenda of their own
        plain = np.flatnonzero(~strange)
        ids, first, counts, merges = ([x] for x in self._split_words(chars, starts[plain], sizes[plain], None))
        number, total = np.empty(len(texts), np.int64), np.zeros(len(texts), np.int64)
        number[plain], total[plain] = np.arange(len(plain)), merges[0]
        size, made = len(ids[0]), len(plain)

        def add(found: np.ndarray, begin: np.ndarray, count: np.ndarray) -> int:
            nonlocal size, made
            ids.append(found)
            first.append(begin + size)
            counts.append(count)
            size, made = size + len(found), made + len(count)
            return made - len(count)

        def add_one(word: str, skips: Container[int]) -> tuple[int, int]:
            found, n = self.split(word, skips)
            return add(np.frombuffer(found, np.int32), np.zeros(1, np.int64), np.array([len(found) // 4])), n

        for word in np.flatnonzero(strange).tolist():
            number[word], total[word] = add_one(texts[word], ())
        out = number[which]
        if self.dropout:
            varied = np.flatnonzero(self._steps(keys, 0) <= total[which])
            odd = strange[which[varied]]
            for i in varied[odd].tolist():
                word = texts[which[i]]
                out[i], _ = add_one(word, set((np.cumsum(self._steps(keys[i], np.arange(3 * len(word)))) - 1).tolist()))
            varied = varied[~odd]
            found = self._split_words(chars, starts[which[varied]], sizes[which[varied]], keys[varied])
            out[varied] = add(*found[:3]) + np.arange(len(varied))
        return np.concatenate(ids), np.concatenate(first), np.concatenate(counts), out

    def encode(self, texts: pa.ChunkedArray, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of the texts in them; ``keys`` are hashes of their ids."""
        data, offsets = flat(texts)
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)  # a text starts like any other word, with a space
        offsets = offsets + np.append(0, np.cumsum(filled))
        start = data == 32
        start[1:] &= data[:-1] != 32
        start[offsets[:-1][filled]] = True
        starts = np.flatnonzero(start)
        words = to_strings(data, np.append(starts, len(data))).dictionary_encode()
        first = np.searchsorted(starts, offsets)
        place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
        own = mix(keys.astype(np.uint64) + mix(np.array([seed % 2**64], np.uint64)))
        splits = self._split_all(words.dictionary, np.asarray(words.indices), mix(np.repeat(own, np.diff(first)) + place.astype(np.uint64)))
        ids, ends = _gather(*splits)
        return ids, ends[first]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts whose ids lie between ``offsets``."""
        data, ends = _gather(self.spelled, self.starts, self.lengths, ids)
        bounds = ends[offsets]
        filled = np.diff(bounds) > 0
        data = np.delete(data, bounds[:-1][filled])
        return to_strings(data, bounds - np.append(0, np.cumsum(filled)))


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` numbered by ``which`` one after the other, and the offsets of each."""
    ends = np.append(0, np.cumsum(sizes[which]))
    return values[np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], sizes[which])], ends


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, text_col: str = "text",
                  id_col: str = "doc_id") -> DataFrame:
    """Add ``piece_ids`` to ``docs``, replacing a column of that name. Null and empty texts get no ids.

    Unlike with the library, a text's own ``▁`` does not turn into a space: it is spelled in bytes, as are characters
    that the vocabulary lacks.
    """
    names = [c for c in docs.columns if c != "piece_ids"]

    @giving_back
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_parts(b, text_col, _PART_BYTES)):
            ids, offsets = kept(PieceCodec, model_file, dropout).encode(part[text_col], np.asarray(part["piece_ids"]), seed)
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict({n: part[n] for n in names} | {"piece_ids": column})

    return docs.select(*names, F.xxhash64(id_col).alias("piece_ids")).mapInArrow(encode, T.StructType([docs.schema[n] for n in names]).add("piece_ids", T.ArrayType(T.IntegerType())))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` spell, replacing a column of that name; null ids give an empty text."""
    names = [c for c in encoded.columns if c != "decoded"]

    @giving_back
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["piece_ids"].fill_null([])
            offsets = np.asarray(ids.offsets).astype(np.int64)
            offsets, ids = offsets - offsets[0], np.asarray(ids.flatten())
            row = 0
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _PART_IDS, "right")) - 1)
                own = offsets[row : end + 1]
                texts = kept(PieceCodec, model_file, 0).decode(ids[own[0] : own[-1]], own - own[0])
                yield pa.RecordBatch.from_pydict({n: batch[n].slice(row, end - row) for n in names} | {"decoded": texts})
                row = end

    return encoded.select(*names).mapInArrow(decode, T.StructType([encoded.schema[n] for n in names]).add("decoded", "string"))


def piece_report(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: the number of its pieces under dropout, a digest of them, and a digest of the text decoded from
    them. The model defaults to the 32k pieces in ``TOKENIZER_DIR``."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, file).drop("text"), file)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), F.xxhash64("piece_ids").alias("pieces_hash"), F.sha2("decoded", 256).alias("decoded_sha256"))
