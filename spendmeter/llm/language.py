"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur somewhere in a language's sample, one after the other. The closer
the text is to the sample, the longer the phrases and the fewer of them. The phrase count times the bits that point to
a place in the sample estimates the cross entropy; the language with the lowest estimate wins. A suffix automaton of
the sample finds each phrase by following one transition per letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmeter.llm.flat_text import flat, giving_back, in_parts, kept

BLOCK = 1024
#: A worker holds the tables of so many languages at once, about 10 MB each.
TOGETHER = 8
_GAP, _UNKNOWN, _FIRST = 0, 1, 2


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts the phrases of many texts at once against each language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        texts = [text.lower().encode() for _, text in samples]
        letters = [b for b in sorted(set(b"".join(texts))) if b >= 128 or chr(b).isalpha()]
        self.code = np.zeros(256, np.uint8)
        self.code[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = _UNKNOWN
        self.code[letters] = np.arange(_FIRST, _FIRST + len(letters))
        width = _FIRST + len(letters)
        self.tables, self.bits = [], []
        for text in texts:
            symbols, _ = self.symbols(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            moves = suffix_automaton(symbols.tolist())
            # Each cell holds the row of the next state, times two, and one more if a new phrase begins.
            start = np.array([moves[0].get(c, 0) for c in range(width)]) * width * 2 + 1
            table = np.tile(start, (len(moves), 1))
            at = [(s, c, t) for s, m in enumerate(moves) for c, t in m.items()]
            s, c, t = np.array(at, np.int64).reshape(-1, 3).T
            table[s, c] = t * width * 2 + (s == 0)
            self.tables.append(table.astype(np.int32 if table.max() < 2**31 else np.int64).ravel())
            self.bits.append(np.log2(max(2, len(symbols))))

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters as codes; whatever lies between words becomes one gap."""
        codes = self.code[data]
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != _GAP) | (codes[:-1] != _GAP)
        return codes[keep], np.append(0, np.cumsum(keep))[offsets]

    def entropy(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Estimated bits per letter of each text (row) under each language (column).

        A phrase also ends with its block of 1,024 letters, so that the blocks of all texts can be parsed side by side.
        """
        codes, offsets = self.symbols(*flat(pc.utf8_lower(texts)))
        lengths = np.diff(offsets)
        blocks = -(-lengths // BLOCK)
        doc = np.repeat(np.arange(len(lengths)), blocks)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = offsets[:-1][doc] + nth * BLOCK
        sizes = np.minimum(BLOCK, offsets[1:][doc] - starts)
        order = np.argsort(-sizes, kind="stable")
        starts, active = starts[order], np.searchsorted(-sizes[order], -np.arange(BLOCK), "left")
        states = [np.zeros(len(doc), t.dtype) for t in self.tables]
        phrases = np.zeros((len(self.tables), len(doc)), np.int32)
        for step in range(BLOCK):
            n = active[step]
            if not n:
                break
            symbol = codes[starts[:n] + step]
            for k, table in enumerate(self.tables):
                found = table[states[k][:n] + symbol]
                phrases[k, :n] += found & 1
                states[k][:n] = found >> 1
        total = np.stack([np.bincount(doc[order], p, len(lengths)) for p in phrases], axis=1)
        return total * self.bits / np.maximum(lengths, 1)[:, None]


def language_samples(docs: DataFrame, passages: int = 48, letters: int = 1000, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> tuple[tuple[str, str], ...]:
    """A bounded sample of labelled text per language: about ``passages`` passages of at most ``letters`` characters,
    from rows spread evenly over the table. Every label is a language."""
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r[lang_col]: r["count"] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return ()
    by_lang = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    spread = F.pmod(F.xxhash64(id_col), F.lit(1 << 30))
    rank = spread / F.lit(float(1 << 30)) * by_lang[F.col(lang_col)]
    begin = F.lit(1) + F.pmod(spread, F.greatest(F.lit(1), F.length(text_col) - letters)).cast("int")
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.substring(F.col(text_col), begin, F.lit(letters)).alias("passage"), rank.alias("rank"))
            .where(F.col("rank") < passages).orderBy("rank", "lang", "passage").limit(2 * passages * len(counts)).collect())
    found: dict[str, list[str]] = {}
    for r in rows:
        found.setdefault(r["lang"], []).append(r["passage"])
    return tuple((lang, "\n".join(found[lang])) for lang in sorted(found))


def predict_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (replacing columns of these names).

    ``score`` is by what share the best language's entropy lies below the second's: 0 for a tie, 1 at most. Ties go to
    the first language by name. A text that is null or has no letter gets ``und`` and 0, as does every text when
    there are no samples; with a single language every other text gets 1. Texts are parsed whole.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = T.StructType([docs.schema[n] for n in names]).add("lang_pred", "string").add("score", T.ArrayType(T.DoubleType()))
    found = docs.select(*names, F.lit(None).cast("string").alias("lang_pred"), F.array(F.lit(float("inf")), F.lit(float("inf"))).alias("score"))
    for first in range(0, max(1, len(samples)), TOGETHER):
        if first:  # each group of languages is a stage of its own, so that no worker holds them all
            found = found.checkpoint()
        found = found.mapInArrow(_best_of(samples[first : first + TOGETHER], text_col), schema)
    least, second = F.col("score")[0], F.col("score")[1]
    score = F.when(F.col("lang_pred").isNull(), 0.0).otherwise(1 - least / second)
    return found.select(*names, F.coalesce("lang_pred", F.lit("und")).alias("lang_pred"), score.alias("score"))


def _best_of(samples: tuple[tuple[str, str], ...], text_col: str):
    """Update the best language and the two lowest entropies of each text, in ``lang_pred`` and ``score``."""

    @giving_back
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in in_parts(b, text_col)):
            if samples:
                text = part[text_col].fill_null("")
                known = np.asarray(pc.match_substring_regex(text, r"\p{L}").cast(pa.int8())).astype(bool)
                parser = kept(CrossParser, samples)
                own = parser.entropy(text)
                before = np.asarray(part["score"].flatten()).reshape(-1, 2)
                best = np.array(parser.languages, object)[own.argmin(axis=1)]
                lang = np.where(own.min(axis=1) < before[:, 0], best, np.array(part["lang_pred"].to_pylist(), object))
                lang[~known] = None
                two = np.sort(np.column_stack([before, own]), axis=1)[:, :2]
                score = pa.ListArray.from_arrays(pa.array(np.arange(len(two) + 1) * 2, pa.int32()), pa.array(two.ravel()))
                columns = {n: part[n] for n in part.schema.names}
                part = pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(lang, pa.string()), "score": score})
            yield part

    return compare


def held_out(id_col: str = "doc_id"):
    """True for the third of all documents that is never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = language_samples(docs.where(~held_out()))
    predicted = predict_language(docs.select("doc_id", "text"), samples)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
