"""Format conversations for training and read them back.

Turns are set off by control strings. Where a turn's own text holds such a string, a backslash goes in after its first
character, so no text can end its turn or open another. Backslashes already there are kept: one more is added, and
reading takes one away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmeter.llm.chat_template import Template

#: Control strings of this and other widespread chat formats.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_FIRST = {c[0] for c in CONTROL}
_ESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\", text) if any(first in text for first in _FIRST) else text


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text) if "\\" in text else text


@lru_cache(maxsize=4)
def _template(source: str) -> Template:
    return Template(source, {"escape": escape})


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans``, the (start, end) code points of what the model should write.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn`` (null first), then by role and text. Null roles and texts count as empty. A conversation becomes one row,
    as long as its turns together.
    """
    _template(template)  # a mistake in the template shows here, not in a task
    clean = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_template(template).render(turns=t.as_py()) for t in batch["turns"]]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "formatted": pa.array([f for f, _ in done], pa.string()), "loss_spans": spans})

    return grouped.mapInArrow(render, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, formatted string, loss_spans array<struct<start int, end int>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a conversation in the default format."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and tell what the result says: per conversation the number of its turns, a digest of
    them, the length and digest of the text under the loss mask, and the formatted length."""
    formatted = format_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                found = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                own = "".join(f"{role}\n{said}\n" for role, said in found)
                rows.append((len(found), hashlib.sha256(own.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"]} | dict(zip(names, map(list, zip(*rows)))) if rows else {"conv_id": batch["conv_id"]} | {
                n: pa.array([], pa.string() if "sha" in n else pa.int64()) for n in names})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
