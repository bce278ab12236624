"""Conversations rendered through a chat template, with a loss mask, and read back.

Control strings inside roles and texts get a backslash before them, one more than they
already had, so that only the template can write a real one and the originals can be
restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.templates import compile_template

CONTROL_STRINGS = ["<|turn|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"]
TEMPLATE = (
    "{% for m in messages %}{{ '<|turn|>' + (m.role | line | escape) + '\\n' }}"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}\n<|end|>\n{% endfor %}"
)

_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
_PLAIN = re.compile(rf"(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"\\(\\*)({_CONTROL})")
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)\n<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every control string and the backslashes it already has."""
    return _PLAIN.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def one_line(text: str) -> str:
    """Write backslashes and line feeds as two characters each."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def _lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "line": one_line, "trim": str.strip}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation rendered with ``TEMPLATE``."""
    return [(_lines(unescape(role)), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted text, and the spans under the loss mask.

    Turns are ordered by number, then role and text; repeated rows are separate turns. A NULL
    role or text is empty, and turns without a conversation id form one conversation.
    """
    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(rows)).alias("messages"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, FILTERS)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            done = [write({"messages": messages}) for messages in batch.column("messages").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in done]
            columns = [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), pa.array(spans, kind)]
            yield pa.record_batch(columns, names=["conv_id", "formatted", "loss_spans"])

    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    return grouped.mapInArrow(render, f"{key}, formatted string, loss_spans array<struct<start:int,end:int>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read the output back, and return digests of what it says."""
    formatted = format_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            rows = []
            for text, spans in zip(
                batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True
            ):
                said = read_turns(text)
                loss = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                whole = "".join(f"{role}\n{words}\n" for role, words in said)
                rows.append((len(said), _sha256(whole), len(loss), _sha256(loss), len(text)))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds[1:], strict=True)]
            if rows:
                yield pa.record_batch([batch.column("conv_id"), *columns], names=names)

    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    counts = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, f"{key}, {counts}")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
