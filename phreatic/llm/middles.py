"""Rearrange documents so that a model learns to fill in their middle.

A document is a piece table: descriptors (buffer, start, end) over two buffers that never
change, its text and the three marks. Cutting splits a descriptor in two, an arrangement is a
permutation of descriptors, and undoing the permutation restores the text. Digests and texts
are streamed from the descriptors; no step edits a string.

In prefix-suffix-middle form (``psm``) a text reads ``<P>prefix<S>suffix<M>middle``, in
suffix-prefix-middle form (``spm``) ``<S>suffix<P>prefix<M>middle``. Both cuts and the form
follow from a hash of the document's id, so they are the same in every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.llm.rows import carried, small_batches, unpacked
from phreatic.sources.tables import table_path

MARKS = ("<P>", "<S>", "<M>")
TEXT, MARK = 0, 1
#: Order of the pieces prefix, middle, suffix and the marks P, S, M (0 to 5) in each form.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

Piece = tuple[int, int, int]

_MARK_BUFFER = "".join(MARKS)
_MARK_PIECES = [(MARK, 3 * i, 3 * i + 3) for i in range(len(MARKS))]
_HASHED_CHARACTERS = 1_000_000
_DETAILS = "text string, form string, n long, prefix_chars long, middle_chars long, output_sha256 string"


@dataclass(frozen=True)
class Shares:
    """Per cent of documents rearranged at all, and of those the per cent in ``spm`` form."""

    seed: int = 1
    rearranged: int = 90
    suffix_first: int = 20


def cut(pieces: Sequence[Piece], at: int) -> list[Piece]:
    """Split the first piece that reaches position ``at``; either half can be empty."""
    before = 0
    for i, (buffer, start, end) in enumerate(pieces):
        if before + end - start >= at:
            middle = start + at - before
            return [*pieces[:i], (buffer, start, middle), (buffer, middle, end), *pieces[i + 1 :]]
        before += end - start
    raise ValueError(f"position {at} lies behind the last piece")


def arrange(pieces: Sequence[Piece], order: Sequence[int]) -> list[Piece]:
    """The pieces in another order."""
    return [pieces[i] for i in order]


def disarrange(pieces: Sequence[Piece], order: Sequence[int]) -> list[Piece]:
    """Undo ``arrange``."""
    return [piece for _, piece in sorted(zip(order, pieces, strict=True), key=lambda pair: pair[0])]


def stream(pieces: Sequence[Piece], text: str) -> Iterator[str]:
    """The characters behind the pieces, in parts of bounded length."""
    for buffer, start, end in pieces:
        source = _MARK_BUFFER if buffer == MARK else text
        for first in range(start, end, _HASHED_CHARACTERS):
            yield source[first : min(end, first + _HASHED_CHARACTERS)]


def digest(pieces: Sequence[Piece], text: str) -> str:
    """SHA-256 of what the pieces spell in UTF-8."""
    found = hashlib.sha256()
    for part in stream(pieces, text):
        found.update(part.encode())
    return found.hexdigest()


def rearrange(text: str, doc_id: int | None, shares: Shares) -> tuple[str, list[Piece]]:
    """Form and pieces of one document; without an id, words or room for marks it stays plain."""
    whole = [(TEXT, 0, len(text))]
    if not text or doc_id is None or any(mark in text for mark in MARKS):
        return "plain", whole
    found = hashlib.sha256(f"{shares.seed}:{doc_id}".encode()).hexdigest()
    first, second, form, order = (int(found[i : i + 8], 16) for i in range(0, 32, 8))
    if form % 100 >= shares.rearranged:
        return "plain", whole
    places = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    pieces = cut(cut(whole, places[0]), places[1])
    name = "spm" if order % 100 < shares.suffix_first else "psm"
    return name, arrange([*pieces, *_MARK_PIECES], ORDERS[name])


def restore(output: str, form: str) -> list[Piece]:
    """Pieces of a rearranged text that spell the text it was made from."""
    pieces = [(TEXT, 0, len(output))]
    if form == "plain":
        return pieces
    order, at = ORDERS[form], 0
    for mark in order[::2]:
        at = output.index(MARKS[mark - 3], at)
        if at:
            pieces = cut(pieces, at)
        at += len(MARKS[mark - 3])
        pieces = cut(pieces, at)
    return disarrange(pieces, order)[:3]


def fill_in_middle(documents: DataFrame, shares: Shares = Shares()) -> DataFrame:
    """Every row of ``documents`` with its text rearranged, and how that was done.

    Adds form, n (code points), prefix_chars and middle_chars (NULL in ``plain`` form) and
    output_sha256. A text stays ``plain`` if it is empty or NULL (then it becomes empty), has no
    doc_id or contains a mark. Rows that repeat a doc_id are cut alike. A caller's column with
    the name of a result is kept, and the result gets an underscore after its name.
    """
    row = carried(documents, "doc_id", "text")
    schema = T.StructType([row.schema["row"], *T._parse_datatype_string(_DETAILS).fields])

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = text or ""
                form, pieces = rearrange(text, doc_id, shares)
                sizes = {i: end - start for i, (_, start, end) in zip(ORDERS.get(form, ()), pieces, strict=False)}
                joined = "".join(stream(pieces, text))
                found.append((joined, form, len(text), sizes.get(0), sizes.get(1), digest(pieces, text)))
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.record_batch([batch.column("row"), *columns], names=schema.names)

    return unpacked(row.mapInArrow(turn, schema))


def restore_texts(rearranged: DataFrame, form: str = "form") -> DataFrame:
    """Every row with the text it had before ``fill_in_middle``, rebuilt from text and form alone."""
    row = carried(rearranged, F.col(form).alias("form"), "text")
    schema = T.StructType([row.schema["row"], T.StructField("text", T.StringType())])

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [
                "".join(stream(restore(text, name), text))
                for text, name in zip(batch.column("text").to_pylist(), batch.column("form").to_pylist(), strict=True)
            ]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], names=schema.names)

    return unpacked(row.mapInArrow(back, schema))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document, and the digest of the text restored from them."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    restored = restore_texts(fill_in_middle(documents))
    details = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return restored.select(*details, F.sha2("text", 256).alias("restored_sha256"))
