"""Remove long word sequences that an earlier document already has.

Windows of k words are the edges of a de Bruijn graph. Every edge is looked up at the document
with the smallest id that has it; the edges a document shares with an earlier one compact into
maximal paths, which are runs of consecutive windows at known positions, and their words go.

Edges travel as packed arrays of 64-bit hashes, grouped by document. Each task first settles the
edges that meet within its own rows, so an edge that very many documents hold is asked for once
a task and not once a document. Answers return packed by document too. Texts and edges are dealt
over buckets of bounded size, each settled by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.llm.rows import carried, unpacked
from phreatic.llm.words import hash_words
from phreatic.sources.tables import table_path

WINDOW_WORDS = 13
#: Windows that a task settles together; bounds its memory.
WINDOWS_TOGETHER = 2_000_000
#: Bytes of text whose windows, or whose documents, share a bucket on average.
BUCKET_BYTES = 8_000_000

PACKED = "bucket int, settled boolean, owners binary, counts binary, edges binary"
_NAMES = ["bucket", "settled", "owners", "counts", "edges"]
_KINDS = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Start of each run of equal rows."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


def first_owners(edges: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (edge, owner) pairs by edge and owner, and the smallest owner of each one's edge."""
    order = np.lexsort((owners, edges))
    edges, owners = edges[order], owners[order]
    pairs = _runs(edges, owners) if len(edges) else np.empty(0, dtype=np.int64)
    edges, owners = edges[pairs], owners[pairs]
    starts = _runs(edges) if len(edges) else pairs
    return edges, owners, np.repeat(owners[starts], np.diff(np.append(starts, len(edges))))


def pack(buckets: np.ndarray, owners: np.ndarray, edges: np.ndarray, settled: bool) -> list[tuple]:
    """One row a bucket: its owners, how many edges each has, and the edges."""
    if not len(edges):
        return []
    order = np.lexsort((owners, buckets))
    buckets, owners, edges = buckets[order], owners[order], edges[order]
    groups = _runs(buckets, owners)
    counts = np.diff(np.append(groups, len(edges))).astype(np.int32)
    rows = []
    starts = _runs(buckets)
    for start, end in zip(starts, np.append(starts[1:], len(edges)), strict=True):
        low, high = np.searchsorted(groups, (start, end))
        own = owners[groups[low:high]]
        rows.append((int(buckets[start]), settled, own.tobytes(), counts[low:high].tobytes(), edges[start:end].tobytes()))
    return rows


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ``pack`` as an Arrow batch."""
    columns = zip(*rows, strict=True) if rows else [[]] * len(_KINDS)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, _KINDS, strict=True)], names=_NAMES)


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Edges and their owners."""
    if not rows.num_rows:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    owners, counts, edges = (
        np.concatenate([np.frombuffer(cell.as_buffer(), dtype=kind) for cell in rows.column(name)])
        for name, kind in (("owners", np.int64), ("counts", np.int32), ("edges", np.uint64))
    )
    return edges, np.repeat(owners, counts)


def bucket_count(documents: DataFrame) -> int:
    """Buckets for the texts of a table: one for each shuffle partition, or more to keep each small."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)


def shared_edges(documents: DataFrame, words: int, buckets: int) -> DataFrame:
    """Edges of each document that a document with a smaller id has too, packed by ``owner % buckets``."""

    def ask(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        edges, owners, first = first_owners(*map(np.concatenate, zip(*found, strict=True)))
        later = owners > first
        rows = pack((edges[~later] % np.uint64(buckets)).astype(np.int64), owners[~later], edges[~later], False)
        rows += pack(owners[later] % buckets, owners[later], edges[later], True)
        return packed_batch(rows)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for slice_words in hash_words(batch.column("text")):
                hashes, whole = slice_words.windows(words)
                found.append((hashes[whole], doc_ids[slice_words.first_row :][slice_words.owners()[whole]]))
                size += len(found[-1][0])
                if size >= WINDOWS_TOGETHER:
                    yield ask(found)
                    found, size = [], 0
        if found:
            yield ask(found)

    def settle(group: pa.Table) -> pa.Table:
        known = unpack(group.filter(group.column("settled")))
        edges, owners, first = first_owners(*unpack(group.filter(pc.invert(group.column("settled")))))
        later = owners > first
        edges, owners = np.concatenate([known[0], edges[later]]), np.concatenate([known[1], owners[later]])
        return pa.Table.from_batches([packed_batch(pack(owners % buckets, owners, edges, True))])

    rows = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(collect, PACKED).groupBy("bucket").applyInArrow(settle, PACKED)


def remove_repeats(documents: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``documents`` with ``text`` left without the words of repeated sequences.

    Adds n_words (before), and ``spans``, the removed runs of words as (start, end). Kept words
    are joined by one space. Windows are judged on the input, not on what is left. A row
    without a doc_id loses nothing and takes nothing from others; a NULL text becomes empty. A
    caller's column with the name of a result is kept, and the result gets an underscore.
    """
    buckets = bucket_count(documents)
    removed = shared_edges(documents, words, buckets)
    bucket = F.coalesce(F.pmod(F.col("doc_id").cast("long"), F.lit(buckets)), F.lit(0)).cast("int")
    rows = carried(documents, F.col("doc_id").cast("long").alias("doc_id"), "text", bucket.alias("row_bucket"))

    def cut(batch: pa.Table, answers: pa.Table) -> pa.Table:
        edges, owners = unpack(answers)
        order = np.argsort(owners, kind="stable")
        edges, owners = edges[order], owners[order]
        doc_ids, texts = batch.column("doc_id"), batch.column("text")
        known = pc.fill_null(doc_ids, 0).to_numpy()
        ends = np.where(doc_ids.is_valid(), np.searchsorted(owners, known, "right"), 0)
        starts = np.where(doc_ids.is_valid(), np.searchsorted(owners, known), 0)
        kept, counts, spans = [], [], []
        for row in range(batch.num_rows):
            found = (texts[row].as_py() or "").encode().split()
            counts.append(len(found))
            spans.append([])
            if ends[row] > starts[row]:
                column = pa.array([texts[row].as_py()], pa.string())
                hashes = np.concatenate([w.windows(words)[0] for w in hash_words(column)])
                repeated = np.flatnonzero(np.isin(hashes[: len(found) - words + 1], edges[starts[row] : ends[row]]))
                depth = np.zeros(len(found) + 1, dtype=np.int64)
                np.add.at(depth, repeated, 1)
                np.add.at(depth, repeated + words, -1)
                gone = np.cumsum(depth) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8))).tolist()
                spans[-1] = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)]
                found = list(compress(found, ~gone[:-1]))
            kept.append(b" ".join(found).decode())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(spans, kind)]
        return pa.table([batch.column("row"), *columns], names=["row", "text", "n_words", "spans"])

    added = T._parse_datatype_string("text string, n_words long, spans array<struct<start:int,end:int>>").fields
    schema = T.StructType([rows.schema["row"], *added])
    return unpacked(rows.groupBy("row_bucket").cogroup(removed.groupBy("bucket")).applyInArrow(cut, schema))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document: word counts and a digest of the kept words."""
    left = remove_repeats(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    lengths = F.transform("spans", lambda span: (span["end"] - span["start"]).cast("long"))
    removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length)
    return left.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
