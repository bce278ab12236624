"""Pack tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are placed from long to short, each into the open sequence that has
room in every dimension and suits it best: the one with the smallest weighted norm of what
would stay free, or the largest weighted dot product of free room and demand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.llm.rows import small_batches
from phreatic.llm.storage import written
from phreatic.llm.tokens import shared_encoder
from phreatic.sources.tables import table_path

END_OF_DOCUMENT = 0
#: Pieces and tokens that one task packs together; at most one sequence a task stays half empty.
PIECES_PER_TASK = 20_000
TOKENS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, the weight of each dimension, and how a sequence is chosen."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choose: str = "norm"


def token_pieces(documents: DataFrame, rank_file: str, longest: int) -> DataFrame:
    """Cut each document's ids, ended by id 0, into pieces of at most ``longest`` tokens.

    Returns doc_id, piece, start, length and ids (little-endian 32-bit). Only the first piece
    of a document can be shorter than ``longest``. A NULL or empty text is one piece holding
    the end mark. Repeated rows are separate documents.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(rank_file)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in small_batches(batches):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % longest or longest, total + 1, longest)]
                rows += [
                    (doc_id, i, a, b - a, ids[4 * a : 4 * b])
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            names = ["doc_id", "piece", "start", "length", "ids"]
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length must fit an empty sequence."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / limits
    if len(lengths) and demands.max() > 1:
        raise ValueError("a piece is larger than an empty sequence")
    weights = np.array(capacity.weights)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room, numbers, used = np.empty((3, 1024)), np.empty(1024, dtype=np.int64), np.empty(1024, dtype=np.int64)
    opened = count = 0
    least = demands.min(axis=0) if len(lengths) else None
    for i in np.argsort(-lengths, kind="stable"):
        demand = demands[i]
        left = room[:, :count] - demand[:, None]
        fits = left.min(axis=0) >= -1e-12 if count else np.empty(0, dtype=bool)
        if fits.any():
            score = weights @ left**2 if capacity.choose == "norm" else -((weights * demand) @ room[:, :count])
            at = int(np.where(fits, score, np.inf).argmin())
        else:
            if count == room.shape[1]:
                room = np.concatenate([room, np.empty_like(room)], axis=1)
                numbers, used = np.concatenate([numbers, numbers]), np.concatenate([used, used])
            at, count = count, count + 1
            room[:, at], numbers[at], used[at] = 1.0, opened, 0
            opened += 1
        sequence[i], offset[i] = numbers[at], used[at]
        room[:, at] -= demand
        used[at] += lengths[i]
        if (room[:, at] < least - 1e-12).any():  # no piece fits any more: close it
            count -= 1
            room[:, at], numbers[at], used[at] = room[:, count], numbers[count], used[count]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` column, keeping every other column.

    Rows are dealt evenly over tasks of about ``PIECES_PER_TASK`` pieces or ``TOKENS_PER_TASK`` tokens,
    and each task fills its own sequences. An empty table stays empty.
    """
    pieces = written(pieces, "pieces")
    count, tokens = pieces.agg(F.count("*"), F.sum("length")).first()
    tasks = max(count // PIECES_PER_TASK, (tokens or 0) // TOKENS_PER_TASK) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    schema = T.StructType([*pieces.schema.fields, *T._parse_datatype_string("sequence_id long, offset long").fields])
    return pieces.repartition(tasks).mapInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's pieces lie in sequences of 2048 tokens, with a checksum of their ids."""
    return pack_rows(spark.read.parquet(table_path(folder, "documents")), keep_ids=False)


def pack_rows(documents: DataFrame, capacity: Capacity = Capacity(), keep_ids: bool = True) -> DataFrame:
    """Tokenize and pack documents; rows hold the CRC-32 of their ids, and the ids if wanted.

    The ids of a sequence, joined by ``offset``, are ready for training.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(documents, rank_file, capacity.tokens).withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces if keep_ids else pieces.drop("ids"), capacity)
