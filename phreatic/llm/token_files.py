"""Token ids of a corpus in compressed files that tasks can decode independently.

All documents share one table of token frequencies. Documents are written in the order of
their ids, in blocks of about ``BLOCK_TOKENS`` tokens that hold whole documents. A block is coded
by itself (see ``entropy``), with checkpoints inside it and a checksum of its tokens. Blocks and
the table are rows of Parquet tables, so Spark commits the files and any storage it reaches can
hold them.

Folder layout: ``frequencies`` (token, frequency) and ``blocks`` (one row a block).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.llm.entropy import Coder, table
from phreatic.llm.rows import small_batches
from phreatic.llm.storage import written
from phreatic.llm.tokens import shared_encoder
from phreatic.session import shared_path
from phreatic.sources.tables import table_path

END_OF_TEXT = 2
BLOCK_TOKENS = 1 << 20

#: ``part`` numbers the runs of documents written by one task, ``first`` is the place of a block in its run.
BLOCKS = (
    "part int, first long, tokens long, doc_ids binary, missing_ids binary, lengths binary, "
    "words binary, begins binary, states binary, checksum long"
)
DOCUMENTS = "part int, first long, doc_id long, n_tokens long, ids binary"


def halves(ids: np.ndarray) -> bytes:
    """The low 16 bits of all ids, then the high ones: mostly zeros, which any codec removes."""
    return np.ascontiguousarray(ids, dtype="<u4").view("<u2").reshape(-1, 2).T.tobytes()


def joined(halved: list[bytes]) -> np.ndarray:
    """The ids of several documents from their ``halves``, one after the other."""
    parts = [np.frombuffer(own, dtype="<u2").reshape(2, -1).T for own in halved]
    return np.concatenate([np.empty((0, 2), dtype="<u2"), *parts]).reshape(-1).view("<u4")


def token_ids(documents: DataFrame, rank_file: str, end: int = END_OF_TEXT) -> DataFrame:
    """doc_id and ``halves`` of the ids, closed by ``end``, of every document; a NULL text is empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, mark = shared_encoder(rank_file), np.array([end], dtype="<u4").tobytes()
        for batch in small_batches(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [halves(np.frombuffer(ids + mark, dtype="<u4")) for ids in encoder.encode(texts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "halves"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, halves binary")


def token_counts(tokens: DataFrame) -> list[int]:
    """How often each token occurs, by its id: a list as long as the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in small_batches(batches, "halves"):
            found = np.bincount(joined(batch.column("halves").to_pylist()))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["token", "n"])

    found = tokens.select("halves").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n")).collect()
    counts = [0] * (1 + max((token for token, _ in found), default=-1))
    for token, n in found:
        counts[token] = n
    return counts


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write (doc_id, halves) as a new folder of coded files, in ascending doc_id order.

    Rows without a doc_id come first; rows that repeat one stay separate documents. Each row
    needs at least one token.
    """
    spark = tokens.sparkSession
    shares = table(token_counts(tokens))
    used = np.flatnonzero(shares)
    rows = list(zip(used.tolist(), shares[used].tolist(), strict=True))
    spark.createDataFrame(rows, "token int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(shares)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, first = Coder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        halved: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = joined(halved)
            coded = coder.encode(ids)
            row = {
                "part": part,
                "first": first,
                "tokens": size,
                "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], dtype="<i8").tobytes(),
                "missing_ids": np.packbits([doc_id is None for doc_id in doc_ids]).tobytes(),
                "lengths": np.array([len(own) // 4 for own in halved], dtype="<i8").tobytes(),
                "words": coded[0].astype("<u4").tobytes(),
                "begins": coded[1].astype("<i8").tobytes(),
                "states": coded[2].astype("<u8").tobytes(),
                "checksum": zlib.crc32(ids),
            }
            kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 6, pa.int64()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], names=[*row])

        for batch in small_batches(batches, "halves"):
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("halves").to_pylist(), strict=True):
                doc_ids.append(doc_id)
                halved.append(own)
                size += len(own) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size = first + size, 0
                    doc_ids.clear()
                    halved.clear()
        if halved:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "halves")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document below ``path``.

    ``start`` counts the tokens of all documents before it. A block that does not match its
    checksum stops the job.
    """
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    shares = np.zeros(1 + max((row.token for row in rows), default=-1), dtype=np.uint64)
    for row in rows:
        shares[row.token] = row.frequency
    shared = spark.sparkContext.broadcast(shares)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                coded = [np.frombuffer(block[n], dtype=k) for n, k in (("words", "<u4"), ("begins", "<i8"), ("states", "<u8"))]
                ids = coder.decode(block["tokens"], *coded).astype("<u4").tobytes()
                if zlib.crc32(ids) != block["checksum"]:
                    raise ValueError(f"damaged block at token {block['first']} of part {block['part']}")
                lengths = np.frombuffer(block["lengths"], dtype="<i8")
                ends = np.cumsum(lengths)
                missing = np.unpackbits(np.frombuffer(block["missing_ids"], dtype=np.uint8))[: len(lengths)].astype(bool)
                columns = [
                    pa.array(np.full(len(lengths), block["part"], dtype=np.int32)),
                    pa.array(block["first"] + ends - lengths),
                    pa.array(np.frombuffer(block["doc_ids"], dtype="<i8"), mask=missing),
                    pa.array(lengths),
                    pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]),
                ]
                yield pa.record_batch(columns, names=["part", "first", "doc_id", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row a part, so neither the window nor the broadcast grows with the texts.
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("total")).select("part", before.alias("before"))
    found = blocks.mapInArrow(decode, DOCUMENTS).join(F.broadcast(parts), "part")
    return found.select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens, read them back, and list where each document lies."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    path = shared_path(spark, "tokens", uuid4().hex)
    tokens = written(token_ids(spark.read.parquet(table_path(folder, "documents")), rank_file), "token_ids")
    write_tokens(tokens, path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
