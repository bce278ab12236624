"""From raw documents to packed training sequences.

Each stage gets what the one before it kept and hands on documents with the same columns; the
last returns the packed pieces. Run it with ``run(spark, folder)``, where the folder holds
``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from phreatic.llm.decontamination import without_leaks
from phreatic.llm.near_copies import one_of_each_group
from phreatic.llm.packing import pack_rows
from phreatic.llm.quality import good_documents
from phreatic.llm.secrets import redact_secrets
from phreatic.session import shared_path
from phreatic.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs, shared_path(spark, "secrets", uuid4().hex))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_rows(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written as Parquet and read again."""
    root = shared_path(spark, "corpus", uuid4().hex)
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
