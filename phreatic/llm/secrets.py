"""Secret scanning with a ledger of contents already scanned.

Every version of a file is addressed by the SHA-256 of its text. The ledger holds one row per
content and rule version, with the spans found. A run scans only contents that the ledger
lacks for the current rules, appends them, and joins the findings back to every path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.rows import carried, small_batches, unpacked
from phreatic.llm.spans import count_kind, span_text
from phreatic.session import fingerprint, shared_path
from phreatic.sources.tables import table_path

#: Kind, pattern, group that is measured, and its least length. Order breaks ties.
RULES = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
KINDS = [rule[0] for rule in RULES]
RULE_VERSION = fingerprint(RULES)
LEDGER = "blob string, rule_version string, spans array<struct<kind:string,start:int,end:int>>"

_PATTERNS = [(kind, re.compile(pattern, re.ASCII), group, least) for kind, pattern, group, least in RULES]
_HINT = re.compile(r"(?i)passw|secret|token|api_?key", re.ASCII)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, by start and then by kind."""
    found = []
    for kind, pattern, group, least in _PATTERNS:
        if kind == "assign" and not _HINT.search(text) or kind == "access" and "AKIA" not in text:
            continue
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), len(found), kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Scan rows of (blob, text) with the current rules, as ledger rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in small_batches(batches):
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            versions = pa.array([RULE_VERSION] * len(spans), pa.string())
            yield pa.record_batch(
                [batch.column("blob"), versions, pa.array(spans, kind)], names=["blob", "rule_version", "spans"]
            )

    return blobs.select("blob", "text").mapInArrow(scan, LEDGER)


def content_address(text: F.Column) -> F.Column:
    """Address of a text; NULL has that of the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_ledger(versions: DataFrame, path: str, ledger: str) -> DataFrame:
    """Scan the contents of ``versions`` that the ledger table lacks, and return its current rows.

    ``path`` is the column that names a file version, ``ledger`` a Parquet table, created on
    first use. One version stands for all with the same content, so each content is scanned
    once however many paths hold it. Appending is atomic per run, and a repeated row in the
    ledger, as two runs at once can leave, counts once.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    addressed = versions.select(F.col(path).alias("path"), "text", content_address(F.col("text")).alias("blob"))
    unseen = (
        addressed.groupBy("blob").agg(F.min("path").alias("path")).join(seen.select("blob"), "blob", "left_anti")
    ).select(F.col("blob").alias("unseen_blob"), F.col("path").alias("unseen_path"))
    chosen = addressed.join(
        unseen, (F.col("blob") == F.col("unseen_blob")) & F.col("path").eqNullSafe(F.col("unseen_path")), "left_semi"
    )
    scan_blobs(chosen).write.mode("append").parquet(ledger)
    current = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    return current.groupBy("blob").agg(F.first("spans").alias("spans"))


def secret_findings(versions: DataFrame, path: str, ledger: str) -> DataFrame:
    """Every row of ``versions`` without its text, with its blob and the spans found in it.

    A caller's column called ``blob`` or ``spans`` is kept, and the result gets an underscore.
    """
    findings = update_ledger(versions, path, ledger)
    rows = carried(versions, content_address(F.col("text")).alias("blob"))
    return unpacked(rows.join(findings, "blob", "left"))


def redact_secrets(documents: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mark``; rows without one are unchanged. ``n_chars`` follows the text."""
    found = update_ledger(documents, "doc_id", ledger).where(F.size("spans") > 0)
    rows = carried(documents, "text", content_address(F.col("text")).alias("blob"))
    joined = rows.join(found, "blob", "left").select("row", "text", "spans")
    schema = joined.drop("spans").schema

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = []
            for text, spans in zip(
                batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True
            ):
                parts, done = [], 0
                for span in spans or []:
                    if span["start"] >= done:
                        parts += [text[done : span["start"]], mark]
                    done = max(done, span["end"])
                texts.append("".join([*parts, text[done:]]) if parts else text)
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    clean = unpacked(joined.mapInArrow(redact, schema)).select(documents.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in clean.columns else clean


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, the spans and their digest."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = secret_findings(documents, "doc_id", shared_path(spark, "secrets", uuid4().hex))
    counts = [count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS]
    spans = span_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
