"""Draw the documents whose wording is closest to a target collection, by importance resampling.

1. A regular expression splits each text, its ASCII letters in lower case, into words and their
   offsets. A feature is a run of words: the text between the start of its first and the end of
   its last word. Features fall into buckets by their CRC-32.
2. All documents and all target texts are counted by bucket. A bucket's gain is the log ratio of
   its shares in the two collections, each bucket counted once more than it occurs.
3. A document's weight is the mean gain of its features. Seeded Gumbel noise is added, and the
   documents with the highest sums are a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from phreatic.llm.order import running_total
from phreatic.llm.rows import carried, small_batches, unpacked
from phreatic.llm.storage import written
from phreatic.sources.tables import table_path

#: ASCII characters other than digits and lower-case letters.
SEPARATOR = r"[\x00-/:-`{-\x7f]"
#: Characters split into words together; bounds memory for very long texts.
PART_CHARACTERS = 200_000
#: Features whose bucket a process remembers before it starts afresh.
KNOWN_FEATURES = 100_000
#: Gains are whole thousandths, so sums do not depend on their order.
SCALE = 1000

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SEPARATOR = re.compile(SEPARATOR)


@dataclass(frozen=True)
class Draw:
    """Longest run of words, buckets (65,536 at most), words a drawn document needs, per cent drawn, seed."""

    longest_run: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def word_offsets(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """The lowered text in parts cut between words, each with the start and end of its words."""
    splitter = Split(Regex(SEPARATOR + "+"), "removed")
    text, start = text.translate(_LOWER), 0
    while start < len(text):
        gap = _SEPARATOR.search(text, start + PART_CHARACTERS)
        end = gap.start() if gap else len(text)
        part = text[start:end]
        yield part, [offsets for _, offsets in splitter.pre_tokenize_str(part)]
        start = end


def text_features(text: str, longest_run: int = 1) -> Iterator[list[str]]:
    """The features of a text, part by part; the first list of each part holds its single words.

    Runs that cross a cut belong to the later part.
    """
    last: list[str] = []
    for part, offsets in word_offsets(text):
        yield [part[start:end] for start, end in offsets]
        if longest_run > 1:
            # Put the last words before the cut in front, and one space between all words.
            words = [*last, *(part[start:end] for start, end in offsets)]
            ends = np.cumsum([len(word) + 1 for word in words]).tolist()
            starts, joined = [0, *ends], " ".join(words)
            for size in range(2, longest_run + 1):
                new = range(max(0, len(last) - size + 1), len(words) - size + 1)
                yield [joined[starts[i] : ends[i + size - 1] - 1] for i in new]
            last = words[-(longest_run - 1) :]


class _Buckets(dict):
    """Bucket of each feature, computed when first asked for."""

    def __init__(self, count: int) -> None:
        super().__init__()
        self._count = count

    def __missing__(self, feature: str) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        self[feature] = found = zlib.crc32(feature.encode()) % self._count
        return found


def bucket_lists(documents: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """``row`` of each document with n_words, n_features and its features' buckets (16-bit, packed)."""
    if not 0 < draw.buckets <= 1 << 16:
        raise ValueError("there can be 1 to 65536 buckets")
    rows = carried(documents, "text")
    added = "n_words long, n_features long, buckets binary"
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(added).fields])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(draw.buckets)
        for batch in small_batches(batches):
            words, found = [], []
            for text in batch.column("text").to_pylist():
                lists = [
                    np.array([known[feature] for feature in features], dtype="<u2")
                    for features in text_features(text or "", draw.longest_run)
                ]
                words.append(sum(map(len, lists[:: draw.longest_run])))
                found.append(b"".join(buckets.tobytes() for buckets in lists))
            counts = pa.array([len(buckets) // 2 for buckets in found], pa.int64())
            columns = [batch.column("row"), pa.array(words, pa.int64()), counts, pa.array(found, pa.binary())]
            yield pa.record_batch(columns, names=schema.names)

    return rows.mapInArrow(look_up, schema)


def bucket_counts(lists: DataFrame, buckets: int) -> list[int]:
    """Features of all rows in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in small_batches(batches, "buckets"):
            found = np.frombuffer(b"".join(batch.column("buckets").to_pylist()), dtype="<u2")
            total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in lists.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """How much likelier each bucket is in the target, as the floor of a thousand times the log ratio."""
    all_source, all_target = sum(source) + len(source), sum(target) + len(target)
    return [
        math.floor(SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target)))
        for s, t in zip(source, target, strict=True)
    ]


def weigh(lists: DataFrame, gains: list[int]) -> DataFrame:
    """Add ``weight``, the floored mean of the gains of a row's features, or 0 without any."""
    shared = lists.sparkSession.sparkContext.broadcast(np.array(gains, dtype=np.int64))
    kept = [name for name in lists.columns if name != "buckets"]
    schema = T.StructType([*(lists.schema[name] for name in kept), T.StructField("weight", T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "buckets"):
            found = shared.value[np.frombuffer(b"".join(batch.column("buckets").to_pylist()), dtype="<u2")]
            counts = batch.column("n_features").to_numpy()
            sums, ends = np.concatenate([[0], np.cumsum(found)]), np.cumsum(counts)
            weights = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
            yield pa.record_batch([*map(batch.column, kept), pa.array(weights)], names=schema.names)

    return lists.mapInArrow(add, schema)


def resampled(documents: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Every row of ``documents`` without its text, with its weight, its score and its rank if drawn.

    Adds n_words, n_features, weight, score and rank (from 1, by falling score and then rising
    doc_id; NULL if not drawn). A NULL text has no features. Rows without a doc_id get no score and
    do not take part in the draw; rows that repeat one take part each. A caller's column with the
    name of a result is kept, and the result gets an underscore after its name.
    """
    lists = written(bucket_lists(documents, draw), "bucket_lists")
    gains = bucket_gains(
        bucket_counts(lists, draw.buckets), bucket_counts(bucket_lists(target.select("text"), draw), draw.buckets)
    )
    doc_id = F.col("row.doc_id")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{draw.seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    scored = weigh(lists, gains).withColumn("score", F.col("weight") + noise)
    takes_part = doc_id.isNotNull() & (F.col("n_words") >= draw.least_words)
    scored = scored.withColumn("candidate", takes_part.cast("long"))
    order = [F.col("candidate").desc(), F.col("score").desc(), doc_id]
    ranked = running_total(scored, order, "candidate", "before")
    drawn = (ranked.agg(F.sum("candidate")).first()[0] or 0) * draw.percent // 100
    rank = F.when((F.col("candidate") == 1) & (F.col("before") < drawn), F.col("before") + 1)
    return unpacked(ranked.withColumn("rank", rank).drop("candidate", "before"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark's wording."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = resampled(documents, spark.read.parquet(table_path(folder, "benchmark")))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
