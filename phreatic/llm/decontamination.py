"""Find benchmark items that documents contain, exactly or with small changes.

1. Every five-word shingle of every document is looked up among those of the benchmark. A hit
   says where in the text the item would begin; the window there has the item's size. A
   window without a hit shares no shingle with the item and cannot be similar to it.
2. Windows and items get 64-bit SimHash fingerprints. Pairs within the radius agree in at
   least one of ``radius + 1`` blocks of bits, so the block test loses none of them.
3. Pairs that are left are compared exactly, by the Jaccard similarity of their shingles. They
   are compared again with shingles that several items share counting half, so that an item
   is also found by the part that is its own; the larger similarity counts.

Everything runs as Spark SQL expressions. Words are compared in lower case without ASCII
punctuation. Texts and items of fewer than five words have no shingle and never match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.storage import written
from phreatic.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Fingerprints of pairs at the least similarity differ in 11 bits on average and in 23 or more once in 10,000.
RADIUS = 23
COMMON_WEIGHT = 0.5
#: Benchmark shingles sent whole to every task, some 30 MB at most. More are joined by shuffling.
BROADCAST_SHINGLES = 1_000_000

_SEPARATORS = string.punctuation + "\t\n\r\x0b\x0c"


def shingle_hashes(text: Column) -> Column:
    """Hash of the five words from each word on, in order. NULL and short texts have none."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS, " " * len(_SEPARATORS))
    words = F.array_remove(F.split(plain, " "), "")

    def windows(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - SHINGLE_WORDS)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(found) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<long>"))

    # Binding the words to a variable splits each text once.
    return F.get(F.transform(F.array(words), windows), F.lit(0))


def fingerprint(hashes: Column) -> Column:
    """SimHash: each of the 64 bits is the one that most hashes have."""

    def bit(place: Column) -> Column:
        ones = F.aggregate(
            hashes, F.lit(0), lambda total, h: total + F.call_function("shiftright", h, place).bitwiseAND(F.lit(1)).cast("int")
        )
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(
            F.lit(0).cast("long")
        )

    places = F.sequence(F.lit(0), F.lit(63))
    return F.aggregate(F.transform(places, bit), F.lit(0).cast("long"), lambda total, b: total.bitwiseOR(b))


def share_a_block(left: Column, right: Column, radius: int = RADIUS) -> Column:
    """Whether two fingerprints agree in one of ``radius + 1`` blocks."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    differing = left.bitwiseXOR(right)
    masks = [((1 << end) - (1 << start)) for start, end in zip(edges, edges[1:], strict=False)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.exists(F.array(*map(F.lit, signed)), lambda mask: differing.bitwiseAND(mask) == 0)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """One row per item with its shingles in order, split into rare and common ones, and its fingerprint."""
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", shingle_hashes(F.col("text")).alias("hashes"))
    items = items.where(F.size("hashes") > 0).dropDuplicates()
    common = (
        items.select("item_id", F.explode(F.array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .agg(F.collect_set("item_id").alias("owners"))
        .where(F.size("owners") > 1)
        .select("hash", F.explode("owners").alias("item_id"))
        .groupBy("item_id")
        .agg(F.collect_list("hash").alias("common"))
    )
    shared = F.coalesce("common", F.array().cast("array<long>"))
    return items.join(common, "item_id", "left").select(
        "item_id",
        "hashes",
        F.array_except("hashes", shared).alias("rare"),
        F.array_intersect("hashes", shared).alias("common"),
        fingerprint(F.col("hashes")).alias("item_print"),
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, first word and similarity of the best window of every leaked item.

    Documents without a leak have no row, and a leak counts once for rows that repeat a doc_id.
    """
    items = written(benchmark_items(benchmark), "benchmark_items")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("content"))
    shingles = items.select(
        F.posexplode("hashes").alias("place", "hash"), "item_id", F.size("hashes").alias("width")
    )
    if shingles.count() <= BROADCAST_SHINGLES:
        shingles = F.broadcast(shingles)
    windows = written(
        texts.select("content", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "hash"))
        .join(shingles, "hash")
        .select("content", "item_id", "width", (F.col("at") - F.col("place")).alias("start"))
        .distinct()
        .groupBy("content")
        .agg(F.collect_list(F.struct("item_id", "width", "start")).alias("windows")),
        "leak_windows",
    )
    found = (
        texts.join(windows, "content")
        .select("doc_id", shingle_hashes(F.col("text")).alias("text_hashes"), "windows")
        .select("doc_id", "text_hashes", F.explode("windows").alias("window"))
        .select(
            "doc_id",
            "window.item_id",
            "window.start",
            F.slice(
                "text_hashes",
                F.greatest(F.col("window.start"), F.lit(0)) + 1,
                F.col("window.width") + F.least(F.col("window.start"), F.lit(0)),
            ).alias("window_hashes"),
        )
        .withColumn("window_print", fingerprint(F.col("window_hashes")))
        .join(items, "item_id")
    )
    near = found.where(
        share_a_block(F.col("window_print"), F.col("item_print"))
        & (F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    )
    shared_rare = F.size(F.array_intersect("window_hashes", "rare"))
    shared_common = F.size(F.array_intersect("window_hashes", "common"))
    both = shared_rare + COMMON_WEIGHT * shared_common
    window_weight = F.size(F.array_distinct("window_hashes")) - (1 - COMMON_WEIGHT) * shared_common
    item_weight = F.size("rare") + COMMON_WEIGHT * F.size("common")
    weighted = both / (window_weight + item_weight - both)
    shared = shared_rare + shared_common
    plain = shared / (F.size(F.array_distinct("window_hashes")) + F.size("rare") + F.size("common") - shared)
    scored = near.select("doc_id", "item_id", "start", F.greatest(plain, weighted).alias("similarity"))
    return (
        scored.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.similarity")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item."""
    leaked = written(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaked_documents")
    leaked = leaked.withColumnRenamed("doc_id", "leaked_id")
    return documents.join(leaked, documents["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item it contains."""
    return find_leaks(
        spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark"))
    )
