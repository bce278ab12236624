"""Exact, reproducible sampling, shuffling, splitting and fold assignment.

Rows are ordered by a seeded 64-bit hash of the key (ties by the key), so results do not
depend on partitioning. Nothing sorts the whole table in one task:

* the k-th smallest row is found from hash-prefix histograms (at most 65,536 buckets per
  pass), narrowing to one small bucket that is sorted on the driver;
* positions come from per-bucket row numbers plus bucket offsets, with the bucket count
  chosen so each bucket holds about ``ROWS_PER_BUCKET`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.schema import KEY

ROWS_PER_BUCKET = 200_000
COLLECT_LIMIT = 200_000
HASH = "_hash"


def seeded_hash(key: Column, seed: int, purpose: str) -> Column:
    """Signed 64-bit hash of (seed, purpose, key); the purpose keeps uses independent."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), key)


def kth_smallest(df: DataFrame, k: int, hash_col: str = HASH, key: str = KEY) -> tuple[int, int] | None:
    """The k-th smallest (hash, key) pair, 1-based; None when k is 0 or exceeds the rows."""
    if k <= 0:
        return None
    cond = F.lit(True)
    below = 0
    found = False
    for bits in (16, 32, 48):
        bucket = F.shiftright(F.col(hash_col), 64 - bits)
        hist = df.filter(cond).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
        cum = below
        chosen = None
        for row in sorted(hist, key=lambda r: r["b"]):
            if cum + row["n"] >= k:
                chosen = row
                break
            cum += row["n"]
        if chosen is None:
            return None
        below = cum
        cond = cond & (bucket == F.lit(chosen["b"]))
        found = True
        if chosen["n"] <= COLLECT_LIMIT:
            break
    assert found
    rows = sorted((r[0], r[1]) for r in df.filter(cond).select(hash_col, key).collect())
    return rows[k - below - 1]


def at_or_below(cutoff: tuple[int, int] | None, hash_col: str = HASH, key: str = KEY) -> Column:
    """True for rows whose (hash, key) is at or below the cutoff."""
    if cutoff is None:
        return F.lit(False)
    h, r = cutoff
    return (F.col(hash_col) < F.lit(h)) | ((F.col(hash_col) == F.lit(h)) & (F.col(key) <= F.lit(r)))


def smallest_k(df: DataFrame, k: int, seed: int, purpose: str, key: str = KEY) -> Column:
    """Boolean column: the row is among the k with the smallest seeded hash.

    ``df`` must already carry the hash in column ``_hash``.
    """
    n = df.count()
    if k >= n:
        return F.lit(True)
    return at_or_below(kth_smallest(df, k, HASH, key), HASH, key)


def with_hash(df: DataFrame, seed: int, purpose: str, key: str = KEY) -> DataFrame:
    return df.withColumn(HASH, seeded_hash(F.col(key), seed, purpose))


def sample_exact(df: DataFrame, n: int, seed: int, key: str = KEY, keys: DataFrame | None = None) -> DataFrame:
    """Exactly min(n, rows) distinct rows, each equally likely, reproducible from the seed.

    ``keys`` may hold the same keys in a narrower table, from which the sample is then chosen,
    so the wide rows are read once.
    """
    chosen = smallest_k(with_hash(df if keys is None else keys, seed, "sample", key), n, seed, "sample", key)
    return with_hash(df, seed, "sample", key).filter(chosen).drop(HASH)


def split_column(df: DataFrame, share: float, seed: int, key: str = KEY) -> DataFrame:
    """Adds ``split``: 'validation' for exactly ceil(share * rows) rows, else 'train'."""
    hashed = with_hash(df, seed, "split", key)
    n = hashed.count()
    k = math.ceil(share * n - 1e-9)
    held = at_or_below(kth_smallest(hashed, k, HASH, key), HASH, key) if k < n else F.lit(True)
    return hashed.withColumn("split", F.when(held, "validation").otherwise("train")).drop(HASH)


def hash_positions(
    df: DataFrame, seed: int, purpose: str, group_cols: Sequence[str] = (), key: str = KEY, name: str = "position"
) -> DataFrame:
    """Adds 0-based positions in (hash, key) order within each group.

    Rows are split into hash-prefix buckets; a window numbers rows inside a bucket, and a
    small table of bucket counts gives each bucket's offset. A hot group is spread over
    many buckets, so no task holds more than about ``ROWS_PER_BUCKET`` rows.
    """
    groups = list(group_cols)
    hashed = with_hash(df, seed, purpose, key)
    n = hashed.count()
    bits = math.ceil(math.log2(max(1, n / ROWS_PER_BUCKET)))
    bucketed = hashed.withColumn("_bucket", F.shiftright(F.col(HASH), 64 - bits) if bits else F.lit(0).cast("long"))
    counts = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (group, bucket), so this window sees one row for about ROWS_PER_BUCKET.
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*groups, "_bucket").orderBy(HASH, key)
    numbered = bucketed.withColumn("_rn", F.row_number().over(inner))
    joined = numbered.join(offsets, on=[*groups, "_bucket"], how="inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("long")).drop(
        HASH, "_bucket", "_rn", "_offset"
    )


def shuffle_positions(df: DataFrame, seed: int, key: str = KEY) -> DataFrame:
    """Seeded random order numbered 0..n-1."""
    return hash_positions(df, seed, "shuffle", (), key)


def stratified_folds(df: DataFrame, label: str, folds: int, seed: int, key: str = KEY) -> DataFrame:
    """Adds ``fold``: within each class, position modulo the fold count, so per class the
    fold sizes differ by at most one."""
    pos = hash_positions(df, seed, "folds", [label], key, name="_pos")
    return pos.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_pos")
