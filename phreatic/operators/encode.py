"""Label codes, first-appearance codes and one-hot indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.schema import KEY

#: Keys whose first appearances one task numbers together.
KEYS_PER_RANGE = 1_000_000


def vocabulary(df: DataFrame, column: str) -> list[str]:
    """Distinct present values in code-point order, for columns that hold categories."""
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull()).distinct()
    return sorted(r["v"] for r in values.collect())


def code_of(column: Column, labels: list[str]) -> Column:
    """Code 0..k-1 of each label in the given order; -1 for missing or unknown labels."""
    if not labels:
        return F.lit(-1)
    mapping = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, column), F.lit(-1)).cast("int")


def label_of(code: Column, labels: list[str]) -> Column:
    """Label of a code, NULL for codes out of range."""
    mapping = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(i), F.lit(v))])
    return F.try_element_at(mapping, code.cast("int"))


def label_mapping(spark: SparkSession, labels: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(labels)), "label_code int, label string")


def factorize(df: DataFrame, column: str, key: str = KEY, name: str = "code") -> DataFrame:
    """Codes 0, 1, ... in order of each value's first key; -1 where missing.

    Distinct values are numbered within ranges of ``KEYS_PER_RANGE`` integer keys, and each range
    starts where the one before it ends, so no task sorts all values.
    """
    firsts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(key).alias("_first"))
        .withColumn("_range", F.floor(F.col("_first") / KEYS_PER_RANGE))
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = firsts.groupBy("_range").agg(F.count("*").alias("_n"))
    starts = starts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_first"))
    numbered = firsts.withColumn("_place", place).join(starts, "_range")
    codes = numbered.select(column, (F.col("_start") + F.col("_place") - 1).alias(name))
    joined = df.select(key, column).join(codes, column, "left")
    return joined.select(key, F.coalesce(F.col(name), F.lit(-1)).cast("long").alias(name))


def one_hot_long(df: DataFrame, column: str, labels: list[str], key: str = KEY) -> DataFrame:
    """One row per key and vocabulary value with indicator 1 where the row holds it."""
    vocab = F.array(*[F.lit(v) for v in labels])
    return df.select(key, F.col(column).alias("_v"), F.explode(vocab).alias("category")).select(
        key, "category", F.coalesce((F.col("_v") == F.col("category")).cast("int"), F.lit(0)).alias("indicator")
    )
