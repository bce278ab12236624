"""Column profiles from small mergeable sketches, so that data already read is never read again.

Each group of rows, such as a delivery file, leaves one row a column: exact counts and extremes, a
HyperLogLog sketch of the distinct values and a KLL sketch of the order of numbers. The rows of any set
of groups merge into one profile. Distinct values are off by about 1.6% (one standard deviation), and a
quantile's rank by less than 2%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.schema import numeric_columns

#: Ranks of the reported quantiles.
QUARTILES = {"first_quartile": 0.25, "median": 0.5, "third_quartile": 0.75}


def column_sketches(rows: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """One row for each value of ``by`` and column, from one pass over ``rows``."""
    numeric = set(numeric_columns(rows.schema, exclude=()))

    def sketch(name: str):
        number = F.col(name).cast("double") if name in numeric else None
        nothing = F.lit(None)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(name).alias("n_present"),
            F.hll_sketch_agg(F.col(name).cast("string")).alias("distinct_values"),
            (nothing if number is None else F.min(number)).cast("double").alias("minimum"),
            (nothing if number is None else F.max(number)).cast("double").alias("maximum"),
            (nothing if number is None else F.kll_sketch_agg_double(number)).cast("binary").alias("number_order"),
        )

    return rows.groupBy(by).agg(F.array(*map(sketch, columns)).alias("sketches")).select(by, F.inline("sketches"))


def merged_profile(sketches: DataFrame) -> DataFrame:
    """The profile of all rows behind ``sketches``; numbers of a text or empty column are NULL."""
    has_numbers = F.col("number_order").isNotNull() & (F.col("n_present") > 0)
    merged = sketches.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("n_distinct"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.kll_merge_agg_double(F.when(has_numbers, F.col("number_order"))).alias("number_order"),
    )
    known = F.col("minimum").isNotNull()
    quartiles = [
        F.when(known, F.kll_sketch_get_quantile_double("number_order", F.lit(rank))).cast(T.DoubleType()).alias(name)
        for name, rank in QUARTILES.items()
    ]
    return merged.select("column_name", "n_rows", "n_missing", "n_distinct", "minimum", *quartiles, "maximum")
