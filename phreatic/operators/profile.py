"""Column profiles and reports: missing values, distinct values, modes, moments, quantiles,
correlations.

Each report is one pass over the rows whatever the number of columns: either one wide
aggregation whose single result row is turned into long form with ``inline`` (no data
through the driver), or one unpivot to (column, value) followed by map-side-combined
counts. Results are long-form DataFrames, one row per column or pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.operators.moments import co_moments
from phreatic.operators.quantiles import exact_quantiles
from phreatic.schema import KEY, type_name


def _long(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Explode a one-row aggregate into one row per struct."""
    return row_df.select(F.inline(F.array(*structs)))


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULL count, share in percent (unrounded), whether any is missing."""
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    out = _long(
        agg,
        [
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"), F.col(f"_m{i}").alias("n_missing"))
            for i, c in enumerate(columns)
        ],
    )
    return out.select(
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_missing").cast("long"),
        F.try_divide(F.col("n_missing") * F.lit(100.0), F.col("n_rows")).alias("pct_missing"),
        (F.col("n_missing") > 0).alias("has_missing"),
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, key: str = KEY) -> DataFrame:
    """Type, distinct values, missing count and share, mean, min, max, mode and mode share.

    Missing counts as one distinct value. In text columns missing competes for the mode;
    in numeric columns only where nothing is present. Mode ties go to the value whose first row
    (smallest key) comes first. Percentages are rounded half-even to one decimal.
    """
    columns = list(columns or df.columns)
    types = {c: type_name(df.schema[c].dataType) for c in columns}
    numeric = {c: _is_numeric(df, c) for c in columns}
    whole = {c: isinstance(df.schema[c].dataType, T.IntegralType) for c in columns}
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c).cast("double") if numeric[c] else F.lit(None).cast("double")).alias("num"),
                # Doubles cannot tell large whole numbers apart.
                (F.col(c).cast("long") if whole[c] else F.lit(None).cast("long")).alias("whole"),
                (F.lit(None).cast("string") if numeric[c] else F.col(c).cast("string")).alias("txt"),
                F.col(c).isNull().alias("missing"),
            )
            for c in columns
        ]
    )
    values = (
        df.select(F.col(key).alias("_key"), F.inline(cells))
        .groupBy("column_name", "num", "whole", "txt", "missing")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_key").alias("first_key"))
    )
    numeric_names = [c for c in columns if numeric[c]]
    is_num = F.col("column_name").isin(numeric_names) if numeric_names else F.lit(False)
    # Present numbers come before missing ones, however many there are.
    competes = F.struct((is_num & F.col("missing")).alias("last"), (-F.col("n")).alias("neg_n"), F.col("first_key"))
    prof = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("n_missing"),
        F.try_divide(F.sum(F.col("num") * F.col("n")), F.sum(F.when(~F.col("missing"), F.col("n")))).alias("mean"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        F.min_by(F.struct("num", "txt", "missing", "n"), competes).alias("mode"),
    )
    type_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    present = F.col("rows") - F.col("n_missing")
    mode_missing = F.col("mode.missing")
    mode_pct = F.col("mode.n") * 100.0 / F.when(mode_missing, F.col("rows")).otherwise(present)
    return prof.select(
        "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        F.col("n_distinct").cast("long"),
        F.col("n_missing").cast("long"),
        F.bround(F.col("n_missing") * 100.0 / F.col("rows"), 1).alias("pct_missing"),
        "mean",
        "min",
        "max",
        F.when(~mode_missing, F.col("mode.num")).alias("mode_num"),
        F.when(~mode_missing, F.col("mode.txt")).alias("mode_text"),
        F.bround(mode_pct, 1).alias("mode_pct"),
    )


def compare_columns(known: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How each column of ``new`` differs from ``known``: gaps, shifted mean, unknown values.

    ``mean_shift`` is the difference of the means in sample deviations of ``known``, NULL for
    text or without a deviation. ``n_new_rows`` counts rows of ``new`` with a text that ``known``
    never holds, or a number outside its range. One row of statistics passes the driver.
    """
    numeric = [c for c in columns if _is_numeric(known, c)]
    text = [c for c in columns if c not in numeric]
    stats = known.agg(
        F.struct(*[F.try_divide(F.count_if(F.col(c).isNull()) * 100.0, F.count("*")).alias(c) for c in columns]).alias("missing"),
        *[
            F.struct(*[how(c).alias(c) for c in numeric]).alias(name)
            for name, how in (("mean", F.avg), ("deviation", F.stddev_samp), ("low", F.min), ("high", F.max))
        ],
    ).first()

    def difference(c: str) -> Column:
        shift, unknown = F.lit(None).cast("double"), F.lit(None).cast("long")
        if c in numeric:
            low, high = stats["low"][c], stats["high"][c]
            if low != high:
                shift = (F.avg(c) - F.lit(stats["mean"][c])) / F.lit(stats["deviation"][c])
            outside = F.col(c).isNotNull() if low is None else (F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high))
            unknown = F.count_if(outside)
        return F.struct(
            F.lit(c).alias("column_name"),
            F.lit(stats["missing"][c]).cast("double").alias("training_pct_missing"),
            F.try_divide(F.count_if(F.col(c).isNull()) * 100.0, F.count("*")).alias("scoring_pct_missing"),
            shift.alias("mean_shift"),
            unknown.alias("outside"),
        )

    compared = new.agg(F.array(*map(difference, columns)).alias("found")).select(F.inline("found"))

    def values(df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text])
        return df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("column_name", "value").count()

    unseen = values(new).join(values(known), ["column_name", "value"], "left_anti")
    unseen = unseen.groupBy("column_name").agg(F.sum("count").alias("unseen"))
    return compared.join(unseen, "column_name", "left").select(
        "column_name",
        "training_pct_missing",
        "scoring_pct_missing",
        "mean_shift",
        F.coalesce("outside", "unseen", F.lit(0)).cast("long").alias("n_new_rows"),
    )


def rank_by_missing(profile: DataFrame) -> DataFrame:
    """Columns ranked by rounded missing share, highest first, ties by name.

    The input has one row per column, so the single ordered window is bounded by the
    number of columns, not rows.
    """
    w = Window.orderBy(F.col("pct_missing").desc(), F.col("column_name"))
    return profile.select("column_name", "pct_missing", F.row_number().over(w).cast("int").alias("missing_rank"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and present value: rows holding it and its share of present rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        df.select(F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # One total per column: a table as long as the column list, safe to broadcast.
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("_present"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", F.col("n_rows").cast("long"), (F.col("n_rows") / F.col("_present")).alias("share")
    )


def class_balance(df: DataFrame, target: str) -> DataFrame:
    """Share of each present category among all rows, rows without a category included.

    The grouped table has one row per category, so the un-partitioned window over it is
    bounded by the number of categories.
    """
    counts = df.groupBy(F.col(target).alias("category")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return (
        counts.select("category", "n_rows", total.alias("_all"))
        .filter(F.col("category").isNotNull())
        .select("category", F.col("n_rows").cast("long"), (F.col("n_rows") / F.col("_all")).alias("share"))
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"m{i}"),
            F.stddev_samp(c).alias(f"s{i}"),
            F.min(F.col(c).cast("double")).alias(f"lo{i}"),
            F.max(F.col(c).cast("double")).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("count"),
            F.col(f"m{i}").cast("double").alias("mean"),
            F.col(f"s{i}").cast("double").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    return _long(row, structs).join(quartiles, "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        "max",
    )


def column_medians(df: DataFrame, columns: Sequence[str], approximate: bool = False, accuracy: int = 1_000) -> DataFrame:
    """Median of present values per column (exact and interpolated, or a sketch value).

    Columns with no present value get no row.
    """
    if not approximate:
        return exact_quantiles(df, columns, [0.5]).select("column_name", F.col("quantiles")[0].alias("median"))
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"v{i}") for i, c in enumerate(columns)]
    )
    medians = [F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("median")) for i, c in enumerate(columns)]
    return _long(row, medians).filter(F.col("median").isNotNull())


def approx_column_profile(df: DataFrame, columns: Sequence[str], rsd: float = 0.02, accuracy: int = 1_000) -> DataFrame:
    """Exact missing counts, distinct-count sketches and median sketches, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"m{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"d{i}"))
        if _is_numeric(df, c):
            aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"q{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"m{i}").cast("long").alias("n_missing"),
            F.col(f"d{i}").cast("long").alias("approx_distinct"),
            (F.col(f"q{i}").cast("double") if _is_numeric(df, c) else F.lit(None).cast("double")).alias("approx_median"),
        )
        for i, c in enumerate(columns)
    ]
    return _long(row, structs)


def correlation_pairs(df: DataFrame, columns: Sequence[str], absolute: bool = False) -> DataFrame:
    """Pearson r of every ordered pair, diagonal included, over rows where both are present.

    NULL with fewer than two such rows or when either column is constant on them. The rows are
    read once (see ``co_moments``), and values far from zero keep their precision.
    """
    pairs = co_moments(df, columns)
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    r = F.try_divide(F.col("s_ab"), F.sqrt("s_aa") * F.sqrt("s_bb"))
    # Rounding can push |r| a hair past 1, or off it for a column with itself.
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    r = F.when(varies, F.when(F.col("a") == F.col("b"), 1.0).otherwise(clamped))
    names = F.array(*map(F.lit, columns))
    return pairs.select(names[F.col("a")].alias("column_a"), names[F.col("b")].alias("column_b"), (F.abs(r) if absolute else r).alias("r"))


def schema_listing(schema: T.StructType) -> list[tuple[int, str, str]]:
    """(position from 1, name, lower-case type name) for every column."""
    return [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(schema.fields)]
