"""Exact quantiles of many columns at once, without one task seeing all of a column's values.

The value at a rank lies in a span of values, at first the whole column. While a span holds more
rows than one task should sort, a KLL sketch of it proposes borders, the rows between them are
counted exactly, and the part that holds the rank becomes the new span. Values equal to a border
are a part of their own, so even a value that fills most of a column ends the search. Only the
rows of the last, small spans are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task may sort.
SORTED_ROWS = 1_000_000
#: Parts that a sketch cuts a span into.
PARTS = 64


class _Span(NamedTuple):
    """Rows of a column from value ``low`` to ``high``: ``n`` of them, after ``before`` smaller ones."""

    column_name: str
    low: float
    high: float
    before: int
    n: int


def _inside(values: DataFrame, spans: Sequence[_Span]) -> DataFrame:
    """(span, value, before) for each row that lies in a span; ``span`` is its place in ``spans``."""
    shape = "column_name string, low double, high double, before long, n long, span int"
    rows = values.sparkSession.createDataFrame([(*span, i) for i, span in enumerate(spans)], shape)
    # One row for each column and wanted rank at most.
    joined = values.join(F.broadcast(rows), "column_name").where("value BETWEEN low AND high")
    return joined.select("span", "value", "before")


def _split(values: DataFrame, spans: Sequence[_Span]) -> dict[_Span, list[_Span]]:
    """Each span cut at the borders that its sketch proposes, with exact counts, in order."""
    inside = _inside(values, spans)
    ranks = F.array(*[F.lit(i / PARTS) for i in range(PARTS + 1)])
    sketches = inside.groupBy("span").agg(F.kll_sketch_agg_double("value").alias("sketch"))
    borders = sketches.select("span", F.array_distinct(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("borders"))
    below = F.size(F.filter("borders", lambda border: border < F.col("value")))
    through = F.size(F.filter("borders", lambda border: border <= F.col("value")))
    found = (
        inside.join(F.broadcast(borders), "span")
        .groupBy("span", (below + through).alias("part"))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n"))
    )
    parts: dict[_Span, list[_Span]] = {span: [] for span in spans}
    for row in sorted(found.collect(), key=lambda row: (row.span, row.part)):
        span = spans[row.span]
        before = parts[span][-1].before + parts[span][-1].n if parts[span] else span.before
        parts[span].append(_Span(span.column_name, row.low, row.high, before, row.n))
    return parts


def _values_at(values: DataFrame, spans: dict[tuple[str, int], _Span]) -> dict[tuple[str, int], float]:
    """The value at each wanted (column, rank from 0), which lies in its span."""
    while wide := sorted({span for span in spans.values() if span.n > SORTED_ROWS and span.low < span.high}):
        parts = _split(values, wide)
        for (name, rank), span in spans.items():
            if span in parts:
                spans[name, rank] = next(part for part in parts[span] if rank < part.before + part.n)
    found = {key: span.low for key, span in spans.items() if span.low == span.high}
    left = sorted({span for key, span in spans.items() if key not in found})
    if left:
        wanted = [(left.index(span), rank) for (_, rank), span in spans.items() if span in left]
        wanted_ranks = values.sparkSession.createDataFrame(wanted, "span int, rank long")
        order = Window.partitionBy("span").orderBy("value")
        counts = _inside(values, left).groupBy("span", "before", "value").agg(F.count("*").alias("n"))
        places = counts.withColumn("through", F.col("before") + F.sum("n").over(order))
        hits = places.join(F.broadcast(wanted_ranks), "span").where("rank < through AND rank >= through - n")
        found |= {(left[row.span].column_name, row.rank): row.value for row in hits.collect()}
    return found


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Interpolated quantiles of present values: (column_name, quantiles) in the given order.

    A quantile p of n sorted values lies at position p * (n - 1), counted from 0. Columns
    without a present value get no row. The search runs at once; a few numbers for each column
    pass the driver.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(F.inline(cells)).where("value IS NOT NULL")
    whole = values.groupBy("column_name").agg(F.min("value"), F.max("value"), F.lit(0), F.count("*"))
    columns_found = {row[0]: _Span(*row) for row in whole.collect()}
    places = {name: [p * (span.n - 1) for p in probabilities] for name, span in columns_found.items()}
    ranks = {(name, how(place)) for name, own in places.items() for place in own for how in (math.floor, math.ceil)}
    found = _values_at(values, {(name, rank): columns_found[name] for name, rank in ranks})

    def between(name: str, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        below, above = found[name, low], found[name, high]
        return below if below == above else (high - place) * below + (place - low) * above

    rows = [(name, [between(name, place) for place in own]) for name, own in places.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, quantiles array<double>")
