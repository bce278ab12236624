"""Labelled value ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_labels(edges: Sequence[str]) -> list[str]:
    """Labels 'lo-hi' of consecutive edges, written as given."""
    return [f"{lo}-{hi}" for lo, hi in zip(edges[:-1], edges[1:])]


def bin_values(value: Column, edges: Sequence[str]) -> Column:
    """Label of the range [lo, hi) holding the value.

    Below the first edge, at or above the last one, or missing gives NULL. This is a plain
    CASE chain, so it stays inside generated code (MLlib's Bucketizer would include the
    top edge and fail outside the range).
    """
    bounds = [float(e) for e in edges]
    labels = range_labels(edges)
    expr = None
    for lo, hi, label in zip(bounds[:-1], bounds[1:], labels):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_label_of(x: float | None, edges: Sequence[str]) -> str | None:
    """The same range label for a Python number, used on fitted statistics."""
    if x is None or x != x:
        return None
    bounds = [float(e) for e in edges]
    for lo, hi, label in zip(bounds[:-1], bounds[1:], range_labels(edges)):
        if lo <= x < hi:
            return label
    return None
