"""Numeric helpers: text coercion and statistics across columns of one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction (or a
# fraction alone), optional exponent. Surrounding white space is allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def coerce_numeric(c: Column) -> Column:
    """Text to DOUBLE; anything that is not a plain decimal number becomes NULL.

    The pattern guard rejects what a bare cast would accept (such as '1d' or 'Infinity')
    and decimal commas.
    """
    number = F.regexp_extract(c, DECIMAL_PATTERN, 1)
    return F.when(c.rlike(DECIMAL_PATTERN), number.cast("double"))


def row_sum(cols: Sequence[Column]) -> Column:
    """Sum across columns; NULL if any is NULL."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def row_mean(cols: Sequence[Column]) -> Column:
    """Plain mean across columns; NULL if any is NULL."""
    return row_sum(cols) / F.lit(float(len(cols)))


def present_count(cols: Sequence[Column]) -> Column:
    return row_sum([c.isNotNull().cast("int") for c in cols])


def row_variance(cols: Sequence[Column]) -> Column:
    """Sample variance of the present values across columns; NULL below two values."""
    n = present_count(cols)
    mean = row_sum([F.coalesce(c, F.lit(0.0)) for c in cols]) / n
    squares = row_sum([F.coalesce((c - mean) * (c - mean), F.lit(0.0)) for c in cols])
    return F.when(n >= 2, squares / (n - F.lit(1)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))
