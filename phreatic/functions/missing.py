"""Missing values: NULL, and NaN in floating columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NULL where the value is NaN, else the value."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, floating: bool = False) -> Column:
    """True where the value is NULL (or NaN for floating columns)."""
    if floating:
        return c.isNull() | F.isnan(c)
    return c.isNull()
