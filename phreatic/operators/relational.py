"""Column selection, row prefixes and merging of feature blocks stored apart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.operators.sampling import kth_smallest
from phreatic.schema import KEY, TARGET


def columns_by_type(df: DataFrame, exclude: Sequence[str] = (KEY, TARGET)) -> tuple[list[str], list[str]]:
    """(numeric, categorical) column names, leaving out the key and the target."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    return numeric, text


def columns_by_prefix(df: DataFrame, prefix: str, numeric_only: bool = True) -> list[str]:
    """Columns of one family, such as 'piezo_'."""
    return [
        f.name
        for f in df.schema.fields
        if f.name.startswith(prefix) and (not numeric_only or isinstance(f.dataType, T.NumericType))
    ]


def key_prefix(df: DataFrame, rows: int, key: str = KEY) -> DataFrame:
    """The rows with the ``rows`` smallest keys (keys unique), found without a global sort:
    the cutoff key comes from prefix histograms of the key, then a plain filter."""
    cutoff = kth_smallest(df, rows, hash_col=key, key=key)
    return df if cutoff is None else df.filter(F.col(key) <= F.lit(cutoff[1]))


def head_rows(df: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """First n rows by key: a top-k, which Spark runs as per-partition heaps plus one merge."""
    return df.orderBy(key).limit(n)


def merge_blocks(blocks: Sequence[DataFrame], how: str = "inner", key: str = KEY) -> DataFrame:
    """Join feature blocks stored apart on their unique key: inner, left or full outer.

    Blocks cut from one table should be composed as one projection instead; this is for
    blocks that arrive as separate tables.
    """
    return reduce(lambda left, right: left.join(right, on=key, how=how), blocks)
