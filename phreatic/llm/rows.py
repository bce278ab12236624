"""Carrying a caller's columns through an operator, and cutting batches by their text size."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that Python code handles together, while one text is never split.
BATCH_BYTES = 2_000_000


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, end - first)
            first = end


def free_name(taken: Collection[str], name: str) -> str:
    """``name``, followed by as many underscores as make it differ from all ``taken`` names."""
    lowered = {other.lower() for other in taken}
    while name.lower() in lowered:
        name += "_"
    return name


def carried(documents: DataFrame, *read: str | Column) -> DataFrame:
    """The columns ``read`` by an operator, and all but the text in one struct ``row``.

    Whatever the caller's columns are called, they cannot meet the operator's own names.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    return documents.select(*read, F.struct(*others).alias("row"))


def unpacked(result: DataFrame) -> DataFrame:
    """The caller's columns from ``row``, unchanged, followed by the operator's.

    A result whose name the caller already uses gets underscores after it.
    """
    own = result.schema["row"].dataType.names
    added = [name for name in result.columns if name != "row"]
    return result.select("row.*", *(F.col(name).alias(free_name(own, name)) for name in added))
