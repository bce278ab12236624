"""Second moments of all pairs of columns in one pass over the rows.

Each task keeps masked Gram matrices of its rows, centred at the first present value of each
column, so that large offsets cost no precision and constant columns stay exactly constant. It
merges them batch by batch and hands on one row for each pair, which are merged the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Of the rows where columns a and b are both present: their number, the means, the sums of
#: squared and multiplied deviations from them, and the ranges.
MOMENTS = ["n", "mean_a", "mean_b", "s_aa", "s_bb", "s_ab", "low_a", "high_a", "low_b", "high_b"]
_SCHEMA = "a int, b int, " + ", ".join(f"{name} double" for name in MOMENTS)


def merge(parts: np.ndarray) -> np.ndarray:
    """Moments of all rows from those of disjoint parts: (part, moment, ...) to (moment, ...).

    Means are compared with that of the first part that has rows, so equal means stay equal.
    """
    n = parts[:, 0]
    first = np.expand_dims((n > 0).argmax(axis=0), (0, 1))
    origin = np.take_along_axis(parts, np.broadcast_to(first, (1, *parts.shape[1:])), axis=0)[0]
    total = n.sum(axis=0)
    counted = np.maximum(total, 1)
    a, b = (np.where(n > 0, parts[:, i] - origin[i], 0.0) for i in (1, 2))
    sum_a, sum_b = (n * a).sum(axis=0), (n * b).sum(axis=0)
    return np.stack(
        [
            total,
            origin[1] + sum_a / counted,
            origin[2] + sum_b / counted,
            parts[:, 3].sum(axis=0) + np.maximum((n * a * a).sum(axis=0) - sum_a**2 / counted, 0.0),
            parts[:, 4].sum(axis=0) + np.maximum((n * b * b).sum(axis=0) - sum_b**2 / counted, 0.0),
            parts[:, 5].sum(axis=0) + (n * a * b).sum(axis=0) - sum_a * sum_b / counted,
            *(how(parts[:, i], axis=0) for i, how in ((6, np.min), (7, np.max), (8, np.min), (9, np.max))),
        ]
    )


def _batch_moments(values: np.ndarray) -> np.ndarray:
    """Moments (moment, column a, column b) of rows (row, column) with NaN for missing values."""
    present = ~np.isnan(values)
    origin = values[present.argmax(axis=0), np.arange(values.shape[1])]
    origin = np.where(np.isnan(origin), 0.0, origin)
    weights, centred = present.astype(float), np.where(present, values - origin, 0.0)
    n = weights.T @ weights
    counted = np.maximum(n, 1)
    sums, squares = centred.T @ weights, (centred**2).T @ weights
    means = sums / counted
    deviations = np.maximum(squares - sums * means, 0.0)
    low, high = np.full_like(n, np.inf), np.full_like(n, -np.inf)
    for b in range(values.shape[1]):
        rows = values[present[:, b]]
        if len(rows):
            low[:, b], high[:, b] = np.fmin.reduce(rows, axis=0), np.fmax.reduce(rows, axis=0)
    low, high = np.where(n > 0, low, np.inf), np.where(n > 0, high, -np.inf)
    together = centred.T @ centred - sums * means.T
    mean = origin[:, None] + means
    return np.stack([n, mean, mean.T, deviations, deviations.T, together, low, high, low.T, high.T])


def co_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``MOMENTS`` of every ordered pair of ``columns``, which ``a`` and ``b`` number from 0.

    NULL and NaN are missing. A pair that is never present together has n = 0.
    """
    count = len(columns)
    pairs = np.array(list(combinations_with_replacement(range(count), 2)), dtype=np.int32).reshape(-1, 2)
    nothing = _batch_moments(np.full((1, count), np.nan))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = nothing
        for batch in batches:
            if batch.num_rows:
                values = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
                total = merge(np.stack([total, _batch_moments(values)]))
        cells = total[:, pairs[:, 0], pairs[:, 1]]
        yield pa.record_batch([*map(pa.array, (*pairs.T.copy(), *cells))], names=["a", "b", *MOMENTS])

    def combine(group: pa.Table) -> pa.Table:
        parts = np.stack([group.column(name).to_numpy() for name in MOMENTS], axis=1)
        cells = [[group.column("a")[0].as_py()], [group.column("b")[0].as_py()], *([v] for v in merge(parts).tolist())]
        kinds = [pa.int32(), pa.int32(), *[pa.float64()] * len(MOMENTS)]
        return pa.table([pa.array(c, k) for c, k in zip(cells, kinds, strict=True)], names=["a", "b", *MOMENTS])

    rows = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
    # So that every pair has a result even where no task reads anything.
    every = [(*pair, *nothing[:, pair[0], pair[1]].tolist()) for pair in pairs.tolist()]
    parts = rows.mapInArrow(add, _SCHEMA).union(df.sparkSession.createDataFrame(every, _SCHEMA))
    # A group has one row for each task that read the input.
    half = parts.groupBy("a", "b").applyInArrow(combine, _SCHEMA)
    swapped = {name: name[:-2] + "_b" if name.endswith("_a") else name[:-2] + "_a" for name in MOMENTS if name[-2:] in ("_a", "_b")}
    swapped |= {"a": "b", "b": "a", "s_aa": "s_bb", "s_bb": "s_aa"}
    sides = [F.struct(*half.columns), F.struct(*[F.col(swapped.get(name, name)).alias(name) for name in half.columns])]
    both = F.array(*sides)
    return half.select(F.inline(F.when(F.col("a") == F.col("b"), F.slice(both, 1, 1)).otherwise(both)))
