"""Lags and back-filled lags of numeric columns within a station, in date order.

All rows are sorted by station and from the latest date back, over range partitions that can cut
through a station and even through one of its days. Each partition is then read as a stream:

* lag j of a row is the value j rows further on. Rows wait until the next n have come, and the
  last rows of a partition get them from the head of the partitions after it;
* a gap takes the value of the row before it in the stream, which is the next later reading. A
  partition starts with the values that the partitions before it end with.

So only n rows and one set of values cross each border, and a task never holds more than a few
Arrow batches, however many readings a station or a day has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.schema import KEY
from phreatic.session import ensure_checkpoint_dir

PART = "_part"


@dataclass
class _Latest:
    """The last row of a stream: its station and, by lag and column, its values after filling."""

    station: tuple
    values: np.ndarray

    def fill(self, later: _Latest | None) -> None:
        """Take missing values from a row further on in time, if it is of the same station."""
        if later and later.station == self.station:
            self.values = np.where(np.isnan(self.values), later.values, self.values)


def _station_at(rows: pa.Table, station: Sequence[str], row: int) -> tuple:
    return tuple(rows.column(name)[row].as_py() for name in station)


def _runs(rows: pa.Table, station: Sequence[str]) -> np.ndarray:
    """Number of the run of rows of one station that each row belongs to."""
    changed = np.zeros(rows.num_rows, dtype=bool)
    for name in station:
        column = rows.column(name).combine_chunks()
        left, right = column.slice(0, len(column) - 1), column.slice(1)
        differs = pc.fill_null(pc.not_equal(left, right), True)
        both_missing = pc.and_(left.is_null(), right.is_null())
        changed[1:] |= pc.and_not(differs, both_missing).to_numpy(zero_copy_only=False)
    return np.cumsum(changed)


def _lagged(
    batches: Iterator[pa.RecordBatch], ahead: pa.Table | None, station: Sequence[str], columns: Sequence[str], n_lags: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows, their runs and their lags (lag, row, column), NaN for none, in the order of the stream.

    ``ahead`` holds the rows that follow the last batch, ``n_lags`` of them if there are so many.
    """
    waiting: list[pa.Table] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = pa.concat_tables([*waiting, pa.Table.from_batches([batch])])
            ready = max(rows.num_rows - n_lags, 0)
        elif waiting:
            ready = waiting[0].num_rows
            rows = pa.concat_tables([*waiting, *([ahead.select(waiting[0].column_names)] if ahead else [])])
        else:
            return
        if ready:
            runs = _runs(rows, station)
            values = np.stack([rows.column(c).to_numpy() for c in columns], axis=1)
            lags = np.full((n_lags, ready, len(columns)), np.nan)
            for j in range(1, n_lags + 1):
                end = min(ready, rows.num_rows - j)
                same = runs[j : j + end] == runs[:end]
                lags[j - 1, :end][same] = values[j : j + end][same]
            yield rows.slice(0, ready), runs[:ready], lags
        waiting = [rows.slice(ready)]


def _filled(lags: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Lags in which each gap has the last value before it in its run."""
    places = np.where(np.isnan(lags), 0, np.arange(len(runs))[:, None])
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    places[:, starts] = starts[:, None]
    return np.take_along_axis(lags, np.maximum.accumulate(places, axis=1), axis=1)


def _backfilled(
    lagged: Iterator[tuple[pa.Table, np.ndarray, np.ndarray]], station: Sequence[str], latest: _Latest | None
) -> Iterator[tuple[pa.Table, np.ndarray, _Latest]]:
    """Rows, their filled lags, and the last row; ``latest`` is the row before the first."""
    for rows, runs, lags in lagged:
        lags = _filled(lags, runs)
        if latest and latest.station == _station_at(rows, station, 0):
            first = runs == runs[0]
            lags[:, first] = np.where(np.isnan(lags[:, first]), latest.values[:, None], lags[:, first])
        latest = _Latest(_station_at(rows, station, -1), lags[:, -1].copy())
        yield rows, lags, latest


def _numbered(batches: Iterator[pa.RecordBatch]) -> tuple[int | None, Iterator[pa.RecordBatch]]:
    """Number of the partition that the batches come from, if they hold any row, and the batches."""
    filled = (batch for batch in batches if batch.num_rows)
    first = next(filled, None)
    return (None, filled) if first is None else (first.column(PART)[0].as_py(), chain([first], filled))


def _heads(ordered: DataFrame, n_lags: int) -> dict[int, pa.Table]:
    """For each partition, the first rows after it: ``n_lags``, or all there are."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = n_lags
        for batch in batches:
            yield batch.slice(0, left)
            left -= min(left, batch.num_rows)
            if not left:
                return

    rows = ordered.mapInArrow(first, ordered.schema).toArrow()
    parts = rows.column(PART).to_numpy()
    order = np.argsort(parts, kind="stable")
    rows, parts = rows.take(order), parts[order]
    ends = {int(part): int(np.searchsorted(parts, part, side="right")) for part in np.unique(parts)}
    return {part: rows.slice(end, n_lags) for part, end in ends.items()}


def _latest_before(
    ordered: DataFrame, heads: Broadcast[dict[int, pa.Table]], station: Sequence[str], columns: Sequence[str], n_lags: int
) -> dict[int, _Latest | None]:
    """For each partition, the filled row before its first."""
    fields = [*(ordered.schema[name] for name in (PART, *station)), T.StructField("whole", T.BooleanType())]
    schema = T.StructType([*fields, T.StructField("values", T.BinaryType())])

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, batches = _numbered(batches)
        found, start = None, None
        for rows, _, found in _backfilled(_lagged(batches, heads.value.get(part), station, columns, n_lags), station, None):
            start = start or _station_at(rows, station, 0)
        if found:
            cells = [part, *found.station, start == found.station, found.values.tobytes()]
            kinds = [rows.schema.field(name).type for name in (PART, *station)]
            kinds += [pa.bool_(), pa.binary()]
            yield pa.record_batch([pa.array([c], k) for c, k in zip(cells, kinds, strict=True)], names=schema.names)

    before, latest = {}, None
    for part, *key, whole, values in sorted(map(tuple, ordered.mapInArrow(last, schema).collect()), key=lambda row: row[0]):
        before[part] = latest
        found = _Latest(tuple(key), np.frombuffer(values).reshape(n_lags, len(columns)))
        if whole:
            found.fill(latest)
        latest = found
    return before


def lags_wide(
    df: DataFrame,
    station: Sequence[str],
    day: str,
    columns: Sequence[str],
    n_lags: int,
    backfill: bool = False,
    key: str = KEY,
) -> DataFrame:
    """Key and day of every panel row with a column ``<name>_lag_<j>`` for each column and lag.

    Rows are ordered by day and key within a station. With ``backfill`` a gap takes the next
    present lag of a later row of the station. What passes the driver is ``n_lags + 1`` rows for
    each partition of the sorted table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys, names = [f"_station{i}" for i in range(len(station))], [f"_value{i}" for i in range(len(columns))]
    base = df.select(
        F.col(key).alias("_key"),
        F.col(day).alias("_day"),
        *[F.col(s).alias(k) for s, k in zip(station, keys, strict=True)],
        *[F.col(c).cast("double").alias(name) for c, name in zip(columns, names, strict=True)],
    )
    ordered = base.orderBy(*keys, F.col("_day").desc(), F.col("_key").desc())
    # Stored, so that every step below sees the same partitions.
    ordered = ordered.withColumn(PART, F.spark_partition_id()).checkpoint()
    spark = df.sparkSession.sparkContext
    ahead = spark.broadcast(_heads(ordered, n_lags))
    before = spark.broadcast(_latest_before(ordered, ahead, keys, names, n_lags) if backfill else {})
    lags = [f"{c}_lag_{j}" for c in columns for j in range(1, n_lags + 1)]
    fields = [T.StructField(name, df.schema[name].dataType) for name in (key, day)]
    schema = T.StructType([*fields, *(T.StructField(name, T.DoubleType()) for name in lags)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, batches = _numbered(batches)
        found = _lagged(batches, ahead.value.get(part), keys, names, n_lags)
        if backfill:
            found = ((rows, None, values) for rows, values, _ in _backfilled(found, keys, before.value.get(part)))
        for rows, _, values in found:
            cells = [rows.column("_key").combine_chunks(), rows.column("_day").combine_chunks()]
            cells += [pa.array(values[j, :, i], from_pandas=True) for i in range(len(names)) for j in range(n_lags)]
            yield pa.record_batch(cells, names=schema.names)

    return ordered.mapInArrow(add, schema)


def lags_long(
    df: DataFrame,
    station: Sequence[str],
    day: str,
    columns: Sequence[str],
    n_lags: int,
    backfill: bool = False,
    key: str = KEY,
) -> DataFrame:
    """(key, source_column, lag, value) for every panel row, lagged column and lag."""
    wide = lags_wide(df, station, day, columns, n_lags, backfill, key)
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("source_column"), F.lit(j).alias("lag"), F.col(f"{c}_lag_{j}").alias("value"))
            for c in columns
            for j in range(1, n_lags + 1)
        ]
    )
    return wide.select(key, F.inline(cells))


def month_gaps(df: DataFrame, group: str, day: str) -> DataFrame:
    """Group, first and last month and length of each run of calendar months without a row.

    Only months between two rows of the group count. Rows without a group or day are left out.
    Days shrink to distinct months before the window, so a busy group stays small.
    """
    months = df.select(group, F.trunc(day, "month").alias("month")).dropna().distinct()
    following = F.lead("month").over(Window.partitionBy(group).orderBy("month"))
    missing = (F.months_between("next", "month") - 1).cast("int")
    return (
        months.withColumn("next", following)
        .select(
            group,
            F.add_months("month", 1).alias("first_month"),
            F.add_months("next", -1).alias("last_month"),
            missing.alias("n_months"),
        )
        .where("n_months > 0")
    )
