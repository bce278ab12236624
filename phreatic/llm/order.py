"""Running totals over a whole table in a global order, without one task seeing all of it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.llm.storage import stored


def running_total(rows: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of the whole numbers in ``value`` over all rows before each row.

    Rows are sorted over range partitions. Each partition adds up its own rows; what the
    partitions before it hold is one number for each. Equal rows may come in any order.
    """
    schema = T.StructType([*rows.schema, T.StructField("_part", T.IntegerType()), T.StructField(name, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(value).to_numpy()
            through = total + np.cumsum(values)
            parts = pa.array(np.full(len(values), part, dtype=np.int32))
            yield pa.record_batch([*batch.columns, parts, pa.array(through - values)], names=schema.names)
            total = int(through[-1]) if len(values) else total

    # The partition is stored with the rows, since later steps may merge partitions.
    ordered = stored(rows.orderBy(*order).mapInArrow(add, schema))
    parts = ordered.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")
    parts = parts.select("_part", before.alias("_before"))
    joined = ordered.join(F.broadcast(parts), "_part")
    return joined.withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")
