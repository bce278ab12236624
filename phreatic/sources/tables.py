"""Reading the observation tables with their fixed schema.

Missing values are NULL only: NaN doubles become NULL at this boundary, so every later
operator can test ``isNull``. Copies of a reading share its ``row_index``; ``distinct_rows``
keeps one per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.functions.missing import nan_to_null
from phreatic.schema import DELIVERY_LINES_SCHEMA, KEY, READINGS_SCHEMA, SCORING_SCHEMA

WELL_READINGS = "well_readings"
SCORING_READINGS = "scoring_readings"
DELIVERY_LINES = "reading_csv_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table with a fixed schema, NaN turned into NULL."""
    df = spark.read.schema(schema).parquet(path)
    return normalize_missing(df)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping column order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_well_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled readings as delivered, copies included."""
    return read_table(spark, table_path(folder, WELL_READINGS), READINGS_SCHEMA)


def read_scoring_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled readings as delivered, copies included."""
    return read_table(spark, table_path(folder, SCORING_READINGS), SCORING_SCHEMA)


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivery files, one row per text line."""
    return spark.read.schema(DELIVERY_LINES_SCHEMA).parquet(table_path(folder, DELIVERY_LINES))


def distinct_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key. Rows sharing a key are exact copies, so whole-row ``distinct`` is
    the same as keeping one row per key.

    Rows are hash-partitioned on the key alone, which already places copies together, so
    the whole-row distinct after it needs no second exchange and hashes one column, not
    all of them. It is a hash aggregate with no aggregate buffers, so it stays on the fast
    hash path even with text columns (``dropDuplicates`` on the key would keep ``first``
    of every text column and fall back to a sort-based aggregate). Project the needed
    columns before calling it: Catalyst cannot prune columns below a distinct.
    """
    return df.repartition(key).distinct()


def distinct_well_readings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct labelled readings; ``columns`` (which must hold the key) are kept."""
    df = read_well_readings(spark, folder)
    return distinct_rows(df.select(*columns) if columns else df)


def distinct_scoring_readings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct scoring readings; ``columns`` (which must hold the key) are kept."""
    df = read_scoring_readings(spark, folder)
    return distinct_rows(df.select(*columns) if columns else df)
