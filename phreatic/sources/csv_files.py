"""Headed CSV files of readings and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.sources.deliveries import NA_TOKENS
from phreatic.sources.tables import normalize_missing


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: list[str] | None = None,
    na_tokens: tuple[str, ...] = NA_TOKENS,
) -> DataFrame:
    """Reads headed CSV with a fixed schema; NaN and the given NA tokens become NULL.

    An unquoted empty field is NULL and a quoted one (``""``) is empty text, as the writer
    below produces. Delivered files also use NA tokens; pass ``na_tokens=()`` for files
    this library wrote, whose text may legitimately read 'NA'. ``columns`` keeps only
    those columns.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    # A quoted empty field is read as a marker first, so it is not confused with NULL.
    marker = "\u0001"
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", marker)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    wanted = [f for f in schema.fields if columns is None or f.name in columns]

    def cell(name: str):
        text = F.when(F.col(name) == marker, F.lit("")).otherwise(F.col(name))
        return F.when(~text.isin(*na_tokens), text) if na_tokens else text

    typed = raw.select(
        *[
            cell(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else cell(f.name).try_cast(f.dataType).alias(f.name)
            for f in wanted
        ]
    )
    return normalize_missing(typed)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes headed CSV, quoting text that needs it; missing values are empty fields.

    White space around text is kept (Spark's writer trims it by default), since label
    variants differ only in spacing.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
