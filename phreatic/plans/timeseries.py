"""Lag features of readings within a station identified by its coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.dates import calendar_parts, parse_date
from phreatic.operators.encode import vocabulary
from phreatic.operators.forecast import seasonal_forecast
from phreatic.operators.timeseries import lags_long, lags_wide, month_gaps
from phreatic.presets import FORECAST_MONTHS, NEVER_LAGGED
from phreatic.schema import (
    KEY,
    MEASUREMENT_DATE,
    STATION_CODE,
    STATION_LATITUDE,
    STATION_LONGITUDE,
    TARGET,
    numeric_columns,
)
from phreatic.sources.tables import distinct_rows, distinct_well_readings, read_well_readings


def lagged_columns(df: DataFrame) -> list[str]:
    """Every integer or floating column except the key and calendar or trend names."""
    return [c for c in numeric_columns(df.schema) if c not in NEVER_LAGGED and "trend" not in c]


def _panel(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    raw = read_well_readings(spark, folder)
    columns = lagged_columns(raw)
    located = raw.select(
        KEY, STATION_LONGITUDE, STATION_LATITUDE, parse_date(F.col(MEASUREMENT_DATE)).alias("_day"), *columns
    ).filter(F.col(STATION_LONGITUDE).isNotNull() & F.col(STATION_LATITUDE).isNotNull() & F.col("_day").isNotNull())
    return distinct_rows(located), columns


def lag_features(spark: SparkSession, folder: str, n_lags: int = 2) -> DataFrame:
    """Previous values of every numeric column within the station, lags 1..n, long form."""
    panel, columns = _panel(spark, folder)
    return lags_long(panel, [STATION_LONGITUDE, STATION_LATITUDE], "_day", columns, n_lags)


def backfilled_lag_features(spark: SparkSession, folder: str, n_lags: int = 2) -> DataFrame:
    """Lag features with gaps filled from the next later reading of the same station."""
    panel, columns = _panel(spark, folder)
    return lags_long(panel, [STATION_LONGITUDE, STATION_LATITUDE], "_day", columns, n_lags, backfill=True)


def time_series_features(spark: SparkSession, folder: str, n_lags: int = 2) -> DataFrame:
    """Calendar features of each reading's date with its station's gap-filled lags, one column a lag."""
    panel, columns = _panel(spark, folder)
    lags = lags_wide(panel, [STATION_LONGITUDE, STATION_LATITUDE], "_day", columns, n_lags, backfill=True)
    calendar = [part.alias(name) for name, part in calendar_parts(F.col("_day")).items()]
    return lags.select(KEY, *calendar, *[f"{c}_lag_{j}" for c in columns for j in range(1, n_lags + 1)])


def station_reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of whole calendar months in which a station has no reading."""
    days = read_well_readings(spark, folder).select(STATION_CODE, parse_date(F.col(MEASUREMENT_DATE)).alias("day"))
    return month_gaps(days, STATION_CODE, "day")


def monthly_level_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """How many stations stood at each level in every month with a reading, and their share.

    A station counts once a month, at the level of its latest reading in it.
    """
    readings = read_well_readings(spark, folder).select(
        KEY, STATION_CODE, TARGET, parse_date(F.col(MEASUREMENT_DATE)).alias("day")
    ).dropna()
    month = F.trunc("day", "month").alias("month")
    latest = readings.groupBy(STATION_CODE, month).agg(F.max_by(TARGET, F.struct("day", KEY)).alias("level"))
    # One row a month, with a map as long as the list of levels.
    months = latest.groupBy("month", "level").count().groupBy("month").agg(
        F.map_from_entries(F.collect_list(F.struct("level", "count"))).alias("counts"), F.sum("count").alias("stations")
    )
    levels = F.explode(F.array(*map(F.lit, vocabulary(readings, TARGET))).cast("array<string>")).alias(TARGET)
    found = months.select("month", levels, "counts", "stations")
    n_stations = F.coalesce(F.try_element_at("counts", F.col(TARGET)), F.lit(0))
    return found.select("month", TARGET, n_stations.alias("n_stations"), (n_stations / F.col("stations")).alias("share"))


def level_forecast(spark: SparkSession, folder: str, months: Sequence[date] = FORECAST_MONTHS) -> DataFrame:
    """The level category to expect of each station in each month, from readings before it."""
    readings = distinct_well_readings(spark, folder, [KEY, STATION_CODE, MEASUREMENT_DATE, TARGET])
    dated = readings.withColumn("day", parse_date(F.col(MEASUREMENT_DATE)))
    return seasonal_forecast(dated, STATION_CODE, "day", TARGET, months)
