"""Profiles, reports and row selections over the labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.dates import month_from_token
from phreatic.operators import impute, profile
from phreatic.presets import SEASONS
from phreatic.schema import (
    KEY,
    MEASUREMENT_DATE,
    METEO_COLUMNS,
    STATION_CODE,
    STATION_LATITUDE,
    STATION_LONGITUDE,
    TARGET,
    UPDATE_DATE,
    numeric_columns,
    text_columns,
)
from phreatic.session import written
from phreatic.sources.tables import distinct_scoring_readings, distinct_well_readings, read_well_readings


def _readings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return distinct_well_readings(spark, folder, columns)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(_readings(spark, folder))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_report(_readings(spark, folder))


def scoring_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, shifted means and values never seen in training, for each column to be scored."""
    scoring = distinct_scoring_readings(spark, folder)
    columns = [c for c in scoring.columns if c != KEY]
    return profile.compare_columns(_readings(spark, folder, [KEY, *columns]), scoring, columns)


def rank_by_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Columns from most to least incomplete; only missing counts are needed, in one pass."""
    report = profile.missing_report(_readings(spark, folder))
    rounded = report.select("column_name", F.bround(F.col("pct_missing"), 1).alias("pct_missing"))
    return profile.rank_by_missing(rounded)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["piezo_measure_nature_code", "piezo_producer_name"]
    return profile.value_counts(_readings(spark, folder, [KEY, *cols]), cols)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_balance(_readings(spark, folder, [KEY, TARGET]), TARGET)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct station codes, coordinate pairs and date texts; missing counts as a value.

    One grouping-sets aggregation, then a count of groups per set.
    """
    df = _readings(spark, folder, [KEY, STATION_CODE, STATION_LONGITUDE, STATION_LATITUDE, MEASUREMENT_DATE, "piezo_continuity_code"])
    keyed = df.select(
        F.col(STATION_CODE).alias("code"),
        F.col(STATION_LONGITUDE).alias("lon"),
        F.col(STATION_LATITUDE).alias("lat"),
        F.col(MEASUREMENT_DATE).alias("date"),
        F.col("piezo_continuity_code").eqNullSafe(1).alias("c1"),
    )
    groups = keyed.groupingSets(
        [["code"], ["lon", "lat"], ["date"], ["c1", "date"]], "code", "lon", "lat", "date", "c1"
    ).agg(F.grouping_id().alias("gid"))
    # grouping_id bits follow (code, lon, lat, date, c1); a set bit means "not grouped".
    names = F.create_map(
        F.lit(0b01111), F.lit("station_codes"),
        F.lit(0b10011), F.lit("station_coordinates"),
        F.lit(0b11101), F.lit("measurement_dates"),
        F.lit(0b11100), F.lit("measurement_dates_continuity_1"),
    )
    keep = (F.col("gid") != 0b11100) | F.col("c1")
    counted = (
        groups.filter(keep)
        .groupBy(F.element_at(names, F.col("gid").cast("int")).alias("measure"))
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    # A measure without any reading counts 0 instead of missing from the result.
    measures = spark.range(1).select(F.explode(F.map_values(names)).alias("measure"))
    return measures.join(counted, "measure", "left").fillna(0, ["n_distinct"])


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows as read, distinct rows, and distinct rows meeting each condition."""
    raw = read_well_readings(spark, folder)
    rows = raw.agg(F.count(F.lit(1)).alias("n"))
    df = impute.fill_temperature_identity(
        _readings(spark, folder, [KEY, TARGET, "piezo_continuity_code", *METEO_COLUMNS])
    )
    drivers = F.lit(True)
    for c in impute.WEATHER_DRIVERS:
        drivers = drivers & F.col(c).isNotNull()
    counts = df.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col(TARGET).isNotNull()).alias("labelled_rows"),
        F.count_if(F.col("piezo_continuity_code") == 1).alias("continuity_1_rows"),
        F.count_if(drivers).alias("weather_driver_rows"),
    )
    long = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("n_rows"))
                    for m in ("distinct_rows", "labelled_rows", "continuity_1_rows", "weather_driver_rows")
                ]
            )
        )
    )
    return rows.select(F.lit("rows").alias("measure"), F.col("n").cast("long").alias("n_rows")).unionByName(long)


def _numbers(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Keys and numeric columns of the distinct readings, and the names of those columns."""
    names = numeric_columns(read_well_readings(spark, folder).schema)
    return _readings(spark, folder, [KEY, *names]), names


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(*_numbers(spark, folder))


def _piezo_numeric(df: DataFrame) -> list[str]:
    return [c for c in numeric_columns(df.schema) if c.startswith("piezo_")]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder)
    return profile.correlation_pairs(df, _piezo_numeric(df))


def correlated_pairs(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    pairs = correlation_matrix(spark, folder)
    return pairs.filter((F.col("column_a") != F.col("column_b")) & (F.abs(F.col("r")) > threshold))


def weather_correlations(spark: SparkSession, folder: str) -> DataFrame:
    df = impute.fill_temperature_identity(_readings(spark, folder, [KEY, *METEO_COLUMNS]))
    return profile.correlation_pairs(df, METEO_COLUMNS, absolute=True).withColumnRenamed("r", "abs_r")


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_medians(*_numbers(spark, folder))


def approx_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder)
    return profile.column_medians(df, numeric_columns(df.schema), approximate=True).withColumnRenamed(
        "median", "approx_median"
    )


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder)
    return impute.column_modes(df, text_columns(df.schema, exclude=(TARGET,)))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder)
    return profile.approx_column_profile(df, df.columns)


def schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the training file by position, with lower-case type names."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/well_readings.parquet").schema
    return spark.createDataFrame(profile.schema_listing(schema), "position int, column_name string, data_type string")


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Observation columns as numeric or categorical with their family prefix."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/well_readings.parquet").schema
    numeric = set(numeric_columns(schema, exclude=()))
    rows = [
        (f.name, "numeric" if f.name in numeric else "categorical", f.name.split("_", 1)[0])
        for f in schema.fields
        if f.name not in (KEY, TARGET)
    ]
    return spark.createDataFrame(rows, "column_name string, kind string, family string")


def profile_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, repair producer, measure nature and well depth, profile again."""
    # Both profiles and the mean depths read the distinct readings, which are shuffled and stored once.
    df = written(_readings(spark, folder), "readings")
    before = profile.column_profile(df)
    repaired = impute.fill_constant(df, ["piezo_producer_name", "piezo_measure_nature_name"])
    repaired = impute.fill_depth_by_station_month(repaired).select(*df.columns)
    after = profile.column_profile(repaired)
    return before.select(F.lit("before").alias("stage"), "*").unionByName(after.select(F.lit("after").alias("stage"), "*"))


def coordinate_stations(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder, [KEY, STATION_LONGITUDE, STATION_LATITUDE, STATION_CODE])
    located = df.filter(F.col(STATION_LONGITUDE).isNotNull() & F.col(STATION_LATITUDE).isNotNull())
    return located.groupBy(
        F.col(STATION_LONGITUDE).alias("station_longitude"), F.col(STATION_LATITUDE).alias("station_latitude")
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(STATION_CODE).alias("n_codes"))


def rows_missing_producer(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder, [KEY, STATION_CODE, "piezo_producer_name"])
    return df.filter(F.col("piezo_producer_name").isNull()).select(KEY, STATION_CODE)


def drop_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder, [KEY, TARGET]).na.drop(subset=[TARGET])


def season_filter(spark: SparkSession, folder: str, season: str = "summer") -> DataFrame:
    """Readings whose station record was updated in the season's months."""
    months = list(SEASONS[season])
    df = _readings(spark, folder, [KEY, UPDATE_DATE])
    with_month = df.select(KEY, month_from_token(F.col(UPDATE_DATE)).alias("update_month"))
    return with_month.filter(F.col("update_month").isin(months)).select(KEY, F.col("update_month").cast("int"))
