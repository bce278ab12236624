"""Jobs that repair and derive features of the readings, one row per distinct row_index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.dates import calendar_parts, parse_date
from phreatic.operators import features as feat
from phreatic.operators import impute
from phreatic.operators.nearest import nearest_sites
from phreatic.presets import WEATHER_DROPPED
from phreatic.schema import (
    DISTANCE_COLUMNS,
    INSEE_COLUMNS,
    KEY,
    MEASUREMENT_DATE,
    METEO_COLUMNS,
    MODE_SLOTS,
    OTHER_VOLUME,
    SITE_LATITUDES,
    SITE_LONGITUDES,
    STATION_FEATURE_COLUMNS,
    STATION_LATITUDE,
    STATION_LONGITUDE,
    USAGE_SLOTS,
    VOLUME_SLOTS,
)
from phreatic.sources.tables import (
    distinct_scoring_readings,
    distinct_well_readings,
    read_well_readings,
)


def _readings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct labelled readings, projected onto ``columns`` before deduplication."""
    return distinct_well_readings(spark, folder, columns)


WEATHER_INPUT = [KEY, *METEO_COLUMNS]
# Weather columns the gap filling and the weather block use (the block drops the others,
# except the amplitude, which the temperature identity needs).
WEATHER_USED = [KEY, *[c for c in METEO_COLUMNS if c not in WEATHER_DROPPED or c == "meteo_amplitude_tn_tx"]]
WITHDRAWAL_INPUT = [*VOLUME_SLOTS, OTHER_VOLUME, *USAGE_SLOTS, *SITE_LONGITUDES, *SITE_LATITUDES, *MODE_SLOTS]
FEATURE_INPUT = [*WEATHER_USED, *STATION_FEATURE_COLUMNS, *WITHDRAWAL_INPUT, MEASUREMENT_DATE]


def _tables(spark: SparkSession, folder: str) -> dict:
    return impute.fit_weather_tables(_readings(spark, folder, WEATHER_USED))


def fill_temperature_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature gaps filled from amplitude = max - min."""
    df = impute.fill_temperature_identity(_readings(spark, folder, WEATHER_INPUT))
    return df.select(KEY, impute.TMIN, impute.TMAX, impute.AMPLITUDE)


def bin_weather_values(spark: SparkSession, folder: str) -> DataFrame:
    """The seven weather range labels the gap filling groups by."""
    return impute.bin_weather_values(_readings(spark, folder, WEATHER_INPUT))


def weather_bin_means(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fitted lookup tables of the weather cascade, as rows."""
    return impute.weather_tables_frame(spark, _tables(spark, folder))


def fill_binned_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature gaps filled from their (tmin, tmax) range cell."""
    df = _readings(spark, folder, WEATHER_USED)
    return impute.apply_weather_tables(df, _tables(spark, folder)).select(KEY, impute.TEMP_AVG)


def fill_snow_flag_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Snow-flag gaps filled by the vote of their (frost, tmax) range cell."""
    df = _readings(spark, folder, WEATHER_USED)
    return impute.fill_snow_flag(df, _tables(spark, folder)).select(KEY, impute.IF_SNOW)


def zero_snow_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Snow depths set to 0 wherever the filled snow flag is 0."""
    df = _readings(spark, folder, WEATHER_USED)
    flagged = impute.zero_snow_depths(impute.fill_snow_flag(df, _tables(spark, folder)))
    return flagged.select(KEY, impute.IF_SNOW, *impute.SNOW_DEPTHS)


def weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weather block: 22 columns in, 17 out, gaps filled through the cascade."""
    return feat.weather_features(_readings(spark, folder, WEATHER_USED), _tables(spark, folder))


def weather_features_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Weather block of the scoring readings, gaps filled with statistics of the training file."""
    return feat.weather_features(distinct_scoring_readings(spark, folder, WEATHER_USED), _tables(spark, folder))


def station_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.station_features(_readings(spark, folder, [KEY, *STATION_FEATURE_COLUMNS]))


def withdrawal_volume_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder, [KEY, *VOLUME_SLOTS, OTHER_VOLUME]).select(
        KEY, *[c.alias(n) for n, c in feat.volume_stats().items()]
    )


def usage_named_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder, [KEY, *USAGE_SLOTS]).select(
        KEY, *[c.alias(n) for n, c in feat.named_usage_counts().items()]
    )


def usage_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading and distinct present usage label with its slot count."""
    counts = _readings(spark, folder, [KEY, *USAGE_SLOTS]).select(KEY, feat.usage_counts()["usage_counts"].alias("m"))
    return counts.select(KEY, F.explode("m").alias("usage_label", "slot_count"))


def site_centroid(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder, [KEY, *SITE_LONGITUDES, *SITE_LATITUDES]).select(
        KEY, *[c.alias(n) for n, c in feat.site_centroid().items()]
    )


def nearest_site_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest withdrawal site in km; the per-key minimum also drops repeated rows."""
    return feat.nearest_site_distance(read_well_readings(spark, folder))


def nearest_withdrawal_site(spark: SparkSession, folder: str) -> DataFrame:
    """The withdrawal site nearest to each station, among the sites of all readings.

    Positions with a missing part or outside the globe are left out.
    """
    readings = read_well_readings(spark, folder)

    def places(pairs: list[tuple[str, str]]) -> DataFrame:
        found = [F.struct(F.col(lon).alias("longitude"), F.col(lat).alias("latitude")) for lon, lat in pairs]
        rows = readings.select(F.inline(F.array(*found)))
        return rows.where("longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90").distinct()

    sites = places(list(zip(SITE_LONGITUDES, SITE_LATITUDES, strict=True)))
    found = nearest_sites(places([(STATION_LONGITUDE, STATION_LATITUDE)]), sites)
    return found.withColumnsRenamed({"longitude": "station_longitude", "latitude": "station_latitude"})


def nearest_point_distance(spark: SparkSession, folder: str, latitude: float = 46.5, longitude: float = 2.5) -> DataFrame:
    """Km from one given point to the nearest withdrawal site of each reading."""
    return feat.nearest_site_distance(read_well_readings(spark, folder), point=(F.lit(latitude), F.lit(longitude)))


def measurement_type_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder, [KEY, *MODE_SLOTS]).select(
        KEY, *[c.alias(n) for n, c in feat.measurement_type_ratio().items()]
    )


def withdrawal_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.withdrawal_features(_readings(spark, folder, [KEY, *WITHDRAWAL_INPUT]))


def socioeconomic_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.socioeconomic_features(_readings(spark, folder, [KEY, *INSEE_COLUMNS]))


def distance_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.distance_features(_readings(spark, folder, [KEY, *DISTANCE_COLUMNS]))


def parse_measurement_date(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder, [KEY, MEASUREMENT_DATE]).select(
        KEY, parse_date(F.col(MEASUREMENT_DATE)).alias("measurement_date")
    )


def seasonality_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.seasonality_features(_readings(spark, folder, [KEY, MEASUREMENT_DATE]))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    date = parse_date(F.col(MEASUREMENT_DATE))
    return _readings(spark, folder, [KEY, MEASUREMENT_DATE]).select(
        KEY, *[c.alias(n) for n, c in calendar_parts(date).items()]
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All feature blocks of every distinct reading, weather statistics fitted on the same rows."""
    return feat.feature_matrix(_readings(spark, folder, FEATURE_INPUT), _tables(spark, folder))


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature matrix of the scoring readings with weather statistics from the training file."""
    tables = _tables(spark, folder)
    return feat.feature_matrix(distinct_scoring_readings(spark, folder, FEATURE_INPUT), tables)


def fill_depth_by_station_month(spark: SparkSession, folder: str) -> DataFrame:
    df = _readings(spark, folder, [KEY, "piezo_station_bss_code", MEASUREMENT_DATE, "piezo_station_investigation_depth"])
    return impute.fill_depth_by_station_month(df).select(KEY, "piezo_station_investigation_depth")


def fill_constant(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["piezo_producer_name", "piezo_measure_nature_name"]
    return impute.fill_constant(_readings(spark, folder, [KEY, *cols]), cols)


def weather_repair_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Weather-only repair: keep rows with every driver present, fill, keep complete rows."""
    df = impute.fill_temperature_identity(_readings(spark, folder, WEATHER_USED))
    df = df.drop(*WEATHER_DROPPED).na.drop(subset=list(impute.WEATHER_DRIVERS))
    tables = impute.fit_weather_tables(df.withColumn(impute.AMPLITUDE, F.lit(None).cast("double")))
    filled = impute.apply_weather_tables(df.withColumn(impute.AMPLITUDE, F.lit(None).cast("double")), tables)
    out = filled.select(KEY, *feat.WEATHER_FEATURES)
    return out.na.drop()


def merged_feature_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Station, withdrawal and seasonality blocks stored as separate tables, merged back.

    A block holds the readings with at least one present value among its input columns. The
    full outer merge keeps every key of any block, with NULL where a block has none.
    """
    from phreatic.operators.relational import merge_blocks

    df = _readings(spark, folder, FEATURE_INPUT)
    station = feat.station_features(df.na.drop("all", subset=STATION_FEATURE_COLUMNS))
    withdrawal = feat.withdrawal_features(df.na.drop("all", subset=WITHDRAWAL_INPUT))
    seasonality = feat.seasonality_features(df)
    return merge_blocks([station, withdrawal, seasonality], how="full")
