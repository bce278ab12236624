"""Feature blocks of a reading. Each block is a projection over the same rows.

The feature matrix composes the blocks in one ``select`` over the readings instead of
joining blocks back on the key, so once the weather statistics are fitted it needs no
shuffle beyond the one that keeps one row per key.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.dates import month_cosine, parse_date
from phreatic.functions.geo import with_nearest_km
from phreatic.functions.labels import label_count, label_share, slot_counts
from phreatic.functions.numeric import coerce_numeric, row_mean, row_sum, row_variance, safe_ratio
from phreatic.operators.impute import apply_weather_tables
from phreatic.presets import MEASUREMENT_TYPE_LABEL, NAMED_USAGES, WEATHER_DROPPED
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
    TARGET,
    USAGE_SLOTS,
    VOLUME_SLOTS,
)

WEATHER_FEATURES = [c for c in METEO_COLUMNS if c not in WEATHER_DROPPED]
INSEE_TEXT = ["insee_pct_agri", "insee_med_living_level", "insee_pct_ind", "insee_pct_const"]


def _cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]


def volume_stats() -> dict[str, Column]:
    """Total, share of site 0, mean and sample variance of the site volumes."""
    volumes = _cols(VOLUME_SLOTS)
    total = row_sum(volumes + [F.col(OTHER_VOLUME)])
    return {
        "total_volume": total,
        "largest_ratio": safe_ratio(F.col(VOLUME_SLOTS[0]), total),
        "volume_mean": row_mean(volumes),
        "volume_variance": row_variance(volumes),
    }


def site_centroid() -> dict[str, Column]:
    """Planar mean position of the three sites; NULL if any coordinate is missing."""
    return {
        "mean_longitude": row_mean(_cols(SITE_LONGITUDES)),
        "mean_latitude": row_mean(_cols(SITE_LATITUDES)),
    }


def measurement_type_ratio(label: str = MEASUREMENT_TYPE_LABEL) -> dict[str, Column]:
    """Share of the three volume obtention modes equal to the label."""
    return {"measurement_type_ratio": label_share(_cols(MODE_SLOTS), label)}


def named_usage_counts() -> dict[str, Column]:
    """Slots exactly equal to each named usage label, 0 to 3."""
    slots = _cols(USAGE_SLOTS)
    return {name: label_count(slots, label) for name, label in NAMED_USAGES}


def usage_counts() -> dict[str, Column]:
    """MAP of every present usage label to its slot count; NULL when all slots are missing."""
    return {"usage_counts": slot_counts(_cols(USAGE_SLOTS))}


def nearest_site_distance(
    df: DataFrame, name: str = "min_distance", point: tuple[Column, Column] | None = None
) -> DataFrame:
    """(row_index, km on WGS-84 to the nearest withdrawal site), per key.

    Distances start at ``point`` (latitude, longitude), or at the station without one.
    """
    latitude, longitude = point or (F.col(STATION_LATITUDE), F.col(STATION_LONGITUDE))
    sites = [(F.col(lat), F.col(lon)) for lat, lon in zip(SITE_LATITUDES, SITE_LONGITUDES)]
    return with_nearest_km(df, KEY, name, latitude, longitude, sites)


def withdrawal_columns() -> dict[str, Column]:
    return {**volume_stats(), **site_centroid(), **measurement_type_ratio(), **named_usage_counts(), **usage_counts()}


def seasonality_columns() -> dict[str, Column]:
    month = F.month(parse_date(F.col(MEASUREMENT_DATE)))
    return {"month": month.cast("int"), "month_cosine": month_cosine(month)}


def socioeconomic_columns() -> dict[str, Column]:
    out = {c: coerce_numeric(F.col(c)) for c in INSEE_TEXT}
    out["insee_pop_commune"] = F.col("insee_pop_commune")
    return {c: out[c] for c in INSEE_COLUMNS}


def _select(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    front = [F.col(k) for k in (keep or [KEY])]
    return df.select(*front, *[c.alias(n) for n, c in columns.items()])


def weather_features(df: DataFrame, tables: dict) -> DataFrame:
    """Row key and the 17 weather features, gaps filled from fitted tables."""
    filled = apply_weather_tables(df, tables)
    return filled.select(F.col(KEY), *_cols(WEATHER_FEATURES))


def station_features(df: DataFrame) -> DataFrame:
    return df.select(F.col(KEY), *_cols(STATION_FEATURE_COLUMNS))


def withdrawal_features(df: DataFrame) -> DataFrame:
    return _select(df, withdrawal_columns())


def socioeconomic_features(df: DataFrame) -> DataFrame:
    return _select(df, socioeconomic_columns())


def distance_features(df: DataFrame) -> DataFrame:
    return df.select(F.col(KEY), *_cols(DISTANCE_COLUMNS))


def seasonality_features(df: DataFrame) -> DataFrame:
    return _select(df, seasonality_columns())


def feature_columns(with_seasonality: bool = True) -> dict[str, Column]:
    """Every feature-matrix column as an expression over weather-filled readings."""
    cols: dict[str, Column] = {c: F.col(c) for c in WEATHER_FEATURES}
    cols.update({c: F.col(c) for c in STATION_FEATURE_COLUMNS})
    cols.update(withdrawal_columns())
    if with_seasonality:
        cols.update(seasonality_columns())
    return cols


FEATURE_MATRIX_COLUMNS = (
    WEATHER_FEATURES
    + STATION_FEATURE_COLUMNS
    + ["total_volume", "largest_ratio", "volume_mean", "volume_variance", "mean_longitude", "mean_latitude"]
    + ["measurement_type_ratio"]
    + [name for name, _ in NAMED_USAGES]
    + ["usage_counts", "month", "month_cosine"]
)


def feature_matrix(df: DataFrame, tables: dict, keep: list[str] | None = None, with_seasonality: bool = True) -> DataFrame:
    """Weather, station, withdrawal and seasonality blocks side by side, one projection."""
    return _select(apply_weather_tables(df, tables), feature_columns(with_seasonality), keep)


class FeatureBlocks(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Projects weather-filled readings onto the feature-matrix columns, keeping the key.

    The key, the target and any label, split or fold column present are carried along, so the same stage serves training and
    scoring.
    """

    def __init__(self) -> None:
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = [c for c in (KEY, TARGET, "label_code", "split", "fold") if c in dataset.columns]
        return _select(dataset, feature_columns(), keep)
