"""Fixed schema of the observation tables and the column families used by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "row_index"
TARGET = "piezo_groundwater_level_category"

# Weather columns in file order.
METEO_COLUMNS = [
    "meteo_rain_height",
    "meteo_evapotranspiration_grid",
    "meteo_sunshine_pct",
    "meteo_temperature_avg",
    "meteo_temperature_min",
    "meteo_temperature_max",
    "meteo_amplitude_tn_tx",
    "meteo_humidity_avg",
    "meteo_humidity_min",
    "meteo_pressure_avg",
    "meteo_cloudiness",
    "meteo_frost_duration",
    "meteo_wetting_duration",
    "meteo_humidity_duration_below_40_pct",
    "meteo_humidity_duration_above_80_pct",
    "meteo_radiation_direct",
    "meteo_radiation",
    "meteo_radiation_ir",
    "meteo_if_snow",
    "meteo_snow_height",
    "meteo_snow_thickness_6h",
    "meteo_snow_thickness_max",
]

# (name, type) of every column of the labelled readings table, in file order.
_FIELDS: list[tuple[str, T.DataType]] = (
    [
        (KEY, T.LongType()),
        (TARGET, T.StringType()),
        ("piezo_station_bss_code", T.StringType()),
        ("piezo_station_investigation_depth", T.DoubleType()),
        ("piezo_station_altitude", T.DoubleType()),
        ("piezo_station_longitude", T.DoubleType()),
        ("piezo_station_latitude", T.DoubleType()),
        ("piezo_station_update_date", T.StringType()),
        ("piezo_measurement_date", T.StringType()),
        ("piezo_obtention_mode", T.StringType()),
        ("piezo_status", T.StringType()),
        ("piezo_qualification", T.StringType()),
        ("piezo_continuity_code", T.LongType()),
        ("piezo_producer_name", T.StringType()),
        ("piezo_measure_nature_code", T.StringType()),
        ("piezo_measure_nature_name", T.StringType()),
    ]
    + [(c, T.DoubleType()) for c in METEO_COLUMNS]
    + [(f"prelev_volume_{j}", T.DoubleType()) for j in range(3)]
    + [("prelev_other_volume_sum", T.DoubleType())]
    + [(f"prelev_usage_label_{j}", T.StringType()) for j in range(3)]
    + [
        (name, T.DoubleType())
        for j in range(3)
        for name in (f"prelev_longitude_{j}", f"prelev_latitude_{j}")
    ]
    + [(f"prelev_volume_obtention_mode_label_{j}", T.StringType()) for j in range(3)]
    + [(f"prelev_commune_code_insee_{j}", T.StringType()) for j in range(3)]
    + [
        ("insee_pct_agri", T.StringType()),
        ("insee_pop_commune", T.DoubleType()),
        ("insee_med_living_level", T.StringType()),
        ("insee_pct_ind", T.StringType()),
        ("insee_pct_const", T.StringType()),
        ("distance_piezo_hydro", T.DoubleType()),
        ("distance_piezo_meteo", T.DoubleType()),
    ]
)

READINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _FIELDS])
SCORING_SCHEMA = T.StructType([f for f in READINGS_SCHEMA.fields if f.name != TARGET])
READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

DELIVERY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

USAGE_SLOTS = [f"prelev_usage_label_{j}" for j in range(3)]
VOLUME_SLOTS = [f"prelev_volume_{j}" for j in range(3)]
OTHER_VOLUME = "prelev_other_volume_sum"
MODE_SLOTS = [f"prelev_volume_obtention_mode_label_{j}" for j in range(3)]
SITE_LONGITUDES = [f"prelev_longitude_{j}" for j in range(3)]
SITE_LATITUDES = [f"prelev_latitude_{j}" for j in range(3)]
STATION_LONGITUDE = "piezo_station_longitude"
STATION_LATITUDE = "piezo_station_latitude"
STATION_CODE = "piezo_station_bss_code"
MEASUREMENT_DATE = "piezo_measurement_date"
UPDATE_DATE = "piezo_station_update_date"

STATION_FEATURE_COLUMNS = [
    "piezo_station_investigation_depth",
    "piezo_station_altitude",
    "piezo_station_longitude",
    "piezo_station_latitude",
    "piezo_obtention_mode",
]
INSEE_COLUMNS = [
    "insee_pct_agri",
    "insee_pop_commune",
    "insee_med_living_level",
    "insee_pct_ind",
    "insee_pct_const",
]
DISTANCE_COLUMNS = ["distance_piezo_hydro", "distance_piezo_meteo"]


def type_name(data_type: T.DataType) -> str:
    """Lower-case SQL name of a column type: bigint, double, string, ..."""
    return data_type.simpleString()


def numeric_columns(schema: T.StructType, exclude: tuple[str, ...] = (KEY,)) -> list[str]:
    """Names of the integer and floating columns of a schema, in order."""
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def double_columns(schema: T.StructType) -> list[str]:
    """Names of the floating columns of a schema, the ones that can hold NaN."""
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def text_columns(schema: T.StructType, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the string columns of a schema, in order."""
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]
