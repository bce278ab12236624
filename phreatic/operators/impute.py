"""Gap repair: identities, range-cell means and votes, group means, medians, modes, constants.

Everything that learns (cell means, votes, medians, modes) fits with a small number of
aggregations over the whole table and keeps only bounded state: the cells of the range
grid, one value per column. Applying the state is a projection with literals, so it adds
no shuffle and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.binning import bin_label_of, bin_values
from phreatic.functions.dates import parse_date
from phreatic.operators.common import JsonStateParams
from phreatic.operators.quantiles import exact_quantiles
from phreatic.presets import (
    DIRECT_EDGES,
    EVAP_EDGES,
    FROST_EDGES,
    RAD_EDGES,
    RAIN_EDGES,
    SNOW_VOTE_THRESHOLD,
    TMAX_EDGES,
    TMIN_EDGES,
    UNKNOWN_SENTINEL,
)
from phreatic.schema import KEY, MEASUREMENT_DATE, STATION_CODE

TMIN = "meteo_temperature_min"
TMAX = "meteo_temperature_max"
AMPLITUDE = "meteo_amplitude_tn_tx"
EVAP = "meteo_evapotranspiration_grid"
FROST = "meteo_frost_duration"
RAIN = "meteo_rain_height"
RADIATION = "meteo_radiation"
DIRECT = "meteo_radiation_direct"
TEMP_AVG = "meteo_temperature_avg"
IF_SNOW = "meteo_if_snow"
PRESSURE = "meteo_pressure_avg"
SUNSHINE = "meteo_sunshine_pct"
SNOW_DEPTHS = ("meteo_snow_height", "meteo_snow_thickness_max")
HUMIDITY = (
    "meteo_humidity_min",
    "meteo_humidity_avg",
    "meteo_humidity_duration_below_40_pct",
    "meteo_humidity_duration_above_80_pct",
)
WEATHER_DRIVERS = (RAIN, TMIN, TMAX, FROST, EVAP)

# Level-1 targets: (target, first bin, second bin or None, statistic).
LEVEL1 = (
    (TEMP_AVG, "tmin", "tmax", "mean"),
    (RADIATION, "evap", "tmax", "mean"),
    (IF_SNOW, "frost", "tmax", "vote"),
    (PRESSURE, "rain", None, "mean"),
)
# Level-2 targets, keyed by the range of radiation after its fill.
LEVEL2 = (DIRECT,) + HUMIDITY
# Level-3 target, keyed by the range of direct radiation after its fill.
LEVEL3 = (SUNSHINE,)


# ---------------------------------------------------------------- identities and ranges


def fill_temperature_identity(df: DataFrame) -> DataFrame:
    """amplitude = max - min, then min = max - amplitude, then max = min + amplitude.

    Only missing cells are filled; each step uses the values filled before it.
    """
    amp = F.coalesce(F.col(AMPLITUDE), F.col(TMAX) - F.col(TMIN))
    tmin = F.coalesce(F.col(TMIN), F.col(TMAX) - amp)
    tmax = F.coalesce(F.col(TMAX), tmin + amp)
    return df.withColumns({AMPLITUDE: amp, TMIN: tmin, TMAX: tmax})


def weather_bin_columns(df: DataFrame) -> dict[str, Column]:
    """Range labels the cascade groups by, from the columns as they are in ``df``."""
    return {
        "tmin_bin": bin_values(F.col(TMIN), TMIN_EDGES),
        "tmax_bin": bin_values(F.col(TMAX), TMAX_EDGES),
        "evap_bin": bin_values(F.col(EVAP), EVAP_EDGES),
        "frost_bin": bin_values(F.col(FROST), FROST_EDGES),
        "rain_bin": bin_values(F.col(RAIN), RAIN_EDGES),
        "rad_bin": bin_values(F.col(RADIATION), RAD_EDGES),
        "direct_bin": bin_values(F.col(DIRECT), DIRECT_EDGES),
    }


def bin_weather_values(df: DataFrame) -> DataFrame:
    """Row key and the seven range labels, after the temperature identity fill."""
    filled = fill_temperature_identity(df)
    bins = weather_bin_columns(filled)
    return filled.select(F.col(KEY), *[c.alias(n) for n, c in bins.items()])


# ---------------------------------------------------------------- the range-cell cascade

_SUM = "s_"
_CNT = "n_"
_NONE = "~"


def _cell(*parts: str | None) -> str | None:
    if any(p is None for p in parts):
        return None
    return "|".join(parts)


def _lookup(table: dict[str, dict], key: Column, field: str = "statistic", kind: str = "double") -> Column:
    """A fitted value of the key's cell, from a literal map; NULL for unknown cells."""
    values = [(cell, v[field]) for cell, v in table.items() if v.get(field) is not None]
    if not values:
        return F.lit(None).cast(kind)
    cast = float if kind == "double" else str
    mapping = F.create_map(*[x for cell, val in sorted(values) for x in (F.lit(cell), F.lit(cast(val)))])
    return F.try_element_at(mapping, key)


def _key(*cols: Column) -> Column:
    """Cell key: the range labels joined by '|'; NULL when any range is NULL."""
    return F.concat(*[x for i, c in enumerate(cols) for x in ((F.lit("|"), c) if i else (c,))])


def fit_weather_tables(df: DataFrame) -> dict:
    """Fit the ten lookup tables of the cascade in one aggregation.

    Level 2 groups by the range of radiation *after* its level-1 fill, and level 3 by the
    range of direct radiation after its level-2 fill. Rather than fit, apply and fit again,
    one aggregation collects sums and counts for fine cells that determine those ranges:
    the observed range, or the level-1 cell a missing value is filled from. Each row adds
    to six (set, cell) keys, combined map-side, so only a few hundred cell rows reach the
    driver, where the tables are assembled. Sums and counts add up exactly, so the result
    equals fitting level by level.
    """
    filled = fill_temperature_identity(df)
    filled = filled.withColumns({f"_{n}": c for n, c in weather_bin_columns(filled).items()})
    tmin, tmax, evap, frost, rain, rad, direct = (
        F.col("_tmin_bin"), F.col("_tmax_bin"), F.col("_evap_bin"), F.col("_frost_bin"),
        F.col("_rain_bin"), F.col("_rad_bin"), F.col("_direct_bin"),
    )
    rad_missing = F.col(RADIATION).isNull()
    direct_missing = F.col(DIRECT).isNull()

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(_NONE))

    # level-2 key: observed radiation range, or the (evap, tmax) cell of a missing value
    rad_key = F.concat_ws("|", text(rad_missing), text(rad), text(F.when(rad_missing, evap)), text(F.when(rad_missing, tmax)))
    # level-3 key: observed direct range, or the level-2 key of a missing value
    direct_key = F.concat_ws("|", text(direct_missing), text(direct), text(F.when(direct_missing, rad_key)))
    keys = [_key(tmin, tmax), _key(evap, tmax), _key(frost, tmax), rain, rad_key, direct_key]
    targets = [TEMP_AVG, RADIATION, IF_SNOW, PRESSURE, *LEVEL2, *LEVEL3]
    pairs = F.array(*[F.struct(F.lit(i).alias("cell_set"), k.alias("cell")) for i, k in enumerate(keys)])
    exploded = filled.select(F.inline(pairs), *[F.col(t) for t in targets]).filter(F.col("cell").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for t in targets:
        aggs.append(F.sum(t).alias(_SUM + t))
        aggs.append(F.count(t).alias(_CNT + t))
    cells = exploded.groupBy("cell_set", "cell").agg(*aggs).collect()
    by_set: dict[int, list] = {i: [] for i in range(len(keys))}
    for r in cells:
        by_set[r["cell_set"]].append(r)

    tables: dict[str, dict[str, list]] = {}

    def add(target: str, cell: str | None, row) -> None:
        if cell is None:
            return
        entry = tables.setdefault(target, {}).setdefault(cell, [0, 0, 0.0])
        entry[0] += row["rows"]
        entry[1] += row[_CNT + target]
        entry[2] += row[_SUM + target] or 0.0

    for i, (target, _a, _b, _kind) in enumerate(LEVEL1):
        for r in by_set[i]:
            add(target, r["cell"], r)
    stats = _finish(tables)

    def none(x: str) -> str | None:
        return None if x == _NONE else x

    def rad_cell(key: str) -> str | None:
        missing, obs, evap_b, tmax_b = (none(x) for x in key.split("|"))
        if missing == "false":
            return obs
        value = stats.get(RADIATION, {}).get(_cell(evap_b, tmax_b) or "", {}).get("statistic")
        return bin_label_of(value, RAD_EDGES)

    for r in by_set[4]:
        cell = rad_cell(r["cell"])
        for t in LEVEL2:
            add(t, cell, r)
    stats = _finish(tables)

    for r in by_set[5]:
        missing, obs, inner = r["cell"].split("|", 2)
        if missing == "false":
            cell = none(obs)
        else:
            value = stats.get(DIRECT, {}).get(rad_cell(inner) or "", {}).get("statistic")
            cell = bin_label_of(value, DIRECT_EDGES)
        for t in LEVEL3:
            add(t, cell, r)
    return _finish(tables)


def _finish(tables: dict[str, dict[str, list]]) -> dict:
    out: dict[str, dict[str, dict]] = {}
    for target, cells in tables.items():
        vote = target == IF_SNOW
        for cell, (rows, n_obs, total) in cells.items():
            mean = total / n_obs if n_obs else None
            if vote:
                stat = 1.0 if (mean is not None and mean > SNOW_VOTE_THRESHOLD) else 0.0
            else:
                stat = mean
            entry = {"rows": rows, "n_observed": n_obs, "statistic": stat}
            if target == RADIATION:
                entry["range"] = bin_label_of(stat, RAD_EDGES)
            elif target == DIRECT:
                entry["range"] = bin_label_of(stat, DIRECT_EDGES)
            out.setdefault(target, {})[cell] = entry
    return out


def weather_tables_frame(spark, tables: dict) -> DataFrame:
    """The fitted tables as rows (target, bin_a, bin_b, n_observed, statistic)."""
    rows = []
    for target, cells in tables.items():
        for cell, v in cells.items():
            parts = cell.split("|")
            rows.append((target, parts[0], parts[1] if len(parts) > 1 else None, int(v["n_observed"]), v["statistic"]))
    schema = "target string, bin_a string, bin_b string, n_observed bigint, statistic double"
    return spark.createDataFrame(rows, schema)


_HELPERS = (
    "_tmin_b", "_tmax_b", "_evap_b", "_frost_b", "_rain_b", "_k_temp", "_k_rad", "_k_snow", "_rad_b", "_direct_b",
    "_rad_obs_b", "_rad_obs_present", "_direct_obs_b", "_direct_obs_present",
)


def apply_weather_tables(df: DataFrame, tables: dict) -> DataFrame:
    """Fill weather gaps from fitted tables; present values never change.

    Order: temperature identity; temperature_avg, radiation, pressure and the snow flag,
    which then zeroes snow depths where it is 0; direct radiation and humidity by the range
    of radiation as filled; sunshine by the range of direct radiation as filled. Ranges
    and cell keys are helper columns, so each is computed once per row.
    """
    filled = fill_temperature_identity(df)
    b = weather_bin_columns(filled)
    step = filled.withColumns(
        {
            "_tmin_b": b["tmin_bin"],
            "_tmax_b": b["tmax_bin"],
            "_evap_b": b["evap_bin"],
            "_frost_b": b["frost_bin"],
            "_rain_b": b["rain_bin"],
            "_rad_obs_b": b["rad_bin"],
            "_rad_obs_present": F.col(RADIATION).isNotNull(),
            "_direct_obs_b": b["direct_bin"],
            "_direct_obs_present": F.col(DIRECT).isNotNull(),
        }
    ).withColumns(
        {
            "_k_temp": _key(F.col("_tmin_b"), F.col("_tmax_b")),
            "_k_rad": _key(F.col("_evap_b"), F.col("_tmax_b")),
            "_k_snow": _key(F.col("_frost_b"), F.col("_tmax_b")),
        }
    )

    def fill(target: str, key: str) -> Column:
        return F.coalesce(F.col(target), _lookup(tables.get(target, {}), F.col(key)))

    vote = F.coalesce(_lookup(tables.get(IF_SNOW, {}), F.col("_k_snow")), F.lit(0.0))
    step = step.withColumns(
        {
            TEMP_AVG: fill(TEMP_AVG, "_k_temp"),
            RADIATION: fill(RADIATION, "_k_rad"),
            PRESSURE: fill(PRESSURE, "_rain_b"),
            IF_SNOW: F.coalesce(F.col(IF_SNOW), F.when(F.col("_k_snow").isNotNull(), vote)),
        }
    )
    step = zero_snow_depths(step)
    # Range of radiation after its fill: observed range, or the range of the fitted mean
    # of the (evap, tmax) cell it was filled from; likewise for direct radiation.
    step = step.withColumn(
        "_rad_b",
        F.when(F.col("_rad_obs_present"), F.col("_rad_obs_b")).otherwise(
            _lookup(tables.get(RADIATION, {}), F.col("_k_rad"), "range", "string")
        ),
    )
    step = step.withColumns({t: fill(t, "_rad_b") for t in LEVEL2})
    step = step.withColumn(
        "_direct_b",
        F.when(F.col("_direct_obs_present"), F.col("_direct_obs_b")).otherwise(
            _lookup(tables.get(DIRECT, {}), F.col("_rad_b"), "range", "string")
        ),
    )
    step = step.withColumns({t: fill(t, "_direct_b") for t in LEVEL3})
    return step.drop(*_HELPERS)


def zero_snow_depths(df: DataFrame) -> DataFrame:
    """Both snow depths become 0 where the snow flag is 0; a missing flag changes nothing."""
    return df.withColumns(
        {c: F.when(F.col(IF_SNOW) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in SNOW_DEPTHS}
    )


def fill_snow_flag(df: DataFrame, tables: dict) -> DataFrame:
    """The snow-flag vote alone: a missing flag takes its (frost, tmax) cell's vote."""
    filled = fill_temperature_identity(df)
    b = weather_bin_columns(filled)
    keyed = filled.withColumn("_k_snow", _key(b["frost_bin"], b["tmax_bin"]))
    vote = F.coalesce(_lookup(tables.get(IF_SNOW, {}), F.col("_k_snow")), F.lit(0.0))
    return keyed.withColumn(
        IF_SNOW, F.coalesce(F.col(IF_SNOW), F.when(F.col("_k_snow").isNotNull(), vote))
    ).drop("_k_snow")


class WeatherGapFiller(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the cascade's cell statistics; the model fills weather gaps in place."""

    def _fit(self, dataset: DataFrame) -> "WeatherGapFillerModel":
        return WeatherGapFillerModel().set_state(fit_weather_tables(dataset))


class WeatherGapFillerModel(Model, JsonStateParams, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_weather_tables(dataset, self.get_state())


# ---------------------------------------------------------------- group means, medians, modes


def fill_group_mean(df: DataFrame, target: str, keys: Sequence[Column | str], key_names: Sequence[str]) -> DataFrame:
    """Fill a column with the mean of its group; rows with a NULL key are left as they are.

    The group means are one aggregation, joined back as a lookup table, which keeps a hot
    group from landing in one window task. Adaptive execution broadcasts small means and
    splits hot groups otherwise.
    """
    keyed = df.withColumns({n: (F.col(k) if isinstance(k, str) else k) for n, k in zip(key_names, keys)})
    valid = F.lit(True)
    for n in key_names:
        valid = valid & F.col(n).isNotNull()
    means = (
        keyed.filter(valid & F.col(target).isNotNull())
        .groupBy(*key_names)
        .agg(F.avg(target).alias("_group_mean"))
    )
    joined = keyed.join(means, on=list(key_names), how="left")
    return joined.withColumn(
        target, F.when(valid, F.coalesce(F.col(target), F.col("_group_mean"))).otherwise(F.col(target))
    ).drop("_group_mean", *key_names)


def fill_depth_by_station_month(df: DataFrame) -> DataFrame:
    """Well depth filled with the mean of its station code and calendar month over all years."""
    return fill_group_mean(
        df,
        "piezo_station_investigation_depth",
        [F.col(STATION_CODE), F.month(parse_date(F.col(MEASUREMENT_DATE)))],
        ["_code", "_month"],
    )


def fill_constant(df: DataFrame, columns: Sequence[str], value: str = UNKNOWN_SENTINEL) -> DataFrame:
    """Missing text becomes a sentinel; empty text is a value and stays."""
    return df.na.fill(value, subset=list(columns))


def column_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list]:
    """Exact interpolated quantiles of present values per column, None without any."""
    if not columns:
        return {}
    found = {r["column_name"]: r["quantiles"] for r in exact_quantiles(df, columns, probabilities).collect()}
    return {c: found.get(c) for c in columns}


def unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (column_name, value) of text columns, in one pass over the rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent present value per text column; ties go to the smallest value.

    One pass to long form, one count per (column, value) with map-side combining, then a
    tiny per-column pick. Hot values collapse in the map-side combine, so there is no skew.
    """
    counts = (
        unpivot_text(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("best")
    )
    return best.select(
        "column_name",
        F.col("best.value").alias("mode_value"),
        F.col("best.n").cast("long").alias("mode_count"),
    )
