"""Hand-computed cases for the operators, on small rows built here (values made up)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from phreatic.functions.binning import bin_values
from phreatic.functions.dates import calendar_parts, month_from_token, parse_date
from phreatic.functions.geo import vincenty_km
from phreatic.functions.numeric import coerce_numeric
from phreatic.operators import encode, features, impute, metrics, profile, sampling, timeseries
from phreatic.presets import TMIN_EDGES
from phreatic.schema import READINGS_SCHEMA


def readings(spark, rows: list[dict]):
    """Rows with the full readings schema; unspecified cells are NULL."""
    full = [tuple(r.get(f.name) for f in READINGS_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


def test_temperature_identity(spark):
    rows = [(1, 2.0, 10.0, None), (2, None, 10.0, 8.0), (3, 2.0, None, 8.0), (4, None, None, 8.0)]
    df = spark.createDataFrame(rows, "row_index long, meteo_temperature_min double, meteo_temperature_max double, meteo_amplitude_tn_tx double")
    out = {r[0]: tuple(r[1:]) for r in impute.fill_temperature_identity(df).collect()}
    assert out[1] == out[2] == out[3] == (2.0, 10.0, 8.0)
    assert out[4] == (None, None, 8.0)


def test_bin_values_edges(spark):
    df = spark.createDataFrame([(-31.0,), (-30.0,), (5.0,), (39.75,), (40.0,), (None,)], "v double")
    got = [r[0] for r in df.select(bin_values(F.col("v"), TMIN_EDGES)).collect()]
    assert got == [None, "-30-5", "5-10", "20-40", None, None]


def _weather_rows(spark, rows):
    return readings(spark, [dict(row_index=i + 1, **r) for i, r in enumerate(rows)])


def test_binned_mean_fill(spark):
    # Cell A: tmin 0 (-30-5), tmax 25 (20-30); cell B: tmin 12, tmax 25; no bin: tmin -40.
    rows = [
        dict(meteo_temperature_min=0.0, meteo_temperature_max=25.0, meteo_temperature_avg=10.0),
        dict(meteo_temperature_min=0.0, meteo_temperature_max=25.0, meteo_temperature_avg=20.0),
        dict(meteo_temperature_min=0.0, meteo_temperature_max=25.0),
        dict(meteo_temperature_min=12.0, meteo_temperature_max=25.0),
        dict(meteo_temperature_min=-40.0, meteo_temperature_max=25.0, meteo_temperature_avg=7.0),
        dict(meteo_temperature_min=-40.0, meteo_temperature_max=25.0),
    ]
    df = _weather_rows(spark, rows)
    tables = impute.fit_weather_tables(df)
    out = {r[0]: r[1] for r in impute.apply_weather_tables(df, tables).select("row_index", "meteo_temperature_avg").collect()}
    assert [out[i] for i in range(1, 7)] == [10.0, 20.0, 15.0, None, 7.0, None]


def test_snow_vote_and_zeroing(spark):
    # Cells by (frost, tmax): A frost 50, B frost 500, C frost 1200; all tmax 25.
    rows = [
        dict(meteo_frost_duration=50.0, meteo_temperature_max=25.0, meteo_if_snow=1.0),
        dict(meteo_frost_duration=50.0, meteo_temperature_max=25.0, meteo_if_snow=1.0),
        dict(meteo_frost_duration=50.0, meteo_temperature_max=25.0, meteo_if_snow=0.0, meteo_snow_height=12.0),
        dict(meteo_frost_duration=50.0, meteo_temperature_max=25.0),
        dict(meteo_frost_duration=500.0, meteo_temperature_max=25.0, meteo_if_snow=1.0, meteo_snow_height=12.0),
        dict(meteo_frost_duration=500.0, meteo_temperature_max=25.0, meteo_if_snow=0.0),
        dict(meteo_frost_duration=500.0, meteo_temperature_max=25.0, meteo_snow_height=12.0),
        dict(meteo_frost_duration=1200.0, meteo_temperature_max=25.0),
        dict(meteo_frost_duration=5000.0, meteo_temperature_max=25.0, meteo_snow_height=12.0),
    ]
    df = _weather_rows(spark, rows)
    tables = impute.fit_weather_tables(df)
    flags = {r[0]: r[1] for r in impute.fill_snow_flag(df, tables).select("row_index", "meteo_if_snow").collect()}
    assert [flags[i] for i in (4, 7, 8, 9)] == [1.0, 0.0, 0.0, None]
    zeroed = {r[0]: r[1] for r in impute.zero_snow_depths(impute.fill_snow_flag(df, tables)).select("row_index", "meteo_snow_height").collect()}
    assert zeroed[3] == 0.0 and zeroed[5] == 12.0 and zeroed[7] == 0.0 and zeroed[9] == 12.0


def test_group_mean_fill_leaves_null_keys(spark):
    rows = [(1, "a", 1.0), (2, "a", None), (3, None, 5.0), (4, None, None)]
    df = spark.createDataFrame(rows, "row_index long, k string, v double")
    out = {r["row_index"]: r["v"] for r in impute.fill_group_mean(df, "v", ["k"], ["_k"]).collect()}
    assert [out[i] for i in range(1, 5)] == [1.0, 1.0, 5.0, None]


def test_median_and_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None)], "x double, t string")
    assert impute.column_quantiles(df, ["x"], [0.5])["x"] == [2.5]
    modes = impute.column_modes(df, ["t"]).collect()
    assert modes[0]["mode_value"] == "a" and modes[0]["mode_count"] == 2


def test_volume_stats(spark):
    rows = [dict(row_index=1, prelev_volume_0=1.0, prelev_volume_1=2.0, prelev_volume_2=6.0, prelev_other_volume_sum=1.0),
            dict(row_index=2, prelev_volume_0=1.0, prelev_volume_1=2.0, prelev_other_volume_sum=1.0),
            dict(row_index=3, prelev_volume_0=0.0, prelev_volume_1=0.0, prelev_volume_2=0.0, prelev_other_volume_sum=0.0)]
    df = readings(spark, rows).select("row_index", *[c.alias(n) for n, c in features.volume_stats().items()])
    out = {r[0]: tuple(r[1:]) for r in df.collect()}
    assert out[1] == (10.0, 0.1, 3.0, 7.0)
    assert out[2] == (None, None, None, 0.5)
    assert out[3] == (0.0, None, 0.0, 0.0)


def test_usage_counts(spark):
    rows = [dict(row_index=1, prelev_usage_label_0="Irrigation", prelev_usage_label_1="Irrigation"), dict(row_index=2)]
    df = features.withdrawal_features(readings(spark, rows))
    out = {r["row_index"]: r for r in df.collect()}
    assert out[1]["irrigation_count"] == 2 and out[2]["irrigation_count"] == 0
    assert out[1]["usage_counts"] == {"Irrigation": 2} and out[2]["usage_counts"] is None


def test_geodesic_hand_case():
    import numpy as np

    km = vincenty_km(np.array([0.0, 0.0]), np.array([0.0, 0.0]), np.array([0.0, 0.0]), np.array([1.0, 2.0]))
    assert round(float(km.min()), 6) == 111.319491


def test_nearest_site_skips_missing(spark):
    rows = [dict(row_index=1, piezo_station_latitude=0.0, piezo_station_longitude=0.0,
                 prelev_latitude_0=0.0, prelev_longitude_0=1.0, prelev_latitude_1=0.0, prelev_longitude_1=2.0),
            dict(row_index=2, piezo_station_latitude=0.0)]
    out = {r[0]: r[1] for r in features.nearest_site_distance(readings(spark, rows)).collect()}
    assert round(out[1], 6) == 111.319491 and out[2] is None


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("1.5",), ("1e3",), ("1,5",), ("1d",), ("",), (" 2 ",)], "t string")
    assert [r[0] for r in df.select(coerce_numeric(F.col("t"))).collect()] == [1.5, 1000.0, None, None, None, 2.0]


def test_parse_date(spark):
    import datetime

    df = spark.createDataFrame([("2020-01-05",), ("2020-1-5",), ("2020-02-30",), ("2020-01-05 10:00:00",), ("unknown",)], "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    assert got == [datetime.date(2020, 1, 5), datetime.date(2020, 1, 5), None, None, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2020-02-29",), ("2021-01-01",)], "t string")
    parts = calendar_parts(parse_date(F.col("t")))
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert tuple(rows[0]) == (6, 29, 0, 29, 1, 60, 9, 2020)
    assert tuple(rows[1]) == (5, 1, 1, 31, 0, 1, 53, 2020)


def test_month_from_token(spark):
    df = spark.createDataFrame([("Thu Jun 10 00:00:00 UTC 2020",), ("Mon dec 01",), ("junk",), (None,)], "t string")
    assert [r[0] for r in df.select(month_from_token(F.col("t"))).collect()] == [6, 12, None, None]


def test_lags_and_backfill(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0), (2, "b", 10.0), (3, "a", 2.0), (4, "b", 20.0)], "row_index long, s string, v double"
    ).withColumn("d", F.expr("date_add(date'2020-01-01', cast(row_index as int))"))
    lag = {r[0]: r[3] for r in timeseries.lags_long(df, ["s"], "d", ["v"], 1).collect()}
    assert [lag[i] for i in range(1, 5)] == [None, None, 1.0, 10.0]
    filled = {r[0]: r[3] for r in timeseries.lags_long(df, ["s"], "d", ["v"], 1, backfill=True).collect()}
    assert [filled[i] for i in range(1, 5)] == [1.0, 10.0, 1.0, 10.0]


def test_lags_cross_many_buckets(spark):
    # One hot station with several readings a day: lags must cross day buckets.
    rows = [(i, "hot", float(i), i // 3) for i in range(1, 40)] + [(100 + i, "cold", float(-i), i) for i in range(5)]
    df = spark.createDataFrame(rows, "row_index long, s string, v double, day int")
    got = {(r[0], r[2]): r[3] for r in timeseries.lags_long(df, ["s"], "day", ["v"], 3).collect()}
    for i in range(1, 40):
        for j in (1, 2, 3):
            assert got[(i, j)] == (float(i - j) if i - j >= 1 else None)


def test_column_profile_cases(spark):
    rows = [(1, None, None), (2, None, None), (3, None, None), (4, "x", 1.0), (5, "x", 1.0), (6, "y", 2.0)]
    df = spark.createDataFrame(rows, "row_index long, t string, n double")
    prof = {r["column_name"]: r for r in profile.column_profile(df).collect()}
    t, n = prof["t"], prof["n"]
    assert (t["n_distinct"], t["pct_missing"], t["mode_text"], t["mode_pct"]) == (3, 50.0, None, 50.0)
    assert (n["n_distinct"], n["mode_num"], n["mode_pct"]) == (3, 1.0, 66.7)


def test_split_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "row_index long")
    split = sampling.split_column(df, 0.2, 42).groupBy("split").count().collect()
    assert {r[0]: r[1] for r in split} == {"train": 8, "validation": 3}


def test_sample_exact_and_positions(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_index").repartition(7)
    sample = sampling.sample_exact(df, 1234, 7)
    assert sample.count() == 1234 and sample.distinct().count() == 1234
    again = sampling.sample_exact(df.repartition(3), 1234, 7)
    assert sample.exceptAll(again).count() == 0
    pos = sampling.shuffle_positions(df, 42)
    assert sorted(r[0] for r in pos.select("position").collect()) == list(range(5000))


def test_stratified_folds_balanced(spark):
    df = spark.createDataFrame([(i, "abc"[i % 3] if i % 7 else "z") for i in range(1000)], "row_index long, c string")
    folds = sampling.stratified_folds(df, "c", 3, 42).groupBy("c", "fold").count().collect()
    by_class: dict = {}
    for r in folds:
        by_class.setdefault(r[0], []).append(r[2])
    assert all(max(v) - min(v) <= 1 and len(v) == 3 for v in by_class.values())


def test_label_codes_and_factorize(spark):
    df = spark.createDataFrame([(1, "z"), (2, "a"), (3, "z")], "row_index long, c string")
    labels = encode.vocabulary(df, "c")
    assert [r[0] for r in df.orderBy("row_index").select(encode.code_of(F.col("c"), labels)).collect()] == [1, 0, 1]
    df2 = spark.createDataFrame([(1, "z"), (2, None), (3, "a"), (4, "z")], "row_index long, c string")
    got = {r[0]: r[1] for r in encode.factorize(df2, "c").collect()}
    assert [got[i] for i in range(1, 5)] == [0, -1, 1, 0]


def test_one_hot_unseen(spark):
    df = spark.createDataFrame([(1, "b"), (2, "c")], "row_index long, m string")
    got = {(r[0], r[1]): r[2] for r in encode.one_hot_long(df, "m", ["a", "b"]).collect()}
    assert (got[(1, "a")], got[(1, "b")], got[(2, "a")], got[(2, "b")]) == (0, 1, 0, 0)


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "t string, p string")
    acc = metrics.accuracy(df, "t", "p").first()
    assert acc["accuracy"] == 0.5
    report = {r["class_label"]: r for r in metrics.classification_report(metrics.confusion_counts(df, "t", "p")).collect()}
    assert math.isclose(report["a"]["f1"], 2 / 3) and math.isclose(report["b"]["f1"], 0.5) and report["c"]["f1"] == 0.0
    assert math.isclose(report["weighted avg"]["f1"], 11 / 24) and math.isclose(report["macro avg"]["f1"], 7 / 18)
    assert metrics.confusion_counts(df, "t", "p").count() == 9


@pytest.mark.parametrize("column", ["meteo_temperature_avg", "meteo_radiation"])
def test_nan_is_missing(spark, column):
    df = readings(spark, [dict(row_index=1, **{column: float("nan")})])
    from phreatic.sources.tables import normalize_missing

    assert normalize_missing(df).first()[column] is None


def test_merge_blocks_and_prefix(spark):
    from phreatic.operators.relational import head_rows, key_prefix, merge_blocks

    a = spark.createDataFrame([(1, "x"), (2, "y")], "row_index long, a string")
    b = spark.createDataFrame([(2, 5.0), (3, 6.0)], "row_index long, b double")
    assert merge_blocks([a, b], "inner").count() == 1
    assert merge_blocks([a, b], "left").count() == 2
    assert merge_blocks([a, b], "full").count() == 3
    keys = spark.range(0, 1000).withColumnRenamed("id", "row_index")
    assert sorted(r[0] for r in key_prefix(keys, 10).collect()) == list(range(10))
    assert [r[0] for r in head_rows(keys, 3).collect()] == [0, 1, 2]


def test_csv_round_trip(spark, tiny):
    from phreatic.plans.ingest import readings_csv_round_trip
    from phreatic.sources.tables import distinct_well_readings

    back = readings_csv_round_trip(spark, tiny)
    original = distinct_well_readings(spark, tiny)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0
