"""Comparison of tables before scoring, gaps between readings, and jobs over the scoring file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from phreatic.operators.profile import column_profile, compare_columns
from phreatic.operators.features import nearest_site_distance
from phreatic.operators.timeseries import month_gaps
from phreatic.plans import features, modeling, profiling
from phreatic.schema import KEY, SITE_LATITUDES, SITE_LONGITUDES


def test_month_gaps_lie_between_readings(spark):
    days = ["2020-01-31", "2020-02-01", "2020-05-10", "2020-05-10", "2020-07-02"]
    rows = [("a", dt.date.fromisoformat(day)) for day in days]
    rows += [("b", dt.date(2020, 1, 1)), ("b", None), (None, dt.date(2021, 1, 1))]
    found = month_gaps(spark.createDataFrame(rows, "station string, day date"), "station", "day").collect()
    assert sorted(map(tuple, found)) == [
        ("a", dt.date(2020, 3, 1), dt.date(2020, 4, 1), 2),
        ("a", dt.date(2020, 6, 1), dt.date(2020, 6, 1), 1),
    ]


def test_compare_columns(spark):
    shape = "n double, same long, gone double, t string"
    known = spark.createDataFrame([(1.0, 5, None, "x"), (3.0, 5, None, "y"), (None, 5, None, None)], shape)
    new = spark.createDataFrame([(4.0, 5, 1.0, "X"), (2.0, 6, None, "x"), (0.0, 5, 2.0, "z"), (2.0, 5, None, None)], shape)
    found = {row[0]: tuple(row)[1:] for row in compare_columns(known, new, known.columns).collect()}
    assert found["n"] == (pytest.approx(100 / 3), 0.0, pytest.approx(0.0), 2)
    assert found["same"] == (0.0, 0.0, None, 1)
    assert found["gone"] == (100.0, 50.0, None, 2)
    assert found["t"] == (pytest.approx(100 / 3), 25.0, None, 2)
    assert all(row.n_new_rows == 0 and not row.mean_shift for row in compare_columns(known, known, known.columns).collect())


def test_an_empty_training_table_gives_a_result(spark):
    new = spark.createDataFrame([(4.0, "x"), (None, "y")], "n double, t string")
    found = {row[0]: tuple(row)[1:] for row in compare_columns(new.limit(0), new, new.columns).collect()}
    assert found == {"n": (None, 50.0, None, 1), "t": (None, 0.0, None, 2)}


def test_profile_of_missing_and_large_numbers(spark):
    rows = [(i, None, 2**60 + i // 2) for i in range(5)]
    table = spark.createDataFrame(rows, "row_index long, gone double, large long")
    found = {row.column_name: row for row in column_profile(table).collect()}
    gone = found["gone"]
    assert (gone.n_distinct, gone.pct_missing, gone.mode_num, gone.mode_pct, gone.mean) == (1, 100.0, None, 100.0, None)
    assert (found["large"].n_distinct, found["large"].mode_pct) == (3, 40.0)


def test_every_scoring_column_is_compared(spark, tiny):
    assert profiling.scoring_file_check(spark, tiny).count() == 62


def test_distance_from_a_given_point(spark):
    sites = [(0.0, 1.0), (0.0, 2.0), (None, None)]
    row = (1, *[lat for lat, _ in sites], *[lon for _, lon in sites])
    shape = ", ".join([f"{KEY} long", *[f"{name} double" for name in [*SITE_LATITUDES, *SITE_LONGITUDES]]])
    found = nearest_site_distance(spark.createDataFrame([row], shape), point=(F.lit(0.0), F.lit(0.0))).first()
    assert found.min_distance == pytest.approx(111.319491, abs=1e-6)


def test_scoring_weather_equals_the_feature_matrix(spark, tiny):
    weather = features.weather_features_scoring(spark, tiny)
    matrix = features.scoring_features(spark, tiny).select(weather.columns)
    assert weather.count() > 0
    assert weather.exceptAll(matrix).count() == matrix.exceptAll(weather).count() == 0


def test_merged_blocks_keep_every_reading(spark, tiny):
    merged = features.merged_feature_blocks(spark, tiny)
    assert merged.count() == merged.select(KEY).distinct().count() == features.station_features(spark, tiny).count()


def test_search_refits_the_best_forest(spark, tiny, monkeypatch):
    monkeypatch.setattr(modeling, "GRID_NUM_TREES", (3,))
    monkeypatch.setattr(modeling, "GRID_MAX_DEPTHS", (1, 6))
    rows = modeling.grid_search(spark, tiny).collect()
    assert [(row.num_trees, row.max_depth) for row in rows] == [(3, 1), (3, 6)]
    best = max(rows, key=lambda row: row.mean_accuracy)
    assert [row for row in rows if row.is_best] == [best]
    assert 0 < best.mean_accuracy <= 1
