"""Pairwise moments and correlations against NumPy on the rows where both columns are present."""

from __future__ import annotations

import math

import numpy as np

from phreatic.operators.moments import MOMENTS, co_moments
from phreatic.operators.profile import correlation_pairs
from phreatic.plans import profiling


def test_moments_equal_numpy_far_from_zero(spark):
    random = np.random.default_rng(2)
    values = random.normal(0, 1, (900, 5)) + random.normal(0, 1, (900, 1))
    values += [0, 1e8, -1e8, 5, 0]
    values[random.random(values.shape) < 0.3] = np.nan
    values[:, 4] = np.where(np.isnan(values[:, 0]), np.nan, 0.1)
    values[:3, 4] = [7, 7, 7]
    values[:3, 3] = np.nan
    names = ["a", "b b", "c.d", "e`f", "mostly constant"]
    schema = ", ".join("`" + name.replace("`", "``") + "` double" for name in names)
    table = spark.createDataFrame(values.tolist(), schema).repartition(7)
    quoted = ["`" + name.replace("`", "``") + "`" for name in names]
    found = {(r.a, r.b): r for r in co_moments(table, quoted).collect()}
    correlated = {(r.column_a, r.column_b): r.r for r in correlation_pairs(table, quoted).collect()}
    assert len(found) == len(correlated) == 25
    for (a, b), row in found.items():
        both = values[~np.isnan(values[:, a]) & ~np.isnan(values[:, b])][:, [a, b]]
        spread = both - both.mean(axis=0)
        wanted = [len(both), *both.mean(axis=0), *(spread**2).sum(axis=0), spread.prod(axis=1).sum()]
        assert np.allclose([row[name] for name in MOMENTS[:6]], wanted, rtol=1e-9, atol=1e-6)
        assert [row.low_a, row.high_b] == [both[:, 0].min(), both[:, 1].max()]
        r = correlated[quoted[a], quoted[b]]
        if (both.min(axis=0) == both.max(axis=0)).any():
            assert r is None
        else:
            assert math.isclose(r, np.corrcoef(both.T)[0, 1], abs_tol=1e-9)
    # Constant only where the other is present.
    assert correlated[quoted[3], quoted[4]] is None and correlated[quoted[0], quoted[4]] is not None


def test_no_rows_and_no_overlap(spark):
    table = spark.createDataFrame([(1.0, None), (2.0, None), (None, 3.0), (None, float("nan"))], "x double, y double")
    found = {(r.column_a, r.column_b): r.r for r in correlation_pairs(table, ["x", "y"]).collect()}
    assert found == {("x", "x"): 1.0, ("x", "y"): None, ("y", "x"): None, ("y", "y"): None}
    assert {r.r for r in correlation_pairs(table.limit(0), ["x", "y"]).collect()} == {None}


def test_weather_correlations(spark, tiny):
    found = {(r.column_a, r.column_b): r.abs_r for r in profiling.weather_correlations(spark, tiny).collect()}
    assert len(found) == 22 * 22
    rows = profiling.distinct_well_readings(spark, tiny).select("meteo_humidity_avg", "meteo_pressure_avg").dropna()
    wanted = abs(rows.corr("meteo_humidity_avg", "meteo_pressure_avg"))
    assert math.isclose(found["meteo_humidity_avg", "meteo_pressure_avg"], wanted, abs_tol=1e-9)
    assert found["meteo_pressure_avg", "meteo_humidity_avg"] == found["meteo_humidity_avg", "meteo_pressure_avg"]
    assert all(found["meteo_radiation_ir", b] is None for _, b in found)
    assert {found[a, a] for a, _ in found} == {1.0, None}
