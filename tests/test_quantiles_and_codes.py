"""Quantiles, codes, positions and distances that must stay exact at every size."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from phreatic.functions.geo import distance_km
from phreatic.operators import encode, quantiles, sampling
from phreatic.operators.quantiles import exact_quantiles
from phreatic.operators.timeseries import lags_wide


def test_quantiles_match_numpy(spark):
    draw = random.Random(3)
    columns = {
        "spread": [draw.choice([-1, 1]) * 10 ** draw.uniform(-300, 300) for _ in range(501)],
        "ties": [float(draw.randint(-2, 2)) for _ in range(500)] + [None],
        "one": [7.5] + [None] * 500,
        "none": [None] * 501,
    }
    rows = list(zip(*columns.values(), strict=True))
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    wanted = [0, 0.25, 0.5, 0.9, 1]
    found = {r.column_name: r.quantiles for r in exact_quantiles(table, table.columns, wanted).collect()}
    assert found.keys() == {"spread", "ties", "one"}
    for name, values in found.items():
        assert np.allclose(values, np.quantile([v for v in columns[name] if v is not None], wanted), rtol=1e-12)
    assert exact_quantiles(table.limit(0), table.columns, wanted).count() == 0


def test_large_spans_are_narrowed_and_never_sorted(spark, monkeypatch):
    sizes = []
    inside = quantiles._inside

    def noted(values, spans):
        sizes.append([span.n for span in spans])
        return inside(values, spans)

    monkeypatch.setattr(quantiles, "_inside", noted)
    monkeypatch.setattr(quantiles, "SORTED_ROWS", 50)
    draw = random.Random(8)
    columns = {
        # All values within 0.1 % of each other.
        "close": [1000 + draw.random() for _ in range(20_000)],
        "mostly one": [7.0 if draw.random() < 0.6 else draw.uniform(6, 8) for _ in range(20_000)],
        "whole": [float(draw.randint(0, 5000)) for _ in range(20_000)],
    }
    table = spark.createDataFrame(list(zip(*columns.values(), strict=True)), [*columns]).repartition(6)
    wanted = [0.01, 0.25, 0.5, 0.999]
    found = {r.column_name: r.quantiles for r in exact_quantiles(table, table.columns, wanted).collect()}
    for name, values in columns.items():
        assert np.allclose(found[name], np.quantile(values, wanted), rtol=1e-14)
    assert len(sizes) > 2 and max(sizes[-1]) <= 50


def test_codes_follow_first_appearance_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(encode, "KEYS_PER_RANGE", 3)
    names = ["z", None, "a", "z", "b", "a", "", "c", "d", "b", "e"]
    table = spark.createDataFrame(list(enumerate(names)), "row_index long, name string").repartition(4)
    order = list(dict.fromkeys(n for n in names if n is not None))
    expected = [-1 if n is None else order.index(n) for n in names]
    assert [r.code for r in encode.factorize(table, "name").orderBy("row_index").collect()] == expected


def test_positions_are_gapless_over_many_buckets(spark, monkeypatch):
    plain = sampling.shuffle_positions(spark.range(500).toDF("row_index"), 1).collect()
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 10)
    split = sampling.shuffle_positions(spark.range(500).toDF("row_index"), 1).collect()
    assert sorted(plain) == sorted(split)
    assert sorted(r.position for r in split) == list(range(500))


@pytest.mark.parametrize(
    ("point", "km"),
    [((0.5, 179.5), 19936.288579), ((0.5, 179.7), 19944.127421), ((0.0, 180.0), 20003.931459), ((0.0, 0.0), 0.0)],
)
def test_distance_from_the_origin(point, km):
    found = distance_km(*(np.array([v]) for v in (0.0, 0.0, *point)))[0]
    assert math.isclose(found, km, abs_tol=1e-5)


@pytest.mark.parametrize("backfill", [False, True])
def test_lags_of_a_station_with_thousands_of_readings_on_one_day(spark, backfill):
    draw = random.Random(5)
    days = ["2020-01-01"] * 3000 + ["2020-01-02", "2020-01-05", "2020-01-05"]
    rows = [("s", d, i, draw.choice([None, float(i)])) for i, d in enumerate(days)]
    table = spark.createDataFrame(rows, "station string, day string, row_index long, x double")
    found = lags_wide(table.repartition(4), ["station"], "day", ["x"], 2, backfill).orderBy("row_index").collect()
    values = [r[3] for r in rows]
    for lag in (1, 2):
        expected = [None] * lag + values[:-lag]
        if backfill:
            for i in range(len(expected) - 2, -1, -1):
                expected[i] = expected[i + 1] if expected[i] is None else expected[i]
        assert [r[f"x_lag_{lag}"] for r in found] == expected
