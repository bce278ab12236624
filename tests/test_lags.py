"""Lags and back-filled lags against plain Python, with borders everywhere."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from phreatic.operators.timeseries import lags_wide
from phreatic.plans import timeseries

SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture
def small_parts(spark):
    """Sorted tables keep one partition a task and reach Python seven rows at a time."""
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def expected(rows, n_lags, backfill):
    """(key, lag, column) to value, for rows of (station, part of station, day, key, x, y)."""
    stations = defaultdict(list)
    for row in rows:
        stations[row[:2]].append(row)
    found = {}
    for own in stations.values():
        own.sort(key=lambda row: (row[2], row[3]))
        for place in (4, 5):
            for lag in range(1, n_lags + 1):
                values = ([None] * lag + [row[place] for row in own])[: len(own)]
                for i in range(len(own) - 2, -1, -1):
                    if backfill and values[i] is None:
                        values[i] = values[i + 1]
                found |= {(row[3], lag, place): value for row, value in zip(own, values, strict=True)}
    return found


@pytest.mark.parametrize("backfill", [False, True])
@pytest.mark.parametrize("n_lags", [1, 3])
def test_lags_across_partitions(spark, small_parts, backfill, n_lags):
    draw = random.Random(n_lags)
    rows = []
    for key in range(600):
        # One station has most rows, all on one day; others have one to a few; some have no code.
        station = draw.choice(["hot"] * 6 + [f"s{draw.randrange(60)}", None])
        day = "2020-01-01" if station == "hot" else f"2020-01-{draw.randint(1, 28):02}"
        x = float(key) if draw.random() < 0.3 else None
        # Long gaps, so that a fill must pass whole partitions.
        y = float(-key) if station != "hot" or key > 590 or key < 5 else None
        rows.append((station, 1.5 if station != "s1" else None, day, key, x, y))
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "s string, p double, day string, row_index long, x double, y double")
    found = lags_wide(table.repartition(5), ["s", "p"], "day", ["x", "y"], n_lags, backfill).collect()
    cells = {(r.row_index, j, place): r[f"{c}_lag_{j}"] for r in found for j in range(1, n_lags + 1) for place, c in ((4, "x"), (5, "y"))}
    assert len(found) == len(rows) and cells == expected(rows, n_lags, backfill)


def test_tables_with_few_rows(spark, small_parts):
    schema = "s string, day date, row_index long, x int"
    for rows in ([], [("a", None, 1, 5)], [("a", None, 1, 5), ("a", None, 2, 6), ("b", None, 3, 7)]):
        for backfill in (False, True):
            found = lags_wide(spark.createDataFrame(rows, schema), ["s"], "day", ["x"], 2, backfill).collect()
            lags = {1: 5.0 if backfill and len(rows) > 1 else None, 2: 5.0, 3: None}
            assert {r.row_index: r.x_lag_1 for r in found} == {row[2]: lags[row[2]] for row in rows}


def test_time_series_features_join_calendar_and_lags(spark, tiny):
    found = {r.row_index: r for r in timeseries.time_series_features(spark, tiny).collect()}
    long = timeseries.backfilled_lag_features(spark, tiny).where("source_column = 'meteo_rain_height'").collect()
    assert len(found) * 2 == len(long) > 1000
    assert all(found[r.row_index][f"meteo_rain_height_lag_{r.lag}"] == r.value for r in long)
