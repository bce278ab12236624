"""Nearest sites against all pairs, monthly levels and judged deliveries against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from phreatic.functions.geo import distance_km
from phreatic.operators.nearest import FIRST_KM, first_length, nearest_sites
from phreatic.plans import features, ingest, timeseries
from phreatic.schema import KEY, STATION_CODE, TARGET

PLACE = "longitude double, latitude double"


def test_nearest_sites_equal_all_pairs(spark):
    random = np.random.default_rng(6)
    points = np.stack([random.uniform(-180, 180, 60), random.uniform(-90, 90, 60)], axis=1)
    close = random.uniform([1, 45], [3, 47], (60, 2))
    sites = np.concatenate([random.uniform([1, 45], [3, 47], (80, 2)), [[179.99, 10], [-75, -89.9], [20, 0]]])
    points = np.concatenate([points, close, sites[:3], [[-180, 10], [180, 10], [100, 90], [0, -90]]])
    found = nearest_sites(spark.createDataFrame(points.tolist(), PLACE), spark.createDataFrame(sites.tolist(), PLACE)).collect()
    rows = {(r.longitude, r.latitude): r for r in found}
    assert len(found) == len(rows) == len(points)
    for longitude, latitude in points.tolist():
        km = distance_km(*(np.full(len(sites), v) for v in (latitude, longitude)), sites[:, 1], sites[:, 0])
        row = rows[longitude, latitude]
        assert abs(row.distance_km - km.min()) < 1e-6
        assert [row.site_longitude, row.site_latitude] == sites[km.argmin()].tolist()
    nothing = nearest_sites(spark.createDataFrame([(1.0, 2.0)], PLACE), spark.createDataFrame([], PLACE)).collect()
    assert [tuple(r) for r in nothing] == [(1.0, 2.0, None, None, None)]


def test_crowded_sites_are_searched_in_shorter_cubes(spark):
    random = np.random.default_rng(8)
    sites = np.concatenate([random.uniform([2, 46], [2.05, 46.04], (3000, 2)), random.uniform([1, 45], [3, 47], (50, 2))])
    points = np.concatenate([random.uniform([2, 46], [2.05, 46.04], (20, 2)), random.uniform([1, 45], [3, 47], (20, 2))])
    frame = spark.createDataFrame(sites.tolist(), "site_longitude double, site_latitude double")
    assert first_length(frame) < FIRST_KM == first_length(frame.limit(50)) == first_length(frame.limit(0))
    found = nearest_sites(spark.createDataFrame(points.tolist(), PLACE), frame.toDF("longitude", "latitude"))
    nearest = {(r.longitude, r.latitude): r.distance_km for r in found.collect()}
    for longitude, latitude in points.tolist():
        km = distance_km(*(np.full(len(sites), v) for v in (latitude, longitude)), sites[:, 1], sites[:, 0])
        assert abs(nearest[longitude, latitude] - km.min()) < 1e-6


def test_nearest_of_all_sites_is_no_further_than_of_the_listed_ones(spark, tiny):
    found = features.nearest_withdrawal_site(spark, tiny)
    stations = features.station_features(spark, tiny).join(features.nearest_site_distance(spark, tiny), KEY)
    listed = stations.groupBy("piezo_station_longitude", "piezo_station_latitude").agg(F.min("min_distance").alias("listed"))
    both = found.join(
        listed,
        (F.col("station_longitude") == F.col("piezo_station_longitude"))
        & (F.col("station_latitude") == F.col("piezo_station_latitude")),
    )
    assert both.count() == found.count() > 20
    assert both.where("distance_km > listed + 1e-9").count() == 0


def test_monthly_levels(spark, tiny):
    readings = features._readings(spark, tiny, [KEY, STATION_CODE, TARGET, "piezo_measurement_date"])
    dates = {r[KEY]: r.measurement_date for r in features.parse_measurement_date(spark, tiny).collect()}
    latest = {}
    for key, station, level, _ in readings.collect():
        if station is not None and level is not None and dates[key]:
            month = dates[key].replace(day=1)
            latest[month, station] = max(latest.get((month, station), (dt.date.min,)), (dates[key], key, level))
    months = defaultdict(Counter)
    for (month, _), (_, _, level) in latest.items():
        months[month][level] += 1
    found = timeseries.monthly_level_bulletin(spark, tiny).collect()
    levels = {row[TARGET] for row in found}
    assert len(found) == len(months) * len(levels) and len(levels) == 5
    for row in found:
        counts = months[row.month]
        assert row.n_stations == counts[row[TARGET]] and abs(row.share - row.n_stations / counts.total()) < 1e-12
