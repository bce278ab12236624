"""The nearest of many sites to each of many points on the WGS-84 ellipsoid.

Points and sites get positions in space, and space is cut into cubes. A point meets the sites in
its cube and in the cubes around it. No way over the ground is shorter than the straight line, so
a site found within one cube length is the nearest of all. Points without one go on to cubes
four times as long, until a cube is longer than the Earth is wide. Where sites crowd, the first
cubes are shorter, so that a point meets no more of them in a larger table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.geo import WGS84_A, WGS84_F, geodesic_km
from phreatic.session import ensure_checkpoint_dir

#: Greatest length of the first cubes in km, and how much longer the next ones are.
FIRST_KM = 8.0
GROWTH = 4
#: Sites that share the first cube of a site, on average.
CROWD = 256
#: No two points of the ellipsoid are further apart in space.
WIDEST_KM = 2 * WGS84_A / 1000


def _cube(latitude: Column, longitude: Column, size: float) -> list[Column]:
    """Number of the cube a position lies in, along each axis."""
    squared = WGS84_F * (2 - WGS84_F)
    phi, theta = F.radians(latitude), F.radians(longitude)
    radius = WGS84_A / 1000 / F.sqrt(1 - squared * F.sin(phi) ** 2)
    axes = [radius * F.cos(phi) * F.cos(theta), radius * F.cos(phi) * F.sin(theta), radius * (1 - squared) * F.sin(phi)]
    return [F.floor(axis / size) for axis in axes]


def first_length(sites: DataFrame) -> float:
    """Length in km of the first cubes: short enough for a site to share its cube with few others."""
    sizes = sites.groupBy(*_cube(F.col("site_latitude"), F.col("site_longitude"), FIRST_KM)).agg(F.count("*").cast("double").alias("n"))
    crowd, size = sizes.agg(F.try_divide(F.sum(F.col("n") ** 2), F.sum("n"))).first()[0] or 0, FIRST_KM
    while crowd > CROWD:
        # Sites lie on a surface, so their number in a cube follows the square of its length.
        crowd, size = crowd / GROWTH**2, size / GROWTH
    return size


def nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Each row of ``points`` with the nearest row of ``sites``, both distinct (longitude, latitude) in degrees.

    Adds site_longitude, site_latitude and distance_km, NULL where there is no site at all. Of
    sites at the same distance the one with the smallest coordinates is taken.
    """
    ensure_checkpoint_dir(points.sparkSession)
    axes = ["x", "y", "z"]
    sites = sites.select(F.col("longitude").alias("site_longitude"), F.col("latitude").alias("site_latitude")).checkpoint()
    waiting, size, found = points.select("longitude", "latitude").checkpoint(), first_length(sites), []
    while True:
        own = _cube(F.col("latitude"), F.col("longitude"), size)
        around = waiting
        for name, cube in zip(axes, own, strict=True):
            around = around.withColumn(name, F.explode(F.sequence(cube - 1, cube + 1)))
        cubes = zip(axes, _cube(F.col("site_latitude"), F.col("site_longitude"), size), strict=True)
        met = around.join(sites.select("*", *(cube.alias(name) for name, cube in cubes)), axes)
        places = [F.col(name) for name in ("latitude", "longitude", "site_latitude", "site_longitude")]
        near = met.withColumn("distance_km", geodesic_km(*places)).groupBy("longitude", "latitude")
        near = near.agg(F.min(F.struct("distance_km", "site_longitude", "site_latitude")).alias("near"))
        # Positions in space are rounded, by far less than this margin.
        sure = F.lit(True) if size > WIDEST_KM else F.col("near.distance_km") <= size * (1 - 1e-9)
        near = near.where(sure).select("longitude", "latitude", "near.site_longitude", "near.site_latitude", "near.distance_km")
        found.append(near.checkpoint())
        waiting = waiting.join(found[-1], ["longitude", "latitude"], "left_anti").checkpoint()
        if size > WIDEST_KM or waiting.isEmpty():
            break
        size *= GROWTH
    nothing = [F.lit(None).cast("double").alias(name) for name in ("site_longitude", "site_latitude", "distance_km")]
    result = waiting.select("longitude", "latitude", *nothing)
    for rows in found:
        result = result.unionByName(rows)
    return result
