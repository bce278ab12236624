"""Geodesic distance on the WGS-84 ellipsoid.

Vincenty's inverse formula (Survey Review, 1975), evaluated with NumPy on Arrow batches
inside a pandas UDF: the iteration on the longitude difference runs element-wise over a
whole batch at once, which is much cheaper than unrolling it into Spark projections
(each step would materialise a row per projection). Spark still does all the
distribution: sites become rows and the nearest one is a per-key aggregation.

The formula fails for nearly opposite points. The shortest way between those crosses the
great circle halfway, so it is the best of the detours over that circle, whose two legs the
formula handles well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
#: The formula settles within a few steps for all points it is used for.
MAX_STEPS = 200
#: Cosine of the angle beyond which points count as nearly opposite (about 177 degrees).
OPPOSITE = -0.9985
TOLERANCE = 1e-12


def _unit(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Unit vectors of points given in degrees."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def distance_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Element-wise ellipsoidal distance in km; NaN for missing input."""
    km = vincenty_km(lat1, lon1, lat2, lon2)
    opposite = np.einsum("ij,ij->i", _unit(lat1, lon1), _unit(lat2, lon2)) < OPPOSITE
    for i in np.flatnonzero(opposite):
        km[i] = _opposite_km(lat1[i], lon1[i], lat2[i], lon2[i])
    return km


def _opposite_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Shortest detour over the great circle halfway between two nearly opposite points."""
    axis = _unit(lat1, lon1) - _unit(lat2, lon2)
    across = np.cross(axis, np.eye(3)[np.abs(axis).argmin()])
    up = np.cross(axis, across)
    across, up = across / np.linalg.norm(across), up / np.linalg.norm(up)
    middle, width = 0.0, np.pi
    while width > 1e-7:
        angles = middle + np.linspace(-width, width, 361)
        x, y, z = (np.outer(np.cos(angles), across) + np.outer(np.sin(angles), up)).T
        lat, lon = np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))
        ways = [vincenty_km(np.full_like(lat, a), np.full_like(lat, b), lat, lon) for a, b in ((lat1, lon1), (lat2, lon2))]
        total = ways[0] + ways[1]
        middle, width = angles[total.argmin()], width / 60
    return float(total.min())


def vincenty_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Distance by the inverse formula in km; NaN for missing input or nearly opposite points."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    big_l = np.radians(lon2 - lon1)
    s1, c1, s2, c2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    missing = np.isnan(lat1) | np.isnan(lon1) | np.isnan(lat2) | np.isnan(lon2)
    done = missing.copy()
    ss = cs = sigma = csa = c2m = np.zeros(lam.shape)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(MAX_STEPS):
            sl, cl = np.sin(lam), np.cos(lam)
            n_ss = np.sqrt((c2 * sl) ** 2 + (c1 * s2 - s1 * c2 * cl) ** 2)
            n_cs = s1 * s2 + c1 * c2 * cl
            n_sigma = np.arctan2(n_ss, n_cs)
            sa = np.where(n_ss == 0, 0.0, c1 * c2 * sl / n_ss)
            n_csa = 1 - sa * sa
            n_c2m = np.where(n_csa == 0, 0.0, n_cs - 2 * s1 * s2 / n_csa)
            c = f / 16 * n_csa * (4 + f * (4 - 3 * n_csa))
            new_lam = big_l + (1 - c) * f * sa * (n_sigma + c * n_ss * (n_c2m + c * n_cs * (-1 + 2 * n_c2m * n_c2m)))
            keep = ~done
            ss, cs, sigma, csa, c2m = (np.where(keep, n, o) for n, o in ((n_ss, ss), (n_cs, cs), (n_sigma, sigma), (n_csa, csa), (n_c2m, c2m)))
            finished = keep & ((np.abs(new_lam - lam) < TOLERANCE) | (n_ss == 0))
            lam = np.where(keep, new_lam, lam)
            done = done | finished
            if done.all():
                break
        u_sq = csa * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta = big_b * ss * (
            c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m))
        )
        km = np.where(ss == 0, 0.0, b * big_a * (sigma - delta) / 1000.0)
    return np.where(done & ~missing, km, np.nan)


def _vincenty_batch(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    values = [s.to_numpy(dtype="float64", na_value=np.nan) for s in (lat1, lon1, lat2, lon2)]
    km = distance_km(*values)
    return pd.Series(km).where(~np.isnan(km), None)


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between (latitude, longitude) points in degrees; NULL if any is missing."""
    udf = F.pandas_udf(_vincenty_batch, T.DoubleType())
    present = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(present, udf(lat1, lon1, lat2, lon2))


def with_nearest_km(
    df: DataFrame, key: str, name: str, lat: Column, lon: Column, sites: list[tuple[Column, Column]]
) -> DataFrame:
    """(key, name): smallest distance from each key's point to a site with both coordinates.

    Sites become rows, so one distance call serves all of them, and the minimum per key is
    a map-side-combined aggregation, which also keeps one row per key.
    """
    pairs = F.array(*[F.struct(s_lat.alias("lat"), s_lon.alias("lon")) for s_lat, s_lon in sites])
    long = df.select(F.col(key), lat.alias("_lat"), lon.alias("_lon"), F.inline(pairs))
    dist = long.select(key, geodesic_km(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon")).alias("_km"))
    return dist.groupBy(key).agg(F.min("_km").alias(name))
