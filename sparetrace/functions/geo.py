"""Geodesic distance on the WGS-84 ellipsoid as Spark column expressions.

Spark has no distance function.  The inverse problem is solved with Vincenty's
iteration, written with ``aggregate`` so it stays in the JVM.  The terms are
staged as intermediate columns so that every sub-expression is computed once.
Nearly antipodal pairs, where the iteration does not converge, are halved at the
meridian between them.  Distances are only needed for distinct pairs of stock
locations, so callers compute them on the distinct pairs and join the result back.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

#: Steps after which a pair counts as nearly antipodal and is solved by halves.
ITERATIONS = 100


def _half_km(lat1: np.ndarray, lat2: np.ndarray, dlon: np.ndarray) -> np.ndarray:
    """Vincenty's distance for arrays in degrees that are at most 90 degrees of longitude apart."""
    f, big_l = WGS84_F, np.radians(dlon)
    u1, u2 = (np.arctan((1 - f) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
    s1, c1, s2, c2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l
    for _ in range(20):  # each step gains over two digits at this distance
        ss = np.hypot(c2 * np.sin(lam), c1 * s2 - s1 * c2 * np.cos(lam))
        cs = s1 * s2 + c1 * c2 * np.cos(lam)
        sigma = np.arctan2(ss, cs)
        sin_alpha = c1 * c2 * np.sin(lam) / np.maximum(ss, 1e-300)
        c2a = 1 - sin_alpha ** 2
        c2sm = np.where(c2a > 1e-15, cs - 2 * s1 * s2 / np.maximum(c2a, 1e-15), 0.0)
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        lam = big_l + (1 - c) * f * sin_alpha * (sigma + c * ss * (c2sm + c * cs * (2 * c2sm ** 2 - 1)))
    usq = c2a * (WGS84_A ** 2 / WGS84_B ** 2 - 1)
    big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    delta = b * ss * (c2sm + b / 4 * (cs * (2 * c2sm ** 2 - 1) - b / 6 * c2sm * (4 * ss ** 2 - 3) * (4 * c2sm ** 2 - 3)))
    return WGS84_B * big_a * (sigma - delta) / 1000


def antipodal_km(lat1: np.ndarray, lat2: np.ndarray, dlon: np.ndarray) -> np.ndarray:
    """Distance of nearly antipodal points: the shortest way over any point of the meridian halfway."""
    lat1, lat2, half = lat1[:, None], lat2[:, None], dlon[:, None] / 2
    low, high = np.full(lat1.shape, -90.0), np.full(lat1.shape, 90.0)
    for _ in range(7):  # narrows the crossing to under a millimetre
        at = np.linspace(low[:, 0], high[:, 0], 37, axis=1)
        km = _half_km(lat1, at, half) + _half_km(at, lat2, half)
        best = km.argmin(axis=1)[:, None]
        low = np.take_along_axis(at, np.maximum(best - 1, 0), 1)
        high = np.take_along_axis(at, np.minimum(best + 1, 36), 1)
    return km.min(axis=1)


@F.pandas_udf(DoubleType())
def _antipodal(lat1: pd.Series, lat2: pd.Series, dlon: pd.Series) -> pd.Series:
    """Distances where all arguments are given, null elsewhere."""
    out, given = pd.Series(np.nan, index=lat1.index), lat1.notna() & lat2.notna() & dlon.notna()
    if given.any():
        out[given] = antipodal_km(*(c[given].to_numpy(dtype=float) for c in (lat1, lat2, dlon)))
    return out


def _sigma_terms(lam: Column, su1: Column, cu1: Column, su2: Column, cu2: Column):
    sin_lam, cos_lam = F.sin(lam), F.cos(lam)
    a = cu2 * sin_lam
    b = cu1 * su2 - su1 * cu2 * cos_lam
    sin_sigma = F.sqrt(a * a + b * b)
    cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
    return sin_sigma, cos_sigma, sin_lam


def _next_lambda(acc: Column, big_l: Column, su1: Column, cu1: Column, su2: Column,
                 cu2: Column) -> Column:
    f = WGS84_F
    # acc is struct(lam, done); the helper columns below are plain references.
    lam = acc["lam"]
    sin_sigma, cos_sigma, sin_lam = _sigma_terms(lam, su1, cu1, su2, cu2)
    sigma = F.atan2(sin_sigma, cos_sigma)
    sin_alpha = F.coalesce(F.try_divide(cu1 * cu2 * sin_lam, sin_sigma), F.lit(0.0))
    cos2_alpha = 1 - sin_alpha * sin_alpha
    cos_2sm = F.when(cos2_alpha == 0, F.lit(0.0)).otherwise(cos_sigma - F.try_divide(2 * su1 * su2, cos2_alpha))
    c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    nxt = big_l + (1 - c) * f * sin_alpha * (
        sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)))
    done = F.abs(nxt - lam) < 1e-12
    return F.struct(nxt.alias("lam"), done.alias("done"))


def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str = "km") -> DataFrame:
    """Add column ``out``: distance in km between two points in degrees (null if any is null)."""
    f = WGS84_F
    tmp = df.withColumns({
        "_g_l": F.radians(F.pmod(F.col(lon2) - F.col(lon1) + 180.0, F.lit(360.0)) - 180.0),
        "_g_u1": F.atan((1 - f) * F.tan(F.radians(F.col(lat1)))),
        "_g_u2": F.atan((1 - f) * F.tan(F.radians(F.col(lat2)))),
    })
    tmp = tmp.withColumns({
        "_g_su1": F.sin("_g_u1"), "_g_cu1": F.cos("_g_u1"),
        "_g_su2": F.sin("_g_u2"), "_g_cu2": F.cos("_g_u2"),
    })
    su1, cu1, su2, cu2, big_l = (F.col("_g_su1"), F.col("_g_cu1"), F.col("_g_su2"),
                                 F.col("_g_cu2"), F.col("_g_l"))
    # Converged (or coincident: sin(sigma) = 0) states are carried unchanged, so the
    # remaining steps cost a flag test only.
    start = F.struct(big_l.alias("lam"), F.lit(False).alias("done"))
    tmp = tmp.withColumn(
        "_g_end",
        F.aggregate(F.sequence(F.lit(1), F.lit(ITERATIONS)), start,
                    lambda acc, _i: F.when(acc["done"], acc)
                    .when(_sigma_terms(acc["lam"], su1, cu1, su2, cu2)[0] == 0,
                          F.struct(acc["lam"].alias("lam"), F.lit(True).alias("done")))
                    .otherwise(_next_lambda(acc, big_l, su1, cu1, su2, cu2))))
    tmp = tmp.withColumns({"_g_lam": F.col("_g_end.lam"),
                           "_g_far": ~F.col("_g_end.done") | (F.abs("_g_end.lam") > math.pi)})
    sin_sigma, cos_sigma, sin_lam = _sigma_terms(F.col("_g_lam"), su1, cu1, su2, cu2)
    tmp = tmp.withColumns({"_g_ss": sin_sigma, "_g_cs": cos_sigma, "_g_sl": sin_lam})
    ss, cs = F.col("_g_ss"), F.col("_g_cs")
    tmp = tmp.withColumns({
        "_g_sigma": F.atan2(ss, cs),
        "_g_c2a": 1 - F.coalesce(F.try_divide(cu1 * cu2 * F.col("_g_sl"), ss), F.lit(0.0)) ** 2,
    })
    c2a = F.col("_g_c2a")
    tmp = tmp.withColumns({
        "_g_c2sm": F.when(c2a == 0, F.lit(0.0)).otherwise(cs - F.try_divide(2 * su1 * su2, c2a)),
        "_g_usq": c2a * (WGS84_A ** 2 - WGS84_B ** 2) / (WGS84_B ** 2),
    })
    usq, c2sm = F.col("_g_usq"), F.col("_g_c2sm")
    tmp = tmp.withColumns({
        "_g_A": 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))),
        "_g_B": usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))),
    })
    big_b = F.col("_g_B")
    delta = big_b * ss * (c2sm + big_b / 4 * (
        cs * (-1 + 2 * c2sm * c2sm) - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    km = F.when(ss == 0, F.lit(0.0)).otherwise(WGS84_B * F.col("_g_A") * (F.col("_g_sigma") - delta) / 1000.0)
    far = [F.when(F.col("_g_far"), c.cast("double")) for c in (F.col(lat1), F.col(lat2), F.degrees("_g_l"))]
    km = F.when(F.col("_g_far"), _antipodal(*far)).otherwise(km)
    any_null = (F.col(lat1).isNull() | F.col(lon1).isNull() | F.col(lat2).isNull()
                | F.col(lon2).isNull())
    tmp = tmp.withColumn(out, F.when(any_null, F.lit(None).cast("double")).otherwise(km))
    return tmp.drop(*[c for c in tmp.columns if c.startswith("_g_")])

