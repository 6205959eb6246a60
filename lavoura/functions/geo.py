"""Coordinate expressions: DMS conversion, envelope test, location key and projections.

Projections are closed-form trigonometry on Columns, so projecting billions of points is a
narrow, code-generated projection with no Python and no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lavoura import config

# GRS 1980 ellipsoid (SIRGAS 2000).
GRS80_A = 6378137.0
GRS80_F = 1.0 / 298.257222101

# Brazil Polyconic (EPSG:5880): origin latitude 0, central meridian -54,
# false easting 5,000,000 m, false northing 10,000,000 m.
POLYCONIC_LON0 = -54.0
POLYCONIC_FALSE_EASTING = 5_000_000.0
POLYCONIC_FALSE_NORTHING = 10_000_000.0


def dms_axis(deg: Column, minutes: Column, seconds: Column) -> Column:
    """|d| + m/60 + s/3600 with the sign of d; null unless all three are present and
    minutes and seconds lie in [0, 59.999999]."""
    ok = (
        deg.isNotNull() & minutes.isNotNull() & seconds.isNotNull()
        & minutes.between(0.0, 59.999999) & seconds.between(0.0, 59.999999)
    )
    value = F.abs(deg) + minutes / 60.0 + seconds / 3600.0
    return F.when(ok, F.when(deg < 0, -value).otherwise(value))


def dms_latitude(deg: Column, minutes: Column, seconds: Column) -> Column:
    """DMS latitude; values above 6 degrees are taken as south (negated), up to 6 stay north."""
    v = dms_axis(deg, minutes, seconds)
    return F.when(v > config.LAT_MAX, -v).otherwise(v)


def dms_longitude(deg: Column, minutes: Column, seconds: Column) -> Column:
    """DMS longitude, always west (negative)."""
    return -F.abs(dms_axis(deg, minutes, seconds))


def in_envelope(lat: Column, lon: Column) -> Column:
    """Both present and inside the Brazilian envelope (inclusive); never null."""
    return F.coalesce(
        lat.between(config.LAT_MIN, config.LAT_MAX) & lon.between(config.LON_MIN, config.LON_MAX),
        F.lit(False),
    )


def _six_decimals(c: Column) -> Column:
    r = F.rint(c * 1e6) / 1e6
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    return F.format_string("%.6f", r)


def location_key(lat: Column, lon: Column) -> Column:
    """'lat|lon', each rounded half to even to six decimals and written with six decimals."""
    return F.concat(_six_decimals(lat), F.lit("|"), _six_decimals(lon))


def _meridian_arc(phi: Column, a: float, f: float) -> Column:
    """Meridian distance from the equator (Helmert's series in the third flattening)."""
    n = f / (2.0 - f)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    k0 = 1.0 + n2 / 4.0 + n4 / 64.0
    k2 = 1.5 * n - 3.0 * n3 / 16.0
    k4 = 15.0 * n2 / 16.0 - 15.0 * n4 / 64.0
    k6 = 35.0 * n3 / 48.0
    k8 = 315.0 * n4 / 512.0
    return (a / (1.0 + n)) * (
        F.lit(k0) * phi - k2 * F.sin(2.0 * phi) + k4 * F.sin(4.0 * phi)
        - k6 * F.sin(6.0 * phi) + k8 * F.sin(8.0 * phi)
    )


def polyconic(lon: Column, lat: Column, lon0: float = POLYCONIC_LON0,
              false_easting: float = POLYCONIC_FALSE_EASTING,
              false_northing: float = POLYCONIC_FALSE_NORTHING,
              a: float = GRS80_A, f: float = GRS80_F) -> tuple[Column, Column]:
    """American Polyconic on the ellipsoid (latitude of origin 0), as (x, y) in metres."""
    e2 = 2.0 * f - f * f
    phi = F.radians(lat)
    dlam = F.radians(lon) - math.radians(lon0)
    sin_phi = F.sin(phi)
    at_equator = F.abs(phi) < 1e-10
    big_e = dlam * sin_phi
    n_cot = F.lit(a) / F.sqrt(1.0 - e2 * sin_phi * sin_phi) * F.cos(phi) / sin_phi
    x = F.when(at_equator, a * dlam).otherwise(n_cot * F.sin(big_e))
    y = F.when(at_equator, F.lit(0.0)).otherwise(
        _meridian_arc(phi, a, f) + n_cot * (1.0 - F.cos(big_e))
    )
    return x + false_easting, y + false_northing


def web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    r = 6378137.0
    x = F.radians(lon) * r
    y = F.log(F.tan(math.pi / 4.0 + F.radians(lat) / 2.0)) * r
    return x, y


def project(lon: Column, lat: Column, srid: int) -> tuple[Column, Column]:
    """Project geographic (SIRGAS 2000 / WGS 84) points into the given SRID."""
    if srid in config.GEOGRAPHIC_SRIDS:
        return lon, lat
    if srid == config.POLYCONIC_SRID:
        return polyconic(lon, lat)
    if srid == config.WEB_MERCATOR_SRID:
        return web_mercator(lon, lat)
    raise ValueError(f"unsupported spatial reference system: EPSG:{srid}")
