"""Geometry as column expressions: WKT rings, envelopes, projections.

A zone is an ``array<array<struct<x,y>>>``: every ring of every part, in WKT
text order, closing vertex included.  The even-odd rule over all rings treats
holes and multi-part zones alike, so no part structure is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wkt_rings(wkt: str | Column) -> Column:
    """Rings of a WKT POLYGON or MULTIPOLYGON as arrays of (x, y) points, in text order.

    Every innermost parenthesised group of a WKT polygon is one ring, so the
    rings come out as the outer ring and holes of the first part, then those of
    the next part.  Numbers are parsed exactly as written.
    """
    ring_texts = F.regexp_extract_all(_col(wkt), F.lit(r"\(([^()]+)\)"), 1)
    return F.transform(
        ring_texts,
        lambda ring: F.transform(
            F.split(F.trim(ring), r"\s*,\s*"),
            lambda vertex: F.struct(
                F.split(F.trim(vertex), r"\s+")[0].cast("double").alias("x"),
                F.split(F.trim(vertex), r"\s+")[1].cast("double").alias("y"),
            ),
        ),
    )


def envelope(rings: str | Column) -> dict[str, Column]:
    """min_x, min_y, max_x, max_y over all vertices of all rings."""
    verts = F.flatten(_col(rings))
    xs = F.transform(verts, lambda p: p["x"])
    ys = F.transform(verts, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


def ring_edges(rings: str | Column) -> Column:
    """All edges of all rings as ``array<struct<x1,y1,x2,y2>>`` (consecutive vertex pairs)."""
    def edges_of(ring: Column) -> Column:
        return F.transform(
            F.slice(ring, 1, F.size(ring) - 1),
            lambda p, i: F.struct(
                p["x"].alias("x1"),
                p["y"].alias("y1"),
                ring[i + 1]["x"].alias("x2"),
                ring[i + 1]["y"].alias("y2"),
            ),
        )

    return F.flatten(F.transform(_col(rings), edges_of))


# --- Web Mercator pixels -------------------------------------------------------

TILE_SIZE = 256


def mercator_unit_x(lon: str | Column) -> Column:
    """Longitude as a fraction of the world width, 0 at -180 degrees."""
    return (_col(lon) + F.lit(180.0)) / F.lit(360.0)


def mercator_unit_y(lat: str | Column) -> Column:
    """Latitude as a fraction of the world height, 0 at the top."""
    return (F.lit(1.0) - F.asinh(F.tan(F.radians(_col(lat)))) / F.lit(math.pi)) / F.lit(2.0)


# --- EPSG:2263 (NAD83 / New York Long Island, US survey feet) -------------------

US_SURVEY_FOOT_M = 1200.0 / 3937.0


class LambertConformalConic2SP:
    """Inverse two-parallel Lambert conformal conic projection (Snyder 1987, eqs. 15-1 to 15-11)."""

    def __init__(self, a, inv_f, lat1, lat2, lat0, lon0, false_easting_m, false_northing_m):
        f = 1.0 / inv_f
        e2 = 2 * f - f * f
        e = math.sqrt(e2)
        p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))

        def m(p):
            return math.cos(p) / math.sqrt(1 - e2 * math.sin(p) ** 2)

        def t(p):
            return math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2)

        self.n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        self.big_f = m(p1) / (self.n * t(p1) ** self.n)
        self.a = a
        self.rho0 = a * self.big_f * t(p0) ** self.n
        self.lon0 = math.radians(lon0)
        self.fe = false_easting_m
        self.fn = false_northing_m
        # Series coefficients for latitude from the conformal latitude (Snyder eq. 3-5).
        self.c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
        self.c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
        self.c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
        self.c8 = 4279 * e2**4 / 161280

    def inverse(self, x_m: Column, y_m: Column) -> tuple[Column, Column]:
        """(lon, lat) in degrees of projected metres."""
        dx = x_m - F.lit(self.fe)
        dy = F.lit(self.rho0) - (y_m - F.lit(self.fn))
        sign = 1.0 if self.n > 0 else -1.0
        rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
        theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
        t = F.pow(rho / F.lit(self.a * self.big_f), F.lit(1.0 / self.n))
        chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
        lat = (
            chi
            + F.lit(self.c2) * F.sin(F.lit(2.0) * chi)
            + F.lit(self.c4) * F.sin(F.lit(4.0) * chi)
            + F.lit(self.c6) * F.sin(F.lit(6.0) * chi)
            + F.lit(self.c8) * F.sin(F.lit(8.0) * chi)
        )
        lon = theta / F.lit(self.n) + F.lit(self.lon0)
        return F.degrees(lon), F.degrees(lat)


# GRS80 ellipsoid; parallels 40 40' and 41 02' N; origin 40 10' N, 74 W; false easting 984250 US ft.
EPSG_2263 = LambertConformalConic2SP(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=40 + 40 / 60,
    lat2=41 + 2 / 60,
    lat0=40 + 10 / 60,
    lon0=-74.0,
    false_easting_m=984250.0 * US_SURVEY_FOOT_M,
    false_northing_m=0.0,
)


def state_plane_feet_to_lonlat(x_feet: str | Column, y_feet: str | Column) -> tuple[Column, Column]:
    """EPSG:2263 feet to WGS84 degrees (NAD83 taken as WGS84)."""
    return EPSG_2263.inverse(_col(x_feet) * F.lit(US_SURVEY_FOOT_M), _col(y_feet) * F.lit(US_SURVEY_FOOT_M))
