"""Plane coordinates far from the projection's origin, and label codes turned back into labels."""

import math

import pytest

from crashlens.functions import geometry
from crashlens.operators import encoding

FOOT = 1200 / 3937


def to_feet(lon, lat):
    """Forward conformal conic projection of New York's state plane, as textbooks give it."""
    e = math.sqrt(2 / 298.257222101 - 1 / 298.257222101**2)

    def t(phi):
        sin = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * sin) / (1 + e * sin)) ** (e / 2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    low, high, origin = (math.radians(x) for x in (40 + 40 / 60, 41 + 2 / 60, 40 + 10 / 60))
    n = math.log(m(low) / m(high)) / math.log(t(low) / t(high))
    scale = 6_378_137.0 * m(low) / (n * t(low) ** n)
    rho, theta = scale * t(math.radians(lat)) ** n, n * math.radians(lon + 74)
    return 984_250 + rho * math.sin(theta) / FOOT, (scale * t(origin) ** n - rho * math.cos(theta)) / FOOT


def test_plane_coordinates_become_degrees(spark):
    places = [(-74.2591, 40.4961), (-73.7004, 40.9155), (-73.9857, 40.7484), (-72.1, 41.3), (-74.0, 40 + 10 / 60)]
    rows = [(*place, *to_feet(*place)) for place in places]
    lon, lat = geometry.state_plane_feet_to_lonlat("x", "y")
    for row in spark.createDataFrame(rows, "lon double, lat double, x double, y double").select("lon", "lat", lon, lat).collect():
        assert row[2:] == pytest.approx(row[:2], abs=1e-8)


def test_codes_decode_to_their_labels(spark):
    rows = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", None), (None, "y")], "first string, second string")
    dictionary = encoding.label_dictionary(rows, ["first", "second"])
    encoded = encoding.encode(rows, dictionary, ["first", "second"])
    assert {(x["first"], x.first_ENCODED) for x in encoded.collect()} == {("a", 0), ("b", 1), ("c", 2), (None, None)}
    for name in ("first", "second"):
        decoded = encoding.decode(encoded, dictionary, name, f"{name}_ENCODED", "back")
        assert decoded.filter(~decoded[name].eqNullSafe(decoded["back"])).isEmpty()
    unknown = encoding.decode(encoded.selectExpr("99 AS code"), dictionary, "first", "code", "back")
    assert {x.back for x in unknown.collect()} == {None}
