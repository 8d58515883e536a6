"""Zone outlines from WKT tables, and their conversion to longitude/latitude."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.geometry import envelope, state_plane_feet_to_lonlat, wkt_rings

STATE_PLANE_EPSG = 2263
WGS84_EPSG = 4326


def zone_scan(zones: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``rings`` (every ring of the WKT, text order) and the zone envelope; drop the WKT text."""
    with_rings = zones.withColumn("rings", wkt_rings(geometry)).drop(geometry)
    return with_rings.withColumns(envelope("rings"))


def zone_vertices(zones: DataFrame, zone_key: str, rings: str = "rings") -> DataFrame:
    """One row per vertex: zone key, ring_index, vertex_index (0-based, closing vertex included), x, y."""
    return (
        zones.select(zone_key, F.posexplode(rings).alias("ring_index", "ring"))
        .select(zone_key, "ring_index", F.posexplode("ring").alias("vertex_index", "p"))
        .select(zone_key, "ring_index", "vertex_index", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    )


def to_wgs84_rings(zones: DataFrame, epsg: str = "epsg", rings: str = "rings",
                   assumed_epsg: int = STATE_PLANE_EPSG) -> DataFrame:
    """Convert each zone's rings to longitude/latitude degrees.

    A null ``epsg`` is taken as ``assumed_epsg``.  EPSG:4326 passes unchanged,
    EPSG:2263 feet go through the inverse Lambert conformal conic; any other
    system raises.
    """
    code = F.coalesce(F.col(epsg), F.lit(assumed_epsg))

    def convert(p):
        lon, lat = state_plane_feet_to_lonlat(p["x"], p["y"])
        return F.when(code == WGS84_EPSG, p).when(
            code == STATE_PLANE_EPSG, F.struct(lon.alias("x"), lat.alias("y"))
        ).otherwise(F.raise_error(F.concat(F.lit("unsupported epsg "), code.cast("string"))).cast(
            "struct<x:double,y:double>"))

    converted = F.transform(F.col(rings), lambda ring: F.transform(ring, convert))
    return zones.withColumn(rings, converted).withColumn(epsg, F.lit(WGS84_EPSG))
