"""Point-in-polygon join of points to zone outlines.

Zones are flattened into edges and the edges are indexed by horizontal bands
of fixed height.  A point only needs the edges of its own band: a horizontal
ray from it crosses exactly the edges whose y-range spans its y, and every
edge it could lie on spans its y as well.  Within a band, a zone whose edges
all lie to one side of the point cannot contain it and is passed over.

The index grows with the outlines, not with the points.  Its edges are counted:
up to ``BROADCAST_MAX_EDGES`` it is broadcast and the points are not shuffled.
Larger outlines get more bands, and the distinct places of the points are
joined to single edges by band and counted per zone, so that no row, task or
broadcast has to hold the edges of a whole band.

The test per point is the even-odd rule over all rings of a zone (holes and
multi-part zones alike) plus an exact on-edge test: a point on an edge or
vertex is not strictly inside.  For an edge (x1, y1)-(x2, y2) let
``c = (x2-x1)*(y-y1) - (y2-y1)*(x-x1)``; the ray crosses the edge when
``(y1 > y) != (y2 > y)`` and ``(c > 0) == (y2 > y1)``; the point is on the edge
when ``c == 0`` inside the edge's box.  No division is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.geometry import envelope, ring_edges

DEFAULT_BANDS = 512
# Edges, each counted once per band that it touches, that a broadcast index may hold (about 20 MB).
BROADCAST_MAX_EDGES = 500_000
# Edges per band to aim for where the index is not broadcast.
EDGES_PER_BAND = 64


def zone_edges(zones: DataFrame, zone_key: str, rings: str = "rings") -> DataFrame:
    """One row per edge: zone key and x1, y1, x2, y2."""
    return zones.select(F.col(zone_key).alias("zone"), F.explode(ring_edges(rings)).alias("e")).select(
        "zone", "e.x1", "e.y1", "e.x2", "e.y2"
    )


def band_height(zones: DataFrame, rings: str = "rings", bands: int = DEFAULT_BANDS) -> float:
    """Band height giving about ``bands`` bands over the zones' latitude extent."""
    env = envelope(rings)
    lo, hi = zones.select(F.min(env["min_y"]), F.max(env["max_y"])).first()
    span = (hi - lo) if (lo is not None and hi is not None and hi > lo) else 1.0
    return span / bands


def banded_edges(edges: DataFrame, height: float) -> DataFrame:
    """One row per edge and band that it touches."""
    lo = F.floor(F.least("y1", "y2") / F.lit(height))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(height))
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def band_index(banded: DataFrame) -> DataFrame:
    """One row per band: its zones, each with the x-range of its edges there and the edges."""
    per_zone = banded.groupBy("band", "zone").agg(
        F.min(F.least("x1", "x2")).alias("min_x"),
        F.max(F.greatest("x1", "x2")).alias("max_x"),
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
    )
    return per_zone.groupBy("band").agg(F.collect_list(F.struct("zone", "min_x", "max_x", "edges")).alias("near"))


def _cross(e: Column | dict[str, Column], x: Column, y: Column) -> Column:
    c = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
    return ((e["y1"] > y) != (e["y2"] > y)) & ((c > 0) == (e["y2"] > e["y1"]))


def _on_edge(e: Column | dict[str, Column], x: Column, y: Column) -> Column:
    c = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
    return (
        (c == 0)
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
    )


def _by_broadcast(points: DataFrame, banded: DataFrame, height: float, x: str, y: str) -> DataFrame:
    px, py = F.col(x), F.col(y)
    index = F.broadcast(band_index(banded).withColumnRenamed("band", "_band"))
    joined = points.withColumn("_band", F.floor(py / F.lit(height))).join(index, "_band", "left")
    near = F.filter("near", lambda z: (px >= z["min_x"]) & (px <= z["max_x"]))
    tested = joined.withColumn("_tested", F.transform(near, lambda z: F.struct(
        z["zone"].alias("zone"),
        (F.size(F.filter(z["edges"], lambda e: _cross(e, px, py))) % 2 == 1).alias("odd"),
        F.exists(z["edges"], lambda e: _on_edge(e, px, py)).alias("on_edge"),
    )))
    inside = F.filter("_tested", lambda t: t["odd"] & ~t["on_edge"])
    return tested.withColumns({
        "zones_inside": F.transform(inside, lambda t: t["zone"]),
        "on_edge": F.exists("_tested", lambda t: t["on_edge"]),
    }).drop("_band", "near", "_tested")


def _by_shuffle(points: DataFrame, banded: DataFrame, height: float, x: str, y: str) -> DataFrame:
    places = points.select(F.col(x).alias("_x"), F.col(y).alias("_y")).dropna().distinct()
    e = {c: F.col(c) for c in ("x1", "y1", "x2", "y2")}
    px, py = F.col("_x"), F.col("_y")
    per_zone = (
        places.withColumn("band", F.floor(py / F.lit(height)))
        .join(banded, "band")
        .groupBy("_x", "_y", "zone")
        .agg((F.count_if(_cross(e, px, py)) % 2 == 1).alias("odd"), F.bool_or(_on_edge(e, px, py)).alias("edge"))
        .filter("odd or edge")
    )
    found = per_zone.groupBy("_x", "_y").agg(
        F.collect_list(F.when(F.col("odd") & ~F.col("edge"), F.col("zone"))).alias("zones_inside"),
        F.bool_or("edge").alias("on_edge"),
    )
    return points.join(found, (F.col(x) == px) & (F.col(y) == py), "left").drop("_x", "_y")


def locate_points(
    points: DataFrame,
    zones: DataFrame,
    zone_key: str,
    x: str = "LONGITUDE",
    y: str = "LATITUDE",
    rings: str = "rings",
    bands: int = DEFAULT_BANDS,
    max_broadcast_edges: int = BROADCAST_MAX_EDGES,
) -> DataFrame:
    """Add ``zones_inside`` (keys of zones strictly containing the point) and ``on_edge``.

    ``on_edge`` is true when the point lies on an edge or vertex of any ring of
    any zone.  Every point is kept; points with a null coordinate get an empty
    list.
    """
    edges = zone_edges(zones, zone_key, rings)
    height = band_height(zones, rings, bands)
    banded = banded_edges(edges, height)
    if banded.limit(max_broadcast_edges + 1).count() <= max_broadcast_edges:
        located = _by_broadcast(points, banded, height, x, y)
    else:
        height = band_height(zones, rings, max(bands, edges.count() // EDGES_PER_BAND))
        located = _by_shuffle(points, banded_edges(edges, height), height, x, y)
    none = F.array().cast(located.schema["zones_inside"].dataType)
    return located.withColumns({
        "zones_inside": F.coalesce("zones_inside", none),
        "on_edge": F.coalesce("on_edge", F.lit(False)),
    })


def point_in_polygon_join(
    points: DataFrame,
    zones: DataFrame,
    zone_key: str,
    x: str = "LONGITUDE",
    y: str = "LATITUDE",
    rings: str = "rings",
    bands: int = DEFAULT_BANDS,
) -> DataFrame:
    """Inner join of points to the zones that strictly contain them: one row per point and zone.

    The result carries the point's columns and ``zone_key``.
    """
    located = locate_points(points, zones, zone_key, x, y, rings, bands)
    return located.withColumn(zone_key, F.explode("zones_inside")).drop("zones_inside", "on_edge")
