"""Density-based clusters of points on the globe, by a grid of cells no wider than the radius.

All points of one cell are neighbours, so a cell with enough points needs no comparison: its
points are core points, however many there are.  Only the few points of other cells are
compared with those of the cells around them.  Core cells are linked by their outermost
points first; places are compared one by one only between cells that are still apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import session
from crashlens.operators.components import components

EARTH_RADIUS = 6_371_008.8  # metres


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def density_clusters(
    points: DataFrame, key: str, lat: str = "LATITUDE", lon: str = "LONGITUDE", radius: float = 250.0, min_points: int = 5
) -> DataFrame:
    """key, cluster_id, is_core for every point with coordinates.

    A point with at least ``min_points`` points within ``radius`` metres, itself included, is
    a core point.  Core points joined by a chain of neighbouring core points form a cluster,
    named by the smallest key among them.  Other points belong to the cluster with the
    smallest name among their core neighbours, or to none (null).  The area must not reach
    the poles or cross the 180th meridian.
    """
    points = points.select(F.col(key).alias("key"), F.col(lat).alias("lat"), F.col(lon).alias("lon")).dropna(subset=["lat", "lon"])
    # Points at one place act as one with a weight.
    places = session.materialize(points.groupBy("lat", "lon").agg(F.count("*").alias("n"), F.min("key").alias("least")), "places")
    near, far = places.agg(F.min(F.abs("lat")), F.max(F.abs("lat"))).first()
    if near is None:
        return points.select(F.col("key").alias(key), F.lit(None).cast(points.schema["key"].dataType).alias("cluster_id"), F.lit(False).alias("is_core"))

    # A cell's diagonal is just below the radius at its widest.
    side = 0.999 * radius / math.sqrt(2)
    rows, columns = math.degrees(side / EARTH_RADIUS), math.degrees(side / EARTH_RADIUS / math.cos(math.radians(near)))
    narrowest = side * math.cos(math.radians(far)) / math.cos(math.radians(near))
    reach = {"y": math.ceil(1.001 * radius / side), "x": math.ceil(1.001 * radius / narrowest)}
    places = places.withColumns({"y": F.floor(F.col("lat") / rows), "x": F.floor(F.col("lon") / columns)})

    def around(cells: DataFrame) -> DataFrame:
        """Each row once for every cell within reach of its own."""
        for axis, steps in reach.items():
            cells = cells.withColumn(axis, F.explode(F.sequence(F.col(axis) - steps, F.col(axis) + steps)))
        return cells

    def within(a: DataFrame, b: DataFrame) -> DataFrame:
        """Pairs of rows of ``a`` and places of ``b`` at most the radius apart; columns of ``b`` start with other_."""
        b = b.select("y", "x", *(F.col(name).alias(f"other_{name}") for name in b.columns if name not in ("y", "x")))
        apart = distance(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
        return around(a).join(b, ["y", "x"]).filter(apart <= radius)

    totals = places.groupBy("y", "x").agg((F.sum("n") >= min_points).alias("full"))
    places = session.materialize(places.join(totals, ["y", "x"]), "cells")
    sparse = places.filter("NOT full")
    dense = within(sparse, places).groupBy("lat", "lon").agg((F.sum("other_n") >= min_points).alias("dense")).filter("dense")
    core = places.filter("full").unionByName(sparse.join(dense.drop("dense"), ["lat", "lon"], "left_semi"))
    core = session.materialize(core, "core_places")

    # A cell is named by its smallest core key, so the smallest name of a cluster is its id.
    place = F.struct("lat", "lon")
    outermost = [F.max_by(place, order) for order in (F.col("lat"), -F.col("lat"), F.col("lon"), -F.col("lon"))]
    cells = core.groupBy("y", "x").agg(F.min("least").alias("cell"), F.array_distinct(F.array(*outermost)).alias("places"))
    cells = session.materialize(cells, "core_cells")
    corners = cells.select("y", "x", "cell", F.explode("places").alias("place")).select("y", "x", "cell", "place.*")
    groups = components(within(corners, corners).select(F.col("cell").alias("a"), F.col("other_cell").alias("b")))
    cells = cells.select("y", "x", "cell").join(groups.withColumnRenamed("node", "cell"), "cell", "left")
    cells = session.materialize(cells.select("y", "x", F.coalesce("component", "cell").alias("part")), "core_parts")

    other = cells.select("y", "x", F.col("part").alias("other_part"))
    origin = cells.withColumns({"from_y": F.col("y"), "from_x": F.col("x")})
    apart = around(origin).join(other, ["y", "x"]).filter("part < other_part")
    first = core.select(F.col("y").alias("from_y"), F.col("x").alias("from_x"), "lat", "lon")
    second = core.select("y", "x", F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    met = apart.join(first, ["from_y", "from_x"]).join(second, ["y", "x"])
    met = met.filter(distance(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")) <= radius)
    joined = components(met.select(F.col("part").alias("a"), F.col("other_part").alias("b")))
    cells = cells.join(joined.withColumnRenamed("node", "part"), "part", "left")
    cells = cells.select("y", "x", F.coalesce("component", "part").alias("cluster_id"))

    core = session.materialize(core.join(cells, ["y", "x"]).select("y", "x", "lat", "lon", "cluster_id"), "clustered")
    edge = sparse.join(core, ["lat", "lon"], "left_anti")
    edge = within(edge, core).groupBy("lat", "lon").agg(F.min("other_cluster_id").alias("cluster_id"))
    found = core.select("lat", "lon", "cluster_id", F.lit(True).alias("is_core"))
    found = found.unionByName(edge.withColumn("is_core", F.lit(False)))
    return points.join(found, ["lat", "lon"], "left").select(
        F.col("key").alias(key), "cluster_id", F.coalesce("is_core", F.lit(False)).alias("is_core")
    )
