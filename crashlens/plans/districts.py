"""District outlines in state-plane feet: conversion to degrees, crash assignment and counts.

District outlines arrive in EPSG:2263 (US survey feet, a null code meaning
2263).  They are converted vertex by vertex to longitude/latitude and then
used like borough outlines: a crash belongs to the district whose converted
outline strictly contains it (holes and edges outside).  There can be many
districts; the band index of the point-in-polygon join grows with the number
of edges, never with the number of crashes, and is broadcast only behind a
row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.geometry import envelope
from crashlens.operators import spatial
from crashlens.operators.joins import guarded_broadcast
from crashlens.operators.zones import to_wgs84_rings, zone_vertices
from crashlens.plans import inputs
from crashlens.plans.cleaning import location_table


def district_zones_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """district_id, district_name and rings converted to degrees, with the converted envelope."""
    zones = inputs.district_zones(spark, data_dir).select("district_id", "district_name", "epsg", "rings")
    converted = to_wgs84_rings(zones)
    return converted.withColumns(envelope("rings")).drop("epsg")


def district_outlines_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vertex: its feet as written and its longitude/latitude."""
    feet = zone_vertices(inputs.district_zones(spark, data_dir), "district_id").withColumnsRenamed(
        {"x": "x_feet", "y": "y_feet"}
    )
    degrees = zone_vertices(district_zones_wgs84(spark, data_dir), "district_id").withColumnsRenamed(
        {"x": "lon", "y": "lat"}
    )
    return feet.join(degrees, ["district_id", "ring_index", "vertex_index"]).select(
        "district_id", "ring_index", "vertex_index", "x_feet", "y_feet", "lon", "lat"
    )


def assign_districts(locations: DataFrame, districts: DataFrame, keep: tuple[str, ...] = ("BOROUGH",)) -> DataFrame:
    """COLLISION_ID, district_id and the ``keep`` columns of the crash, per containing district."""
    points = locations.select("COLLISION_ID", "LATITUDE", "LONGITUDE", *keep)
    located = spatial.point_in_polygon_join(points, districts.select("district_id", "rings"), "district_id")
    return located.select("COLLISION_ID", "district_id", *keep)


def district_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located crash with the district whose converted outline strictly contains it."""
    return assign_districts(location_table(spark, data_dir), district_zones_wgs84(spark, data_dir))


def severity_counts(assigned: DataFrame, names: DataFrame) -> DataFrame:
    """Crashes, injured and killed per district and severity (districts without crashes absent).

    ``assigned`` carries the crash columns through the spatial join, so the
    located crashes are scanned once and the only shuffle is the partial
    aggregation by (district, severity).
    """
    counts = assigned.groupBy("district_id", "ACCIDENT_SEVERITY").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum(F.col("NUMBER_OF_PERSONS_INJURED").cast("bigint")).alias("persons_injured"),
        F.sum(F.col("NUMBER_OF_PERSONS_KILLED").cast("bigint")).alias("persons_killed"),
    )
    return counts.join(guarded_broadcast(names), "district_id", "left").select(
        "district_id", "district_name", "ACCIDENT_SEVERITY", "crashes",
        F.coalesce("persons_injured", F.lit(0)).cast("bigint").alias("persons_injured"),
        F.coalesce("persons_killed", F.lit(0)).cast("bigint").alias("persons_killed"),
    )


def district_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located crashes and their casualties per district and severity."""
    districts = district_zones_wgs84(spark, data_dir)
    assigned = assign_districts(
        location_table(spark, data_dir), districts,
        keep=("ACCIDENT_SEVERITY", "NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED"),
    )
    return severity_counts(assigned, districts.select("district_id", "district_name"))
