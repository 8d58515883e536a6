"""Exact medians and central places of groups that can hold any number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import session
from crashlens.operators.clusters import distance
from crashlens.operators.joins import skew_split_join


def weighted_median(df: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """key, ``value`` (its median, each row counted ``weight`` times) and the summed ``weight``.

    Of an even number, the mean of the middle two.  Equal values are combined before the
    shuffle, and a running count over the sorted values finds the middle, so that no task
    holds a group in memory.
    """
    counted = df.groupBy(key, value).agg(F.sum(weight).alias("n"))
    group = Window.partitionBy(key)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"upto": F.sum("n").over(running), "total": F.sum("n").over(group)})
    lower = F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col(value)))
    upper = F.min(F.when(2 * F.col("upto") > F.col("total"), F.col(value)))
    return ranked.groupBy(key).agg(((lower + upper) / 2).alias(value), F.max("total").alias(weight))


def central_places(points: DataFrame, key: str, lat: str = "LATITUDE", lon: str = "LONGITUDE") -> DataFrame:
    """key, ``lat`` and ``lon`` (the medians of the group's points), points, spread_m.

    ``spread_m`` is the greatest distance in metres from that place to a point of the group.
    ``key`` and the coordinates must not be null.
    """
    places = session.materialize(points.groupBy(key, lat, lon).agg(F.count("*").alias("points")), "places")
    centres = weighted_median(places, key, lat, "points").join(
        weighted_median(places, key, lon, "points").drop("points"), key
    )
    centres = session.materialize(centres, "centres")
    own = places.select(key, F.col(lat).alias("own_lat"), F.col(lon).alias("own_lon"))
    apart = distance(F.col(lat), F.col(lon), F.col("own_lat"), F.col("own_lon"))
    return skew_split_join(own, centres, key).groupBy(key, lat, lon, "points").agg(F.max(apart).alias("spread_m"))
