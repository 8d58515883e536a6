"""Jobs on street junctions: which ones need work, and where reports without a point belong.

A junction is an unordered pair of two different street names (``crashlens.functions.streets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import session
from crashlens.functions import labels
from crashlens.functions.streets import junction
from crashlens.operators import cleaning, spatial
from crashlens.operators.centres import central_places
from crashlens.operators.joins import guarded_broadcast, skew_split_join
from crashlens.plans import inputs

STREET_COLUMNS = ("ON_STREET_NAME", "CROSS_STREET_NAME")

# Reference SQL (DuckDB dialect, input tables as views under their names).
JUNCTION_SEVERITY_RANKING_SQL = r"""
WITH reports AS (
  SELECT DISTINCT COLLISION_ID,
    trim(regexp_replace(upper(ON_STREET_NAME), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS a,
    trim(regexp_replace(upper(CROSS_STREET_NAME), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS b,
    coalesce(CAST(trunc(TRY_CAST(nullif(trim(NUMBER_OF_PERSONS_INJURED), '') AS DOUBLE)) AS INTEGER), 0) AS inj,
    coalesce(CAST(trunc(TRY_CAST(nullif(trim(NUMBER_OF_PERSONS_KILLED), '') AS DOUBLE)) AS INTEGER), 0) AS kil
  FROM crash_records),
junctions AS (
  SELECT least(a, b) AS street_a, greatest(a, b) AS street_b, count(*) AS crashes,
    count(*) FILTER (WHERE kil > 0 OR inj >= 3) AS severe_crashes,
    CAST(sum(inj) AS BIGINT) AS persons_injured, CAST(sum(kil) AS BIGINT) AS persons_killed
  FROM reports WHERE a <> '' AND b <> '' AND a <> b GROUP BY 1, 2)
SELECT *, rank() OVER (ORDER BY severe_crashes DESC, crashes DESC) AS severity_rank FROM junctions
"""


def junction_severity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street junctions by their severe crashes, then by all their crashes; ties share a rank.

    Every report that names a junction counts, located or not.  Ranks are worked out over the
    different pairs of counts, which are few, and not over the junctions.
    """
    lines = inputs.crash_lines(spark, data_dir)
    reports = cleaning.distinct_by_key(lines, "COLLISION_ID", [*STREET_COLUMNS, *cleaning.COUNT_COLUMNS])
    reports = cleaning.with_severity(cleaning.fill_counts(reports)).withColumn("junction", junction(*STREET_COLUMNS))
    totals = reports.filter(F.col("junction").isNotNull()).groupBy("junction").agg(
        F.count("*").alias("crashes"),
        F.count_if(F.col("ACCIDENT_SEVERITY").isin(*labels.SEVERE)).alias("severe_crashes"),
        F.sum("NUMBER_OF_PERSONS_INJURED").alias("persons_injured"),
        F.sum("NUMBER_OF_PERSONS_KILLED").alias("persons_killed"),
    )
    totals = session.materialize(totals, "junctions")
    order = ["severe_crashes", "crashes"]
    before = Window.orderBy(*(F.desc(c) for c in order)).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("n").over(before), F.lit(0))
    ranks = totals.groupBy(*order).agg(F.count("*").alias("n")).select(*order, (1 + ahead).alias("severity_rank"))
    return totals.join(guarded_broadcast(ranks), order).select(
        "junction.*", "crashes", "severe_crashes", "persons_injured", "persons_killed", "severity_rank"
    )


def crash_location_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports without a usable point, placed at the median point of the other reports of their junction.

    A point is usable inside the box around the city.  ``spread_m`` tells how far apart the
    junction's reports lie: names that occur in several places have a large one.  Reports
    whose junction nobody else locates stay, without a place.
    """
    lines = inputs.crash_lines(spark, data_dir).withColumn("junction", junction(*STREET_COLUMNS))
    usable = cleaning.in_bounding_box()
    located = lines.filter(usable & F.col("junction").isNotNull())
    located = cleaning.distinct_by_key(located, "COLLISION_ID", ["junction", "LATITUDE", "LONGITUDE"])
    zones = inputs.borough_zones(spark, data_dir)
    places = spatial.locate_points(central_places(located, "junction"), zones.select("boro_code", "rings"), "boro_code")
    names = zones.select("boro_code", F.col("boro_name").alias("BOROUGH"))
    places = places.withColumn("boro_code", F.array_min("zones_inside")).join(F.broadcast(names), "boro_code", "left")

    lost = cleaning.distinct_by_key(lines.filter(~usable), "COLLISION_ID", ["junction"])
    lost = session.materialize(lost, "reports_without_point")
    # One row for each junction asked for, known or not, so that no outer join meets a hot junction.
    asked = lost.select("junction").dropna().distinct().join(places, "junction", "left")
    found = skew_split_join(lost.dropna(subset=["junction"]), session.materialize(asked, "junction_places"), "junction")
    return found.unionByName(lost.filter(F.col("junction").isNull()), allowMissingColumns=True).select(
        "COLLISION_ID", "LATITUDE", "LONGITUDE", "BOROUGH",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("source_reports"), "spread_m",
    )
