"""Stage one: scans, cleaning steps and the location, person and merged tables.

Every function named after a table takes ``(spark, data_dir)`` and returns a
DataFrame; the stage tables are also written under the shared folder
(``crashlens.session``), replacing any earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import session
from crashlens.functions import calendar, labels
from crashlens.functions.parsing import parse_date, parse_time
from crashlens.operators import cleaning as ops
from crashlens.operators import spatial
from crashlens.plans import inputs, stages
from crashlens.sources import tables


# Reference SQL (DuckDB dialect, input tables as views under their names).
BOUNDING_BOX_FILTER_SQL = """
SELECT DISTINCT COLLISION_ID, LATITUDE, LONGITUDE FROM crash_records
WHERE LATITUDE BETWEEN 40.5774 AND 45.01585 AND LONGITUDE BETWEEN -74.2591 AND -73.7004
"""

SEX_CASE = """CASE WHEN PERSON_SEX IS NULL THEN 'UNKNOWN' WHEN PERSON_SEX = 'M' THEN 'Male'
       WHEN PERSON_SEX = 'F' THEN 'Female' WHEN PERSON_SEX = 'U' THEN 'Unknown' ELSE PERSON_SEX END"""

RECODE_SEX_SQL = f"""
SELECT PERSON_SEX AS raw_sex, {SEX_CASE} AS sex, count(*) AS persons
FROM (SELECT DISTINCT UNIQUE_ID, PERSON_SEX FROM person_records) GROUP BY 1, 2
"""

EXCLUDE_UNKNOWN_INJURY_SQL = """
SELECT DISTINCT UNIQUE_ID, BODILY_INJURY FROM person_records WHERE BODILY_INJURY IS DISTINCT FROM 'Unknown'
"""

CANONICALIZE_FACTORS_SQL = """
WITH reports AS (SELECT DISTINCT COLLISION_ID, CONTRIBUTING_FACTOR_VEHICLE_1 AS f1, CONTRIBUTING_FACTOR_VEHICLE_2 AS f2
                 FROM crash_records),
cells AS (SELECT f1 AS raw_value FROM reports UNION ALL SELECT f2 FROM reports)
SELECT raw_value,
  CASE raw_value WHEN 'Cell Phone (hand-held)' THEN 'Cell Phone (Hand-Held)'
                 WHEN 'Cell Phone (hand-Held)' THEN 'Cell Phone (Hand-Held)'
                 WHEN 'Cell Phone (hands-free)' THEN 'Cell Phone (Hands-Free)'
                 WHEN 'Drugs (illegal)' THEN 'Drugs (Illegal)'
                 WHEN 'Illnes' THEN 'Illness' ELSE raw_value END AS canonical,
  count(*) AS cells
FROM cells WHERE raw_value IS NOT NULL GROUP BY 1
"""

SEVERITY_LABEL_SQL = """
WITH reports AS (
  SELECT DISTINCT COLLISION_ID,
    coalesce(CAST(trunc(TRY_CAST(nullif(trim(NUMBER_OF_PERSONS_INJURED), '') AS DOUBLE)) AS INTEGER), 0) AS inj,
    coalesce(CAST(trunc(TRY_CAST(nullif(trim(NUMBER_OF_PERSONS_KILLED), '') AS DOUBLE)) AS INTEGER), 0) AS kil
  FROM crash_records)
SELECT COLLISION_ID, inj AS NUMBER_OF_PERSONS_INJURED, kil AS NUMBER_OF_PERSONS_KILLED,
  CASE WHEN kil > 0 THEN 'Fatal' WHEN inj >= 3 THEN 'Major Injury' WHEN inj > 0 THEN 'Minor Injury'
       ELSE 'No Injury' END AS ACCIDENT_SEVERITY
FROM reports
"""

INFORMATIVE_FACTOR_FILTER_SQL = """
SELECT DISTINCT COLLISION_ID, CONTRIBUTING_FACTOR_VEHICLE_1, CONTRIBUTING_FACTOR_VEHICLE_2 FROM crash_records
WHERE CONTRIBUTING_FACTOR_VEHICLE_1 IS NOT NULL AND CONTRIBUTING_FACTOR_VEHICLE_2 IS NOT NULL
  AND NOT (CONTRIBUTING_FACTOR_VEHICLE_1 = 'Unspecified' AND CONTRIBUTING_FACTOR_VEHICLE_2 = 'Unspecified')
  AND CONTRIBUTING_FACTOR_VEHICLE_1 NOT IN ('80', '1') AND CONTRIBUTING_FACTOR_VEHICLE_2 NOT IN ('80', '1')
"""

IMPUTE_AGE_SQL = """
SELECT CAST(round_even(avg(PERSON_AGE), 0) AS INTEGER) AS mean_age,
       count(*) FILTER (WHERE PERSON_AGE IS NULL) AS imputed,
       count(*) AS persons
FROM (SELECT DISTINCT UNIQUE_ID, PERSON_AGE FROM person_records)
"""


# --- scans -------------------------------------------------------------------

def crash_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crash line with declared types; dates, times and counts parsed."""
    return inputs.crash_lines(spark, data_dir)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crash header names in file order with their underscore names."""
    names = tables.raw_header_names(spark, data_dir)
    rows = [(i + 1, n, tables.normalize_header(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, raw_name string, name string")


def zone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough outlines as rings of (x, y) points with an envelope per zone."""
    return inputs.borough_zones(spark, data_dir).select(
        "boro_code", "boro_name", "epsg", "shape_area", "shape_leng", "rings",
        "min_x", "min_y", "max_x", "max_y",
    )


# --- single cleaning steps ----------------------------------------------------

def bounding_box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports whose point lies in the fixed box around the city."""
    lines = inputs.crash_lines(spark, data_dir).filter(ops.in_bounding_box())
    return ops.distinct_by_key(lines, "COLLISION_ID", ["LATITUDE", "LONGITUDE"])


def informative_factor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports whose two raw factors are present and informative."""
    lines = inputs.crash_lines(spark, data_dir).filter(ops.informative_factors())
    return ops.distinct_by_key(lines, "COLLISION_ID", list(ops.FACTOR_COLUMNS))


def canonicalize_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw factor value, its repaired spelling and its uses over both columns."""
    reports = ops.distinct_by_key(inputs.crash_lines(spark, data_dir), "COLLISION_ID", list(ops.FACTOR_COLUMNS))
    cells = reports.select(F.explode(F.array(*ops.FACTOR_COLUMNS)).alias("raw_value")).filter(
        F.col("raw_value").isNotNull()
    )
    return cells.groupBy("raw_value").agg(F.count(F.lit(1)).alias("cells")).select(
        "raw_value", labels.repair_factor("raw_value").alias("canonical"), "cells"
    )


def exclude_unknown_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons without a bodily injury of exactly 'Unknown' (nulls kept)."""
    lines = inputs.person_lines(spark, data_dir).filter(ops.not_unknown_injury())
    return ops.distinct_by_key(lines, "UNIQUE_ID", ["BODILY_INJURY"])


def recode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw sex code (null included), its label and the distinct persons holding it."""
    persons = ops.distinct_by_key(inputs.person_lines(spark, data_dir), "UNIQUE_ID", ["PERSON_SEX"])
    return persons.groupBy(F.col("PERSON_SEX").alias("raw_sex")).agg(F.count(F.lit(1)).alias("persons")).select(
        "raw_sex", labels.recode_sex("raw_sex").alias("sex"), "persons"
    )


def impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rounded mean age (halves to even) over all distinct persons, with the imputed count."""
    persons = ops.distinct_by_key(inputs.person_lines(spark, data_dir), "UNIQUE_ID", ["PERSON_AGE"])
    return persons.agg(
        F.bround(F.avg("PERSON_AGE"), 0).cast("int").alias("mean_age"),
        F.count_if(F.col("PERSON_AGE").isNull()).alias("imputed"),
        F.count(F.lit(1)).alias("persons"),
    )


def parse_crash_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date and time texts of each distinct report beside their parsed values."""
    raw = tables.read_crash_records(spark, data_dir)
    reports = ops.distinct_by_key(raw, "COLLISION_ID", ["CRASH_DATE", "CRASH_TIME"])
    return reports.select(
        "COLLISION_ID",
        F.col("CRASH_DATE").alias("raw_date"),
        F.col("CRASH_TIME").alias("raw_time"),
    ).withColumns({"CRASH_DATE": parse_date("raw_date"), "CRASH_TIME": parse_time("raw_time")})


def severity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every distinct report from its parsed counts, null counts shown and read as 0."""
    lines = inputs.crash_lines(spark, data_dir)
    counts = ops.fill_counts(ops.distinct_by_key(lines, "COLLISION_ID", list(ops.COUNT_COLUMNS)))
    return counts.select(
        "COLLISION_ID",
        "NUMBER_OF_PERSONS_INJURED",
        "NUMBER_OF_PERSONS_KILLED",
        labels.severity_label("NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED").alias("ACCIDENT_SEVERITY"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, weekday (Monday 0), weekend flag, season code and name of each report."""
    reports = ops.distinct_by_key(inputs.crash_lines(spark, data_dir), "COLLISION_ID", ["CRASH_DATE"])
    return reports.select("COLLISION_ID", "CRASH_DATE").withColumns(calendar.calendar_columns()).withColumn(
        "SEASON_NAME", labels.season_name("SEASON")
    )


# --- stage tables ---------------------------------------------------------------

def location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """location_data as a plan (not written)."""
    return stages.location_data(inputs.crash_lines(spark, data_dir), inputs.borough_zones(spark, data_dir))


def person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """person_detail as a plan (not written)."""
    return stages.person_detail(inputs.person_lines(spark, data_dir))


def merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """merged_data as a plan (not written).

    The cleaned persons are written once: the search for hot collisions and both
    sides of the join that follows start from them, not from the raw lines.
    """
    persons = session.materialize(person_table(spark, data_dir), "person_detail")
    return stages.merged_data(location_table(spark, data_dir), persons)


def location_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, label and locate crash reports; writes and returns the location_data table."""
    return session.write_table(location_table(spark, data_dir), session.table_dir(spark, data_dir, "location_data"))


def person_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean person records; writes and returns the person_detail table."""
    return session.write_table(person_table(spark, data_dir), session.table_dir(spark, data_dir, "person_detail"))


def merged_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons of located crashes with filled categories; writes and returns merged_data."""
    return session.write_table(merged_table(spark, data_dir), session.table_dir(spark, data_dir, "merged_data"))


# --- spatial views ------------------------------------------------------------------

def borough_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct report with both coordinates, per borough outline strictly containing it."""
    lines = inputs.crash_lines(spark, data_dir).filter(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
    points = ops.distinct_by_key(lines, "COLLISION_ID", ["LATITUDE", "LONGITUDE"])
    zones = inputs.borough_zones(spark, data_dir)
    located = spatial.point_in_polygon_join(points, zones.select("boro_code", "rings"), "boro_code")
    names = zones.select("boro_code", F.col("boro_name").alias("BOROUGH"))
    return located.join(F.broadcast(names), "boro_code").select(
        "COLLISION_ID", "boro_code", "BOROUGH", "LATITUDE", "LONGITUDE"
    )


def unlocated_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports in no borough, with reason 'edge' (on an outline) or 'outside'."""
    reports = stages.cleaned_reports(inputs.crash_lines(spark, data_dir)).select("COLLISION_ID", "LATITUDE", "LONGITUDE")
    zones = inputs.borough_zones(spark, data_dir).select("boro_code", "rings")
    located = spatial.locate_points(reports, zones, "boro_code")
    return located.filter(F.size("zones_inside") == 0).select(
        "COLLISION_ID", "LATITUDE", "LONGITUDE",
        F.when(F.col("on_edge"), F.lit("edge")).otherwise(F.lit("outside")).alias("reason"),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports remaining after each cleaning step of location_data, in order (one pass per step)."""
    lines = inputs.crash_lines(spark, data_dir)
    reports = ops.distinct_by_key(lines, "COLLISION_ID", ["LOCATION", "LATITUDE", "LONGITUDE", *ops.FACTOR_COLUMNS])
    staged = reports.select(
        "COLLISION_ID", "LATITUDE", "LONGITUDE",
        ops.location_present().alias("s3"),
        (ops.location_present() & ops.in_bounding_box()).alias("s4"),
        (ops.location_present() & ops.in_bounding_box() & ops.informative_factors()).alias("s5"),
    )
    zones = inputs.borough_zones(spark, data_dir).select("boro_code", "rings")
    located = spatial.locate_points(staged.filter("s5"), zones, "boro_code").agg(
        F.sum(F.size("zones_inside")).alias("n")
    )
    counts = staged.agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if("s3").alias("s3"),
        F.count_if("s4").alias("s4"),
        F.count_if("s5").alias("s5"),
    )
    n_lines = lines.select(F.count(F.lit(1))).scalar()
    n_located = located.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint")).scalar()
    steps = [("lines", n_lines), ("reports", F.col("reports")), ("location_present", F.col("s3")),
             ("in_box", F.col("s4")), ("factors", F.col("s5")), ("located", n_located)]
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                                     value.cast("bigint").alias("crashes")) for i, (name, value) in enumerate(steps)]))
        .alias("r")
    ).select("r.*")


def orphan_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions of cleaned persons missing from location_data, by reason, with person counts."""
    persons = person_table(spark, data_dir)
    located = location_table(spark, data_dir).select("COLLISION_ID")
    known = ops.distinct_by_key(tables.read_crash_records(spark, data_dir).select("COLLISION_ID"), "COLLISION_ID")
    # Counted before the join, so a collision with very many persons shuffles as one row per task.
    per_collision = persons.groupBy("COLLISION_ID").agg(F.count(F.lit(1)).alias("persons"))
    orphans = per_collision.join(located, "COLLISION_ID", "left_anti")
    return orphans.join(known.withColumn("_known", F.lit(True)), "COLLISION_ID", "left").select(
        "COLLISION_ID",
        F.when(F.col("_known"), F.lit("cleaned")).otherwise(F.lit("absent")).alias("reason"),
        "persons",
    )


def join_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of both join inputs and of the merged table."""
    from crashlens.operators.profiling import table_shape

    loc = location_table(spark, data_dir)
    per = person_table(spark, data_dir)
    return (
        table_shape(loc, "location_data")
        .unionByName(table_shape(per, "person_detail"))
        .unionByName(table_shape(stages.merged_data(loc, per), "merged_data"))
    )
