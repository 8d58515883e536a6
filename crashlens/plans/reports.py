"""Profiles and counts over the raw and stage tables.

Each function takes ``(spark, data_dir)``.  All are single aggregations with
map-side combine; windows only ever run over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import calendar, labels
from crashlens.operators import profiling, sketches
from crashlens.operators.cleaning import FACTOR_COLUMNS, distinct_by_key
from crashlens.plans import inputs
from crashlens.plans.cleaning import SEVERITY_LABEL_SQL, location_table, merged_table, person_table, severity_label
from crashlens.sources import tables


# Reference SQL (DuckDB dialect, input tables as views under their names) for
# the profiles one statement can state; tests compare the jobs with it.
NULL_COUNTS_CRASHES_SQL = """
WITH cells AS (SELECT COLUMNS(*) IS NULL FROM crash_records)
SELECT replace(column_name, ' ', '_') AS column_name, count(*) FILTER (WHERE is_null) AS nulls
FROM (UNPIVOT cells ON COLUMNS(*) INTO NAME column_name VALUE is_null)
GROUP BY 1
"""

NULL_COUNTS_PERSONS_SQL = """
WITH cells AS (SELECT COLUMNS(*) IS NULL FROM person_records)
SELECT column_name, count(*) FILTER (WHERE is_null) AS nulls
FROM (UNPIVOT cells ON COLUMNS(*) INTO NAME column_name VALUE is_null)
GROUP BY 1
"""

SEX_VALUE_COUNTS_SQL = """
SELECT CASE WHEN PERSON_SEX IS NULL THEN 'UNKNOWN' WHEN PERSON_SEX = 'M' THEN 'Male'
            WHEN PERSON_SEX = 'F' THEN 'Female' WHEN PERSON_SEX = 'U' THEN 'Unknown' ELSE PERSON_SEX END AS PERSON_SEX,
       count(*) AS persons
FROM (SELECT DISTINCT UNIQUE_ID, PERSON_SEX, BODILY_INJURY FROM person_records)
WHERE BODILY_INJURY IS DISTINCT FROM 'Unknown'
GROUP BY 1
"""

BODILY_INJURY_VALUE_COUNTS_SQL = """
SELECT BODILY_INJURY, count(*) AS persons
FROM (SELECT DISTINCT UNIQUE_ID, BODILY_INJURY FROM person_records)
WHERE BODILY_INJURY IS NOT NULL AND BODILY_INJURY <> 'Unknown'
GROUP BY 1
"""

SEVERITY_LABEL_AUDIT_SQL = f"""
WITH labelled AS ({SEVERITY_LABEL_SQL}),
recorded AS (
  SELECT COLLISION_ID, count(*) FILTER (WHERE PERSON_INJURY = 'Injured') AS inj,
         count(*) FILTER (WHERE PERSON_INJURY = 'Killed') AS kil
  FROM (SELECT DISTINCT UNIQUE_ID, COLLISION_ID, PERSON_INJURY FROM person_records) GROUP BY 1),
audited AS (
  SELECT COLLISION_ID, ACCIDENT_SEVERITY AS reported_severity, coalesce(inj, 0) AS injured_persons,
    coalesce(kil, 0) AS killed_persons,
    CASE WHEN inj IS NULL THEN NULL WHEN kil > 0 THEN 'Fatal' WHEN inj >= 3 THEN 'Major Injury'
         WHEN inj > 0 THEN 'Minor Injury' ELSE 'No Injury' END AS recorded_severity
  FROM labelled LEFT JOIN recorded USING (COLLISION_ID))
SELECT *, reported_severity = recorded_severity AS labels_agree FROM audited
"""


def null_counts_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of every crash line, columns named by their underscore names."""
    raw = tables.read_crash_records(spark, data_dir)
    return profiling.null_counts(raw, [tables.normalize_header(c) for c in raw.columns])


def null_counts_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of every person line."""
    return profiling.null_counts(tables.read_person_records(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every merged_data column."""
    return profiling.schema_profile(merged_table(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` merged rows with the smallest UNIQUE_ID."""
    return profiling.first_rows(merged_table(spark, data_dir), "UNIQUE_ID", n)


def borough_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located crashes per (BOROUGH, ACCIDENT_SEVERITY)."""
    return location_table(spark, data_dir).groupBy("BOROUGH", "ACCIDENT_SEVERITY").agg(
        F.count(F.lit(1)).alias("crashes")
    )


def factor_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired first factors of located crashes ranked by frequency."""
    loc = location_table(spark, data_dir).select(F.col("CONTRIBUTING_FACTOR_VEHICLE_1").alias("factor"))
    return profiling.ranked_value_counts(loc, "factor", "crashes")


def severity_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged person rows per severity class and their share."""
    counts = profiling.value_counts(merged_table(spark, data_dir), "ACCIDENT_SEVERITY", "rows")
    return profiling.share_within(counts, "rows", "share")


def sex_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons per recoded sex label."""
    return profiling.value_counts(person_table(spark, data_dir), "PERSON_SEX", "persons", keep_null=True)


def bodily_injury_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons per non-null bodily injury value."""
    return profiling.value_counts(person_table(spark, data_dir), "BODILY_INJURY", "persons")


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct boroughs of merged_data in order of first appearance by UNIQUE_ID."""
    from pyspark.sql import Window

    firsts = merged_table(spark, data_dir).groupBy("BOROUGH").agg(F.min("UNIQUE_ID").alias("first_unique_id"))
    return firsts.withColumn("position", F.row_number().over(Window.orderBy("first_unique_id")))


def factor_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First factor crossed with severity, with each pair's share of its factor."""
    loc = location_table(spark, data_dir)
    counts = loc.groupBy(F.col("CONTRIBUTING_FACTOR_VEHICLE_1").alias("factor"), "ACCIDENT_SEVERITY").agg(
        F.count(F.lit(1)).alias("crashes")
    )
    return profiling.share_within(counts, "crashes", "share_of_factor", by=["factor"])


def severity_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged person rows per season name and severity."""
    merged = merged_table(spark, data_dir)
    return merged.groupBy(
        labels.season_name(calendar.season("CRASH_DATE")).alias("SEASON_NAME"), "ACCIDENT_SEVERITY"
    ).agg(F.count(F.lit(1)).alias("rows"))


def weekend_severity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located crashes and the share of severe ones, weekends against weekdays."""
    loc = location_table(spark, data_dir)
    return (
        loc.groupBy(calendar.is_weekend("CRASH_DATE").alias("IS_WEEKEND"))
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count_if(F.col("ACCIDENT_SEVERITY").isin(*labels.SEVERE)).alias("severe"),
        )
        .withColumn("severe_share", F.col("severe") / F.col("crashes"))
    )


def severe_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located crashes that are fatal or caused a major injury."""
    return location_table(spark, data_dir).filter(F.col("ACCIDENT_SEVERITY").isin(*labels.SEVERE)).select(
        "COLLISION_ID", "BOROUGH", "ACCIDENT_SEVERITY", "CRASH_DATE", "LATITUDE", "LONGITUDE"
    )


def approx_factor_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent raw factor codes over both columns of the distinct reports, with estimated counts."""
    reports = distinct_by_key(inputs.crash_lines(spark, data_dir), "COLLISION_ID", list(FACTOR_COLUMNS))
    cells = reports.select(F.explode(F.array(*FACTOR_COLUMNS)).alias("factor")).filter(F.col("factor").isNotNull())
    return sketches.frequent_values(cells, "factor", support=0.0075, count_name="est_cells")


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located crashes per borough and the estimated number of distinct points (HyperLogLog++)."""
    loc = location_table(spark, data_dir)
    return loc.groupBy("BOROUGH").agg(
        F.count(F.lit(1)).alias("crashes"),
        sketches.approx_distinct(F.struct("LATITUDE", "LONGITUDE")).alias("est_points"),
    )


def borough_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located crashes and their casualties per borough and calendar month of the crash date."""
    return (
        location_table(spark, data_dir)
        .groupBy("BOROUGH", F.trunc("CRASH_DATE", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.sum("NUMBER_OF_PERSONS_INJURED").cast("bigint").alias("persons_injured"),
            F.sum("NUMBER_OF_PERSONS_KILLED").cast("bigint").alias("persons_killed"),
        )
    )


def severity_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's severity beside the one that its person records give; null without any such record.

    Persons are counted before the join, so a collision with very many of them joins as one row.
    """
    persons = inputs.person_lines(spark, data_dir)
    persons = distinct_by_key(persons, "UNIQUE_ID", ["COLLISION_ID", "PERSON_INJURY"])
    recorded = persons.groupBy("COLLISION_ID").agg(
        F.count_if(F.col("PERSON_INJURY") == "Injured").alias("injured"),
        F.count_if(F.col("PERSON_INJURY") == "Killed").alias("killed"),
    ).withColumn("recorded_severity", labels.severity_label("injured", "killed"))
    reported = severity_label(spark, data_dir).select("COLLISION_ID", F.col("ACCIDENT_SEVERITY").alias("reported_severity"))
    return reported.join(recorded, "COLLISION_ID", "left").select(
        "COLLISION_ID", "reported_severity",
        F.coalesce("injured", F.lit(0)).alias("injured_persons"), F.coalesce("killed", F.lit(0)).alias("killed_persons"),
        "recorded_severity", (F.col("reported_severity") == F.col("recorded_severity")).alias("labels_agree"),
    )
