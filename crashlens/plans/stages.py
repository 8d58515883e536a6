"""The stage tables of the crash chain, as DataFrame functions.

``location_data``  crash grain: cleaned, labelled, located reports
``person_detail``  person grain: cleaned persons
``merged_data``    person grain: persons of located crashes, categories filled
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels
from crashlens.operators import cleaning, spatial
from crashlens.operators.joins import skew_split_join
from crashlens.sources import schemas

LOCATION_COLUMNS = [f.name for f in schemas.LOCATION_DATA.fields]
REPORT_COLUMNS = [c for c in LOCATION_COLUMNS if c not in ("ACCIDENT_SEVERITY", "BOROUGH")]
PERSON_COLUMNS = [f.name for f in schemas.PERSON_DETAIL.fields]
MERGED_COLUMNS = [f.name for f in schemas.MERGED_DATA.fields]

# Person categories whose nulls read 'Unknown' once joined ('UNKNOWN' of a missing sex stays).
CATEGORY_FILLS = {
    "EJECTION": "Unknown",
    "BODILY_INJURY": "Unknown",
    "PERSON_TYPE": "Unknown",
    "PERSON_SEX": "Unknown",
    "EMOTIONAL_STATUS": "Unknown",
}
NOT_APPLICABLE = "Does Not Apply"
UNKNOWN = "Unknown"


def cleaned_reports(crash_lines: DataFrame) -> DataFrame:
    """Distinct reports with LOCATION present, inside the box and with informative raw factors.

    The filters run on lines before deduplication: copies are identical, so
    the result is the same and the predicates reach the Parquet scan.
    """
    kept = crash_lines.filter(
        cleaning.location_present() & cleaning.in_bounding_box() & cleaning.informative_factors()
    )
    return cleaning.distinct_by_key(kept, "COLLISION_ID", REPORT_COLUMNS)


def labelled_reports(reports: DataFrame) -> DataFrame:
    """Repair factors, zero null counts and add ACCIDENT_SEVERITY."""
    return cleaning.with_severity(cleaning.fill_counts(cleaning.repair_factors(reports)))


def locate_in_boroughs(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per report and borough strictly containing its point; BOROUGH is the zone name."""
    names = zones.select("boro_code", F.col("boro_name").alias("BOROUGH"))
    located = spatial.point_in_polygon_join(reports, zones.select("boro_code", "rings"), "boro_code")
    return located.join(F.broadcast(names), "boro_code")


def location_data(crash_lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Crash-grain table: cleaned, labelled reports with the borough that contains them."""
    labelled = labelled_reports(cleaned_reports(crash_lines))
    return locate_in_boroughs(labelled, zones).select(*LOCATION_COLUMNS)


def cleaned_persons(persons: DataFrame, missing_age: Column) -> DataFrame:
    """Distinct persons with whole ages, ``missing_age`` for none, sex recoded, unknown injuries dropped."""
    age = F.coalesce(F.col("PERSON_AGE").cast("int"), missing_age)
    recoded = persons.withColumns({"PERSON_AGE": age, "PERSON_SEX": labels.recode_sex("PERSON_SEX")})
    return recoded.filter(cleaning.not_unknown_injury()).select(*PERSON_COLUMNS)


def person_detail(person_lines: DataFrame) -> DataFrame:
    """Person-grain table: age imputed with the rounded mean, sex recoded, unknown injuries dropped.

    The mean covers all distinct persons, before any filter, impossible ages
    included.
    """
    persons = cleaning.distinct_by_key(person_lines, "UNIQUE_ID", PERSON_COLUMNS)
    return cleaned_persons(persons, cleaning.rounded_mean(persons, "PERSON_AGE"))


def merged_data(locations: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons of located crashes (inner join on COLLISION_ID), categories filled.

    One collision can hold a large share of all persons; the join keeps such
    keys out of a single shuffle task (see ``skew_split_join``).
    """
    joined = skew_split_join(persons, locations, "COLLISION_ID").select(*MERGED_COLUMNS)
    filled = cleaning.fill_categories(joined, CATEGORY_FILLS)
    return cleaning.replace_in_text_columns(filled, NOT_APPLICABLE, UNKNOWN)
