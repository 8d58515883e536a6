"""Cleaning steps for crash reports and person records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels
from crashlens.functions.parsing import parse_count, parse_date, parse_time

# Latitude and longitude box around the city, bounds included.
BOX_MIN_LAT, BOX_MAX_LAT = 40.5774, 45.01585
BOX_MIN_LON, BOX_MAX_LON = -74.2591, -73.7004

FACTOR_COLUMNS = ("CONTRIBUTING_FACTOR_VEHICLE_1", "CONTRIBUTING_FACTOR_VEHICLE_2")
COUNT_COLUMNS = ("NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED")


def crash_scan(raw: DataFrame) -> DataFrame:
    """Typed crash lines: dates parsed, times zero-padded, count texts as ints. Rows unchanged."""
    return raw.withColumns(
        {
            "CRASH_DATE": parse_date("CRASH_DATE"),
            "CRASH_TIME": parse_time("CRASH_TIME"),
            "NUMBER_OF_PERSONS_INJURED": parse_count("NUMBER_OF_PERSONS_INJURED"),
            "NUMBER_OF_PERSONS_KILLED": parse_count("NUMBER_OF_PERSONS_KILLED"),
        }
    )


def distinct_by_key(df: DataFrame, key: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Rows with repeated lines counted once, optionally projected to ``columns``.

    The inputs promise that rows equal in their key are exact copies, so a
    distinct over any projection that keeps the key equals projecting the
    whole-row distinct.  Projecting first keeps the shuffle narrow, and a
    hash aggregate with map-side partial deduplication does the work.  Row
    filters commute with this step and should run before it, where they
    reach the Parquet scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*keys, *[c for c in columns if c not in keys])
    return df.distinct()


def in_bounding_box(
    lat: str = "LATITUDE",
    lon: str = "LONGITUDE",
    min_lat: float = BOX_MIN_LAT,
    max_lat: float = BOX_MAX_LAT,
    min_lon: float = BOX_MIN_LON,
    max_lon: float = BOX_MAX_LON,
) -> Column:
    """True when the point lies in the box, bounds included; null coordinates fail.

    The null tests come first, so the result is never null (false AND null
    is false) and every part is a plain comparison the Parquet reader can
    apply to row-group statistics.
    """
    la, lo = F.col(lat), F.col(lon)
    return la.isNotNull() & lo.isNotNull() & la.between(min_lat, max_lat) & lo.between(min_lon, max_lon)


def informative_factors(f1: str = FACTOR_COLUMNS[0], f2: str = FACTOR_COLUMNS[1]) -> Column:
    """Both factors present, not both 'Unspecified', and neither a junk code (raw, exact values).

    Never null: with either factor null the leading test is false.
    """
    a, b = F.col(f1), F.col(f2)
    both_unspecified = (a == labels.UNSPECIFIED_FACTOR) & (b == labels.UNSPECIFIED_FACTOR)
    junk = a.isin(*labels.JUNK_FACTORS) | b.isin(*labels.JUNK_FACTORS)
    return a.isNotNull() & b.isNotNull() & ~both_unspecified & ~junk


def location_present(location: str = "LOCATION") -> Column:
    return F.col(location).isNotNull()


def repair_factors(df: DataFrame, cols=FACTOR_COLUMNS) -> DataFrame:
    return df.withColumns({c: labels.repair_factor(c) for c in cols})


def fill_counts(df: DataFrame, cols=COUNT_COLUMNS) -> DataFrame:
    return df.na.fill(0, subset=list(cols))


def with_severity(df: DataFrame, injured: str = COUNT_COLUMNS[0], killed: str = COUNT_COLUMNS[1]) -> DataFrame:
    return df.withColumn("ACCIDENT_SEVERITY", labels.severity_label(injured, killed))


def not_unknown_injury(col: str = "BODILY_INJURY", value: str = "Unknown") -> Column:
    """Keeps every value but exactly ``value``; a null is not equal to it and stays."""
    return ~F.col(col).eqNullSafe(value)


def rounded_mean(df: DataFrame, col: str) -> Column:
    """Mean of the non-null values of ``col``, rounded half to even, as an int scalar subquery."""
    return df.select(F.bround(F.avg(col), 0).cast("int")).scalar()


def fill_categories(df: DataFrame, mapping: dict[str, object]) -> DataFrame:
    """``na.fill`` on the columns of ``mapping`` that the table has; absent ones are ignored."""
    present = {c: v for c, v in mapping.items() if c in df.columns}
    return df.na.fill(present) if present else df


def replace_in_text_columns(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace the whole value ``old`` by ``new`` in every string column."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) == old, F.lit(new)).otherwise(F.col(c)) for c in text_cols})
