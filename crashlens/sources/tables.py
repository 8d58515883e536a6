"""Readers of the input tables, each with a declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table inside a data folder (one Parquet file or folder per table)."""
    return posixpath.join(data_dir, f"{name}.parquet")


def normalize_header(name: str) -> str:
    """Underscore name of a raw header: every space becomes an underscore, nothing else changes."""
    return name.replace(" ", "_")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema.

    Parquet binds a declared schema by name and fills absent columns with
    nulls, so the file's own header (spaces read as underscores) is checked
    first: a declared column missing from the file is an error, not a column
    of nulls.  Headers delivered with spaces are renamed before the types are
    applied.
    """
    path = table_path(data_dir, name)
    delivered = spark.read.parquet(path).columns
    normalized = [normalize_header(c) for c in delivered]
    missing = [f.name for f in schema.fields if f.name not in normalized]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    if normalized == delivered:
        return spark.read.schema(schema).parquet(path)
    raw = spark.read.parquet(path).toDF(*normalized)
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_crash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_records", schemas.CRASH_RECORDS)


def read_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_records", schemas.PERSON_RECORDS)


def read_crash_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_feed", schemas.CRASH_FEED)


def read_borough_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "borough_zones", schemas.BOROUGH_ZONES)


def read_district_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "district_zones", schemas.DISTRICT_ZONES)


def raw_header_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Column names of crash_records exactly as the file delivers them, in file order."""
    return spark.read.parquet(table_path(data_dir, "crash_records")).columns
