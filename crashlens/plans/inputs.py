"""Typed inputs of the jobs, read from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import cleaning, zones as zone_ops
from crashlens.sources import tables


def crash_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered crash line, typed (crash_scan)."""
    return cleaning.crash_scan(tables.read_crash_records(spark, data_dir))


def crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed crash reports."""
    return cleaning.distinct_by_key(crash_lines(spark, data_dir), "COLLISION_ID")


def person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_person_records(spark, data_dir)


def borough_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough outlines as rings (degrees) with envelopes."""
    return zone_ops.zone_scan(tables.read_borough_zones(spark, data_dir))


def district_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """District outlines as rings in their own coordinates (feet), with envelopes."""
    return zone_ops.zone_scan(tables.read_district_zones(spark, data_dir))


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change-feed messages (redelivered copies once)."""
    return cleaning.distinct_by_key(tables.read_crash_feed(spark, data_dir), "message_id")
