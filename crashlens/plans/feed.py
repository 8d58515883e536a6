"""Batch jobs over the crash change feed: the merged crash table, its located view, arrival lag.

The feed carries amendments ('upsert') and withdrawals ('delete') of
collisions.  ``crash_feed_upsert`` folds the whole feed into the distinct
crash reports with the latest-wins rule of ``operators.changefeed``;
``current_location_data`` runs the location stage over that current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import session
from crashlens.operators import changefeed
from crashlens.operators import cleaning as ops
from crashlens.plans import inputs, stages

LATE_AFTER_DAYS = 30


# Reference SQL (DuckDB dialect, input tables as views under their names).
LATE_REPORT_SHARE_SQL = """
WITH upserts AS (
  SELECT crash_ts, epoch_us(received_at) - epoch_us(crash_ts) AS lag_us
  FROM (SELECT DISTINCT * FROM crash_feed) WHERE op = 'upsert')
SELECT CAST(date_trunc('month', crash_ts AT TIME ZONE 'UTC') AS DATE) AS crash_month,
       count(*) AS messages,
       count(*) FILTER (WHERE lag_us > 30 * 86400000000) AS late,
       count(*) FILTER (WHERE lag_us > 30 * 86400000000) / count(*) AS late_share,
       CAST(floor(max(lag_us) / 86400000000) AS INTEGER) AS max_lag_days
FROM upserts GROUP BY 1
"""

CRASH_FEED_UPSERT_SQL = """
WITH reports AS (
  SELECT DISTINCT COLLISION_ID,
    CAST(coalesce(try_strptime(CRASH_DATE, '%m/%d/%Y'), try_strptime(CRASH_DATE, '%Y-%m-%d')) AS DATE) AS CRASH_DATE,
    lpad(split_part(trim(CRASH_TIME), ':', 1), 2, '0') || ':' || split_part(trim(CRASH_TIME), ':', 2) || ':'
      || coalesce(nullif(split_part(trim(CRASH_TIME), ':', 3), ''), '00') AS CRASH_TIME,
    LATITUDE, LONGITUDE,
    CAST(trunc(TRY_CAST(nullif(trim(NUMBER_OF_PERSONS_INJURED), '') AS DOUBLE)) AS INTEGER) AS NUMBER_OF_PERSONS_INJURED,
    CAST(trunc(TRY_CAST(nullif(trim(NUMBER_OF_PERSONS_KILLED), '') AS DOUBLE)) AS INTEGER) AS NUMBER_OF_PERSONS_KILLED,
    CONTRIBUTING_FACTOR_VEHICLE_1, CONTRIBUTING_FACTOR_VEHICLE_2, ON_STREET_NAME
  FROM crash_records),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY received_at DESC, message_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM crash_feed)) WHERE rn = 1)
SELECT coalesce(r.COLLISION_ID, l.collision_id) AS COLLISION_ID,
  CASE WHEN l.message_id IS NULL THEN r.CRASH_DATE ELSE CAST(l.crash_ts AT TIME ZONE 'UTC' AS DATE) END AS CRASH_DATE,
  CASE WHEN l.message_id IS NULL THEN r.CRASH_TIME ELSE strftime(l.crash_ts AT TIME ZONE 'UTC', '%H:%M:%S') END AS CRASH_TIME,
  CASE WHEN l.message_id IS NULL THEN r.LATITUDE ELSE l.latitude END AS LATITUDE,
  CASE WHEN l.message_id IS NULL THEN r.LONGITUDE ELSE l.longitude END AS LONGITUDE,
  CASE WHEN l.message_id IS NULL THEN r.NUMBER_OF_PERSONS_INJURED ELSE l.persons_injured END AS NUMBER_OF_PERSONS_INJURED,
  CASE WHEN l.message_id IS NULL THEN r.NUMBER_OF_PERSONS_KILLED ELSE l.persons_killed END AS NUMBER_OF_PERSONS_KILLED,
  CASE WHEN l.message_id IS NULL THEN r.CONTRIBUTING_FACTOR_VEHICLE_1 ELSE l.factor_1 END AS CONTRIBUTING_FACTOR_VEHICLE_1,
  CASE WHEN l.message_id IS NULL THEN r.CONTRIBUTING_FACTOR_VEHICLE_2 ELSE l.factor_2 END AS CONTRIBUTING_FACTOR_VEHICLE_2,
  r.ON_STREET_NAME,
  l.message_id AS last_message_id,
  l.received_at AT TIME ZONE 'UTC' AS last_received_at
FROM reports r FULL OUTER JOIN latest l ON r.COLLISION_ID = l.collision_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""


def current_crashes(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct reports merged with the latest message of each collision."""
    return changefeed.apply_latest(reports, changefeed.latest_messages(messages))


def crash_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash table after merging the whole feed: one row per surviving collision."""
    return current_crashes(inputs.crash_reports(spark, data_dir), inputs.feed_messages(spark, data_dir))


def current_location_rows(current: DataFrame, zones: DataFrame) -> DataFrame:
    """The location stage over a current crash table.

    Both coordinates present stands for LOCATION present (messages carry no
    LOCATION); then the box and factor filters, factor repair, zero-filled
    counts, severity and the containing borough, as in location_data.
    """
    kept = current.filter(
        F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
        & ops.in_bounding_box() & ops.informative_factors()
    ).select(*stages.REPORT_COLUMNS)
    return stages.locate_in_boroughs(stages.labelled_reports(kept), zones).select(*stages.LOCATION_COLUMNS)


def current_location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """current_location_data as a plan (not written)."""
    return current_location_rows(crash_feed_upsert(spark, data_dir), inputs.borough_zones(spark, data_dir))


def current_location_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located crashes of the current crash state; writes the table, replacing any earlier version."""
    return session.write_table(
        current_location_table(spark, data_dir), session.table_dir(spark, data_dir, "current_location_data")
    )


def late_report_share(spark: SparkSession, data_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC crash month: upserts, those received over ``late_after_days`` after the crash, share, max lag."""
    upserts = inputs.feed_messages(spark, data_dir).filter(F.col("op") == F.lit(changefeed.UPSERT))
    lag_micros = F.unix_micros("received_at") - F.unix_micros("crash_ts")
    late_micros = F.lit(int(late_after_days) * changefeed.SECONDS_PER_DAY * 1_000_000)
    day_micros = F.lit(changefeed.SECONDS_PER_DAY * 1_000_000)
    by_month = upserts.groupBy(changefeed.utc_month_start("crash_ts").alias("crash_month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag_micros > late_micros).alias("late"),
        F.max(lag_micros).alias("_max_lag"),
    )
    return by_month.select(
        "crash_month",
        "messages",
        "late",
        (F.col("late") / F.col("messages")).cast("double").alias("late_share"),
        F.floor(F.col("_max_lag") / day_micros).cast("int").alias("max_lag_days"),
    )
