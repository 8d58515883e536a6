"""Jobs whose result one SQL statement states, compared with that statement in DuckDB."""

import os

import pytest

from crashlens.plans import cleaning, feed, junctions, reports
from crashlens.streaming import feed as feed_streams
from tests.conftest import DATA_ROOT, data_dir
from tests.helpers import assert_matches_sql, duckdb_over

CASES = {
    "null_counts_crashes": (reports.null_counts_crashes, reports.NULL_COUNTS_CRASHES_SQL),
    "null_counts_persons": (reports.null_counts_persons, reports.NULL_COUNTS_PERSONS_SQL),
    "bodily_injury_value_counts": (reports.bodily_injury_value_counts, reports.BODILY_INJURY_VALUE_COUNTS_SQL),
    "impute_age": (cleaning.impute_age, cleaning.IMPUTE_AGE_SQL),
    "recode_sex": (cleaning.recode_sex, cleaning.RECODE_SEX_SQL),
    "exclude_unknown_injury": (cleaning.exclude_unknown_injury, cleaning.EXCLUDE_UNKNOWN_INJURY_SQL),
    "canonicalize_factors": (cleaning.canonicalize_factors, cleaning.CANONICALIZE_FACTORS_SQL),
    "severity_label": (cleaning.severity_label, cleaning.SEVERITY_LABEL_SQL),
    "severity_label_audit": (reports.severity_label_audit, reports.SEVERITY_LABEL_AUDIT_SQL),
    "junction_severity_ranking": (junctions.junction_severity_ranking, junctions.JUNCTION_SEVERITY_RANKING_SQL),
    "sex_value_counts": (reports.sex_value_counts, reports.SEX_VALUE_COUNTS_SQL),
    "bounding_box_filter": (cleaning.bounding_box_filter, cleaning.BOUNDING_BOX_FILTER_SQL),
    "informative_factor_filter": (cleaning.informative_factor_filter, cleaning.INFORMATIVE_FACTOR_FILTER_SQL),
    "late_report_share": (feed.late_report_share, feed.LATE_REPORT_SHARE_SQL),
    "crash_feed_upsert": (feed.crash_feed_upsert, feed.CRASH_FEED_UPSERT_SQL),
    "crash_feed_ingest_stream": (feed_streams.crash_feed_ingest_stream, feed.CRASH_FEED_UPSERT_SQL),
    "feed_dedup_messages": (feed_streams.feed_dedup_messages, feed_streams.FEED_DEDUP_MESSAGES_SQL),
    "feed_hourly_arrivals": (feed_streams.feed_hourly_arrivals, feed_streams.FEED_HOURLY_ARRIVALS_SQL),
    "feed_current_daily_severity": (feed_streams.feed_current_daily_severity,
                                    feed_streams.FEED_CURRENT_DAILY_SEVERITY_SQL),
}

FOLDERS = [name for name in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(DATA_ROOT, name))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_matches_sql(job(spark, path), duckdb_over(path), sql)
