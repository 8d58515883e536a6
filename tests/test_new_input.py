"""Jobs that keep their state notice when their input changes."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from crashlens import session
from crashlens.operators import models
from crashlens.plans import refresh, reports
from crashlens.streaming import feed
from tests.conftest import data_dir


def copy_table(source: str, target: str, name: str) -> None:
    shutil.copyfile(os.path.join(data_dir(source), f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))


def test_full_refresh_rewrites_tables_for_new_input(spark, fresh_dir):
    for name in refresh.INPUTS:
        copy_table("sf0.001", fresh_dir, name)
    paths = refresh.run_full_refresh(spark, fresh_dir, stop_after="location_data")
    before = spark.read.parquet(paths["location_data"]).count()
    copy_table("sf0.01", fresh_dir, "crash_records")
    refresh.run_full_refresh(spark, fresh_dir, stop_after="location_data")
    after = spark.read.parquet(paths["location_data"]).count()
    expected = reports.borough_severity_counts(spark, fresh_dir).agg(F.sum("crashes")).first()[0]
    assert before < after == expected
    record = session.read_note(spark, os.path.join(os.path.dirname(paths["location_data"]), "run.json"))
    assert record["written"] == ["location_data"]


def test_streams_start_afresh_when_a_known_file_is_replaced(spark, fresh_dir):
    copy_table("sf0.001", fresh_dir, "crash_feed")
    assert feed.feed_dedup_messages(spark, fresh_dir).count() == feed.feed_dedup_messages(spark, fresh_dir).count()
    copy_table("sf0.01", fresh_dir, "crash_feed")
    expected = spark.read.parquet(f"{fresh_dir}/crash_feed.parquet").select("message_id").distinct().count()
    assert feed.feed_dedup_messages(spark, fresh_dir).count() == expected


def test_a_damaged_log_is_an_error(spark, fresh_dir):
    assert feed.fold_latest_log(spark, f"{fresh_dir}/none").count() == 0
    os.makedirs(f"{fresh_dir}/log/batch_id=0")
    with open(f"{fresh_dir}/log/batch_id=0/part-0.parquet", "w") as file:
        file.write("not a Parquet file, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        feed.fold_latest_log(spark, f"{fresh_dir}/log").count()


def test_late_window_counts_report_open_hours(spark, fresh_dir):
    copy_table("sf0.01", fresh_dir, "crash_feed")
    counts = feed.feed_late_window_counts(spark, fresh_dir)
    messages = spark.read.parquet(f"{fresh_dir}/crash_feed.parquet").dropDuplicates(["message_id"])
    last = messages.agg(F.max("crash_ts")).first()[0].replace(minute=0, second=0, microsecond=0)
    assert counts.agg(F.max("window_start")).first()[0] == last
    week = last - datetime.timedelta(days=7)
    recent = messages.filter(F.col("crash_ts") >= F.lit(week)).count()
    assert counts.filter(F.col("window_start") >= F.lit(week)).agg(F.sum("messages")).first()[0] == recent


def test_forest_does_not_depend_on_how_rows_are_laid_out(spark):
    rows = spark.range(1500).select(
        F.array(*[(F.xxhash64("id", F.lit(i)) % 50).cast("double") for i in range(4)]).alias("features"),
        F.pmod(F.xxhash64("id"), F.lit(3)).cast("double").alias("label"),
        "id",
    )
    found = []
    for laid_out in (rows.coalesce(1), rows.repartition(7)):
        model = models.fit(models.random_forest(6, trees=8), laid_out)
        found.append({x["id"]: x["prediction"] for x in models.predict(model, rows, ["id"]).collect()})
    assert found[0] == found[1]


def test_monthly_trend_adds_up_to_the_borough_counts(spark):
    path = data_dir("sf0.01")
    trend = reports.borough_monthly_trend(spark, path)
    totals = {x["BOROUGH"]: x["n"] for x in trend.groupBy("BOROUGH").agg(F.sum("crashes").alias("n")).collect()}
    counts = reports.borough_severity_counts(spark, path).groupBy("BOROUGH").agg(F.sum("crashes").alias("n"))
    assert totals == {x["BOROUGH"]: x["n"] for x in counts.collect()}
    assert trend.filter("day(month) != 1").count() == 0
