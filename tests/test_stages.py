"""Stage tables, the resumable chain and the district conversion on the small data folders."""

from pyspark.sql import functions as F

from crashlens import session
from crashlens.functions.geometry import state_plane_feet_to_lonlat
from crashlens.plans import cleaning, districts, refresh
from tests.conftest import data_dir


def test_projection_matches_the_published_origin(spark):
    lon, lat = state_plane_feet_to_lonlat(F.lit(984250.0), F.lit(0.0))
    row = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    assert abs(row["lon"] - -74.0) < 1e-9 * 74
    assert abs(row["lat"] - (40 + 10 / 60)) < 1e-9 * 40


def test_csv_round_trip_returns_merged_data_exactly(spark):
    path = data_dir("odd")
    back = refresh.clean_table_round_trip(spark, path)
    merged = cleaning.merged_table(spark, path)
    assert back.count() == merged.count()
    assert back.exceptAll(merged).count() == 0 and merged.exceptAll(back).count() == 0


def test_districts_tile_so_each_crash_has_at_most_one(spark):
    path = data_dir("sf0.001")
    assigned = districts.district_assignment(spark, path)
    assert assigned.groupBy("COLLISION_ID").count().filter("count > 1").count() == 0
    counts = districts.district_severity_counts(spark, path)
    assert counts.agg(F.sum("crashes")).first()[0] == assigned.count()


def test_full_refresh_resumes_after_a_stop_with_the_same_tables(spark):
    path = data_dir("sf0.001")
    root = session.table_dir(spark, path, "full_refresh")
    refresh.run_full_refresh(spark, path, stop_after="merged_data")
    assert session.read_note(spark, f"{root}/run.json")["written"] == list(refresh.STAGES[:3])
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, path).collect()}
    assert counts["location_data"] == cleaning.location_table(spark, path).count()
    assert counts["person_detail"] == cleaning.person_table(spark, path).count()
    merged = cleaning.merged_table(spark, path)
    assert counts["merged_data"] == merged.count()
    per_borough = merged.groupBy("BOROUGH").count().collect()
    assert counts["location_model_data"] == sum(min(50_000, r["count"]) for r in per_borough)
    again = {r.table_name: r.row_count for r in refresh.full_refresh(spark, path).collect()}
    assert again == counts
