"""Sampling, splits, point-in-polygon and CSV export on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from crashlens.operators import sampling, spatial
from crashlens.plans import refresh
from crashlens.sources import schemas


def test_capped_sample_is_exact_and_repeatable_with_a_hot_group(spark):
    # One group holds most rows, as a hot borough would.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, grp string")
    sample = sampling.capped_group_sample(df, "grp", "id", cap=300, seed=42)
    sizes = {r["grp"]: r["n"] for r in sample.groupBy("grp").agg(F.count("*").alias("n")).collect()}
    full = {r["grp"]: r["n"] for r in df.groupBy("grp").agg(F.count("*").alias("n")).collect()}
    assert sizes == {g: min(300, n) for g, n in full.items()}
    again = sampling.capped_group_sample(df.repartition(5), "grp", "id", cap=300, seed=42)
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in again.collect())
    other = sampling.capped_group_sample(df, "grp", "id", cap=300, seed=7)
    assert sorted(r.id for r in sample.collect()) != sorted(r.id for r in other.collect())


def test_split_takes_exactly_the_ceiling_of_thirty_percent(spark):
    for n in (1, 7, 10, 1001):
        df = spark.range(n).withColumnRenamed("id", "uid")
        flagged = sampling.train_test_split(df, "uid", seed=42)
        assert flagged.filter("is_test").count() == math.ceil(0.3 * n)
        assert flagged.count() == n


def test_grouped_split_keeps_each_collision_on_one_side(spark):
    # Collision 0 holds a third of the persons.
    rows = [(i, 0 if i % 3 == 0 else i // 3 + 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "uid bigint, cid bigint")
    flagged = sampling.grouped_train_test_split(df, "cid", seed=42)
    sides = flagged.groupBy("cid").agg(F.countDistinct("is_test").alias("sides"))
    assert sides.filter("sides > 1").count() == 0
    units = df.select("cid").distinct().count()
    test_units = flagged.filter("is_test").select("cid").distinct().count()
    assert test_units == math.ceil(0.3 * units)
    assert flagged.count() == 3000


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = (float(v) for v in (x0, y0, x1, y1))
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_point_in_polygon_treats_holes_and_edges_as_outside(spark):
    zones = spark.createDataFrame(
        [(1, [_square(0, 0, 10, 10), _square(4, 4, 6, 6)]), (2, [_square(10, 0, 20, 10)])],
        "zone int, rings array<array<struct<x:double,y:double>>>",
    )
    points = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 10.0, 5.0), (4, 15.0, 5.0), (5, 0.0, 0.0),
         (6, 25.0, 5.0), (7, 4.0, 5.0), (8, None, 3.0)],
        "pid int, LONGITUDE double, LATITUDE double",
    )
    located = spatial.locate_points(points, zones, "zone", bands=4)
    got = {r["pid"]: (sorted(r["zones_inside"]), r["on_edge"]) for r in located.collect()}
    assert got[1] == ([1], False)
    assert got[2] == ([], False)
    assert got[3] == ([], True)
    assert got[4] == ([2], False)
    assert got[5] == ([], True)
    assert got[6] == ([], False)
    assert got[7] == ([], True)
    assert got[8][0] == []
    joined = spatial.point_in_polygon_join(points, zones, "zone", bands=4)
    assert sorted((r.pid, r.zone) for r in joined.collect()) == [(1, 1), (4, 2)]


@pytest.mark.parametrize("max_broadcast_edges", [1_000_000, 100])
def test_thousands_of_zones_agree_with_a_direct_test(spark, max_broadcast_edges):
    # 50 x 50 rhombs around whole-numbered centres, touching at their corners.
    rhombs = {}
    for i in range(50):
        for j in range(50):
            corners = [(i - 0.5, j), (i, j - 0.5), (i + 0.5, j), (i, j + 0.5), (i - 0.5, j)]
            rhombs[i * 50 + j] = [[{"x": float(a), "y": float(b)} for a, b in corners]]
    zones = spark.createDataFrame(list(rhombs.items()), "zone int, rings array<array<struct<x:double,y:double>>>")
    places = [((k * 37 % 400) / 8 - 0.5, (k * 91 % 408) / 8 - 0.5) for k in range(2000)]
    places += [places[0], (None, 1.0), (1.0, None)]
    points = spark.createDataFrame([(k, *p) for k, p in enumerate(places)], "pid int, LONGITUDE double, LATITUDE double")
    located = spatial.locate_points(points, zones, "zone", max_broadcast_edges=max_broadcast_edges)
    got = {r.pid: (r.zones_inside, r.on_edge) for r in located.collect()}
    assert len(got) == len(places)
    for k, (x, y) in enumerate(places):
        inside, on_edge = [], False
        if x is not None and y is not None:
            for i in {math.floor(x), math.ceil(x)} & set(range(50)):
                for j in {math.floor(y), math.ceil(y)} & set(range(50)):
                    away = abs(x - i) + abs(y - j)  # exact: all values are eighths
                    inside += [i * 50 + j] if away < 0.5 else []
                    on_edge |= away == 0.5
        assert got[k] == (inside, on_edge), (x, y)


def test_csv_round_trip_keeps_nulls_blanks_quotes_and_doubles(spark, fresh_dir):
    # Made-up text with commas, quotes, accents, blanks and the text NA.
    texts = ['a, "quoted" b', "  trailing  ", "", None, "NA", "Ñandú café", "line\nbreak"]
    rows = []
    for i, t in enumerate(texts):
        rows.append((i, dt.date(2020, 1, 1 + i), "01:02:03", 40.1 + i / 3, -73.9 - i / 7, i, 0, t, t,
                     "Minor Injury", "QUEENS", 100 + i, 30, t, "Male", t, t, "Injured", t))
    df = spark.createDataFrame(rows, schemas.MERGED_DATA)
    path = f"{fresh_dir}/merged_csv"
    refresh.write_csv(df, path)
    refresh.write_csv(df, path)
    back = refresh.read_csv(spark, path, schemas.MERGED_DATA)
    assert sorted(back.collect()) == sorted(df.collect())
