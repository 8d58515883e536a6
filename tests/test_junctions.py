"""Junction jobs on made-up reports against plain Python."""

import collections
import random
import statistics

import pytest
from pyspark.sql import functions as F

from crashlens.functions.streets import junction
from crashlens.operators import joins
from crashlens.operators.centres import central_places
from crashlens.plans import junctions
from crashlens.sources import schemas
from tests.test_clusters import metres

SQUARE = "POLYGON ((-74.0 40.6, -73.9 40.6, -73.9 40.9, -74.0 40.9, -74.0 40.6))"
# Made up: collision, latitude, longitude, the two streets, injured and killed.
REPORTS = [
    (1, 40.70, -73.95, "Main  Street ", "Élan Straße", "3", None),
    (1, 40.70, -73.95, "Main  Street ", "Élan Straße", "3", None),  # delivered twice
    (2, 40.72, -73.97, " élan strasse", "MAIN\tSTREET", "0", "0"),
    (3, 40.74, -73.96, "MAIN STREET", "ÉLAN STRASSE", "1", "1"),
    (4, 40.76, -73.94, "MAIN STREET", "ÉLAN STRASSE", None, "0"),
    (5, None, -73.94, "élan straße", "main street", "0", "0"),
    (6, 0.0, 0.0, "MAIN STREET", "ELAN STRASSE", "5", "0"),
    (7, None, None, "MAIN STREET", "main street", "0", "0"),
    (8, None, None, None, "MAIN STREET", "0", "0"),
    (9, 40.65, -73.80, "A", "B", "0", "0"),
    (10, 40.65, None, "B", "a", "0", "0"),
    (11, None, None, "  ", "MAIN STREET", "0", "0"),
]


@pytest.fixture
def streets(spark, fresh_dir):
    names = ("COLLISION_ID", "LATITUDE", "LONGITUDE", "ON_STREET_NAME", "CROSS_STREET_NAME",
             "NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED")
    rows = [dict(zip(names, r, strict=True), CRASH_DATE="01/01/2024", CRASH_TIME="1:00") for r in REPORTS]
    rows = [tuple(r.get(c) for c in schemas.CRASH_RECORDS.names) for r in rows]
    spark.createDataFrame(rows, schemas.CRASH_RECORDS).write.parquet(f"{fresh_dir}/crash_records.parquet")
    zone = {"boro_code": 1, "boro_name": "Bronx", "epsg": 4326, "geometry": SQUARE}
    zones = [tuple(zone.get(c) for c in schemas.BOROUGH_ZONES.names)]
    spark.createDataFrame(zones, schemas.BOROUGH_ZONES).write.parquet(f"{fresh_dir}/borough_zones.parquet")
    return fresh_dir


def test_ranking_joins_spellings_and_shares_ranks(spark, streets):
    found = {tuple(x) for x in junctions.junction_severity_ranking(spark, streets).collect()}
    assert found == {
        ("MAIN STREET", "ÉLAN STRASSE", 5, 2, 4, 1, 1),
        ("ELAN STRASSE", "MAIN STREET", 1, 1, 5, 0, 2),
        ("A", "B", 2, 0, 0, 0, 3),
    }


def test_recovery_takes_the_median_of_usable_reports(spark, streets):
    found = {x.COLLISION_ID: tuple(x)[1:] for x in junctions.crash_location_recovery(spark, streets).collect()}
    centre = (40.73, -73.955)
    spread = max(metres(centre, r[1:3]) for r in REPORTS[:5])
    assert found[5] == pytest.approx((*centre, "Bronx", 4, spread))
    assert found[10] == (40.65, -73.80, None, 1, 0.0)
    nothing = (None, None, None, 0, None)
    assert {i: v for i, v in found.items() if i not in (5, 10)} == dict.fromkeys((6, 7, 8, 11), nothing)


def test_central_places_equal_plain_medians(spark, monkeypatch):
    monkeypatch.setattr(joins.hot_keys, "__defaults__", (1000, 20))
    rng = random.Random(1)
    rows = [(rng.choice("aaaaabcdef"), 40 + rng.randrange(30) / 100, -73 - rng.random()) for _ in range(300)]
    groups = collections.defaultdict(list)
    for key, *place in rows:
        groups[key].append(place)
    data = spark.createDataFrame(rows, "key string, LATITUDE double, LONGITUDE double").repartition(5)
    found = {x.key: tuple(x)[1:] for x in central_places(data, "key").collect()}
    assert found.keys() == groups.keys()
    for key, places in groups.items():
        centre = tuple(statistics.median(axis) for axis in zip(*places, strict=True))
        assert found[key] == pytest.approx((*centre, len(places), max(metres(centre, p) for p in places)))


def test_a_junction_does_not_depend_on_the_order_of_its_streets(spark):
    rows = spark.createDataFrame([("b ", "A"), ("z", "é"), ("", "x"), ("x", None)], "p string, q string")
    both = rows.select(junction("p", "q").alias("a"), junction("q", "p").alias("b"))
    assert both.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert [x.a and tuple(x.a) for x in both.collect()] == [("A", "B"), ("Z", "É"), None, None]
