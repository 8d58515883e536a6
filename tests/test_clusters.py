"""Density-based clusters against a comparison of all pairs, on made-up places."""

import math
import random

import pytest

from crashlens.operators import clusters

RADIUS = 6_371_008.8


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, x)) for x in (a, b)]
    chord = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * RADIUS * math.asin(math.sqrt(chord))


def plain_clusters(points, radius, least):
    near = {i: [j for j, b in points.items() if metres(a, b) <= radius] for i, a in points.items()}
    core = {i for i, own in near.items() if len(own) >= least}
    found = {}
    for i in sorted(core):
        todo = [] if i in found else [i]
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = i
                todo += [x for x in near[j] if x in core]
    for i in points.keys() - core:
        found[i] = min((found[j] for j in near[i] if j in core), default=None)
    return {(i, found[i], i in core) for i in points}


@pytest.mark.parametrize(("spread", "top"), [(0.004, 41.0), (0.02, 41.0), (0.02, 45.0)])
def test_clusters_equal_all_pairs(spark, spread, top):
    rng = random.Random(4)
    places = []
    for _ in range(12):  # groups of points, some of them a long chain, others one place
        lat, lon, n = rng.uniform(40.58, top), rng.uniform(-74.2, -73.8), rng.randrange(1, 60)
        places += [(lat + rng.gauss(0, spread / 4), lon + rng.gauss(0, spread)) for _ in range(n)]
        places += [(lat, lon)] * rng.randrange(8)
        places += [(lat + 0.0021 * i, lon + 0.0005 * i) for i in range(rng.randrange(12))] * rng.choice([1, 3])
    keys = rng.sample(range(10_000), len(places))
    points = dict(zip(keys, places, strict=True))
    rows = [(i, *x, 1) for i, x in points.items()] + [(-1, None, -73.9, 1)]
    data = spark.createDataFrame(rows, "COLLISION_ID long, LATITUDE double, LONGITUDE double, cell int").repartition(4)
    found = clusters.density_clusters(data, "COLLISION_ID", radius=250.0, min_points=5)
    assert {tuple(x) for x in found.collect()} == plain_clusters(points, 250.0, 5)


def test_no_points(spark):
    data = spark.createDataFrame([], "COLLISION_ID long, LATITUDE double, LONGITUDE double")
    assert clusters.density_clusters(data, "COLLISION_ID").count() == 0
