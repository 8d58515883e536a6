"""Scores of gatherings in space and time against their definition, on made-up counts."""

import itertools
import math
import random

import pytest

from crashlens.operators.significance import gathering_scores

SCHEMA = "cell_x long, cell_y long, period int, events long"


def plain_scores(counts):
    cells, periods = {k[:2] for k in counts}, {k[2] for k in counts}
    grid = {(*cell, p): counts.get((*cell, p), 0) for cell, p in itertools.product(cells, periods)}
    n = len(grid)
    mean = sum(grid.values()) / n
    variance = sum((x - mean) ** 2 for x in grid.values()) / n
    found = {}
    for a, events in grid.items():
        near = [x for b, x in grid.items() if all(abs(i - j) <= 1 for i, j in zip(a, b, strict=True))]
        w = len(near)
        score = None
        if w < n and len(set(grid.values())) > 1:
            score = (sum(near) - mean * w) / math.sqrt(variance * (n * w - w * w) / (n - 1))
        found[a] = (events, score)
    return found


def scattered(seed):
    rng = random.Random(seed)
    places = {(rng.randrange(-4, 4), rng.randrange(8), rng.choice([3, 4, 5, 9, 11])) for _ in range(60)}
    return {place: rng.choice([0, 0, 0, 1, 2, 7]) for place in places}


@pytest.mark.parametrize("counts", [
    scattered(1), scattered(2),
    {(0, 0, 1): 3},  # a single pair
    {(0, 0, 1): 1, (1, 1, 2): 4},  # all pairs are neighbours
    {(x, 0, 1): 2 for x in range(6)},  # all pairs hold equally many
    {(x, 0, 1): 0 for x in range(6)},
])
def test_scores_equal_their_definition(spark, counts):
    data = spark.createDataFrame([(*k, v) for k, v in counts.items()], SCHEMA)
    found = {tuple(x)[:3]: tuple(x)[3:] for x in gathering_scores(data).collect()}
    expected = plain_scores(counts)
    assert found.keys() == expected.keys()
    for place, (events, score) in expected.items():
        assert found[place][0] == events
        assert found[place][1] == (score if score is None else pytest.approx(score, abs=1e-9))


def test_no_counts(spark):
    found = gathering_scores(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["cell_x", "cell_y", "period", "events", "z_score"] and found.count() == 0
