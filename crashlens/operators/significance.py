"""Where and when events gather more than chance explains: the Getis-Ord score in space and time."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import session


def gathering_scores(counts: DataFrame) -> DataFrame:
    """cell_x, cell_y, period, events and z_score of every cell in every period.

    ``counts`` holds cell_x, cell_y, period (whole numbers) and events, one row for each cell
    and period with anything in it.  The grid pairs each of its cells with each of its
    periods.  A pair's neighbours are the grid pairs, itself included, whose three numbers
    differ from its own by at most one.  The score compares their events with those expected
    if all events were dealt to the grid at random, in standard deviations; it is null if all
    pairs are neighbours or hold equally many.

    Only pairs with events are spread to their neighbours; the periods, a few for each year,
    are the only thing that the driver holds.
    """
    counts = session.materialize(counts, "counts")
    cells = session.materialize(counts.select("cell_x", "cell_y").distinct(), "cells")
    periods = sorted(row.period for row in counts.select("period").distinct().collect())
    pairs = cells.count() * len(periods)
    if pairs == 0:
        return counts.withColumn("z_score", F.lit(None).cast("double"))
    total, squares = counts.select(F.sum("events"), F.sum(F.col("events") * F.col("events"))).first()
    mean, variance = total / pairs, (pairs * squares - total * total) / pairs**2

    steps = [-1, 0, 1]
    around = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in itertools.product(steps, steps))))
    moved = [(F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y")]
    near_cells = cells.withColumn("step", around).select(*moved).groupBy("cell_x", "cell_y").agg(F.count("*").alias("near_cells"))
    spread = counts.filter("events > 0").withColumn("step", around).select(*moved, "period", "events")
    spread = spread.withColumn("period", F.explode(F.array(*(F.col("period") + step for step in steps))))
    near_events = spread.groupBy("cell_x", "cell_y", "period").agg(F.sum("events").alias("near_events"))

    known = set(periods)
    reach = [(p, sum(p + step in known for step in steps)) for p in periods]
    reach = F.array(*(F.struct(F.lit(p).alias("period"), F.lit(n).alias("near_periods")) for p, n in reach))
    grid = cells.join(near_cells, ["cell_x", "cell_y"]).select("*", F.inline(reach))
    place = ["cell_x", "cell_y", "period"]
    grid = grid.join(counts, place, "left").join(near_events, place, "left").fillna(0, ["events", "near_events"])
    near = (F.col("near_cells") * F.col("near_periods")).cast("double")
    deviation = F.sqrt(near * (pairs - near) / max(pairs - 1, 1)) * math.sqrt(variance)
    score = F.when(deviation > 0, (F.col("near_events") - mean * near) / deviation)
    return grid.select(*place, "events", score.alias("z_score"))
