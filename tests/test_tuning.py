"""Cross-validation of the severity forest."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from crashlens.operators import joins, sampling, smote
from crashlens.plans import modelling
from tests.conftest import data_dir


def test_folds_are_even_and_keep_collisions_together(spark):
    rows = spark.range(1000).select((F.col("id") % 143 * (F.col("id") % 7 + 1)).alias("unit"))
    found = sampling.folds(rows, "unit", 5)
    assert found.count() == 1000
    per_unit = found.groupBy("unit").agg(F.count_distinct("fold").alias("n"), F.first("fold").alias("fold")).collect()
    sizes = [sum(x.fold == i for x in per_unit) for i in range(5)]
    assert all(x.n == 1 for x in per_unit)
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(per_unit)


def test_tuning_scores_every_setting_on_training_rows_only(spark, monkeypatch):
    scored = []
    fit_predict, forest = modelling._fit_predict, modelling.models.random_forest
    monkeypatch.setattr(modelling.models, "random_forest", lambda depth, seed: forest(min(depth, 6), trees=3, seed=seed))
    monkeypatch.setattr(modelling, "_fit_predict", lambda model, train, test: scored.append((train, test)) or fit_predict(model, train, test))
    found = modelling.severity_forest_tuning(spark, data_dir("sf0.001")).collect()
    assert {(x.max_depth, x.oversampled) for x in found} == {(5, False), (5, True), (30, False), (30, True)}
    assert sum(x.is_best for x in found) == 1
    assert max(found, key=lambda x: x.macro_f1).macro_f1 == next(x.macro_f1 for x in found if x.is_best)
    assert all(0 <= x.macro_recall <= 1 and 0 <= x.macro_f1 <= 1 for x in found)
    tested = [x.UNIQUE_ID for _, test in scored for x in test.collect()]
    split = modelling.grouped_train_test_split(spark, data_dir("sf0.001")).collect()
    assert sorted(tested) == sorted(x.UNIQUE_ID for x in split if not x.is_test for _ in range(4))


def test_oversampling_moves_few_pairs(spark):
    rows = spark.range(300).select(
        F.col("id").alias("UNIQUE_ID"), F.array(*((F.xxhash64("id", F.lit(i)) % 9).cast("double") for i in range(10))).alias("features"),
        F.when(F.col("id") < 60, 0.0).otherwise(1.0).alias("label"),
    )
    balanced = smote.smote(rows)
    assert "WindowGroupLimit" in balanced._jdf.queryExecution().executedPlan().toString()
    assert balanced.groupBy("label").count().select("count").distinct().collect() == [(240,)]


def test_neighbours_are_exact_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(smote, "BLOCK_ROWS", 16)
    rows = spark.range(200).select(
        (F.col("id") % 2).cast("double").alias("label"), F.col("id").alias("vid"), (F.col("id") % 3 + 1).alias("n"), F.lit(5).cast("bigint").alias("k"),
        F.array(*((F.xxhash64("id", F.lit(i)) % 9).cast("double") for i in range(10))).alias("features"),
    )
    vectors = rows.collect()
    found = {x.vid: [(tuple(e.features), e.end) for e in x.entries] for x in smote.nearest_neighbours(rows).collect()}
    assert found.keys() == {x.vid for x in vectors}
    for x in vectors:
        near = sorted(
            (sum((a - b) ** 2 for a, b in zip(x.features, y.features, strict=True)), y.vid, y.n - (x.vid == y.vid), tuple(y.features))
            for y in vectors if y.label == x.label
        )
        expected, end = [], 0
        for _, _, copies, features in near:
            if copies and end < 5:
                end += copies
                expected.append((features, end))
        assert found[x.vid] == expected


def test_neighbours_in_a_block_are_exact_for_any_numbers():
    """Made-up fractions far from zero, with copies and missing values, and a block without rows."""
    random = np.random.default_rng(7)
    features = 1000 + random.integers(0, 4, (150, 3)) / 3
    features[::40, 1] = np.nan
    block = pd.DataFrame({"vid": random.permutation(150), "features": list(features), "n": random.integers(1, 3, 150), "k": 5})
    found = smote._nearest_in_block(5)((1.0, 0, 0), block, block)
    near = {qid: list(zip(x["d2"], x["rid"], strict=True)) for qid, x in found.groupby("qid")}
    for q in block.itertuples():
        expected = []
        for r in block.itertuples():
            if q.vid != r.vid or r.n > 1:
                d2 = sum((a - b) ** 2 for a, b in zip(q.features, r.features, strict=True))
                expected.append((np.inf if np.isnan(d2) else d2, r.vid))
        assert near[q.vid] == sorted(expected)[:5]
    assert smote._nearest_in_block(5)((1.0, 0, 1), block, block[:0]).empty


def test_hot_collisions_join_like_all_others(spark):
    """Made-up persons, half of them in one collision."""
    persons = spark.range(400).select(F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 60).alias("key"), "id")
    persons = persons.union(spark.createDataFrame([(None, 999)], "key long, id long"))
    crashes = spark.range(50).select(F.col("id").alias("key"), (F.col("id") * 10).alias("value"))
    found = joins.skew_split_join(persons, crashes, "key", min_rows=20)
    assert joins.hot_keys(persons, "key", min_rows=20).collect() == [(1,)]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, persons.join(crashes, "key").collect()))
