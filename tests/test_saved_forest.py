"""One trained severity forest serves every job that needs it."""

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from crashlens.operators import models
from crashlens.plans import modelling
from crashlens.plans.cleaning import merged_table
from crashlens.sources import schemas
from crashlens.streaming.merged import merged_data_ingest_stream
from tests.conftest import data_dir


def test_scores_and_importances_come_from_the_saved_forest(spark, monkeypatch):
    path = data_dir("sf0.001")
    tested = {x.UNIQUE_ID: x.prediction for x in modelling.random_forest_full_depth(spark, path).collect()}

    def refuse(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(modelling.models, "fit", refuse)
    monkeypatch.setattr(modelling.models, "fit_parts", refuse)
    scored = {x.UNIQUE_ID: x for x in modelling.score_all_persons(spark, path).collect()}
    assert tested and {key: scored[key].predicted_code for key in tested} == tested
    ranked = modelling.model_feature_importance(spark, path).collect()
    assert sorted(x.feature for x in ranked) == sorted(schemas.FEATURE_COLUMNS)
    assert [x.rank for x in ranked] == list(range(1, 11))
    values = [x.importance for x in ranked]
    assert values == sorted(values, reverse=True) and min(values) >= 0 and abs(sum(values) - 1) < 1e-6


def test_new_persons_are_scored_without_training(spark, monkeypatch):
    path = data_dir("sf0.001")
    forest = modelling.load_forest(spark, path)
    monkeypatch.setattr(modelling.models, "fit", None)
    monkeypatch.setattr(modelling.models, "fit_parts", None)
    known = {x.UNIQUE_ID for x in merged_table(spark, path).collect()}
    rows = {x.UNIQUE_ID: x for x in merged_data_ingest_stream(spark, path).collect()}
    found = {x.UNIQUE_ID: x for x in modelling.score_new_persons(spark, path).collect()}
    assert found and found.keys() == rows.keys() - known
    codes = {(x.column_name, x.value) for x in forest.label_codes.collect()}
    features = [x.removesuffix("_ENCODED") for x in schemas.FEATURE_COLUMNS if x.endswith("_ENCODED")]
    for key, x in found.items():
        encodable = rows[key].CRASH_DATE is not None and all((name, rows[key][name]) in codes for name in features)
        assert (x.predicted_severity is not None) == encodable
        assert x.ACCIDENT_SEVERITY == rows[key].ACCIDENT_SEVERITY


def test_scores_do_not_depend_on_missing_codes_of_others(spark):
    """The forest gives its own test rows the predictions it was saved with, also beside a made-up category."""
    path = data_dir("sf0.001")
    forest = modelling.load_forest(spark, path)
    saved = {x.UNIQUE_ID: x.prediction for x in modelling.models.predict(forest.model, forest.test, ["UNIQUE_ID"]).collect()}
    rows = merged_table(spark, path)
    odd = rows.limit(1).withColumns({"UNIQUE_ID": F.lit(-1).cast("long"), "EJECTION": F.lit("made up")})
    found = {x.UNIQUE_ID: x.predicted_severity for x in modelling.score_persons(forest, rows.unionByName(odd)).collect()}
    names = {x.code: x.value for x in forest.label_codes.filter("column_name = 'ACCIDENT_SEVERITY'").collect()}
    assert found[-1] is None
    assert {key: found[key] for key in saved} == {key: names[int(x)] for key, x in saved.items()}


def test_a_deep_forest_is_kept_in_parts_that_vote_together(spark, fresh_dir):
    rows = spark.range(300).select(
        F.col("id").alias("UNIQUE_ID"), F.array(*((F.xxhash64("id", F.lit(i)) % 20).cast("double") for i in range(4))).alias("features"),
        F.pmod(F.xxhash64("id"), F.lit(3)).cast("double").alias("label"),
    )
    forest = models.fit_parts(models.random_forest(models.FULL_DEPTH, trees=12), rows, fresh_dir)
    parts = [RandomForestClassificationModel.load(x) for x in forest.folders]
    assert [x.getNumTrees for x in parts] == [5, 5, 2]
    assert len({tree.toDebugString.split("\n", 1)[1] for x in parts for tree in x.trees}) == 12
    found = {x.UNIQUE_ID: x.prediction for x in models.predict(forest, rows, ["UNIQUE_ID"]).collect()}
    for x in models.as_vectors(rows).limit(20).collect():
        votes = sum(part.predictRaw(x.vec).toArray() for part in parts)
        assert found[x.UNIQUE_ID] == votes.argmax()
    assert abs(sum(forest.importances()) - 1) < 1e-9


def test_importances_need_no_model_in_memory(spark, monkeypatch):
    path = data_dir("sf0.001")
    forest = modelling.load_forest(spark, path)
    trees = [tree for x in forest.model.folders for tree in RandomForestClassificationModel.load(x).trees]
    mean = sum(tree.featureImportances.toArray() for tree in trees) / len(trees)
    monkeypatch.setattr(models, "RandomForestClassificationModel", None)
    found = {x.feature: x.importance for x in modelling.model_feature_importance(spark, path).collect()}
    assert [found[name] for name in schemas.FEATURE_COLUMNS] == pytest.approx(mean.tolist())
