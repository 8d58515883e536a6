"""The severity classifiers on made-up rows with a known rule, and their scores on fixed predictions."""

import pytest
from pyspark.sql import functions as F

from crashlens.operators import encoding, models
from crashlens.plans import modelling


@pytest.fixture
def known_rule(spark, monkeypatch):
    """Three classes of very different size, told apart by two of the ten features; made up."""
    noise = [(F.xxhash64("id", F.lit(i)) % 5).cast("double") for i in range(8)]
    label = F.when(F.col("id") % 10 == 0, 0.0).when(F.col("id") % 10 < 3, 1.0).otherwise(2.0)
    rows = spark.range(400).withColumn("label", label)
    rows = rows.withColumn("features", F.array(F.col("label") * 20, (F.col("label") == 1).cast("double") * 20, *noise))
    rows = rows.select(F.col("id").alias("UNIQUE_ID"), "features", "label", F.lit("x").alias("ACCIDENT_SEVERITY"))
    test = F.col("UNIQUE_ID") >= 300
    monkeypatch.setattr(modelling, "_sides", lambda *_: (rows, rows.filter(~test), rows.filter(test)))


@pytest.mark.parametrize("job", [modelling.random_forest_smote, modelling.logistic_regression_smote])
def test_classifiers_learn_a_known_rule(spark, known_rule, job):
    found = job(spark, "unused").collect()
    assert sorted(x.UNIQUE_ID for x in found) == list(range(300, 400))
    assert all(x.prediction == x.label for x in found)
    if job is modelling.logistic_regression_smote:
        assert all(abs(sum(x.probability) - 1) < 1e-9 for x in found)
        assert all(x.probability.index(max(x.probability)) == x.prediction for x in found)


@pytest.mark.parametrize("job", [modelling.severity_model_evaluation, modelling.severity_model_evaluation_grouped])
def test_evaluation_scores_fixed_predictions(spark, known_rule, monkeypatch, job):
    one_wrong = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    all_right = one_wrong.withColumn("prediction", F.col("label"))
    fixed = {"first": one_wrong, "second": all_right, "third": all_right}
    monkeypatch.setattr(modelling, "trained_predictions", lambda *_: fixed)
    found = {x.model: tuple(x)[1:] for x in job(spark, "unused").collect()}
    assert found["first"] == pytest.approx((3 / 4, 5 / 6, 3 / 4, 11 / 15, 100, 300))
    assert found["second"] == found["third"] == pytest.approx((1, 1, 1, 1, 100, 300))


def test_boosted_trees_learn_a_known_rule(spark, known_rule):
    found = {x.UNIQUE_ID: x for x in modelling.severity_boosted_trees(spark, "unused").collect()}
    assert sorted(found) == list(range(300, 400))
    for x in found.values():
        assert x.prediction == x.label == x.probabilities.index(max(x.probabilities))
        assert len(x.probabilities) == 3 and sum(x.probabilities) == pytest.approx(1)
    assert found == {x.UNIQUE_ID: x for x in modelling.severity_boosted_trees(spark, "unused").collect()}


def test_boosted_trees_give_nothing_to_a_code_not_seen(spark, known_rule, monkeypatch):
    rows, train, test = modelling._sides(spark, "unused")
    monkeypatch.setattr(modelling, "_sides", lambda *_: (rows, train.filter("label <> 1"), test))
    found = modelling.severity_boosted_trees(spark, "unused").collect()
    assert len(found) == 100 and all(x.probabilities[1] == 0 and sum(x.probabilities) == pytest.approx(1) for x in found)
    assert all(x.prediction == x.label for x in found if x.label != 1)


def test_classes_weigh_the_same(spark):
    rows = spark.createDataFrame([(x,) for x in [0.0] * 6 + [2.0] * 3 + [3.0]], "label double")
    weights = models.balanced_weights(rows).groupBy("label").agg(F.sum("weight").alias("total")).collect()
    assert {x.label: x.total for x in weights} == pytest.approx(dict.fromkeys((0.0, 2.0, 3.0), 10 / 3))


def test_reports_name_severities_of_fixed_predictions(spark, monkeypatch):
    codes = encoding.label_dictionary(spark.createDataFrame([("Fatal",), ("Major Injury",)], "ACCIDENT_SEVERITY string"), ["ACCIDENT_SEVERITY"])
    pairs = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    saved = modelling.HeldOut(dict.fromkeys(("first", "second", "third"), pairs), codes, 10, 4)
    monkeypatch.setattr(modelling, "held_out", lambda *_: saved)
    cells = {tuple(x) for x in modelling.model_confusion_matrix(spark, "unused").filter("model = 'second'").collect()}
    assert cells == {
        ("second", "Fatal", "Fatal", 1), ("second", "Fatal", "Major Injury", 1),
        ("second", "Major Injury", "Fatal", 0), ("second", "Major Injury", "Major Injury", 2),
    }
    report = modelling.model_classification_report(spark, "unused").filter("model = 'third'").collect()
    scores = {x.label: tuple(x)[2:] for x in report}
    assert scores["Fatal"] == pytest.approx((1, 1 / 2, 2 / 3, 2))
    assert scores["Major Injury"] == pytest.approx((2 / 3, 1, 4 / 5, 2))


def test_oversampling_levels_the_classes(spark, known_rule):
    found = {tuple(x) for x in modelling.smote_class_balance(spark, "unused").collect()}
    assert found == {(0.0, 30, 210), (1.0, 60, 210), (2.0, 210, 210)}
