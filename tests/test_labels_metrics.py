"""Labels, parsers, scores and oversampling on rows built here."""

import itertools
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crashlens.functions import labels
from crashlens.functions.parsing import parse_count, parse_time
from crashlens.operators import metrics, smote


def test_severity_rule_takes_the_first_match(spark):
    rows = [(0, 0), (None, None), (1, 0), (2, 0), (3, 0), (9, 1), (0, 2), (None, 1)]
    df = spark.createDataFrame(rows, "inj int, kil int")
    got = [r[0] for r in df.select(labels.severity_label("inj", "kil")).collect()]
    assert got == ["No Injury", "No Injury", "Minor Injury", "Minor Injury", "Major Injury",
                   "Fatal", "Fatal", "Fatal"]


def test_time_and_count_parsing(spark):
    df = spark.createDataFrame([("2:39",), ("14:05",), ("0:00:07",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_time("t")).collect()] == ["02:39:00", "14:05:00", "00:00:07", None]
    counts = spark.createDataFrame([("2.0",), (" 3 ",), ("",), (None,)], "c string")
    assert [r[0] for r in counts.select(parse_count("c")).collect()] == [2, 3, None, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("25:00",)], "t string").select(parse_time("t")).collect()


def test_sex_recode_keeps_missing_apart_from_unknown(spark):
    df = spark.createDataFrame([("M",), ("F",), ("U",), (None,), ("X",)], "s string")
    assert [r[0] for r in df.select(labels.recode_sex("s")).collect()] == [
        "Male", "Female", "Unknown", "UNKNOWN", "X"]


def test_factor_repairs_are_whole_value_and_case_sensitive(spark):
    df = spark.createDataFrame([("Illnes",), ("Illness",), ("illnes",), ("Drugs (illegal)",)], "f string")
    assert [r[0] for r in df.select(labels.repair_factor("f")).collect()] == [
        "Illness", "Illness", "illnes", "Drugs (Illegal)"]


def _brute_force_scores(pairs):
    names = sorted({a for a, _ in pairs} | {p for _, p in pairs})
    per = {}
    for c in names:
        tp = sum(1 for a, p in pairs if a == c and p == c)
        n_pred = sum(1 for _, p in pairs if p == c)
        support = sum(1 for a, _ in pairs if a == c)
        precision = tp / n_pred if n_pred else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * tp / (support + n_pred) if support + n_pred else 0.0
        per[c] = (precision, recall, f1, support)
    return names, per


def test_scores_match_a_brute_force_count(spark):
    rng = random.Random(3)
    classes = ["Fatal", "Major Injury", "Minor Injury", "No Injury"]
    # A label that is never predicted and one that is only predicted.
    pairs = [(rng.choice(classes[:3]), rng.choice(classes[1:])) for _ in range(500)]
    df = spark.createDataFrame(pairs, "actual string, predicted string")
    names, per = _brute_force_scores(pairs)
    summary = metrics.summary_scores(df).first()
    assert summary["rows"] == 500 and summary["classes"] == len(names)
    assert summary["accuracy"] == pytest.approx(sum(a == p for a, p in pairs) / 500)
    assert summary["macro_precision"] == pytest.approx(sum(v[0] for v in per.values()) / len(names))
    assert summary["macro_recall"] == pytest.approx(sum(v[1] for v in per.values()) / len(names))
    assert summary["macro_f1"] == pytest.approx(sum(v[2] for v in per.values()) / len(names))
    cells = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(df).collect()}
    assert set(cells) == set(itertools.product(names, names))
    assert all(cells[(a, p)] == sum(1 for x in pairs if x == (a, p)) for a, p in cells)
    report = {r.label: r for r in metrics.classification_report(df).collect()}
    for c in names:
        assert report[c]["f1"] == pytest.approx(per[c][2]) and report[c]["support"] == per[c][3]


def _model_row(rng, factor_hi, age_lo, age_hi, weekend):
    """Ten features in model order: seven codes, age, weekend flag, season."""
    codes = [float(rng.randint(0, factor_hi)), float(rng.randint(0, factor_hi))] + [float(rng.randint(0, 2))] * 5
    return codes + [float(rng.randint(age_lo, age_hi)), weekend, float(rng.randint(1, 4))]


def test_smote_balances_classes_and_interpolates_within_a_class(spark):
    rng = random.Random(5)
    rows = [(i, _model_row(rng, 9, 20, 60, 1.0), 3.0) for i in range(60)]
    rows += [(i, _model_row(rng, 3, 20, 30, 0.0), 1.0) for i in range(60, 75)]
    rows += [(i, _model_row(rng, 40, 70, 90, 1.0), 0.0) for i in range(75, 80)]
    train = spark.createDataFrame(rows, "UNIQUE_ID bigint, features array<double>, label double")
    out = smote.smote(train, seed=42)
    sizes = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert sizes == {3.0: 60, 1.0: 60, 0.0: 60}
    by_class = {}
    for _, f, lab in rows:
        by_class.setdefault(lab, []).append(f)
    for r in out.collect():
        pts = by_class[r.label]
        for d in range(10):
            assert min(p[d] for p in pts) - 1e-9 <= r.features[d] <= max(p[d] for p in pts) + 1e-9
    assert out.filter(F.col("is_synthetic")).count() == 45 + 55
