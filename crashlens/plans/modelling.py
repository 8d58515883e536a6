"""Stage two: the modelling table, splits, oversampling, classifiers and scores.

Functions named after a table take ``(spark, data_dir)``.  The modelling
table is written once per job and read back, so the splits, the neighbour
search and the MLlib passes all start from files rather than recomputing
the cleaning chain.
"""

from __future__ import annotations

import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from crashlens import session
from crashlens.functions import calendar, labels
from crashlens.operators import encoding, metrics, models, sampling, smote
from crashlens.plans.cleaning import merged_table
from crashlens.sources import schemas, tables
from crashlens.streaming.merged import merged_data_ingest_stream

SAMPLE_CAP = 50_000
SEED = 42
TUNING_FOLDS = 5
MODEL_COLUMNS = [f.name for f in schemas.LOCATION_MODEL_DATA.fields]


# --- modelling table ---------------------------------------------------------------

def capped_sample(merged: DataFrame, cap: int = SAMPLE_CAP, seed: int = SEED) -> DataFrame:
    """Exactly min(cap, n) merged rows per borough, uniformly at random."""
    return sampling.capped_group_sample(merged, "BOROUGH", "UNIQUE_ID", cap, seed)


def model_rows(merged: DataFrame, cap: int = SAMPLE_CAP, seed: int = SEED) -> DataFrame:
    """Capped sample with label codes fitted on the sample itself, plus calendar features."""
    # The sample feeds the dictionary and the eight code joins, and the
    # dictionary feeds eight broadcasts: both are written once and re-read.
    sample = session.materialize(capped_sample(merged, cap, seed), "capped_sample")
    dictionary = session.materialize(encoding.label_dictionary(sample, schemas.ENCODED_COLUMNS), "label_dictionary")
    encoded = encoding.encode(sample, dictionary, schemas.ENCODED_COLUMNS)
    return encoded.withColumns(calendar.calendar_columns("CRASH_DATE")).select(*MODEL_COLUMNS)


def model_table(spark: SparkSession, data_dir: str, cap: int = SAMPLE_CAP, seed: int = SEED) -> DataFrame:
    """The modelling table, materialized under the shared folder for reuse within one job."""
    return session.materialize(model_rows(merged_input(spark, data_dir), cap, seed), "location_model_data")


def merged_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """merged_data written once for the job and read back, so every later pass starts from files."""
    return session.materialize(merged_table(spark, data_dir), "merged_data")


def capped_borough_sample(spark: SparkSession, data_dir: str, cap: int = SAMPLE_CAP, seed: int = SEED) -> DataFrame:
    """At most ``cap`` merged rows per borough, exact and repeatable."""
    return capped_sample(merged_input(spark, data_dir), cap, seed).select("UNIQUE_ID", "COLLISION_ID", "BOROUGH")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted code dictionary of the eight category columns over the whole merged table."""
    return encoding.label_dictionary(merged_table(spark, data_dir), schemas.ENCODED_COLUMNS)


def location_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped sample with codes and calendar features; writes and returns location_model_data."""
    rows = model_rows(merged_input(spark, data_dir))
    return session.write_table(rows, session.table_dir(spark, data_dir, "location_model_data"))


def features_of(rows: DataFrame) -> DataFrame:
    """UNIQUE_ID, the ten features as array<double> and the encoded severity as label."""
    return models.feature_array(rows, schemas.FEATURE_COLUMNS, schemas.LABEL_COLUMN).select(
        "UNIQUE_ID", "features", "label"
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model features and the encoded label of each modelling row."""
    return features_of(model_table(spark, data_dir))


# --- splits -------------------------------------------------------------------------

def split_rows(rows: DataFrame, grouped: bool = False, seed: int = SEED) -> DataFrame:
    if grouped:
        return sampling.grouped_train_test_split(rows, "COLLISION_ID", seed)
    return sampling.train_test_split(rows, "UNIQUE_ID", seed)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 70/30 random split of the modelling rows."""
    return split_rows(model_table(spark, data_dir)).select("UNIQUE_ID", "is_test")


def grouped_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 70/30 split of the modelling rows by collision."""
    return split_rows(model_table(spark, data_dir), grouped=True).select(
        "UNIQUE_ID", "COLLISION_ID", "is_test"
    )


def _sides(spark: SparkSession, data_dir: str, grouped: bool = False):
    rows = model_table(spark, data_dir)
    flagged = models.feature_array(split_rows(rows, grouped), schemas.FEATURE_COLUMNS, schemas.LABEL_COLUMN)
    split = session.materialize(flagged.select("UNIQUE_ID", "features", "label", "is_test"), "split")
    train = split.filter(~F.col("is_test")).drop("is_test")
    test = split.filter(F.col("is_test")).drop("is_test")
    return rows, train, test


# --- oversampling ---------------------------------------------------------------------

def smote_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic rows until every severity class matches the largest."""
    _, train, _ = _sides(spark, data_dir)
    return smote.smote(train, seed=SEED)


def smote_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training class counts before and after oversampling."""
    _, train, _ = _sides(spark, data_dir)
    before = train.groupBy("label").agg(F.count(F.lit(1)).alias("before"))
    after = smote.smote(train, seed=SEED).groupBy("label").agg(F.count(F.lit(1)).alias("after"))
    return before.join(after, "label", "left")


# --- classifiers ------------------------------------------------------------------------

def _fit_predict(estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    if estimator.hasParam("maxDepth") and estimator.getMaxDepth() == models.FULL_DEPTH:
        model = models.fit_parts(estimator, train, session.run_dir(train.sparkSession, "forest"))
    else:
        model = models.fit(estimator, train)
    return models.predict(model, test, ["UNIQUE_ID"])


def forest_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    return _fit_predict(models.random_forest(models.FULL_DEPTH, seed=SEED), train, test)


def smote_forest_predictions(balanced: DataFrame, test: DataFrame) -> DataFrame:
    return _fit_predict(models.random_forest(models.SMOTE_FOREST_DEPTH, seed=SEED), balanced, test)


def logistic_predictions(balanced: DataFrame, test: DataFrame) -> DataFrame:
    n = balanced.count()
    return _fit_predict(models.logistic_regression(n), balanced, test)


@dataclass
class SavedForest:
    """The full-depth severity forest, the label codes it was trained with, and its held-out rows."""

    model: models.SavedParts
    label_codes: DataFrame
    test: DataFrame


def _forest_note(spark: SparkSession, data_dir: str) -> str:
    return posixpath.join(session.table_dir(spark, data_dir, "severity_forest"), "saved.json")


def _forest_input(spark: SparkSession, data_dir: str) -> dict:
    names = ("crash_records", "person_records", "borough_zones")
    return session.input_files(spark, *(tables.table_path(data_dir, name) for name in names))


def train_forest(spark: SparkSession, data_dir: str) -> SavedForest:
    """Train the full-depth forest and save it, with its label codes and test rows, as the current one."""
    files = _forest_input(spark, data_dir)
    rows, train, test = _sides(spark, data_dir)
    folder = session.table_dir(spark, data_dir, "severity_forest", uuid.uuid4().hex)
    forest = models.fit_parts(models.random_forest(models.FULL_DEPTH, seed=SEED), train, f"{folder}/model")
    session.write_table(encoding.label_dictionary(rows, schemas.ENCODED_COLUMNS), f"{folder}/label_codes")
    session.write_table(test, f"{folder}/test_rows")
    note = {"input": files, "folder": folder, "parts": forest.folders, "importances": forest.tree_importances}
    session.write_note(spark, _forest_note(spark, data_dir), note)
    return load_forest(spark, data_dir)


def load_forest(spark: SparkSession, data_dir: str) -> SavedForest:
    """The saved forest of this input; trained first if there is none or the input has changed."""
    note = session.read_note(spark, _forest_note(spark, data_dir))
    if note is None or "importances" not in note or note["input"] != _forest_input(spark, data_dir):
        return train_forest(spark, data_dir)
    folder = note["folder"]
    return SavedForest(
        models.SavedParts(note["parts"], note["importances"]),
        spark.read.parquet(f"{folder}/label_codes"),
        spark.read.parquet(f"{folder}/test_rows"),
    )


def random_forest_full_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 100-tree forest of depth up to 30; returns its test-row predictions."""
    forest = train_forest(spark, data_dir)
    return models.predict(forest.model, forest.test, ["UNIQUE_ID"])


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features by their mean decrease in impurity in the saved full-depth forest."""
    importances = load_forest(spark, data_dir).model.importances()
    ranked = sorted(zip(schemas.FEATURE_COLUMNS, importances, strict=True), key=lambda x: -x[1])
    rows = [(name, value, i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def random_forest_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree depth-5 forest on the oversampled training rows; test-row predictions."""
    _, train, test = _sides(spark, data_dir)
    balanced = session.materialize(smote.smote(train, seed=SEED), "smote")
    return smote_forest_predictions(balanced, test)


def logistic_regression_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression on the oversampled rows; predictions and probabilities."""
    _, train, test = _sides(spark, data_dir)
    balanced = session.materialize(smote.smote(train, seed=SEED), "smote")
    return logistic_predictions(balanced, test)


def severity_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the original training rows, every severity with equal weight; test-row probabilities.

    Weights stand in for oversampling, so rare severities count without synthetic rows.
    """
    _, train, test = _sides(spark, data_dir)
    return models.boosted_predictions(models.boosted_models(train, SEED), test)


def trained_predictions(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """Label and prediction codes of the test rows, written once for each of the three classifiers."""
    balanced = session.materialize(smote.smote(train, seed=SEED), "smote")
    scored = {
        "random_forest": forest_predictions(train, test),
        "random_forest_smote": smote_forest_predictions(balanced, test),
        "logistic_regression_smote": logistic_predictions(balanced, test),
    }
    return {name: session.materialize(x.select("label", "prediction"), f"pred_{name}") for name, x in scored.items()}


@dataclass
class HeldOut:
    """Predictions of the test rows by each classifier, with the severity codes and the numbers of rows."""

    predictions: dict[str, DataFrame]
    severity_codes: DataFrame
    train_rows: int
    test_rows: int


def held_out(spark: SparkSession, data_dir: str, grouped: bool = False) -> HeldOut:
    """The three classifiers' saved predictions; they are trained only if the input is new."""
    root = session.table_dir(spark, data_dir, "held_out", "by_collision" if grouped else "by_row")
    saved, files = posixpath.join(root, "saved.json"), _forest_input(spark, data_dir)
    note = session.read_note(spark, saved)
    if note is None or note["input"] != files:
        rows, train, test = _sides(spark, data_dir, grouped)
        folder = posixpath.join(root, uuid.uuid4().hex)
        found = trained_predictions(train, test)
        for name, predictions in found.items():
            session.write_table(predictions, posixpath.join(folder, name))
        session.write_table(encoding.label_dictionary(rows, ["ACCIDENT_SEVERITY"]), posixpath.join(folder, "severity_codes"))
        note = {"input": files, "folder": folder, "models": list(found), "train": train.count(), "test": test.count()}
        session.write_note(spark, saved, note)
    tables_ = {name: spark.read.parquet(posixpath.join(note["folder"], name)) for name in [*note["models"], "severity_codes"]}
    return HeldOut(tables_, tables_.pop("severity_codes"), note["train"], note["test"])


def _per_model(spark: SparkSession, data_dir: str, measure) -> DataFrame:
    """``measure`` of each classifier's actual and predicted severity labels, one table under the other."""
    saved = held_out(spark, data_dir)
    dictionary = saved.severity_codes
    tables = []
    for name, preds in saved.predictions.items():
        named = encoding.decode(preds, dictionary, "ACCIDENT_SEVERITY", "label", "actual")
        named = encoding.decode(named, dictionary, "ACCIDENT_SEVERITY", "prediction", "predicted")
        tables.append(measure(named.select("actual", "predicted")).select(F.lit(name).alias("model"), "*"))
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted severity of each trained classifier on the held-out rows."""
    return _per_model(spark, data_dir, metrics.confusion_matrix)


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label and summary scores of each trained classifier on the held-out rows."""
    return _per_model(spark, data_dir, metrics.classification_report)


def evaluate_models(spark: SparkSession, data_dir: str, grouped: bool) -> DataFrame:
    """Accuracy and macro scores of the three classifiers on one shared test set."""
    saved = held_out(spark, data_dir, grouped)
    tables = []
    for name, preds in saved.predictions.items():
        s = metrics.summary_scores(preds, "label", "prediction")
        tables.append(s.select(
            F.lit(name).alias("model"), "accuracy", "macro_precision", "macro_recall", "macro_f1",
            F.lit(saved.test_rows).cast("bigint").alias("test_rows"),
            F.lit(saved.train_rows).cast("bigint").alias("train_rows"),
        ))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def severity_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three classifiers scored on the same held-out 30% of modelling rows."""
    return evaluate_models(spark, data_dir, grouped=False)


def severity_model_evaluation_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three classifiers scored on a split by collision."""
    return evaluate_models(spark, data_dir, grouped=True)


def severity_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest depth and oversampling compared by cross-validation on the training rows, by collision.

    Oversampling sees the training folds only, so no synthetic row comes from a row that is
    scored.  Folds are trained side by side, as each forest is a chain of many short jobs.
    """
    rows = model_table(spark, data_dir)
    train = session.materialize(split_rows(rows, grouped=True).filter(~F.col("is_test")), "train")
    folded = sampling.folds(train, "COLLISION_ID", TUNING_FOLDS, SEED)
    folded = models.feature_array(folded, schemas.FEATURE_COLUMNS, schemas.LABEL_COLUMN)
    folded = session.materialize(folded.select("UNIQUE_ID", "features", "label", "fold"), "folds")
    codes = encoding.label_dictionary(rows, ["ACCIDENT_SEVERITY"])
    major = codes.filter(F.col("value") == labels.SEVERITIES[1]).select("code").first()

    def predict_fold(fold: int) -> dict[tuple[int, bool], DataFrame]:
        learned, scored = folded.filter(F.col("fold") != fold), folded.filter(F.col("fold") == fold)
        balanced = session.materialize(smote.smote(learned, seed=SEED), "smote")
        found = {}
        for depth in (models.SMOTE_FOREST_DEPTH, models.FULL_DEPTH):
            for oversampled, own in ((False, learned), (True, balanced)):
                predicted = _fit_predict(models.random_forest(depth, seed=SEED), own, scored)
                found[depth, oversampled] = session.materialize(predicted.select("label", "prediction"), "predictions")
        return found

    with ThreadPoolExecutor(TUNING_FOLDS) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(predict_fold), range(TUNING_FOLDS)))
    results = []
    for setting in found[0]:
        predicted = found[0][setting]
        for other in found[1:]:
            predicted = predicted.unionByName(other[setting])
        scores = metrics.summary_scores(predicted, "label", "prediction").first()
        hit = F.avg(F.when(F.col("label") == (major["code"] if major else -1), (F.col("prediction") == F.col("label")).cast("double")))
        results.append((*setting, scores["macro_recall"], scores["macro_f1"], predicted.select(hit).first()[0]))
    best = min(results, key=lambda x: (-(x[3] or 0.0), x[0], x[1]))
    schema = "max_depth int, oversampled boolean, macro_recall double, macro_f1 double, major_injury_recall double, is_best boolean"
    return spark.createDataFrame([(*x, x is best) for x in results], schema)


def score_persons(forest: SavedForest, persons: DataFrame) -> DataFrame:
    """Merged rows with the forest's ``predicted_severity``; null if a category has no saved code or a feature is missing."""
    encoded = encoding.encode(persons, forest.label_codes, schemas.ENCODED_COLUMNS)
    encoded = encoded.withColumns(calendar.calendar_columns("CRASH_DATE")).dropna(subset=["CRASH_DATE", *schemas.FEATURE_COLUMNS])
    # The true label plays no part, and a severity unknown to the forest has no code.
    features = features_of(encoded).withColumn("label", F.lit(0.0))
    predicted = models.predict(forest.model, features, ["UNIQUE_ID"])
    predicted = encoding.decode(predicted, forest.label_codes, "ACCIDENT_SEVERITY", "prediction", "predicted_severity")
    return persons.join(predicted.select("UNIQUE_ID", "predicted_severity"), "UNIQUE_ID", "left")


def score_new_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whom the crash feed brings into the merged table, scored by the saved forest."""
    streamed = merged_data_ingest_stream(spark, data_dir)
    new = streamed.join(merged_table(spark, data_dir).select("UNIQUE_ID"), "UNIQUE_ID", "left_anti")
    found = score_persons(load_forest(spark, data_dir), session.materialize(new, "new_persons"))
    return found.select("UNIQUE_ID", "COLLISION_ID", "ACCIDENT_SEVERITY", "predicted_severity")


def score_all_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encodable merged row scored by the saved full-depth forest, codes decoded to labels."""
    forest = load_forest(spark, data_dir)
    dictionary = forest.label_codes
    encoded = encoding.encode(merged_table(spark, data_dir), dictionary, schemas.ENCODED_COLUMNS, how="inner")
    encoded = encoded.withColumns(calendar.calendar_columns("CRASH_DATE"))
    preds = models.predict(forest.model, features_of(encoded), ["UNIQUE_ID"])
    decoded = encoding.decode(preds, dictionary, "ACCIDENT_SEVERITY", "prediction", "predicted_severity")
    truth = encoding.decode(decoded, dictionary, "ACCIDENT_SEVERITY", "label", "ACCIDENT_SEVERITY")
    return truth.select(
        "UNIQUE_ID", "ACCIDENT_SEVERITY", F.col("prediction").cast("int").alias("predicted_code"),
        "predicted_severity",
    )


# --- rule baseline scores ----------------------------------------------------------------

def rule_baseline(merged: DataFrame) -> DataFrame:
    """actual = ACCIDENT_SEVERITY; predicted from PERSON_INJURY: Killed Fatal, Injured Minor, else No Injury."""
    injury = F.col("PERSON_INJURY")
    predicted = (
        F.when(injury == "Killed", F.lit(labels.SEVERITIES[0]))
        .when(injury == "Injured", F.lit(labels.SEVERITIES[2]))
        .otherwise(F.lit(labels.SEVERITIES[3]))
    )
    return merged.select(F.col("ACCIDENT_SEVERITY").alias("actual"), predicted.alias("predicted"))


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_baseline(merged_table(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule baseline: actual against predicted severity, every label pair included."""
    return metrics.confusion_matrix(_baseline(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule baseline: rows, correct rows and their share."""
    return metrics.summary_scores(_baseline(spark, data_dir)).select("rows", "correct", "accuracy")


def macro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summary_scores(_baseline(spark, data_dir)).select("classes", "macro_precision")


def macro_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summary_scores(_baseline(spark, data_dir)).select("classes", "macro_recall")


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summary_scores(_baseline(spark, data_dir)).select("classes", "macro_f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule baseline: per-label scores and support, with accuracy, macro and weighted rows."""
    return metrics.classification_report(_baseline(spark, data_dir))


# --- markers ------------------------------------------------------------------------------

def hotspot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker table of severe modelled person rows; writes and returns it."""
    from crashlens.plans.hotspots import hotspot_marker_rows

    rows = model_table(spark, data_dir)
    return session.write_table(hotspot_marker_rows(rows), session.table_dir(spark, data_dir, "hotspot_markers"))
