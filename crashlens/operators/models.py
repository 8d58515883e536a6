"""Severity classifiers with Spark MLlib, every parameter set explicitly.

Codes are plain ordered numbers: the assembled vector carries no nominal
metadata, so trees split codes as numbers.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from crashlens.session import materialize

FOREST_TREES = 100
FULL_DEPTH = 30  # deepest tree MLlib grows
SMOTE_FOREST_DEPTH = 5
FOREST_BINS = 128
LOGISTIC_MAX_ITER = 1000
LOGISTIC_TOL = 1e-4
BOOSTING_ROUNDS = 20
BOOSTED_DEPTH = 5
LEARNING_RATE = 0.3
FIT_PARTITIONS = 8
PART_TREES = 5  # trees of a deep forest that are grown, saved and loaded together
PART_PARTITIONS = 2
PARTS_AT_ONCE = 4


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Turn an ``array<double>`` feature column into an ML vector column ``vec``."""
    return df.withColumn("vec", array_to_vector(F.col(features)))


def feature_array(df: DataFrame, columns: list[str], label: str | None = None) -> DataFrame:
    """Add ``features`` (array<double> of ``columns`` in order) and ``label`` (double)."""
    out = df.withColumn("features", F.array(*[F.col(c).cast("double") for c in columns]))
    if label is not None:
        out = out.withColumn("label", F.col(label).cast("double"))
    return out


def random_forest(max_depth: int, trees: int = FOREST_TREES, seed: int = 42, bins: int = FOREST_BINS):
    return RandomForestClassifier(
        featuresCol="vec", labelCol="label", predictionCol="prediction", numTrees=trees, maxDepth=max_depth,
        maxBins=bins, featureSubsetStrategy="sqrt", subsamplingRate=1.0, bootstrap=True, impurity="gini",
        minInstancesPerNode=1, minInfoGain=0.0, seed=seed, cacheNodeIds=True,
    )


def logistic_regression(n_train: int, c: float = 1.0, max_iter: int = LOGISTIC_MAX_ITER):
    """Multinomial logistic regression minimising summed log-loss + ||w||^2 / (2C), unscaled features.

    MLlib averages the loss over rows, so the equivalent penalty is 1 / (C * n).
    """
    return LogisticRegression(
        featuresCol="vec", labelCol="label", predictionCol="prediction", probabilityCol="prob",
        family="multinomial", maxIter=max_iter, tol=LOGISTIC_TOL, regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )


def boosted_trees(rounds: int = BOOSTING_ROUNDS, max_depth: int = BOOSTED_DEPTH, seed: int = 42):
    """Gradient-boosted trees for two classes, the only number that MLlib boosts for, on weighted rows."""
    return GBTClassifier(
        featuresCol="vec", labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=max_depth,
        stepSize=LEARNING_RATE, maxBins=FOREST_BINS, subsamplingRate=1.0, featureSubsetStrategy="all",
        minInstancesPerNode=1, cacheNodeIds=True, seed=seed,
    )


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight``: each class has the same total weight, and the mean weight is 1."""
    counts = {row[label]: row["count"] for row in train.groupBy(label).count().collect()}
    weights = {value: sum(counts.values()) / len(counts) / n for value, n in counts.items()}
    pairs = [F.lit(x) for pair in weights.items() for x in pair]
    return train.withColumn("weight", F.element_at(F.create_map(*pairs), F.col(label)))


def boosted_models(train: DataFrame, seed: int = 42) -> dict[int, GBTClassificationModel]:
    """For each class code of ``train``, boosted trees that tell it from the rest, on balanced weights.

    The sequences do not depend on each other and grow side by side.
    """
    weighted = balanced_weights(train)
    codes = sorted(int(row.label) for row in train.select("label").distinct().collect())

    def fit_class(code: int) -> GBTClassificationModel:
        rows = weighted.withColumn("label", (F.col("label") == code).cast("double"))
        return fit(boosted_trees(seed=seed), rows, ("features", "label", "weight"))

    with ThreadPoolExecutor(4) as pool:
        found = pool.map(inheritable_thread_target(train.sparkSession)(fit_class), codes)
        return dict(zip(codes, found, strict=True))


def boosted_predictions(models: dict[int, GBTClassificationModel], rows: DataFrame) -> DataFrame:
    """UNIQUE_ID, label, prediction, probabilities for codes 0, 1, 2, ...; 0 for a code without a model.

    Each model gives the odds of its class against the rest; they are scaled to a sum of 1.
    The most probable code wins, the smaller one among equals.
    """
    scored = as_vectors(rows)
    for code, model in models.items():
        only_odds = model.setProbabilityCol(f"class_{code}").setRawPredictionCol("").setPredictionCol("")
        scored = only_odds.transform(scored)
    own = [F.get(vector_to_array(f"class_{i}"), F.lit(1)) if i in models else F.lit(0.0) for i in range(max(models) + 1)]
    scored = scored.select("UNIQUE_ID", "label", F.array(*own).alias("own"))
    total = F.aggregate("own", F.lit(0.0), lambda a, b: a + b)
    scored = scored.withColumn("probabilities", F.transform("own", lambda x: x / total))
    best = F.array_position("probabilities", F.array_max("probabilities")) - 1
    return scored.select("UNIQUE_ID", "label", best.cast("double").alias("prediction"), "probabilities")


def _dealt(train: DataFrame, columns: tuple[str, ...], partitions: int) -> DataFrame:
    spread = train.select(*columns).repartition(partitions, *columns)
    return as_vectors(spread.sortWithinPartitions(*columns)).persist(StorageLevel.MEMORY_AND_DISK)


def fit(estimator, train: DataFrame, columns: tuple[str, ...] = ("features", "label")):
    """Fit on ``columns`` of ``train``, with the same result on any cluster.

    MLlib runs one task per partition and draws its bootstrap samples per
    partition, in row order.  The rows, bounded by the per-borough sample cap,
    are therefore dealt by their values to a fixed number of partitions and
    sorted there: how the input was laid out and how many cores there are does
    not matter.
    """
    spread = _dealt(train, columns, FIT_PARTITIONS)
    try:
        return estimator.fit(spread)
    finally:
        spread.unpersist()


@dataclass(frozen=True)
class SavedParts:
    """A deep forest as saved models of a few trees each, so that it never has to be in memory as a whole."""

    folders: list[str]
    tree_importances: list[list[float]]  # mean decrease in impurity by feature, a tree each, noted when it was grown

    def importances(self) -> list[float]:
        """Mean decrease in impurity by feature, averaged over the trees and scaled to a sum of 1."""
        totals = [sum(x) for x in zip(*self.tree_importances, strict=True)]
        return [x / (sum(totals) or 1.0) for x in totals]


def fit_parts(estimator: RandomForestClassifier, train: DataFrame, folder: str) -> SavedParts:
    """Grow the forest of ``estimator`` a few trees at a time and save them under ``folder``.

    MLlib sends the statistics of every node from every partition, which in a deep forest are far
    larger than the rows.  Parts on few partitions, grown side by side, send less and keep the cores busy.
    Saving copies a part's trees several times in the driver's memory, so parts are saved one by one.
    """
    trees, seed = estimator.getNumTrees(), estimator.getSeed()
    spread = _dealt(train, ("features", "label"), PART_PARTITIONS)
    saving = Lock()

    def grow(first: int) -> tuple[str, list[list[float]]]:
        own = {estimator.numTrees: min(PART_TREES, trees - first), estimator.seed: seed + first}
        path = posixpath.join(folder, f"trees_{first}")
        model = estimator.copy(own).fit(spread)
        with saving:
            model.write().save(path)
        return path, [tree.featureImportances.toArray().tolist() for tree in model.trees]

    try:
        with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
            grown = list(pool.map(inheritable_thread_target(train.sparkSession)(grow), range(0, trees, PART_TREES)))
        return SavedParts([path for path, _ in grown], [tree for _, part in grown for tree in part])
    finally:
        spread.unpersist()


def _predict_parts(forest: SavedParts, rows: DataFrame, keep: list[str]) -> DataFrame:
    """The class with the most votes over all parts, the smaller one among equals; a few parts vote in each pass."""
    columns = [*keep, "label", "features"]
    scored = rows.select(*columns)
    for start in range(0, len(forest.folders), PARTS_AT_ONCE):
        scored = as_vectors(scored)
        votes = [] if start == 0 else [F.col("votes")]
        for i, folder in enumerate(forest.folders[start:start + PARTS_AT_ONCE]):
            part = RandomForestClassificationModel.load(folder)
            scored = part.setRawPredictionCol(f"part_{i}").setProbabilityCol("").setPredictionCol("").transform(scored)
            votes.append(vector_to_array(f"part_{i}"))
        total = votes[0]
        for other in votes[1:]:
            total = F.zip_with(total, other, lambda a, b: a + b)
        scored = materialize(scored.select(*columns, total.alias("votes")), "votes")
    best = F.array_position("votes", F.array_max("votes")) - 1
    return scored.select(*keep, "label", best.cast("double").alias("prediction"))


def predict(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Predictions for ``rows``: ``keep`` columns, label, prediction (and probability when available)."""
    if isinstance(model, SavedParts):
        return _predict_parts(model, rows, keep)
    out = model.transform(as_vectors(rows))
    cols = [*keep, "label", "prediction"]
    if "prob" in out.columns:
        out = out.withColumn("probability", vector_to_array("prob"))
        cols.append("probability")
    return out.select(*cols)
