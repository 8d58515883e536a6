"""Classification scores from (actual, predicted) label columns.

All scores derive from the confusion counts, one small aggregate.  Labels
are the union of actual and predicted values; per-label ratios with a zero
denominator count as 0; macro scores are unweighted means over the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize


def confusion_counts(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs.

    The result has at most labels-squared rows and every score reads it
    several times, so it is written once (one pass over ``df``, partial
    aggregation before the shuffle) and re-read from the shared folder.
    """
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return materialize(counts, "confusion_counts")


def label_set(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("actual").alias("label")).union(counts.select("predicted")).distinct()


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Every (actual, predicted) pair of labels with its row count, zero cells included."""
    counts = confusion_counts(df, actual, predicted)
    labels_ = label_set(counts).agg(F.sort_array(F.collect_list("label")).alias("labels"))
    pairs = labels_.select(F.explode("labels").alias("actual"), "labels").select(
        "actual", F.explode("labels").alias("predicted")
    )
    return pairs.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def per_label_scores(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per label: tp, support (actual rows), predicted rows, precision, recall, f1."""
    counts = confusion_counts(df, actual, predicted)
    labels_ = label_set(counts)
    tp = counts.filter(F.col("actual").eqNullSafe(F.col("predicted"))).select(F.col("actual").alias("label"),
                                                                               F.col("rows").alias("tp"))
    sup = counts.groupBy(F.col("actual").alias("label")).agg(F.sum("rows").alias("support"))
    pred = counts.groupBy(F.col("predicted").alias("label")).agg(F.sum("rows").alias("n_pred"))
    s = labels_.join(tp, "label", "left").join(sup, "label", "left").join(pred, "label", "left").na.fill(
        0, ["tp", "support", "n_pred"]
    )
    return s.select(
        "label", "tp", F.col("support").cast("bigint").alias("support"), "n_pred",
        F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).cast("double").alias("recall"),
        F.coalesce(F.try_divide(2 * F.col("tp"), F.col("support") + F.col("n_pred")), F.lit(0.0)).cast("double")
        .alias("f1"),
    )


def summary_scores(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: rows, correct, accuracy, classes, macro_precision, macro_recall, macro_f1."""
    per = per_label_scores(df, actual, predicted)
    return per.agg(
        F.sum("support").cast("bigint").alias("rows"),
        F.sum("tp").cast("bigint").alias("correct"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.count(F.lit(1)).cast("int").alias("classes"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )


def classification_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-label precision, recall, f1 and support, then accuracy, macro avg and weighted avg rows."""
    per = per_label_scores(df, actual, predicted)
    rows = per.select("label", "precision", "recall", "f1", "support")
    total = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"))
    acc = total.select(
        F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), (F.col("tp") / F.col("n")).alias("f1"),
        F.col("n").cast("bigint").alias("support"),
    )
    macro = per.agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").cast("bigint").alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)
