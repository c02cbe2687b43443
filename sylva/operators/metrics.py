"""Scores of a predictions table (id, label, prediction)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _score_columns(n_name: str = "n_test") -> list[Column]:
    hit = (F.col("prediction") == F.col("label"))
    n = F.count(F.lit(1))
    correct = F.count_if(F.coalesce(hit, F.lit(False)))
    return [n.alias(n_name), correct.alias("n_correct"),
            F.try_divide(correct.cast("double"), n.cast("double")).alias("accuracy")]


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n_test, n_correct, accuracy (null when there are no rows)."""
    return predictions.agg(*_score_columns())


def accuracy_by(predictions: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy per group (a null key is one group of its own)."""
    return predictions.groupBy(*by).agg(*_score_columns())


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class_recall(predictions: DataFrame) -> DataFrame:
    """Per true label: test rows, those predicted as that label, and recall."""
    hit = F.count_if(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)))
    n = F.count(F.lit(1))
    return predictions.groupBy("label").agg(
        n.alias("n_test"), hit.alias("n_correct"),
        F.try_divide(hit.cast("double"), n.cast("double")).alias("recall"))


def class_counts(samples: DataFrame, label: str = "label") -> DataFrame:
    """Samples and share per label present; shares sum to 1."""
    counts = samples.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The counts table has one row per label, so a window over all of it
    # is a single small partition.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(label).alias("label"), "n",
                         (F.col("n") / total).alias("share"))


def class_weights(rows: DataFrame, label_col: str = "label") -> tuple[dict[int, int], Column]:
    """Rows per label, and the weight of a row with which all labels weigh the same in total.

    The weights sum to the number of rows.  There is one count per label, so
    labels must be classes and not measures.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).agg(F.count(F.lit(1))).orderBy(label_col).collect()}
    weight = F.lit(None).cast("double")
    for label, n in counts.items():
        weight = F.when(F.col(label_col) == label, sum(counts.values()) / (len(counts) * n)).otherwise(weight)
    return counts, weight
