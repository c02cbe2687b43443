"""One score row per classifier job, each with its own standard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.plans import bayes, knn, trees
from sylva.plans.common import store


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """classifier, n_test, n_correct, accuracy for the five whole jobs."""
    jobs = [("bayes", bayes.bayes_job), ("tree", trees.tree_job), ("forest", trees.forest_job),
            ("knn", knn.knn_job), ("knn_pruned", knn.knn_kdtree_job)]
    rows = None
    for name, job in jobs:
        row = job(spark, data_dir).select(F.lit(name).alias("classifier"), "n_test", "n_correct", "accuracy")
        rows = row if rows is None else rows.unionByName(row)
    return store(rows, "classifier_scores")
