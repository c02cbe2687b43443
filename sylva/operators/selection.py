"""Feature selection by a chi-squared test of independence from the label.

Features should be discrete (bins or flags).  The contingency counts of
(feature, value, label) are one partially aggregated count; every statistic
comes from that small table, so the cost is one pass over the samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chi_squared(samples: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """feature, chi2, dof and Cramer's V of each feature position against the label.

    chi2 = sum over observed cells of o^2 / e - N, which equals the usual sum
    over all cells of (o - e)^2 / e without listing the empty cells.
    """
    cells = (samples.select(F.posexplode(features).alias("feature", "value"), F.col(label).alias("_y"))
             .where(F.col("value").isNotNull() & F.col("_y").isNotNull())
             .groupBy("feature", "value", "_y").agg(F.count(F.lit(1)).alias("o")))
    per_feature = Window.partitionBy("feature")
    with_margins = (cells
                    .withColumn("n_value", F.sum("o").over(Window.partitionBy("feature", "value")))
                    .withColumn("n_label", F.sum("o").over(Window.partitionBy("feature", "_y")))
                    .withColumn("n", F.sum("o").over(per_feature)))
    e = F.col("n_value") * F.col("n_label") / F.col("n")
    stats = with_margins.groupBy("feature").agg(
        (F.sum(F.col("o") * F.col("o") / e) - F.first("n")).alias("chi2"),
        F.first("n").alias("n"),
        F.count_distinct("value").alias("r"),
        F.count_distinct("_y").alias("c"))
    smaller = F.least(F.col("r"), F.col("c")) - 1
    return stats.select(
        F.col("feature").cast("int"),
        F.greatest(F.col("chi2"), F.lit(0.0)).alias("chi2"),
        ((F.col("r") - 1) * (F.col("c") - 1)).cast("int").alias("dof"),
        F.when(smaller > 0, F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / (F.col("n") * smaller)))
         .otherwise(F.lit(0.0)).alias("cramers_v"))


def select_top(scores: DataFrame, k: int = 20, by: str = "cramers_v") -> DataFrame:
    """Rank features by ``by`` (ties to the lower position); the top k are selected."""
    order = Window.orderBy(F.col(by).desc(), F.col("feature"))
    # At most one row per feature position: a single small partition.
    return (scores.withColumn("rank", F.row_number().over(order).cast("int"))
            .withColumn("selected", F.col("rank") <= k))
