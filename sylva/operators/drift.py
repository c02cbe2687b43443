"""How far the values of one table stray from those of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.numbering import prefix_sum


def _shares(counts: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Shares of a group's weight below each value and up to it, as ``<prefix>_below, <prefix>_upto``.

    The running totals go over the whole table in the order of groups and
    values, spread over range partitions; each group then starts from its own
    first total, so no group has to fit one task.
    """
    running = prefix_sum(counts, [*by, "value"], "weight", "_before")
    groups = running.groupBy(*by).agg(F.min("_before").alias("_start"), F.sum("weight").alias("_all"))
    below = F.col("_before") - F.col("_start")
    return running.join(groups, by).select(*by, "value", F.try_divide(below, F.col("_all")).alias(f"{prefix}_below"),
                                           F.try_divide(below + F.col("weight"), F.col("_all")).alias(f"{prefix}_upto"))


def distribution_distance(values: DataFrame, reference: DataFrame, by: list[str], of: str = "feature") -> DataFrame:
    """Largest difference between two cumulative distributions, per group and feature.

    ``values`` has ``by..., of, value`` and ``reference`` has ``of, value``; null
    values are left out.  Between two values of a group its own distribution is
    level and the reference only rises, so the difference is greatest at one of the
    group's values or just below it.  Returns ``by..., of, distance`` in [0, 1];
    a feature without reference values has distance null.
    """
    values, reference = (df.where(F.col("value").isNotNull()) for df in (values, reference))
    own = values.groupBy(*by, of, "value").agg(F.count(F.lit(1)).alias("weight"))
    # The reference is looked up at the groups' values, which need not occur in it.
    points = (reference.groupBy(of, "value").agg(F.count(F.lit(1)).alias("weight"))
              .unionByName(own.select(of, "value", F.lit(0).cast("bigint").alias("weight")))
              .groupBy(of, "value").agg(F.sum("weight").alias("weight")))
    both = _shares(own, [*by, of], "own").join(_shares(points, [of], "ref"), [of, "value"])
    gap = F.greatest(F.abs(F.col("own_below") - F.col("ref_below")), F.abs(F.col("own_upto") - F.col("ref_upto")))
    return both.groupBy(*by, of).agg(F.max(gap).alias("distance"))
