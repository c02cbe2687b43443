"""Grouped ranking: majority vote, top-k per group and lower medians.

All three are written so a hot group (one key holding a large share of the
rows) is reduced map-side before the shuffle or ranked without holding its
rows in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def majority_vote(df: DataFrame, by: list[str], label_col: str = "label") -> DataFrame:
    """Most frequent label per group, all votes equal, ties to the smallest.

    Returns by..., the winning label (named ``label_col``), its votes and the
    group size.  Both steps are partially aggregated counts.
    """
    counts = (df.where(F.col(label_col).isNotNull())
              .groupBy(*by, label_col).agg(F.count(F.lit(1)).alias("_c")))
    return counts.groupBy(*by).agg(
        F.max(F.struct(F.col("_c"), (-F.col(label_col)).alias("_neg"))).alias("_best"),
        F.sum("_c").alias("n"),
    ).select(*by, (-F.col("_best._neg")).cast("int").alias(label_col),
             F.col("_best._c").alias("votes"), "n")


def top_k_per_group(df: DataFrame, by: list[str], order_by: list[Column], k: int = 6,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order_by`` order, ranked 1..k.

    ``row_number() <= k`` over a partitioned window is planned with a
    group limit before the shuffle (each task keeps at most k rows per
    group), so a hot group sends only k rows per task across the network.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


#: Leading bits that tell ranges of values apart: 4,096 ranges from a power of two to the next.
RANGE_BITS = 12


def value_range(value: Column) -> Column:
    """``value`` rounded to its leading ``RANGE_BITS`` bits, which keeps the order of values."""
    scaled = value * F.lit(2.0 ** (53 - RANGE_BITS) + 1)
    return F.when(F.abs(value) < 2.0**900, scaled - (scaled - value)).otherwise(value)


def kth_smallest(values: DataFrame, by: list[str], value_col: str = "value", count_col: str | None = None) -> DataFrame:
    """The lower median per group: the ((n + 1) div 2)-th smallest value, duplicates counted.

    ``count_col`` says how often each row counts; without it, once.

    Values are counted per group and value, then per group and range of values.
    A running total over the few ranges finds the one that holds the median, and
    only the values of that range are ranked.  Rows meet by group and range, so a
    hot group with many different values is spread over all tasks.
    """
    counts = (values.where(F.col(value_col).isNotNull()).groupBy(*by, value_col)
              .agg((F.sum(count_col) if count_col else F.count(F.lit(1))).alias("_c"))
              .withColumn("_range", value_range(F.col(value_col).cast("double"))))
    ranges = counts.groupBy(*by, "_range").agg(F.sum("_c").alias("_c"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.floor((F.sum("_c").over(Window.partitionBy(*by)) + 1) / 2) - F.coalesce(F.sum("_c").over(before), F.lit(0))
    held = ranges.withColumn("_k", wanted).where((F.col("_k") >= 1) & (F.col("_k") <= F.col("_c"))).select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("_range").alias("_held"), "_k")
    same = F.col("_range").eqNullSafe(F.col("_held"))
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    upto = Window.partitionBy(*by).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(held, same).withColumn("_cum", F.sum("_c").over(upto))
    return (ranked.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
            .select(*by, F.col(value_col)))
