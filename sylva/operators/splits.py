"""Seeded hash splits and ordered (positional) splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.hashing import part_of, unit_draw


def random_split(samples: DataFrame, weights: tuple[float, ...] = (0.6, 0.4), seed: int = 0,
                 id_col: str = "id", part_col: str = "part") -> DataFrame:
    """Tag each row with its part: disjoint, exhaustive, reproducible.

    Unlike ``DataFrame.randomSplit`` the part depends only on (seed, id), so
    the same rows land in the same part under any partitioning, and no
    shuffle or sort is needed.
    """
    return samples.withColumn(part_col, part_of(unit_draw(id_col, seed), list(weights)))


def train_test(samples: DataFrame, weights: tuple[float, ...] = (0.6, 0.4), seed: int = 0,
               id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """(part 0, part 1) of a two-way ``random_split``."""
    tagged = random_split(samples, weights, seed, id_col, "_part")
    return (tagged.where("_part = 0").drop("_part"), tagged.where("_part = 1").drop("_part"))


def ordered_split(numbered: DataFrame, fraction: float = 0.7, id_col: str = "id",
                  n: int | None = None, by: list[str] | None = None) -> DataFrame:
    """is_train = id < floor(n * fraction), n the row count (of each group).

    Needs dense 0-based ids.  The fraction is multiplied in double
    arithmetic, so 90 rows give 62 training rows.  Without groups the count
    is one global aggregate; with groups it is a per-group count joined back
    (the count table has one row per group).
    """
    frac = F.lit(float(fraction)).cast("double")
    if not by:
        total = numbered.count() if n is None else n
        cut = math.floor(float(total) * float(fraction))
        return numbered.withColumn("is_train", F.col(id_col) < F.lit(cut))
    counts = numbered.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_cut", F.floor(F.col("_n").cast("double") * frac))
    return (numbered.join(counts, by)
            .withColumn("is_train", F.col(id_col) < F.col("_cut"))
            .drop("_n", "_cut"))
