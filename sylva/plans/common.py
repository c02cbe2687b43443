"""Shared steps of the jobs: stored tables and the standard inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.operators.samples import clean_plots
from sylva.operators.scaling import equal_width_bins, fit_ranges
from sylva.operators.splits import random_split
from sylva.session import read_table, store

# Parameters of the standard jobs.
BAYES_WEIGHTS = (0.6, 0.4)
TREE_WEIGHTS = (0.7, 0.3)
SEED = 0
BINS = 3
SMOOTHING = 1.0
TREE_ROWS = 20_000
KNN_ROWS = 5_000
KNN_PRUNED_ROWS = 50_000
K = 6
CELL_DEPTH = 5


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples table built from the plots table."""
    return clean_plots(read_table(spark, data_dir, "plots"))


def binned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with the 10 measures cut into 3 equal-width bins over all rows.

    The samples are read several times (ranges, fit, scoring), so they are
    stored once after the de-duplicating shuffle.
    """
    s = store(samples(spark, data_dir).select("id", "label", "features", "site_id"), "samples")
    return equal_width_bins(s, fit_ranges(s), bins=BINS)


def split_samples(df: DataFrame, weights: tuple[float, ...], seed: int = SEED
                  ) -> tuple[DataFrame, DataFrame]:
    tagged = random_split(df, weights, seed)
    return tagged.where("part = 0").drop("part"), tagged.where("part = 1").drop("part")
