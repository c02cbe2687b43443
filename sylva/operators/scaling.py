"""Feature ranges, min-max scaling and equal-width binning.

Ranges are fitted with one distributed aggregate whose result has two
numbers per feature; transforming then is a projection with the ranges as
literals, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.layout import N_FEATURES, N_MEASURES


@dataclass(frozen=True)
class Ranges:
    """Per-feature minimum and maximum (None where a feature has no values)."""

    minimum: list[float | None]
    maximum: list[float | None]


def range_columns(features: str, positions: list[int]) -> list[Column]:
    vec = F.col(features)
    cols: list[Column] = []
    for j in positions:
        cols.append(F.min(vec.getItem(j)).alias(f"min_{j}"))
        cols.append(F.max(vec.getItem(j)).alias(f"max_{j}"))
    return cols


def column_ranges(samples: DataFrame, features: str = "features", n_features: int = N_FEATURES,
                  by: list[str] | None = None) -> DataFrame:
    """Min and max of each feature position: one row per (group, feature).

    Also the bounding box of a set of rows.  One aggregate with partial
    (map-side) aggregation; a hot group costs nothing extra.
    """
    by = list(by or [])
    positions = list(range(n_features))
    wide = samples.groupBy(*by).agg(*range_columns(features, positions))
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(j).alias("feature"),
                     F.col(f"min_{j}").cast("double").alias("min_value"),
                     F.col(f"max_{j}").cast("double").alias("max_value"))
            for j in positions
        ])
    ).alias("r")
    return wide.select(*by, stacked).select(*by, "r.feature", "r.min_value", "r.max_value")


def fit_ranges(samples: DataFrame, positions: list[int] | None = None,
               features: str = "features") -> Ranges:
    """Fit ranges of the given positions (default: the 10 measures)."""
    positions = list(range(N_MEASURES)) if positions is None else list(positions)
    row = samples.agg(*range_columns(features, positions)).collect()[0]
    size = max(positions) + 1 if positions else 0
    lo: list[float | None] = [None] * size
    hi: list[float | None] = [None] * size
    for j in positions:
        lo[j] = None if row[f"min_{j}"] is None else float(row[f"min_{j}"])
        hi[j] = None if row[f"max_{j}"] is None else float(row[f"max_{j}"])
    return Ranges(lo, hi)


def _rebuild(features: str, n_features: int, change: dict[int, Column]) -> Column:
    vec = F.col(features)
    return F.array(*[change.get(j, vec.getItem(j)) for j in range(n_features)])


def minmax_scale(samples: DataFrame, ranges: Ranges | None = None, features: str = "features",
                 n_features: int = N_FEATURES) -> DataFrame:
    """(x - min) / (max - min) on the measures; 0.0 for a constant feature.

    Flags pass through.  Ranges default to those of ``samples`` itself.
    """
    ranges = ranges or fit_ranges(samples, features=features)
    vec = F.col(features)
    change: dict[int, Column] = {}
    for j, (lo, hi) in enumerate(zip(ranges.minimum, ranges.maximum)):
        if lo is None or hi is None:
            continue
        x = vec.getItem(j)
        if hi == lo:
            change[j] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            change[j] = (x - F.lit(lo)) / F.lit(hi - lo)
    return samples.withColumn(features, _rebuild(features, n_features, change))


def equal_width_bins(samples: DataFrame, ranges: Ranges | None = None, bins: int = 3,
                     pad: float = 1.0, features: str = "features",
                     n_features: int = N_FEATURES, clip: bool = False) -> DataFrame:
    """floor((x - min) / (max - min + pad) * bins) on the measures, as doubles.

    The pad of one unit keeps the maximum inside the last bin; a range under
    ``1 / bins - pad`` puts every value in bin 0.  ``clip`` bounds values that
    fall outside the fitted range (new data scored with old ranges).
    """
    ranges = ranges or fit_ranges(samples, features=features)
    vec = F.col(features)
    change: dict[int, Column] = {}
    for j, (lo, hi) in enumerate(zip(ranges.minimum, ranges.maximum)):
        if lo is None or hi is None:
            continue
        x = vec.getItem(j)
        b = F.floor((x - F.lit(lo)) / F.lit(hi - lo + pad) * F.lit(float(bins))).cast("double")
        if clip:
            b = F.least(F.greatest(b, F.lit(0.0)), F.lit(float(bins - 1)))
        change[j] = b
    return samples.withColumn(features, _rebuild(features, n_features, change))
