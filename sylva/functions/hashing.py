"""Seeded hash draws that do not depend on partitioning or engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def unit_draw(id_col: str | Column, seed: int = 0) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>:<id>') over 2^32.

    The draw depends only on the seed and the id, so a split built on it is
    the same under any partitioning, on any number of executors, and is easy
    to reproduce in any SQL engine with an md5 function.
    """
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{int(seed)}:"), col.cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(TWO_32)


def part_of(u: Column, weights: list[float]) -> Column:
    """0-based index of the first part whose cumulative weight exceeds u."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")
