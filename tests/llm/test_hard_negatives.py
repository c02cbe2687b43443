"""Hard negatives against a ranking of all rows for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import hard_negatives
from sylva.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, vector string, leaf string"


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = [(k, np.floor(256 * np.array(v, float)), y) for k, v, y, *_ in rows
            if k is not None and v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max((len(v) for _, v, _ in rows), default=0)
    rows = [(k, np.pad(v, (0, width - len(v))), y) for k, v, y in rows]
    found = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        ranked = sorted((-float(vector @ v), k, y) for k, v, y in rows if k != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(-n, k) for n, k, y in ranked if y != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(anchor, positive, rank, k, -p, n) for rank, (n, k) in enumerate(fit, 1)]
    return sorted(found)


def made_up_rows() -> list[tuple]:
    """Invented vectors in clusters of unlike sizes, equal vectors, and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[min(k % 11, 5)] + 0.3 * rng.normal(size=8)).tolist(), int(rng.integers(4))) for k in range(900)]
    rows += [(k, centres[0].tolist(), k % 3) for k in range(900, 1100)]
    rows += [(1100, None, 1), (1110, [1.0] * 8, None), (1120, [1.0, None], 1), (1130, [math.nan] * 8, 1),
             (1140, [math.inf] * 8, 1), (None, [1.0] * 8, 1), (1150, [], 1), (1160, [0.5, 0.5], 2), (1170, [9.0] * 8, 77)]
    return [(*row, "clash", "clash", "clash") for row in rows]


@pytest.mark.parametrize("block", [1 << 13, 100])
def test_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 2)
    rows = made_up_rows()
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = made_up_rows()[:60]
    docs = spark.createDataFrame(rows + rows[:30], SCHEMA)
    assert sorted(map(tuple, mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect())) == brute_force(rows)
    assert mine_hard_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(docs, F.lit(False)).count() == 0
