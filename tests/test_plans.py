"""Physical-plan checks: vectorised Python only, pruned scans, bounded windows."""

from __future__ import annotations

import contextlib
import io

from sylva.operators import neighbors
from sylva.plans import knn, samples


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_knn_runs_as_vectorised_cogroup(spark, sf0001):
    ks = knn.knn_set(spark, sf0001, 500)
    plan = _plan(neighbors.knn_join(ks.where("NOT is_train"), ks.where("is_train"), 6))
    assert "FlatMapCoGroupsInPandas" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(samples.class_counts(spark, sf0001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "remarks" not in scan and "loaded_at" not in scan


def test_grouped_top_k_limits_before_shuffle(spark, sf0001):
    plan = _plan(samples.top_k_per_group(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
