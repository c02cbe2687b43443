"""Audits, drift, time-based holdout and retraining."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from sylva.functions.layout import FEATURE_COLUMNS
from sylva.operators.audit import RULES, broken_rules
from sylva.operators.bayes import load_nb
from sylva.operators.drift import distribution_distance
from sylva.plans import upkeep
from sylva.session import checkpoint_dir
from tests.conftest import data_root
from tests.oracle import assert_same, duck

JOBS = ["audit_plots", "arrivals_drift", "time_holdout_job", "retrain_job"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, folder):
    data = os.path.join(data_root(), folder)
    assert_same(getattr(upkeep, name)(spark, data), duck(data), getattr(upkeep, name.upper() + "_SQL"))


def test_one_plot_per_rule(spark):
    good = dict.fromkeys(FEATURE_COLUMNS, 0) | {"area_1": 1, "soil_7": 1, "site_id": 1, "cover_type": 2}
    broken = {"missing_measure": {"slope": None}, "sentinel_elevation": {"elevation": -9999}, "area_flags": {"area_2": 1},
              "soil_flags": {"soil_7": 0}, "missing_label": {"cover_type": None}, "label_range": {"cover_type": 8},
              "unknown_site": {"site_id": 99}}
    assert set(broken) == set(RULES)
    plots = [good, good | {"site_id": None}, *[good | change for change in broken.values()]]
    rows = [(k, *[plot[c] for c in (*FEATURE_COLUMNS, "site_id", "cover_type")]) for k, plot in enumerate(plots)]
    columns = ", ".join(f"{c} INT" for c in ("plot_id", *FEATURE_COLUMNS, "site_id", "cover_type"))
    sites = spark.createDataFrame([(1,), (2,)], "site_id INT")
    got = broken_rules(spark.createDataFrame(rows + rows, columns), sites).collect()
    assert sorted(map(tuple, got)) == [(k, rule) for k, rule in enumerate(broken, 2)]


def test_distance_equals_brute_force_and_its_laws(spark):
    rng = random.Random(6)
    reference = [(f, rng.gauss(0, 1) if f else float(rng.randrange(5))) for f in range(2) for _ in range(300)]
    values = [(m, f, rng.gauss(m, 1) if f else float(rng.randrange(m + 1))) for m in range(3) for f in range(2) for _ in range(80)]

    def distances(shift: float) -> dict:
        own = spark.createDataFrame([(m, f, v + shift) for m, f, v in values] + [(0, 0, None)], "m INT, feature INT, value DOUBLE")
        ref = spark.createDataFrame([(f, v + shift) for f, v in reference], "feature INT, value DOUBLE")
        return {(r.m, r.feature): r.distance for r in distribution_distance(own, ref, ["m"]).collect()}

    def share(rows: list[float], x: float) -> float:
        return sum(v <= x for v in rows) / len(rows)

    got = distances(0)
    for (m, f), distance in got.items():
        own, ref = [v for a, b, v in values if (a, b) == (m, f)], [v for b, v in reference if b == f]
        assert distance == pytest.approx(max(abs(share(own, x) - share(ref, x)) for x in own + ref))
    assert len(got) == 6 and distances(8.0) == pytest.approx(got)
    same = spark.createDataFrame(reference, "feature INT, value DOUBLE")
    apart = same.withColumn("value", F.col("value") + 1000)
    assert {r.distance for r in distribution_distance(same.withColumn("m", F.lit(0)), same, ["m"]).collect()} == {0.0}
    assert {r.distance for r in distribution_distance(apart.withColumn("m", F.lit(0)), same, ["m"]).collect()} == {1.0}


def test_kept_model_is_stored_with_its_ranges(spark, sf0001):
    rows = {r.model: r for r in upkeep.retrain_job(spark, sf0001).collect()}
    assert sum(r.kept for r in rows.values()) == 1
    folder = checkpoint_dir(spark).removeprefix("file:")
    path = max(glob.glob(f"{folder}/sylva-work/kept_model-*"), key=os.path.getmtime)
    assert load_nb(spark, path).labels and spark.read.parquet(f"{path}/ranges").count() == 10
