from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sylva import session
from sylva.functions.layout import FEATURE_COLUMNS
from sylva.operators import ranking
from sylva.operators.metrics import accuracy
from sylva.operators.samples import clean_plots
from sylva.operators.scaling import equal_width_bins, fit_ranges, minmax_scale
from sylva.operators.splits import ordered_split, random_split
from sylva.plans import samples as plans
from tests.oracle import assert_same, duck

SQL_QUERIES = ["clean_plots", "assemble_features", "minmax_scale", "minmax_scale_train_ranges",
               "equal_width_bins", "column_ranges", "random_split", "class_counts",
               "majority_vote", "top_k_per_group", "kth_smallest"]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(plans, name)(spark, sf001), duck(sf001), getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["clean_plots", "majority_vote", "kth_smallest", "top_k_per_group"])
def test_odd_tables_match_sql(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(plans, name)(spark, odd), duck(odd), getattr(plans, name.upper() + "_SQL"))


def _one(spark, values):
    return spark.createDataFrame([(i, 1, [float(v)]) for i, v in enumerate(values)],
                                 "id BIGINT, label INT, features ARRAY<DOUBLE>")


def test_minmax_and_bins_golden(spark):
    df = _one(spark, [-3, -1, 0, 2, 3, 5])
    r = fit_ranges(df, [0])
    got = [x.features[0] for x in minmax_scale(df, r, n_features=1).orderBy("id").collect()]
    assert got == [0, 0.25, 0.375, 0.625, 0.75, 1]
    bins = [x.features[0] for x in equal_width_bins(df, r, n_features=1).orderBy("id").collect()]
    assert bins == [0, 0, 1, 1, 2, 2]
    const = _one(spark, [7, 7])
    assert [x.features[0] for x in minmax_scale(const, fit_ranges(const, [0]), n_features=1).collect()] == [0, 0]


def test_split_sizes_and_laws(spark):
    df = spark.range(90).withColumnRenamed("id", "id")
    assert ordered_split(df, 0.7).where("is_train").count() == 62
    a = {r.id: r.part for r in random_split(df, (0.6, 0.4)).collect()}
    b = {r.id: r.part for r in random_split(df.repartition(7), (0.6, 0.4)).collect()}
    assert a == b and set(a.values()) <= {0, 1} and len(a) == 90


def test_vote_and_median_golden(spark):
    df = spark.createDataFrame([(1, v) for v in [5, 5, 2, 2, 7, 7]], "g INT, label INT")
    assert ranking.majority_vote(df, ["g"]).collect()[0]["label"] == 2
    vals = spark.createDataFrame([(1, float(v)) for v in [1, 5, 6, 9]], "g INT, value DOUBLE")
    assert ranking.kth_smallest(vals, ["g"]).collect()[0]["value"] == 5.0


def test_empty_score_row(spark):
    empty = spark.createDataFrame([], "id BIGINT, label INT, prediction INT")
    row = accuracy(empty).collect()[0]
    assert (row.n_test, row.n_correct, row.accuracy) == (0, 0, None)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = plans.approx_feature_quantiles(spark, sf001).collect()
    vals = plans.samples(spark, sf001).select("features").collect()
    n = len(vals)
    assert len(got) == 90
    for r in got:
        col = sorted(v.features[r.feature - 1] for v in vals)
        target = math.ceil(r.q * n)
        lo = col.index(r.value) + 1
        hi = n - col[::-1].index(r.value)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    by_f = {}
    for r in sorted(got, key=lambda r: (r.feature, r.q)):
        by_f.setdefault(r.feature, []).append(r.value)
    assert all(v == sorted(v) for v in by_f.values())


def test_shares_sum_to_one(spark, sf001):
    total = plans.class_counts(spark, sf001).agg(F.sum("share")).collect()[0][0]
    assert abs(total - 1) < 1e-12


def test_tasks_of_the_samples_grow_with_the_plots(spark, monkeypatch):
    """No task holds all plots: 600 of them at 50 a task are 12 tasks, and copies still collapse."""
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    flags = [F.lit(1).alias(c) for c in FEATURE_COLUMNS]
    plots = spark.range(600).select((F.col("id") % 500).alias("plot_id"), F.lit(3).alias("cover_type"), *flags,
                                    F.lit(7).alias("site_id"), F.lit(None).cast("timestamp").alias("surveyed_at"))
    cleaned = clean_plots(plots)
    assert cleaned.rdd.getNumPartitions() == 12
    assert sorted(r.id for r in cleaned.select("id").collect()) == list(range(500))


def test_selection_reads_samples_that_were_built_once(spark, sf0001):
    files = plans.select_features(spark, sf0001).inputFiles()
    assert files and not any("plots.parquet" in f for f in files)
