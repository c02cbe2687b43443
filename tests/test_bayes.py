from __future__ import annotations

import math

from pyspark.sql import functions as F

from sylva.operators.bayes import nb_fit, nb_predict
from sylva.plans import bayes as plans
from tests.oracle import assert_same, duck


def test_holdout_accuracy_matches_sql(spark, sf001):
    assert_same(plans.holdout_accuracy(spark, sf001), duck(sf001), plans.HOLDOUT_ACCURACY_SQL)


def test_predictions_match_sql(spark, sf001):
    assert_same(plans.bayes_predictions(spark, sf001), duck(sf001), plans.NB_PREDICTIONS_SQL)


def test_params_match_sql(spark, sf0001):
    assert_same(plans.bayes_params(spark, sf0001), duck(sf0001), plans.NB_PARAMS_SQL)


def test_reports_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(plans.confusion_counts(spark, sf001), con, plans.CONFUSION_COUNTS_SQL)
    assert_same(plans.per_class_recall(spark, sf001), con, plans.PER_CLASS_RECALL_SQL)
    assert_same(plans.accuracy_by_site(spark, sf001), con, plans.ACCURACY_BY_SITE_SQL)


def test_label_gaps_give_real_labels(spark):
    # Classes 1, 2 and 7 only: predictions must be labels, not class indexes.
    rows = [(0, 1, [5.0, 0.0, 0.0]), (1, 2, [0.0, 5.0, 0.0]),
            (2, 7, [0.0, 0.0, 5.0]), (3, 7, [0.0, 1.0, 5.0])]
    df = spark.createDataFrame(rows, "id BIGINT, label INT, features ARRAY<DOUBLE>")
    model = nb_fit(df, 1.0, n_features=3)
    assert model.labels == [1, 2, 7]
    priors = [math.exp(p) for p in model.log_prior]
    assert [round(p * 7, 9) for p in priors] == [2.0, 2.0, 3.0]
    assert [round(math.exp(t) * 14, 9) for t in model.log_theta[2]] == [1.0, 2.0, 11.0]
    q = spark.createDataFrame([(9, 7, [0.0, 0.0, 5.0])], "id BIGINT, label INT, features ARRAY<DOUBLE>")
    assert nb_predict(model, q).collect()[0]["prediction"] == 7


def test_theta_rows_sum_to_one(spark, sf0001):
    params = plans.bayes_params(spark, sf0001)
    sums = params.groupBy("label").agg(F.sum(F.exp("log_theta")).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_bayes_jobs_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(plans.bayes_job(spark, sf001), con, plans.BAYES_JOB_SQL)
    assert_same(plans.prepare_bayes_text(spark, sf001), con, plans.PREPARE_BAYES_TEXT_SQL)
    assert_same(plans.bayes_test_from_text(spark, sf001), con, plans.BAYES_TEST_FROM_TEXT_SQL)


def test_cross_validation_folds(spark, sf0001):
    rows = plans.nb_cross_validation(spark, sf0001).collect()
    assert sorted(r.fold for r in rows) == [0, 1, 2, 3, 4]
    total = plans.binned_samples(spark, sf0001).count()
    assert sum(r.n_test for r in rows) == total


def test_saved_model_scores_identically(spark, sf0001, scratch_dir):
    from sylva.operators.bayes import load_nb, save_nb
    from sylva.plans.common import binned_samples, split_samples
    train, test = split_samples(binned_samples(spark, sf0001), (0.6, 0.4))
    model = nb_fit(train)
    save_nb(model, scratch_dir + "/nb")
    again = load_nb(spark, scratch_dir + "/nb")
    a = {r.id: r.prediction for r in nb_predict(model, test).collect()}
    b = {r.id: r.prediction for r in nb_predict(again, test).collect()}
    assert a == b and again.labels == model.labels
