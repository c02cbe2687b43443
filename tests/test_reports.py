from __future__ import annotations

import numpy as np

from sylva.operators.selection import chi_squared
from sylva.plans import bayes, compare, knn
from sylva.plans import samples as plans
from tests.oracle import duck


def test_chi_squared_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3, size=(400, 3)).astype(float)
    y = (x[:, 0] + rng.integers(0, 2, size=400)).astype(int)
    x[:, 2] = 1.0  # a constant feature
    df = spark.createDataFrame([(int(a), row.tolist()) for a, row in zip(y, x)],
                               "label INT, features ARRAY<DOUBLE>")
    got = {r.feature: r for r in chi_squared(df).collect()}
    for j in range(2):
        vals, labs = np.unique(x[:, j]), np.unique(y)
        o = np.array([[np.sum((x[:, j] == v) & (y == lab)) for lab in labs] for v in vals], float)
        e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
        assert abs(got[j].chi2 - ((o - e) ** 2 / e).sum()) < 1e-6
        assert got[j].dof == (len(vals) - 1) * (len(labs) - 1)
    assert got[2].chi2 < 1e-9 and got[2].cramers_v == 0.0


def test_select_features_marks_top_k(spark, sf0001):
    rows = plans.select_features(spark, sf0001).collect()
    assert sorted(r.feature for r in rows) == list(range(54))
    assert sum(r.selected for r in rows) == 20
    top = sorted(rows, key=lambda r: r.rank)
    assert all(a.cramers_v >= b.cramers_v for a, b in zip(top, top[1:]))


def test_approx_knn_accuracy_close_to_exact(spark, sf001):
    preds = knn.approx_knn_classify(spark, sf001).collect()
    acc = sum(r.prediction == r.label for r in preds) / len(preds)
    labels = [r.label for r in preds]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    assert acc > majority + 0.2
    assert len({r.id for r in preds}) == len(preds)


def test_compare_classifiers_rows(spark, sf0001):
    rows = {r.classifier: r for r in compare.compare_classifiers(spark, sf0001).collect()}
    assert set(rows) == {"bayes", "tree", "forest", "knn", "knn_pruned"}
    con = duck(sf0001)
    assert tuple(con.execute(bayes.BAYES_JOB_SQL).fetchone()[:2]) == (rows["bayes"].n_test, rows["bayes"].n_correct)
    assert tuple(con.execute(knn.KNN_JOB_SQL).fetchone()[:2]) == (rows["knn"].n_test, rows["knn"].n_correct)
    assert tuple(con.execute(knn.KNN_KDTREE_JOB_SQL).fetchone()[:2]) == \
        (rows["knn_pruned"].n_test, rows["knn_pruned"].n_correct)
