from __future__ import annotations

import numpy as np
import pytest

from sylva.operators import neighbors
from sylva.plans import knn as plans
from tests.oracle import assert_same, duck


def _samples(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, label INT, features ARRAY<DOUBLE>")


@pytest.mark.parametrize("name", ["knn_join", "knn_classify", "attach_labels", "knn_job",
                                  "knn_accuracy_by_k", "embeddings_knn_join",
                                  "embeddings_knn_classify"])
def test_knn_matches_sql(spark, sf0001, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert_same(getattr(plans, name)(spark, sf0001), duck(sf0001), sql)


def test_pair_distances_matches_sql(spark, sf0001):
    assert_same(plans.pair_distances(spark, sf0001), duck(sf0001), plans.PAIR_DISTANCES_SQL)


def test_distance_tie_goes_to_smaller_id(spark):
    train = _samples(spark, [(0, 1, [1.0]), (1, 2, [-1.0]), (2, 3, [1.0])])
    q = _samples(spark, [(9, 1, [0.0])])
    got = neighbors.knn_join(q, train, 2).orderBy("rank").collect()
    assert [r.neighbor_id for r in got] == [0, 1]


def test_rows_that_share_an_id_vote_with_their_own_label(spark):
    train = _samples(spark, [(0, 5, [0.1]), (0, 3, [9.0]), (1, 3, [8.0])])
    q = _samples(spark, [(9, 1, [0.0])])
    nearest = neighbors.knn_join(q, train, 1, label="label")
    assert [(r.neighbor_id, r.neighbor_label) for r in nearest.collect()] == [(0, 5)]
    assert [r.prediction for r in neighbors.vote(nearest).collect()] == [5]


def test_too_few_training_rows(spark):
    train = _samples(spark, [(0, 1, [1.0]), (1, 2, [2.0]), (2, 3, [3.0])])
    q = _samples(spark, [(9, 1, [0.0])])
    assert neighbors.knn_join(q, train, 6).count() == 3


def test_blocking_does_not_change_result(spark):
    rng = np.random.default_rng(7)
    pts = rng.integers(0, 4, size=(300, 3)).astype(float)  # many exact ties
    rows = [(i, int(i % 5), p.tolist()) for i, p in enumerate(pts)]
    df = _samples(spark, rows)
    train, q = df.where("id < 200"), df.where("id >= 200")
    a = sorted(tuple(r) for r in neighbors.knn_join(q, train, 6).collect())
    b = sorted(tuple(r) for r in neighbors.knn_join(q.repartition(3), train.repartition(5), 6,
                                                    query_block=7, train_block=13).collect())
    assert a == b
    # brute force in NumPy: order by (squared distance, id)
    t = pts[:200]
    for qi in range(200, 300):
        d2 = ((t - pts[qi]) ** 2).sum(axis=1)
        want = sorted(range(200), key=lambda j: (d2[j], j))[:6]
        got = [r[1] for r in sorted((r for r in a if r[0] == qi), key=lambda r: r[3])]
        assert got == want


def test_shortlist_equals_full_selection():
    rng = np.random.default_rng(11)
    for trial in range(20):
        t = np.round(rng.random((300, 5)), 1)      # many exact ties
        q = np.round(rng.random((40, 5)), 1)
        if trial % 2:
            t, q = t * 1000.0 - 300.0, q * 1000.0 - 300.0  # large, signed values
        tf = np.ascontiguousarray(t.T)
        full = neighbors.local_top_k(neighbors.squared_distances(q, tf), 6)
        short = neighbors.shortlist_top_k(q, t, tf, np.einsum("ij,ij->i", t, t), 6)
        for a, b in zip(full, short):
            assert np.array_equal(a, b)
