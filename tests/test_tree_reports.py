"""Reports on trees and forests, checked by their laws and by fitting anew."""

from __future__ import annotations

from collections import Counter

import pytest

from sylva.functions.layout import feature_array
from sylva.operators import trees as operators
from sylva.plans import trees
from sylva.plans.common import samples, split_samples
from sylva.session import read_table


def majority(rows) -> float:
    return max(Counter(r.label for r in rows).values()) / len(rows)


@pytest.fixture(scope="module")
def split(spark, sf001):
    train, test = split_samples(samples(spark, sf001).select("id", "label", "features"), (0.7, 0.3), 0)
    return train.cache(), test.cache()


def test_tree_depth_sweep(spark, sf001, split):
    train, test = split
    rows = sorted(trees.tree_depth_sweep(spark, sf001).collect())
    assert [r.max_depth for r in rows] == list(range(5, 21))
    assert all(a.train_accuracy <= b.train_accuracy for a, b in zip(rows, rows[1:]))
    assert {r.n_test for r in rows} == {test.count()}
    assert min(r.accuracy for r in rows) > majority(test.collect())
    for row in (rows[0], rows[7]):
        tree = operators.tree_fit(train, row.max_depth)
        right = [operators.tree_predict(tree, df).where("prediction = label").count() for df in split]
        assert (right[0] / train.count(), right[1]) == (pytest.approx(row.train_accuracy), row.n_correct)


def test_suspect_labels(spark, sf001):
    rows = trees.suspect_labels_job(spark, sf001).collect()
    assert len({r.id for r in rows}) == len(rows) == samples(spark, sf001).count()
    for r in rows:
        same = r.prediction == r.label
        assert (r.label_votes == r.votes) if same else (r.label_votes <= r.votes and r.label_votes + r.votes <= 20)
        assert r.suspect == (not same and r.votes > 10)
    assert sum(r.prediction == r.label for r in rows) / len(rows) > majority(rows)


def test_cover_map(spark, sf001, split):
    rows = {r.id: r for r in trees.cover_map_job(spark, sf001).collect()}
    plots = read_table(spark, sf001, "plots").select("plot_id", "cover_type", feature_array().alias("x")).collect()
    assert set(rows) == {p.plot_id for p in plots}
    seen: dict[tuple, int] = {}
    for p in plots:
        r = rows[p.plot_id]
        assert r.label == p.cover_type and (r.prediction is None) == (None in p.x)
        assert r.cover_type == (r.prediction if r.label is None else r.label)
        assert r.prediction is None or seen.setdefault(tuple(p.x), r.prediction) == r.prediction
    test = split[1].collect()
    assert sum(rows[r.id].prediction == r.label for r in test) / len(test) > majority(test)


def test_cut_forest_predicts_as_one_fitted_less_deep(spark, split):
    train, test = split
    forest = operators.forest_fit(train, 5, 9)
    rows = operators.forest_predict_by_depth(forest, operators.nodes_table(forest), test, [3, 6, 9]).collect()
    for k, depth in enumerate((3, 6, 9)):
        plain = operators.forest_predict(operators.forest_fit(train, 5, depth), test).collect()
        assert {(r.id, r.label, r.predictions[k]) for r in rows} == {tuple(r) for r in plain}
