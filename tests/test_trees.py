from __future__ import annotations

import os
from collections import Counter

import pytest

from sylva import session
from sylva.operators import trees
from sylva.plans.common import samples, split_samples


@pytest.fixture(scope="module")
def split(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    s = samples(spark, data).select("id", "label", "features").cache()
    train, test = split_samples(s, (0.7, 0.3), 0)
    return train.cache(), test.cache()


def _walk(nodes, tree_id, x):
    node = nodes[(tree_id, 0)]
    while node["feature"] is not None:
        nxt = node["left_id"] if x[node["feature"]] <= node["threshold"] else node["right_id"]
        node = nodes[(tree_id, nxt)]
    return node["prediction"]


def _check_structure(rows, max_depth):
    by_key = {(r["tree_id"], r["node_id"]): r for r in rows}
    for r in rows:
        if r["feature"] is not None:
            left, right = by_key[(r["tree_id"], r["left_id"])], by_key[(r["tree_id"], r["right_id"])]
            assert left["n"] + right["n"] == r["n"]
    def depth(t, i):
        r = by_key[(t, i)]
        return 0 if r["feature"] is None else 1 + max(depth(t, r["left_id"]), depth(t, r["right_id"]))
    for t in {r["tree_id"] for r in rows}:
        assert depth(t, 0) <= max_depth
    return by_key


def _majority_share(test_rows):
    c = Counter(r["label"] for r in test_rows)
    return max(c.values()) / len(test_rows)


def test_tree_nodes_and_predictions(spark, split, scratch_dir):
    train, test = split
    model = trees.tree_fit(train, 15)
    rows = [r.asDict() for r in trees.nodes_table(model, os.path.join(scratch_dir, "m")).collect()]
    nodes = _check_structure(rows, 15)
    assert nodes[(0, 0)]["n"] == train.count()
    labels = {r.label for r in train.select("label").distinct().collect()}
    assert {r["prediction"] for r in rows if r["feature"] is None} <= labels
    preds = trees.tree_predict(model, test).join(test.select("id", "features"), "id").collect()
    assert all(_walk(nodes, 0, p.features) == p.prediction for p in preds)
    acc = sum(p.prediction == p.label for p in preds) / len(preds)
    assert acc > _majority_share([r.asDict() for r in preds])


def test_forest_hard_vote(spark, split, scratch_dir):
    train, test = split
    model = trees.forest_fit(train, 20, 18)
    rows = [r.asDict() for r in trees.nodes_table(model, os.path.join(scratch_dir, "f")).collect()]
    nodes = _check_structure(rows, 18)
    assert {r["tree_id"] for r in rows} == set(range(20))
    preds = trees.forest_predict(model, test).join(test.select("id", "features"), "id").collect()
    for p in preds[:500]:
        votes = Counter(_walk(nodes, t, p.features) for t in range(20))
        top = max(votes.values())
        assert p.prediction == min(v for v, c in votes.items() if c == top)
    acc = sum(p.prediction == p.label for p in preds) / len(preds)
    assert acc > _majority_share([r.asDict() for r in preds])
    # a stored and reloaded forest scores identically
    path = os.path.join(scratch_dir, "saved")
    labels = [r.label for r in train.select("label").distinct().collect()]
    trees.save_model(model, path, labels)
    loaded, stored_labels = trees.load_model(spark, path)
    again = {r.id: r.prediction for r in trees.forest_predict(loaded, test).collect()}
    assert again == {p.id: p.prediction for p in preds}
    assert set(again.values()) <= set(stored_labels)


def test_plurality_ties_to_smallest(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([([5, 5, 2, 2, 7, 7],), ([3],), ([4, 1, 4],)], "v ARRAY<INT>")
    assert [r[0] for r in df.select(trees.plurality(F.col("v"))).collect()] == [2, 3, 4]


def test_one_split_golden(spark, scratch_dir):
    rows = [(0, 1, [1.0]), (1, 1, [2.0]), (2, 7, [8.0]), (3, 7, [9.0])]
    df = spark.createDataFrame(rows, "id BIGINT, label INT, features ARRAY<DOUBLE>")
    model = trees.tree_fit(df, 15)
    root = [r for r in trees.nodes_table(model, os.path.join(scratch_dir, "g")).collect() if r.node_id == 0][0]
    assert root.threshold == 5.0 and abs(root.impurity - 0.5) < 1e-12
    q = spark.createDataFrame([(9, 1, [5.0]), (10, 7, [5.1])], "id BIGINT, label INT, features ARRAY<DOUBLE>")
    assert [r.prediction for r in trees.tree_predict(model, q).orderBy("id").collect()] == [1, 7]


def test_tasks_of_a_fit_grow_with_the_training_rows(spark, monkeypatch):
    """Each task's rows are kept as one block, so 900 rows at 100 a task are fitted in 9 tasks."""
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    df = spark.range(900).coalesce(1).selectExpr("id", "CAST(1 + id % 2 AS int) AS label", "array(CAST(id % 2 AS double)) AS features")
    seen = []
    monkeypatch.setattr(trees, "_ml_input", lambda rows, whole=trees._ml_input: seen.append(rows.rdd.getNumPartitions()) or whole(rows))
    trees.tree_fit(df, 2)
    trees.forest_fit(df, 2, 2)
    assert seen == [9, 9]
