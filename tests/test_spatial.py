from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sylva.operators import neighbors, spatial
from sylva.operators.ranking import kth_smallest, value_range
from sylva.plans import knn as plans
from tests.oracle import assert_same, duck


def _samples(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, label INT, features ARRAY<DOUBLE>")


def _pruned(spark, train_rows, query_rows, k, depth, d):
    train = _samples(spark, train_rows)
    queries = _samples(spark, query_rows)
    assigned = spatial.assign_cells(train, depth, n_features=d)
    cells = spatial.cell_boxes(assigned, n_features=d)
    return spatial.knn_join_pruned(queries, assigned, cells, k, n_features=d), assigned, cells


def test_box_cut_on_the_right_feature(spark):
    # Feature 0 cannot split, so feature 1 splits at 0.5; the true 2-NN of
    # (0, 0.5) are ids 1 and 2.
    train = [(0, 1, [0.0, 0.1]), (1, 1, [0.0, 0.5]), (2, 1, [0.0, 0.6]), (3, 1, [0.0, 0.9])]
    got, _, _ = _pruned(spark, train, [(9, 1, [0.0, 0.5])], 2, 2, 2)
    assert sorted(r.neighbor_id for r in got.collect()) == [1, 2]


def test_leaf_keeps_the_nearest_row(spark):
    train = [(0, 1, [0.0]), (1, 1, [1.0]), (2, 1, [1.0])]
    got, _, cells = _pruned(spark, train, [(9, 1, [0.0])], 1, 3, 1)
    assert [r.neighbor_id for r in got.collect()] == [0]


def test_no_possible_split_gives_one_cell(spark):
    train = [(0, 1, [0.0]), (1, 1, [1.0]), (2, 1, [1.0])]
    df = _samples(spark, train)
    sides = {r.id: r.side for r in spatial.median_split(df, 0).collect()}
    # the lower median of 0, 1, 1 is 1, the maximum: every row goes left
    assert sides == {0: 0, 1: 0, 2: 0}
    assert spatial.cell_boxes(spatial.assign_cells(df, 3, n_features=1), n_features=1).count() == 1
    two = _samples(spark, [(0, 1, [0.0]), (1, 1, [0.0]), (2, 1, [1.0])])
    assert {r.id: r.side for r in spatial.median_split(two, 0).collect()} == {0: 0, 1: 0, 2: 1}


def test_box_distance(spark):
    cells = spark.createDataFrame([(1, 1, [0.0, 0.0], [1.0, 1.0])],
                                  "cell_id BIGINT, n BIGINT, lo ARRAY<DOUBLE>, hi ARRAY<DOUBLE>")
    q = _samples(spark, [(0, 1, [0.5, 0.5]), (1, 1, [4.0, 5.0])])
    got = {r.query_id: r.distance for r in spatial.cell_distances(q, cells, n_features=2).collect()}
    assert got == {0: 0.0, 1: 5.0}


def test_pruned_equals_brute_force_where_cells_are_skipped(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.random((600, 3)), 2)  # rounded: many exact ties
    rows = [(i, int(i % 7) + 1, p.tolist()) for i, p in enumerate(pts)]
    train, queries = rows[:450], rows[450:]
    got, assigned, cells = _pruned(spark, train, queries, 6, 5, 3)  # cells prune here
    brute = neighbors.knn_join(_samples(spark, queries), _samples(spark, train), 6)
    cols = ["query_id", "neighbor_id", "rank"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, brute.select(cols).collect()))
    # cell laws: counts add up, boxes hold their rows, and pruning really happens
    c = {r.cell_id: r for r in cells.collect()}
    assert sum(r.n for r in c.values()) == 450 and len(c) == 32
    for r in assigned.collect():
        box = c[r.cell_id]
        assert all(lo <= x <= hi for x, lo, hi in zip(r.features, box.lo, box.hi))
    dists = spatial.cell_distances(_samples(spark, queries), cells, n_features=3)
    radius = brute.groupBy("query_id").agg(F.max("distance2").alias("r2"))
    kept = dists.join(radius, "query_id").where(F.col("distance2") <= F.col("r2")).count()
    assert kept < 0.5 * dists.count()


def test_search_of_large_cells_equals_brute_force_and_stores_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(spatial, "SEARCH_ROWS", 40)
    stored, write = {}, spatial.store
    monkeypatch.setattr(spatial, "store", lambda df, name: stored.setdefault(name, write(df, name)))
    rng = np.random.default_rng(5)
    pts = np.concatenate([np.round(rng.random((900, 3)), 2), np.full((60, 3), 0.25), rng.normal(0, 9, (40, 3))])
    rows = [(i, int(i % 7) + 1, pts[j].tolist()) for i, j in enumerate(rng.permutation(1000))]
    train, queries = rows[:700], rows[700:]
    got, _, _ = _pruned(spark, train, queries, 6, 2, 3)
    brute = neighbors.knn_join(_samples(spark, queries), _samples(spark, train), 6)
    cols = ["query_id", "neighbor_id", "rank", "distance2"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, brute.select(cols).collect()))
    assert stored["queries_of_other_cells"].count() < 8 * len(queries)  # of 32 cells


def test_pruned_job_sql(spark, sf0001):
    con = duck(sf0001)
    assert_same(plans.knn_join_pruned(spark, sf0001), con, plans.KNN_JOIN_PRUNED_SQL)
    assert_same(plans.median_split(spark, sf0001), con, plans.MEDIAN_SPLIT_SQL)


def test_per_file_pruned_equals_brute_force(spark, sf0001):
    a = plans.knn_test_from_text(spark, sf0001).collect()
    b = plans.knn_kdtree_test_from_text(spark, sf0001).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_cell_search_in_54_dimensions_equals_brute_force(spark, sf0001):
    ks = plans.knn_set(spark, sf0001, 5000).cache()
    train = ks.where("is_train").drop("is_train")
    queries = ks.where("NOT is_train")
    assigned = spatial.assign_cells(train, 5)
    cells = spatial.cell_boxes(assigned)
    cols = ["query_id", "neighbor_id", "rank"]
    brute = sorted(map(tuple, neighbors.knn_join(queries, train, 6).select(cols).collect()))
    for rows in (100, 16384):  # about a cell per block / all cells in one block
        got = spatial.knn_join_pruned(queries, assigned, cells, 6, block_rows=rows)
        assert sorted(map(tuple, got.select(cols).collect())) == brute


def test_median_of_a_hot_group_is_ranked_in_one_range_only(spark):
    rng = np.random.default_rng(9)
    values = {"hot": rng.normal(1000, 1, 20_000), "wide": rng.standard_cauchy(501) * 10.0**rng.integers(-200, 200, 501),
              "few": np.array([-np.inf, 3.0, 3.0, np.inf]), None: np.array([-2.0, -1.0, 0.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "g STRING, value DOUBLE").repartition(8)
    got = {r.g: r.value for r in kth_smallest(df, ["g"]).collect()}
    assert got == {g: sorted(vs)[(len(vs) + 1) // 2 - 1] for g, vs in values.items()}
    most = df.where("g = 'hot'").groupBy(value_range(F.col("value"))).count().agg(F.max("count")).first()[0]
    assert most < 4000


def test_sampled_cells_are_even_and_hold_equal_rows_together(spark):
    rng = np.random.default_rng(2)
    rows = [(k, k % 5 > 0, p.tolist()) for k, p in enumerate(rng.random((4000, 3)))]
    rows += [(4000 + k, True, [0.5, 0.5, 0.5]) for k in range(300)]
    df = spark.createDataFrame(rows, "id BIGINT, learns BOOLEAN, features ARRAY<DOUBLE>")
    for sample in (500, 10_000):
        cells = spatial.approximate_cells(df, 4, n_features=3, sample_rows=sample).collect()
        assert len(cells) == len(rows) and len({r.cell_id for r in cells if r.id >= 4000}) == 1
        sizes = Counter(r.cell_id for r in cells)
        assert set(sizes) == set(range(16, 32)) and min(sizes.values()) > 100
    same = spark.createDataFrame([(k, True, [1.0]) for k in range(9)], "id BIGINT, learns BOOLEAN, features ARRAY<DOUBLE>")
    assert {r.cell_id for r in spatial.approximate_cells(same, 3, n_features=1).collect()} == {1}


def test_levels_learned_in_stages(spark, monkeypatch):
    monkeypatch.setattr(spatial, "SAMPLE_LEVELS", 2)
    df = spark.range(64).select("id", F.lit(True).alias("learns"), F.array(F.col("id").cast("double")).alias("features"))
    cells = {r.id: r.cell_id for r in spatial.approximate_cells(df, 5, n_features=1).collect()}
    assert cells == {k: 32 + k // 2 for k in range(64)}
