"""k-nearest-neighbour jobs over the delivered survey lines.

The kNN set K(n): the first n valid raw CSV lines in file order (ids
0..n-1), the 10 measures min-max scaled over those n rows (0.0 when a
measure is constant), flags unchanged; training rows have
id < floor(n * 0.7) and the rest are queries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.layout import N_MEASURES
from sylva.operators import neighbors, spatial
from sylva.operators.numbering import with_row_id
from sylva.operators.metrics import accuracy, accuracy_by
from sylva.operators.scaling import fit_ranges, minmax_scale
from sylva.operators.splits import ordered_split, random_split
from sylva.plans.common import (CELL_DEPTH, K, KNN_PRUNED_ROWS, KNN_ROWS, SEED, TREE_WEIGHTS,
                                samples, store)
from sylva.plans.sqltext import (INDEXED_VALID_CTES, VOTE_CTE, knn_set_ctes, neighbours_cte,
                                 squared_distance_sql)
from sylva.session import read_spread_table, read_table, work_dir
from sylva.sources import delimited, feed
from sylva.sources.text import read_text_lines, write_text_lines


def knn_set(spark: SparkSession, data_dir: str, n: int = KNN_ROWS, quarantine: bool = False
            ) -> DataFrame:
    """K(n): id, line_id, label, scaled features and is_train.

    With ``quarantine`` the rejected lines are stored from the same parse.
    """
    sink = (lambda e: store(e, "csv_quarantine")) if quarantine else None
    rows = delimited.first_valid_csv(read_spread_table(spark, data_dir, "plot_lines"), n, quarantine=sink)
    rows = store(rows, f"knn_rows_{n}")
    scaled = minmax_scale(rows, fit_ranges(rows))
    return ordered_split(scaled, 0.7)


def _sides(ks: DataFrame) -> tuple[DataFrame, DataFrame]:
    return ks.where("is_train"), ks.where("NOT is_train")


def knn_neighbours(spark: SparkSession, data_dir: str, n: int = KNN_ROWS, k: int = K) -> DataFrame:
    train, queries = _sides(knn_set(spark, data_dir, n))
    return neighbors.knn_join(queries, train, k)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6 nearest training rows of each K(5,000) query, stored."""
    nb = knn_neighbours(spark, data_dir).select("query_id", "neighbor_id", "distance", "rank")
    return store(nb, "knn_neighbours")


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every (query, training row) pair of K(5,000)."""
    train, queries = _sides(knn_set(spark, data_dir, KNN_ROWS))
    return neighbors.pair_distances(queries, train)


def knn_predictions(queries: DataFrame, neighbours: DataFrame) -> DataFrame:
    """id, label and the majority label of the neighbours of each query."""
    votes = neighbors.vote(neighbours)
    return (queries.select("id", "label")
            .join(votes.withColumnRenamed("query_id", "id"), "id", "left")
            .select("id", "label", "prediction"))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label of each K(5,000) query's 6 nearest rows, stored."""
    ks = knn_set(spark, data_dir, KNN_ROWS).cache()
    train, queries = _sides(ks)
    return store(knn_predictions(queries, neighbors.knn_join(queries, train, K, label="label")), "knn_predictions")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each neighbour row with the neighbour's and the query's true class."""
    ks = knn_set(spark, data_dir, KNN_ROWS).cache()
    train, queries = _sides(ks)
    nb = neighbors.knn_join(queries, train, K, label="label")
    return (nb.join(queries.select(F.col("id").alias("query_id"), F.col("label").alias("query_label")), "query_id")
            .select("query_id", "neighbor_id", "rank", "neighbor_label", "query_label"))


def knn_accuracy_by_k(spark: SparkSession, data_dir: str, max_k: int = 15) -> DataFrame:
    """Holdout accuracy of K(5,000) for every k = 1..max_k.

    One neighbour search with k = max_k; the ranks give every smaller k.
    """
    ks = knn_set(spark, data_dir, KNN_ROWS).cache()
    train, queries = _sides(ks)
    nb = neighbors.knn_join(queries, train, max_k, label="label")
    per_k = nb.withColumn("k", F.explode(F.sequence(F.col("rank"), F.lit(max_k))))
    preds = (neighbors.vote(per_k, keys=["k"]).withColumnRenamed("query_id", "id")
             .join(queries.select("id", "label"), "id"))
    return accuracy_by(preds, ["k"]).select(F.col("k").cast("int"), "n_test", "n_correct", "accuracy")


def prepare_knn_text(spark: SparkSession, data_dir: str, n: int = KNN_PRUNED_ROWS) -> DataFrame:
    """K(n) as indexed-text lines, written as a text folder in id order."""
    ks = knn_set(spark, data_dir, n, quarantine=True).select("id", "label", "features")
    lines = store(feed.format_indexed(ks), "knn_text_rows")
    write_text_lines(lines, work_dir(spark, "knn_text"))
    return lines


def _written_and_read(ks: DataFrame) -> DataFrame:
    """Write K(n) as indexed text, read the folder back, re-split by id."""
    spark = ks.sparkSession
    path = work_dir(spark, "knn_indexed_text")
    write_text_lines(feed.format_indexed(ks.select("id", "label", "features")), path)
    back = feed.read_indexed_text(read_text_lines(spark, path)).select("id", "label", "features")
    return ordered_split(store(back, "knn_input"), 0.7)


def knn_job(spark: SparkSession, data_dir: str, n: int = KNN_ROWS, k: int = K) -> DataFrame:
    """Whole brute-force kNN job: CSV lines to holdout accuracy."""
    ks = _written_and_read(knn_set(spark, data_dir, n, quarantine=True)).cache()
    train, queries = _sides(ks)
    nb = store(neighbors.knn_join(queries, train, k, label="label"), "knn_job_neighbours")
    return store(accuracy(knn_predictions(queries, nb)), "knn_job_score")


def _per_file_set(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_spread_table(spark, data_dir, "feed_lines").where(F.col("fmt") == "indexed")
    store(feed.text_line_errors(lines), "indexed_quarantine")
    rows = feed.indexed_without_copies(lines).select("file_name", "line_id", "id", "label", "features")
    return ordered_split(store(rows, "indexed_rows"), 0.7, by=["file_name"])


def _per_file_score(ks: DataFrame, nb: DataFrame) -> DataFrame:
    queries = ks.where("NOT is_train")
    votes = neighbors.vote(nb, keys=["file_name"])
    preds = (queries.select("file_name", F.col("line_id").alias("query_id"), "label")
             .join(votes, ["file_name", "query_id"], "left"))
    files = ks.select("file_name").distinct()
    scored = accuracy_by(preds, ["file_name"])
    return (files.join(scored, "file_name", "left")
            .select("file_name", F.coalesce("n_test", F.lit(0)).alias("n_test"),
                    F.coalesce("n_correct", F.lit(0)).alias("n_correct"), "accuracy"))


def knn_test_from_text(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per indexed-text file: 70/30 split by id, exact 6-NN vote, accuracy."""
    ks = _per_file_set(spark, data_dir).cache()
    train, queries = _sides(ks)
    nb = neighbors.knn_join(queries, train, k, keys=["file_name"], query_id="line_id", label="label")
    nb = store(nb, "file_neighbours")
    return store(_per_file_score(ks, nb), "file_knn_scores")


def _embeddings(spark: SparkSession, data_dir: str, labelled: bool) -> DataFrame:
    e = read_table(spark, data_dir, "embeddings")
    ok = (F.col("embedding").isNotNull() & (F.size("embedding") == 64)
          & F.forall("embedding", lambda x: x.isNotNull()))
    if labelled:
        ok = ok & F.col("label").isNotNull()
    rows = e.where(ok).select(F.col("vec_id").alias("id"), "label",
                              F.col("embedding").cast("array<double>").alias("features"))
    numbered = with_row_id(rows, ["id"], "_rank")
    return ordered_split(numbered, 0.7, id_col="_rank").drop("_rank")


def embeddings_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 6-NN among 64-dimensional embeddings, first 70% by vec_id train."""
    train, queries = _sides(_embeddings(spark, data_dir, labelled=False))
    return neighbors.knn_join(queries, train, K).select("query_id", "neighbor_id", "distance", "rank")


def embeddings_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label of each query embedding's 6 nearest training embeddings."""
    es = _embeddings(spark, data_dir, labelled=True).cache()
    train, queries = _sides(es)
    return knn_predictions(queries, neighbors.knn_join(queries, train, K, label="label"))


_K5 = knn_set_ctes(KNN_ROWS)

# Reference SQL: 6 nearest training rows of each K(5,000) query.
KNN_JOIN_SQL = f"""WITH {_K5},
{neighbours_cte('kset', K)}
SELECT query_id, neighbor_id, sqrt(d2) AS distance, rank::INT AS rank FROM nb"""

# Reference SQL: every (query, training row) distance of K(5,000).
PAIR_DISTANCES_SQL = f"""WITH {_K5}
SELECT q.id AS query_id, t.id AS neighbor_id,
       sqrt({squared_distance_sql('q.features', 't.features')}) AS distance
FROM kset q JOIN kset t ON NOT q.is_train AND t.is_train"""

# Reference SQL: majority vote of the 6 nearest rows.
KNN_CLASSIFY_SQL = f"""WITH {_K5},
{neighbours_cte('kset', K)},
{VOTE_CTE}
SELECT q.id, q.label, p.prediction FROM kset q LEFT JOIN knn_pred p USING (id) WHERE NOT q.is_train"""

# Reference SQL: neighbour rows with both true classes.
ATTACH_LABELS_SQL = f"""WITH {_K5},
{neighbours_cte('kset', K)}
SELECT query_id, neighbor_id, rank::INT AS rank, neighbor_label, query_label FROM nb"""

# Reference SQL: score row of the brute-force kNN job.
KNN_JOB_SQL = f"""WITH {_K5},
{neighbours_cte('kset', K)},
{VOTE_CTE},
scored AS (SELECT q.label, p.prediction FROM kset q LEFT JOIN knn_pred p USING (id) WHERE NOT q.is_train)
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / nullif(count(*), 0) AS accuracy
FROM scored"""

# Reference SQL: accuracy for every k = 1..15.
KNN_ACCURACY_BY_K_SQL = f"""WITH {_K5},
{neighbours_cte('kset', 15)},
ks AS (SELECT range::INT AS k FROM range(1, 16)),
votes AS (SELECT k, query_id, neighbor_label, count(*) AS v FROM nb, ks WHERE rank <= k GROUP BY ALL),
pred AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, query_id ORDER BY v DESC, neighbor_label) AS rn
                        FROM votes) WHERE rn = 1),
scored AS (SELECT p.k, q.label, p.neighbor_label AS prediction FROM pred p JOIN kset q ON q.id = p.query_id)
SELECT k, count(*)::BIGINT AS n_test, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS accuracy
FROM scored GROUP BY k"""

_EMB = """emb_rows AS (
  SELECT vec_id AS id, label, embedding::DOUBLE[] AS features FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64 {extra}),
emb AS (
  SELECT *, row_number() OVER (ORDER BY id) - 1 < floor((SELECT count(*) FROM emb_rows)::DOUBLE * 0.7::DOUBLE)
            AS is_train
  FROM emb_rows)"""


def _emb_neighbours(extra: str) -> str:
    return (_EMB.format(extra=extra) + ",\n"
            + neighbours_cte("emb", K).replace(f"range(1, {54 + 1})", "range(1, 65)"))


# Reference SQL: exact 6-NN among embeddings.
EMBEDDINGS_KNN_JOIN_SQL = f"""WITH {_emb_neighbours('')}
SELECT query_id, neighbor_id, sqrt(d2) AS distance, rank::INT AS rank FROM nb"""

# Reference SQL: majority vote among the 6 nearest labelled embeddings.
EMBEDDINGS_KNN_CLASSIFY_SQL = f"""WITH {_emb_neighbours('AND label IS NOT NULL')},
{VOTE_CTE}
SELECT q.id, q.label, p.prediction FROM emb q LEFT JOIN knn_pred p USING (id) WHERE NOT q.is_train"""


# --- spatial cells and the pruned search --------------------------------------

def _train_cells(ks: DataFrame, by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Training rows with their cell_id, and the cells table (both stored)."""
    train = ks.where("is_train").drop("is_train")
    assigned = spatial.assign_cells(train, CELL_DEPTH, by)
    cells = store(spatial.cell_boxes(assigned, by), "cells")
    return assigned, cells


def median_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """K(5,000) training rows split at the lower median of feature 1."""
    train = knn_set(spark, data_dir, KNN_ROWS).where("is_train")
    return spatial.median_split(train, 0).select("id", "side")


def spatial_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the K(5,000) training rows, depth 5: cell_id, n, lo, hi."""
    assigned, cells = _train_cells(knn_set(spark, data_dir, KNN_ROWS))
    store(assigned.select("id", "cell_id"), "cell_members")
    return cells.select("cell_id", "n", "lo", "hi")


def cell_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each K(5,000) query to each cell's box."""
    ks = knn_set(spark, data_dir, KNN_ROWS).cache()
    _, cells = _train_cells(ks)
    return (spatial.cell_distances(ks.where("NOT is_train"), cells)
            .select("query_id", "cell_id", "distance"))


def _pruned(ks: DataFrame, k: int = K, by: list[str] | None = None,
            query_id: str = "id") -> DataFrame:
    assigned, cells = _train_cells(ks, by)
    return spatial.knn_join_pruned(ks.where("NOT is_train"), assigned, cells, k, by,
                                   query_id=query_id, label="label")


def knn_join_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """6 nearest training rows of each K(50,000) query through cells, stored."""
    ks = knn_set(spark, data_dir, KNN_PRUNED_ROWS).cache()
    nb = _pruned(ks).select("query_id", "neighbor_id", "distance", "rank")
    return store(nb, "pruned_neighbours")


def knn_kdtree_job(spark: SparkSession, data_dir: str, n: int = KNN_PRUNED_ROWS,
                   k: int = K) -> DataFrame:
    """Whole pruned kNN job: CSV lines to holdout accuracy, searched through cells."""
    ks = _written_and_read(knn_set(spark, data_dir, n, quarantine=True)).cache()
    nb = store(_pruned(ks, k), "pruned_job_neighbours")
    return store(accuracy(knn_predictions(ks.where("NOT is_train"), nb)), "pruned_job_score")


def knn_kdtree_test_from_text(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Per indexed-text file: the pruned search, cells built per file."""
    ks = _per_file_set(spark, data_dir).cache()
    nb = store(_pruned(ks, k, by=["file_name"], query_id="line_id"), "file_pruned_neighbours")
    return store(_per_file_score(ks, nb), "file_pruned_scores")


_K50 = knn_set_ctes(KNN_PRUNED_ROWS)

# Reference SQL: the pruned search must equal brute force over K(50,000).
KNN_JOIN_PRUNED_SQL = f"""WITH {_K50},
{neighbours_cte('kset', K)}
SELECT query_id, neighbor_id, sqrt(d2) AS distance, rank::INT AS rank FROM nb"""

# Reference SQL: score row of the pruned job (brute force over K(50,000)).
KNN_KDTREE_JOB_SQL = KNN_JOB_SQL.replace(_K5, _K50)

# Reference SQL: lower-median split of feature 1 over K(5,000) training rows.
MEDIAN_SPLIT_SQL = f"""WITH {_K5},
tr AS (SELECT id, features[1] AS x FROM kset WHERE is_train),
m AS (SELECT x AS median FROM (SELECT x, row_number() OVER (ORDER BY x) AS r FROM tr)
      WHERE r = (SELECT (count(*) + 1) // 2 FROM tr))
SELECT id, (CASE WHEN x <= median THEN 0 ELSE 1 END)::INT AS side FROM tr, m"""


# --- approximate kNN over the whole samples table ------------------------------------

def approx_knn_classify(spark: SparkSession, data_dir: str, k: int = K,
                        leaf_rows: int = 2048) -> DataFrame:
    """kNN labels for the 30% test samples, searching only each query's own cell.

    The samples (measures min-max scaled over all of them) are split 70/30
    by the seeded hash.  All rows are dealt to cells by splits at medians of
    sampled training rows, deep enough for about ``leaf_rows`` training rows
    per cell, on the measures only, as a flag hardly ever divides a cell in
    halves; each test row takes the majority label of its k nearest training
    rows in its cell.  Neighbours in other cells
    are missed, which is the approximation: the work is about
    queries x leaf_rows instead of queries x training rows.
    """
    s = samples(spark, data_dir).select("id", "label", "features")
    scaled = random_split(minmax_scale(s, fit_ranges(s)), TREE_WEIGHTS, SEED)
    scaled = store(scaled.withColumn("learns", F.col("part") == 0).drop("part"), "approx_knn_samples")
    depth = max(1, math.ceil(math.log2(max(2, scaled.where("learns").count()) / leaf_rows)))
    cells = spatial.approximate_cells(scaled, depth, n_features=N_MEASURES)
    train, test = cells.where("learns").drop("learns"), cells.where("NOT learns").drop("learns")
    nb = neighbors.knn_join(test, train, k, keys=["cell_id"], label="label")
    return knn_predictions(test, nb)


# --- what pruning saves -----------------------------------------------------------------

def knn_pruning_share(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Share of the training rows that a pruned search scans for each query, on three terrain measures.

    All valid CSV lines take part with elevation, aspect and slope.  A query scans
    the cells that are no farther than its k-th nearest training row.
    """
    rows = delimited.read_labeled_csv(read_spread_table(spark, data_dir, "plot_lines"))
    rows = store(rows.select("id", "label", F.slice("features", 1, 3).alias("features")), "terrain_rows")
    ranges = fit_ranges(rows, [0, 1, 2])
    scaled = store(ordered_split(minmax_scale(rows, ranges, n_features=3), 0.7), "terrain_scaled")
    train, queries = scaled.where("is_train"), scaled.where("NOT is_train")
    assigned = spatial.assign_cells(train.drop("is_train"), CELL_DEPTH, n_features=3)
    cells = store(spatial.cell_boxes(assigned, n_features=3), "terrain_cells")
    nearest = spatial.knn_join_pruned(queries, assigned, cells, k, n_features=3)
    radius = nearest.where(F.col("rank") == k).select("query_id", F.col("distance2").alias("_r2"))
    reach = queries.join(radius, F.col("id") == F.col("query_id"), "left").select("id", "features", "_r2")
    return spatial.scanned_share(spatial.cell_distances(reach, cells, n_features=3, keep=["_r2"]),
                                 queries.select(F.col("id").alias("query_id")), train.count())


# Reference SQL: per-file brute-force 6-NN scores over the indexed feed.
KNN_TEST_FROM_TEXT_SQL = f"""WITH {INDEXED_VALID_CTES},
fset AS (
  SELECT file_name, line_id, id, label, features,
         id < floor((count(*) OVER (PARTITION BY file_name))::DOUBLE * 0.7::DOUBLE) AS is_train
  FROM idx_rows),
pairs AS (
  SELECT q.file_name, q.line_id AS query_id, t.id AS neighbor_id, t.label AS neighbor_label,
         {squared_distance_sql('q.features', 't.features')} AS d2
  FROM fset q JOIN fset t ON q.file_name = t.file_name AND NOT q.is_train AND t.is_train),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, query_id ORDER BY d2, neighbor_id) AS rank
                      FROM pairs) WHERE rank <= 6),
votes AS (SELECT file_name, query_id, neighbor_label, count(*) AS v FROM nb GROUP BY ALL),
pred AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, query_id ORDER BY v DESC, neighbor_label) AS rn
                        FROM votes) WHERE rn = 1),
scored AS (
  SELECT q.file_name, q.label, p.neighbor_label AS prediction
  FROM fset q LEFT JOIN pred p ON p.file_name = q.file_name AND p.query_id = q.line_id WHERE NOT q.is_train),
files AS (SELECT DISTINCT file_name FROM fset)
SELECT f.file_name, count(s.label)::BIGINT AS n_test,
       count(*) FILTER (WHERE s.prediction = s.label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE s.prediction = s.label))::DOUBLE / nullif(count(s.label), 0) AS accuracy
FROM files f LEFT JOIN scored s USING (file_name) GROUP BY f.file_name"""

# Reference SQL: the pruned per-file job must equal the brute-force one.
KNN_KDTREE_TEST_FROM_TEXT_SQL = KNN_TEST_FROM_TEXT_SQL
