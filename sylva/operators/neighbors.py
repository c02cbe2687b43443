"""Exact k-nearest-neighbour joins by blocked tiles.

The work of an exact kNN join is queries x training rows.  Both sides are
hashed into blocks (within each group when the join has group keys); each
query row is replicated to every training block of its group and each
training row to every query block, and the pair of blocks meets in one
cogrouped task.  The task computes squared Euclidean distances with NumPy,
summing the squared differences one feature at a time in feature order (so
the doubles equal a plain SQL sum in that order), and keeps the k best
training rows per query.  A window over (group, query) then merges at most
k rows per training block, a bounded group.  Neither side passes through
the driver, and block sizes bound a task's memory whatever the data size
or the skew of a group.

Ties: a training row must be strictly closer to beat another; at equal
squared distance the smaller training id wins.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.ranking import majority_vote

# The tile kernel runs in Python workers: ship this module's functions by
# value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_BLOCK = 4096
TRAIN_BLOCK = 16384
CELLS_PER_CHUNK = 4_000_000


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def squared_distances(q: np.ndarray, t_by_feature: np.ndarray) -> np.ndarray:
    """(len(q), n_train) squared distances, summed in feature order."""
    d = np.zeros((q.shape[0], t_by_feature.shape[1]))
    diff = np.empty_like(d)
    for j in range(t_by_feature.shape[0]):
        np.subtract(q[:, j:j + 1], t_by_feature[j][None, :], out=diff)
        np.multiply(diff, diff, out=diff)
        np.add(d, diff, out=d)
    return d


def shortlist_top_k(q: np.ndarray, t: np.ndarray, t_by_feature: np.ndarray, t_norm: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact k nearest columns per query row, via a BLAS shortlist.

    |q|^2 + |t|^2 - 2 q.t (one matrix product) approximates every squared
    distance within a bound m that follows from the rounding error of
    length-d sums.  Every true top-k row has an approximate value within
    2m of the approximate k-th smallest, so only those candidates get the
    exact feature-order sum; the selection then equals ``local_top_k`` on
    the exact matrix, ties included.
    """
    n_rows, n_cols = q.shape[0], t.shape[0]
    kk = min(k, n_cols)
    if kk <= 0 or n_rows == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    d = q.shape[1]
    q_norm = np.einsum("ij,ij->i", q, q)
    approx = q_norm[:, None] + t_norm[None, :] - 2.0 * (q @ t.T)
    # Rounding bound of both sums, with a wide safety factor.
    scale = q_norm + t_norm.max() + 2.0 * np.sqrt(q_norm * t_norm.max())
    margin = 16.0 * (d + 4) * np.finfo(np.float64).eps * scale + 1e-300
    if kk < n_cols:
        kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
        rows, cols = np.nonzero(approx <= (kth + 2.0 * margin)[:, None])
    else:
        rows, cols = np.nonzero(np.ones_like(approx, dtype=bool))
    exact = np.zeros(len(rows))
    for j in range(d):
        diff = q[rows, j] - t_by_feature[j][cols]
        exact += diff * diff
    order = np.lexsort((cols, exact, rows))
    rows, cols, exact = rows[order], cols[order], exact[order]
    starts = np.searchsorted(rows, rows, side="left")
    keep = (np.arange(len(rows)) - starts) < kk
    return rows[keep], cols[keep], exact[keep]


def local_top_k(d: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of ``d``, the k smallest columns by (value, column index).

    Columns must be in ascending training-id order.  Returns (row, column,
    value) arrays sorted by row, then value, then column.
    """
    n_rows, n_cols = d.shape
    kk = min(k, n_cols)
    if kk <= 0 or n_rows == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    if kk < n_cols:
        kth = np.partition(d, kk - 1, axis=1)[:, kk - 1]
        rows, cols = np.nonzero(d <= kth[:, None])
    else:
        rows, cols = np.nonzero(np.ones_like(d, dtype=bool))
    vals = d[rows, cols]
    order = np.lexsort((cols, vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    starts = np.searchsorted(rows, rows, side="left")
    keep = (np.arange(len(rows)) - starts) < kk
    return rows[keep], cols[keep], vals[keep]


def _tile_function(k: int | None, keys: list[str], schema_cols: list[str]):
    """Kernel for one (group, query block, training block) tile.

    ``k`` None emits every pair (the distance table); otherwise the local
    top-k per query.
    """

    def run(queries: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        if len(queries) == 0 or len(train) == 0:
            return pd.DataFrame({c: [] for c in schema_cols})
        labelled = "_label" in schema_cols
        train = train.sort_values(["_tid", "_label"] if labelled else ["_tid"], kind="stable")
        t_ids = train["_tid"].to_numpy()
        t = _matrix(train["_tvec"])
        t_by_feature = np.ascontiguousarray(t.T)
        t_norm = np.einsum("ij,ij->i", t, t)
        q_ids = queries["_qid"].to_numpy()
        q = _matrix(queries["_qvec"])
        chunk = max(1, CELLS_PER_CHUNK // max(1, len(t_ids)))
        parts = []
        for s in range(0, len(q_ids), chunk):
            if k is None:
                d = squared_distances(q[s:s + chunk], t_by_feature)
                rows = np.repeat(np.arange(d.shape[0]), d.shape[1])
                cols = np.tile(np.arange(d.shape[1]), d.shape[0])
                vals = d.ravel()
            else:
                rows, cols, vals = shortlist_top_k(q[s:s + chunk], t, t_by_feature, t_norm, k)
            part = pd.DataFrame({"_qid": q_ids[s + rows], "_tid": t_ids[cols], "_d2": vals})
            if labelled:
                part["_label"] = train["_label"].to_numpy()[cols]
            parts.append(part)
        out = pd.concat(parts, ignore_index=True)
        for c in keys:
            out[c] = queries[c].iloc[0]
        return out[schema_cols]

    return run


def _blocks(n: int, block: int) -> int:
    return max(1, math.ceil(n / block))


def tiled_pairs(queries: DataFrame, train: DataFrame, k: int | None, keys: list[str],
                query_block: int, train_block: int) -> DataFrame:
    """Candidate rows (keys..., _qid, _tid, _d2) from every tile, with _label if ``train`` has it."""
    carried = [c for c in train.columns if c == "_label"]
    spark = queries.sparkSession
    if keys:
        qn = queries.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nq"))
        tn = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nt"))
        renamed = [F.col(c).alias(f"_key_{c}") for c in keys]
        sizes = (qn.join(tn, keys)
                 .select(*renamed,
                         F.greatest(F.lit(1), F.ceil(F.col("_nq") / query_block)).cast("int").alias("_A"),
                         F.greatest(F.lit(1), F.ceil(F.col("_nt") / train_block)).cast("int").alias("_B")))
        # One row per group; the join is planned at run time (broadcast when
        # the measured size is small).
        on = [F.col(c) == F.col(f"_key_{c}") for c in keys]
        q = queries.join(sizes, on).drop(*[f"_key_{c}" for c in keys])
        t = train.join(sizes, on).drop(*[f"_key_{c}" for c in keys])
    else:
        nq, nt = queries.count(), train.count()
        a, b = _blocks(nq, query_block), _blocks(nt, train_block)
        parallel = spark.sparkContext.defaultParallelism
        if a * b < parallel:
            a = max(a, min(_blocks(nq, 64), math.ceil(parallel / b)))
        q = queries.withColumn("_A", F.lit(a)).withColumn("_B", F.lit(b))
        t = train.withColumn("_A", F.lit(a)).withColumn("_B", F.lit(b))
    q = (q.withColumn("_qb", F.pmod(F.xxhash64("_qid"), F.col("_A")).cast("int"))
         .withColumn("_tb", F.explode(F.sequence(F.lit(0), F.col("_B") - 1)))
         .select(*keys, "_qb", "_tb", "_qid", "_qvec"))
    # The training side's group columns get their own names: both sides may
    # derive from one table, and distinct names keep the cogroup unambiguous.
    t = (t.withColumn("_tb", F.pmod(F.xxhash64("_tid"), F.col("_B")).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_A") - 1)))
         .select(*[F.col(c).alias(f"_t_{c}") for c in keys + ["_qb", "_tb"]], "_tid", "_tvec", *carried))
    key_types = {f.name: f.dataType.simpleString() for f in queries.schema.fields if f.name in keys}
    schema_cols = keys + ["_qid", "_tid", "_d2"] + carried
    schema = ", ".join([f"{c} {key_types[c]}" for c in keys] + ["_qid BIGINT", "_tid BIGINT", "_d2 DOUBLE"]
                       + [f"{c} INT" for c in carried])
    group = keys + ["_qb", "_tb"]
    return (q.groupBy(*group).cogroup(t.groupBy(*[f"_t_{c}" for c in group]))
            .applyInPandas(_tile_function(k, keys, schema_cols), schema))


def prepare_sides(queries: DataFrame, train: DataFrame, query_id: str, train_id: str, features: str,
                  keys: list[str], label: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Queries and training rows under the column names that ``tiled_pairs`` reads."""
    q = queries.select(*keys, F.col(query_id).cast("bigint").alias("_qid"),
                       F.col(features).alias("_qvec"))
    t = train.select(*keys, F.col(train_id).cast("bigint").alias("_tid"),
                     F.col(features).alias("_tvec"),
                     *[F.col(c).cast("int").alias("_label") for c in [label] if c])
    return q, t


def knn_join(queries: DataFrame, train: DataFrame, k: int = 6, keys: list[str] | None = None,
             query_id: str = "id", train_id: str = "id", features: str = "features",
             query_block: int = QUERY_BLOCK, train_block: int = TRAIN_BLOCK,
             label: str | None = None) -> DataFrame:
    """The k nearest training rows of each query (all of them if fewer).

    Returns keys..., query_id, neighbor_id, distance, rank (1..k), plus the
    exact squared distance ``distance2`` used for ordering.  ``label`` names
    a non-null class column of ``train`` to return as ``neighbor_label``, so
    training rows that share an id each keep their own class.
    """
    keys = list(keys or [])
    q, t = prepare_sides(queries, train, query_id, train_id, features, keys, label)
    carried = ["_label"] if label else []
    cand = tiled_pairs(q, t, k, keys, query_block, train_block)
    order = Window.partitionBy(*keys, "_qid").orderBy("_d2", "_tid", *carried)
    return (cand.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(*keys, F.col("_qid").alias("query_id"), F.col("_tid").alias("neighbor_id"),
                    F.sqrt("_d2").alias("distance"), F.col("rank").cast("int").alias("rank"),
                    F.col("_d2").alias("distance2"), *[F.col(c).alias("neighbor_label") for c in carried]))


def pair_distances(queries: DataFrame, train: DataFrame, keys: list[str] | None = None,
                   query_id: str = "id", train_id: str = "id", features: str = "features",
                   query_block: int = QUERY_BLOCK, train_block: int = TRAIN_BLOCK) -> DataFrame:
    """Euclidean distance of every (query, training row) pair of each group."""
    keys = list(keys or [])
    q, t = prepare_sides(queries, train, query_id, train_id, features, keys)
    return (tiled_pairs(q, t, None, keys, query_block, train_block)
            .select(*keys, F.col("_qid").alias("query_id"), F.col("_tid").alias("neighbor_id"),
                    F.sqrt("_d2").alias("distance")))


def vote(neighbours: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Majority ``neighbor_label`` of each query's neighbours; ties to the smallest label."""
    keys = list(keys or [])
    best = majority_vote(neighbours, [*keys, "query_id"], "neighbor_label")
    return best.select(*keys, "query_id", F.col("neighbor_label").alias("prediction"))
