"""Spatial cells (repeated lower-median splits) and exact pruned kNN.

Cells are built level by level as DataFrame steps: at level L each cell is
split on the first feature f, trying L mod d and then the following ones,
whose lower median m within the cell is below the cell's maximum; rows with
x_f <= m go to cell 2c, the rest to 2c + 1.  A cell where no feature
qualifies keeps its id and stops splitting.  Medians come from partially
aggregated value counts.  The few splits of a level are kept, and the rows are
stored once, after the last level.

The pruned search is exact: for each query, the far-corner distance of any
cell holding at least k rows bounds the true k-th distance from above, and
a cell's box distance is a lower bound for every row in it (both also in
floating point, because rounding is monotonic), so skipping cells whose box
distance exceeds that radius never loses a neighbour, ties included.
Where the given cells are large, finer ones give each query a radius near
the true one, and few cells are then searched.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.hashing import unit_draw
from sylva.functions.layout import N_FEATURES
from sylva.operators.neighbors import QUERY_BLOCK, TRAIN_BLOCK, prepare_sides, tiled_pairs, knn_join
from sylva.operators.ranking import kth_smallest, top_k_per_group
from sylva.session import materialize, store

# The split kernel runs in Python workers: ship it by value so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Levels of cells learned from one sample, and rows of a cell that the sample holds.
SAMPLE_LEVELS, SAMPLE_ROWS = 10, 1 << 15
#: Training rows of a cell that is small enough to bound a query's radius well.
SEARCH_ROWS = 1 << 11


def lower_median(rows: DataFrame, value: Column, by: list[str] | None = None) -> DataFrame:
    """The ((n + 1) div 2)-th smallest ``value`` per group, as ``median``."""
    by = list(by or [])
    vals = rows.select(*by, value.alias("value"))
    return kth_smallest(vals, by, "value").withColumnRenamed("value", "median")


def median_split(rows: DataFrame, feature: int = 0, by: list[str] | None = None,
                 features: str = "features") -> DataFrame:
    """Rows with side = 0 when x_feature <= the group's lower median, else 1."""
    by = list(by or [])
    x = F.col(features).getItem(feature)
    med = lower_median(rows, x, by)
    if by:
        joined = rows.join(med, by, "left")
        m = F.col("median")
    else:
        first = med.collect()
        m = F.lit(first[0]["median"] if first else None).cast("double")
        joined = rows
    return joined.withColumn("side", F.when(x <= m, 0).otherwise(1).cast("int")).drop("median")


def _split_choice(active: DataFrame, by: list[str], level: int, n_features: int,
                  features: str) -> DataFrame:
    """Per cell: the feature to split on and its lower median (no row if none).

    Features are tried in cyclic order from ``level mod d``, one pass per
    feature over the cells still without a split, so a level usually reads
    one feature rather than all d.
    """
    keys = by + ["cell_id"]
    pending = active.select(*keys, features)
    found = None
    for offset in range(n_features):
        f = (level + offset) % n_features
        vals = pending.select(*keys, F.get(F.col(features), F.lit(f)).alias("value"))
        med = kth_smallest(vals, keys, "value").withColumnRenamed("value", "_m")
        stats = med.join(vals.groupBy(*keys).agg(F.max("value").alias("_max")), keys)
        stats = materialize(stats.select(*keys, F.lit(f).alias("_f"), "_m",
                                         (F.col("_m") < F.col("_max")).alias("_ok")))
        ok = stats.where("_ok").select(*keys, "_f", "_m")
        found = ok if found is None else found.unionByName(ok)
        # Cells whose median equals their maximum try the next feature.
        blocked = stats.where(~F.col("_ok")).select(*keys)
        if blocked.isEmpty():
            break
        pending = pending.join(blocked, keys, "left_semi")
    return found


def assign_cells(rows: DataFrame, depth: int = 5, by: list[str] | None = None,
                 features: str = "features", n_features: int = N_FEATURES) -> DataFrame:
    """``rows`` with ``cell_id`` after ``depth`` levels of lower-median splits."""
    by = list(by or [])
    keys = by + ["cell_id"]
    cur = rows.withColumn("cell_id", F.lit(1).cast("bigint")).withColumn("_final", F.lit(False))
    for level in range(depth):
        choice = materialize(_split_choice(cur.where(~F.col("_final")), by, level, n_features, features))
        x = F.get(F.col(features), F.col("_f"))
        cur = (cur.join(choice if by else F.broadcast(choice), keys, "left")
               .withColumn("_final", F.col("_final") | F.col("_f").isNull())
               .withColumn("cell_id", F.when(
                   F.col("_f").isNotNull(),
                   F.col("cell_id") * 2 + F.when(x > F.col("_m"), 1).otherwise(0)
               ).otherwise(F.col("cell_id")).cast("bigint"))
               .drop("_f", "_m"))
        if by:  # splits of many groups may be too large to broadcast at each level
            cur = materialize(cur)
    return cur.drop("_final") if by else store(cur.drop("_final"), "cell_rows")


def _sample_splits(level: int, levels: int, n_features: int):
    """Kernel: splits of one cell's sampled rows, as a heap of features and thresholds."""
    def run(sample: pd.DataFrame) -> pd.DataFrame:
        rows = np.array(sample["features"].tolist(), float)
        members, feature, threshold = {1: np.arange(len(rows))}, [-1] * 2**levels, [0.0] * 2**levels
        for node in range(1, 2**levels):
            own = members.pop(node, np.zeros(0, int))
            for offset in range(n_features if len(own) > 1 else 0):
                f = (level + node.bit_length() - 1 + offset) % n_features
                x = rows[own, f]
                median = np.partition(x, (len(x) - 1) // 2)[(len(x) - 1) // 2]
                if median < x.max():
                    feature[node], threshold[node] = f, median
                    members[2 * node], members[2 * node + 1] = own[x <= median], own[x > median]
                    break
        return pd.DataFrame({"cell_id": sample["cell_id"][:1], "_f": [feature], "_m": [threshold]})

    return run


def approximate_cells(rows: DataFrame, depth: int, features: str = "features", n_features: int = N_FEATURES,
                      sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``rows`` with ``cell_id`` after ``depth`` levels of splits at medians of a sample.

    Only rows with ``learns`` true take part in the samples; all are dealt to cells.
    Up to ``SAMPLE_LEVELS`` levels are learned at once, from about ``sample_rows`` rows
    of each cell and never more than twice as many, and applied to every row in one
    projection.  2^40 rows thus take four passes, and a table of 100,000 rows takes one.
    """
    n = rows.where("learns").count()
    cur = rows.withColumn("cell_id", F.lit(1).cast("bigint"))
    for level in range(0, depth, SAMPLE_LEVELS):
        levels = min(SAMPLE_LEVELS, depth - level)
        share = min(1.0, sample_rows * 2**level / max(n, 1))
        drawn = cur.where("learns").select("cell_id", F.col(features).alias("features"), unit_draw("id", level).alias("_u"))
        sample = top_k_per_group(drawn.where(F.col("_u") < share), ["cell_id"], [F.col("_u")], 2 * sample_rows)
        splits = materialize(sample.select("cell_id", "features").groupBy("cell_id").applyInPandas(
            _sample_splits(level, levels, n_features), "cell_id BIGINT, _f ARRAY<INT>, _m ARRAY<DOUBLE>"))
        walk = f"""aggregate(sequence(1, {levels}), struct(1 AS node, cell_id AS cell), (at, _) ->
            if(coalesce(get(_f, at.node), -1) < 0, at, named_struct(
                'node', 2 * at.node + if(get({features}, get(_f, at.node)) > get(_m, at.node), 1, 0),
                'cell', 2 * at.cell + if(get({features}, get(_f, at.node)) > get(_m, at.node), 1, 0)))).cell"""
        cur = cur.join(F.broadcast(splits), "cell_id", "left").withColumn("cell_id", F.expr(walk)).drop("_f", "_m")
    return store(cur, "sampled_cells")


def cell_boxes(assigned: DataFrame, by: list[str] | None = None, features: str = "features",
               n_features: int = N_FEATURES) -> DataFrame:
    """Per cell: n rows and the box lo, hi (per-feature min and max)."""
    by = list(by or [])
    vec = F.col(features)
    return assigned.groupBy(*by, "cell_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(vec.getItem(j)) for j in range(n_features)]).alias("lo"),
        F.array(*[F.max(vec.getItem(j)) for j in range(n_features)]).alias("hi"),
    )


def box_distance2(x: Column, lo, hi, n_features: int = N_FEATURES, x_hi: Column | None = None) -> Column:
    """sum_j max(lo_j - x_j, x_j - hi_j, 0)^2, summed in feature order.

    ``lo`` and ``hi`` are array columns, or lists of numbers for a box known
    on the driver.  With ``x_hi``, the distance is that of the box from ``x`` to
    ``x_hi``, which no point of it undercuts.
    """
    def bound(b, j: int) -> Column:
        return F.lit(float(b[j])) if isinstance(b, (list, tuple)) else b.getItem(j)

    total = F.lit(0.0)
    for j in range(n_features):
        xj = x.getItem(j)
        top = xj if x_hi is None else x_hi.getItem(j)
        g = F.greatest(bound(lo, j) - top, xj - bound(hi, j), F.lit(0.0))
        total = total + g * g
    return total


def far_distance2(x: Column, lo: Column, hi: Column, n_features: int = N_FEATURES) -> Column:
    """sum_j max(|x_j - lo_j|, |x_j - hi_j|)^2: no row of the box is farther.

    Rounding is monotonic, so this bounds the computed squared distance of
    every row in the box from above, as ``box_distance2`` bounds it below.
    """
    total = F.lit(0.0)
    for j in range(n_features):
        xj = x.getItem(j)
        g = F.greatest(F.abs(xj - lo.getItem(j)), F.abs(xj - hi.getItem(j)))
        total = total + g * g
    return total


def cell_distances(queries: DataFrame, cells: DataFrame, by: list[str] | None = None,
                   query_id: str = "id", features: str = "features",
                   n_features: int = N_FEATURES, keep: list[str] | None = None) -> DataFrame:
    """by..., query_id, cell_id, n, distance2 and distance for each (query, cell), and the query's columns ``keep``."""
    by, keep = list(by or []), list(keep or [])
    q = queries.select(*by, *keep, F.col(query_id).alias("query_id"), F.col(features).alias("_x"))
    if by:
        pairs = q.join(cells, by)
        d2 = box_distance2(F.col("_x"), F.col("lo"), F.col("hi"), n_features)
        far = far_distance2(F.col("_x"), F.col("lo"), F.col("hi"), n_features)
        return pairs.select(*by, *keep, "query_id", "cell_id", "n", d2.alias("distance2"),
                            F.sqrt(d2).alias("distance"), far.alias("far2"))
    # Without groups there is one cell table of at most 2^depth rows: each
    # query expands to the cell ids and meets the broadcast cells on cell_id.
    ids = [r["cell_id"] for r in cells.select("cell_id").collect()]
    if not ids:
        ids_col = F.array().cast("array<bigint>")
    else:
        ids_col = F.array(*[F.lit(int(i)).cast("bigint") for i in ids])
    pairs = q.withColumn("cell_id", F.explode(ids_col)).join(F.broadcast(cells), "cell_id")
    d2 = box_distance2(F.col("_x"), F.col("lo"), F.col("hi"), n_features)
    far = far_distance2(F.col("_x"), F.col("lo"), F.col("hi"), n_features)
    return pairs.select(*keep, "query_id", "cell_id", "n", d2.alias("distance2"),
                        F.sqrt(d2).alias("distance"), far.alias("far2"))


def _search_finer_cells(queries: DataFrame, train: DataFrame, k: int, depth: int, n_features: int) -> DataFrame:
    """``_qid, _tid, _d2`` (and ``_label``) of rows that include the k nearest of each query.

    Queries and training rows are dealt to 2^depth cells.  The k-th nearest row of a
    query's own cell bounds its radius; of the other cells, only those whose box is
    within it are searched.  Cells that no query of a cell can reach are left out first,
    so a query is compared with the boxes around its cell only.
    """
    carried = [c for c in train.columns if c == "_label"]
    rows = queries.select(F.col("_qid").alias("id"), F.col("_qvec").alias("features"), F.lit(False).alias("learns"),
                          *[F.lit(None).cast("int").alias(c) for c in carried]).unionByName(
        train.select(F.col("_tid").alias("id"), F.col("_tvec").alias("features"), F.lit(True).alias("learns"), *carried))
    rows = approximate_cells(rows, depth, n_features=n_features)
    q = rows.where("NOT learns").select("cell_id", F.col("id").alias("_qid"), F.col("features").alias("_qvec"))
    t = rows.where("learns").select("cell_id", F.col("id").alias("_tid"), F.col("features").alias("_tvec"), *carried)
    near = store(tiled_pairs(q, t, k, ["cell_id"], QUERY_BLOCK, TRAIN_BLOCK), "own_cell_neighbours")

    kth = F.get(F.array_sort(F.collect_list("_d2")), k - 1)
    radius = near.groupBy("_qid").agg(kth.alias("_r2"))
    reach = store(q.join(radius, "_qid", "left").withColumn("_r2", F.coalesce("_r2", F.lit(math.inf))), "query_reach")
    corners = [F.array(*[end(F.col("_qvec").getItem(j)) for j in range(n_features)]) for end in (F.min, F.max)]
    groups = reach.groupBy("cell_id").agg(corners[0].alias("_from"), corners[1].alias("_to"), F.max("_r2").alias("_most"))
    boxes = store(cell_boxes(t, features="_tvec", n_features=n_features).select(
        F.col("cell_id").alias("_other"), "lo", "hi"), "finer_cells")
    around = groups.join(F.broadcast(boxes), (F.col("_other") != F.col("cell_id")) & (
        box_distance2(F.col("_from"), F.col("lo"), F.col("hi"), n_features, F.col("_to")) <= F.col("_most")))
    others = reach.join(around.select("cell_id", "_other", "lo", "hi"), "cell_id").where(
        box_distance2(F.col("_qvec"), F.col("lo"), F.col("hi"), n_features) <= F.col("_r2")).select(
        F.col("_other").alias("cell_id"), "_qid", "_qvec")
    far = tiled_pairs(store(others, "queries_of_other_cells"), t, k, ["cell_id"], QUERY_BLOCK, TRAIN_BLOCK)
    return near.unionByName(far).drop("cell_id")


def knn_join_pruned(queries: DataFrame, assigned: DataFrame, cells: DataFrame, k: int = 6,
                    by: list[str] | None = None, query_id: str = "id", train_id: str = "id",
                    features: str = "features", n_features: int = N_FEATURES,
                    label: str | None = None, block_rows: int = TRAIN_BLOCK) -> DataFrame:
    """Exact k nearest rows searched through cells; equals ``knn_join``.

    ``assigned`` holds the training rows with their cell_id, ``cells`` the
    boxes.  For each query, a cell with at least k rows has all of them
    within its far-corner distance, so the smallest such distance bounds
    the k-th neighbour's; only cells whose box distance is within that
    bound (``<=``, so ties are kept) can hold a neighbour.  Neighbouring
    cells are packed into blocks of about ``block_rows`` training rows, and
    a query is sent to the blocks that hold a cell it needs: where boxes are
    wide and nothing can be skipped, the work is that of the plain scan.
    Without groups, cells of more than ``SEARCH_ROWS`` rows on average are too
    large to bound a query well; the search then divides the rows further.
    Returns by..., query_id, neighbor_id, distance, rank, the exact squared
    distance and, given ``label``, neighbor_label.
    """
    by, carried = list(by or []), ["neighbor_label"] if label else []
    order = Window.partitionBy(*by, "query_id").orderBy("distance2", "neighbor_id", *carried)
    n_rows, n_cells = (0, 0) if by else cells.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if n_rows > n_cells * SEARCH_ROWS:
        depth = math.ceil(math.log2(n_rows / SEARCH_ROWS))
        found = _search_finer_cells(*prepare_sides(queries, assigned, query_id, train_id, features, [], label), k, depth, n_features)
        named = found.withColumnsRenamed({"_qid": "query_id", "_tid": "neighbor_id", "_d2": "distance2", "_label": "neighbor_label"})
        return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "neighbor_id", F.sqrt("distance2").alias("distance"), F.col("rank").cast("int"),
                        "distance2", *carried))
    before = Window.partitionBy(*by).orderBy("cell_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cells.select(*by, "cell_id", F.floor(
        F.coalesce(F.sum("n").over(before), F.lit(0)) / block_rows).alias("_block"))
    # Read by the bound and by the candidates: store once.
    cd = materialize(cell_distances(queries, cells, by, query_id, features, n_features))
    bound = cd.groupBy(*by, "query_id").agg(
        F.min(F.when(F.col("n") >= k, F.col("far2"))).alias("_r2"))
    needed = (cd.join(bound, by + ["query_id"])
              .where(F.col("_r2").isNull() | (F.col("distance2") <= F.col("_r2")))
              .join(blocks, by + ["cell_id"]).select(*by, "query_id", "_block").distinct())
    q = queries.select(*by, F.col(query_id).alias("query_id"), F.col(features).alias("features"))
    train = (assigned.join(blocks, by + ["cell_id"])
             .select(*by, "_block", F.col(train_id).alias("id"), F.col(features).alias("features"),
                     *[F.col(c).alias("label") for c in [label] if c]))
    per_block = knn_join(q.join(needed, by + ["query_id"]), train, k, keys=by + ["_block"],
                         query_id="query_id", label="label" if label else None)
    return (per_block.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*by, "query_id", "neighbor_id", "distance", F.col("rank").cast("int"), "distance2", *carried))


def scanned_share(distances: DataFrame, queries: DataFrame, n_rows: int) -> DataFrame:
    """How many cells and rows each query scans: query_id, cells_scanned, rows_scanned, share.

    ``distances`` are those of ``cell_distances`` with ``_r2``, the query's squared distance
    within which cells are scanned; a query without one scans all.  The rows of a query lie
    together, so they are summed before any shuffle.
    ``n_rows`` is the number of rows in all cells; without any the share is null.
    """
    scanned = distances.where(F.col("_r2").isNull() | (F.col("distance2") <= F.col("_r2")))
    sums = scanned.groupBy("query_id").agg(F.count(F.lit(1)).alias("cells"), F.sum("n").alias("rows"))
    return queries.join(sums, "query_id", "left").select(
        "query_id", F.coalesce("cells", F.lit(0)).cast("int").alias("cells_scanned"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_scanned"),
        (F.coalesce("rows", F.lit(0)) / F.lit(n_rows or None).cast("bigint")).alias("share"))
