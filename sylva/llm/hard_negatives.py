"""Hard negatives: rows of other classes that score almost as high as an anchor's positives.

Scores are inner products.  One more component gives all rows the same length,
which turns a score into a distance: the higher the score, the nearer the row.
A tree of split points deals every row to its nearest point, level by level, and
each point keeps the range of its distances to the rows of every sibling.  A
wanted range of scores is an annulus around the anchor; a subtree whose range
around any split point cannot meet the annulus is left out, and the leaves that
remain are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.session import work_dir

#: Rows, chosen by a hash of the id, that the split points are taken from: about so many.
SAMPLE_ROWS = 4096
#: Split points of a node, levels of nodes, and sampled rows that are not split further.
FANOUT, LEVELS, LEAF_SAMPLE = 8, 3, 64
#: Rows and anchors that meet in one task, and scores held at once.
BLOCK_ROWS, BLOCK_ANCHORS, SCORES = 1 << 13, 1 << 12, 1 << 21
#: Rounding of distances, as a share of the longest row.
SLACK = 1e-6


class Node(NamedTuple):
    """Split points with their subtrees: a child k >= 0 is a node, another one the leaf ~k."""

    points: np.ndarray
    children: list[int]


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component that makes them all ``longest`` long."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def _split_points(rows: np.ndarray) -> np.ndarray:
    """Rows far from one another: each is the farthest from those before it."""
    chosen, nearest = [0], _distances(rows, rows[:1])[:, 0]
    while len(chosen) < FANOUT and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def grow_tree(sample: np.ndarray) -> list[Node]:
    """Nodes over a sample of lifted rows, the root first."""
    nodes, n_leaves, open_ = [], 0, [(sample, 1, None)]
    for rows, level, parent in open_:
        if parent is not None and (level > LEVELS or len(rows) <= LEAF_SAMPLE):
            child, n_leaves = ~n_leaves, n_leaves + 1
        else:
            child, points = len(nodes), _split_points(rows)
            nodes.append(Node(points, []))
            nearest = _distances(rows, points).argmin(1)
            open_ += [(rows[nearest == k], level + 1, child) for k in range(len(points))]
        if parent is not None:
            nodes[parent].children.append(child)
    return nodes


def _descend(nodes: list[Node], rows: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Leaf of every row, and by node the least and greatest distance of each point to each child's rows."""
    leaf, ranges = np.full(len(rows), -1), {}
    at = {0: np.arange(len(rows))}
    for k, node in enumerate(nodes):
        own = at.pop(k, np.zeros(0, np.int64))
        distance = _distances(rows[own], node.points)
        nearest = distance.argmin(1) if len(own) else own
        low, high = (np.full((len(node.points),) * 2, x) for x in (np.inf, -np.inf))
        for c, child in enumerate(node.children):
            inside = nearest == c
            if inside.any():
                low[:, c], high[:, c] = distance[inside].min(0), distance[inside].max(0)
            if child >= 0:
                at[child] = own[inside]
            else:
                leaf[own[inside]] = ~child
        ranges[k] = low, high
    return leaf, ranges


def _leaves_in_reach(nodes: list[Node], ranges: dict, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray,
                     slack: float) -> np.ndarray:
    """(anchors, leaves): whether a leaf can hold a row in one of an anchor's annuli.

    ``inner`` and ``outer`` have a column per annulus.  A row in child c lies between
    ``low - d`` or ``d - high`` and ``d + high`` of an anchor that is d from a split point.
    """
    n_leaves = -min(c for node in nodes for c in node.children)
    reached = np.zeros((len(anchors), n_leaves), bool)
    meets = {0: np.ones(inner.shape, bool)}
    for k, node in enumerate(nodes):
        distance = _distances(anchors, node.points)[:, :, None]
        low, high = ranges[k]
        least = np.maximum(low - distance, distance - high).max(1)
        most = (distance + high).min(1)
        for c, child in enumerate(node.children):
            hit = meets[k] & (least[:, c, None] <= outer + slack) & (most[:, c, None] >= inner - slack)
            if child >= 0:
                meets[child] = hit
            else:
                reached[:, ~child] = hit.any(1)
    return reached


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the k highest finite scores of each row; ties go to the smaller id."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, col = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    else:
        row, col = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], col[keep]


def _stacked(column: pd.Series, width: int, fill: float = 0.0) -> np.ndarray:
    """Lists as the rows of a matrix; what they lack is filled up."""
    out = np.full((len(column), width), fill)
    for row, values in zip(out, column):
        row[:len(values)] = values
    return out


class Index(NamedTuple):
    """All rows with their leaf and block, and what a search needs to know of the tree."""

    rows: DataFrame
    nodes: list[Node]
    ranges: dict
    longest: float
    width: int
    blocks: list[list[int]]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _blocks_of_leaves(sizes: list[int]) -> list[list[int]]:
    """Blocks of at most ``BLOCK_ROWS`` rows: small leaves share one, a large one has several."""
    blocks, at, room = [], 0, BLOCK_ROWS
    for size in sizes:
        if size > room:
            at, room = at + (room < BLOCK_ROWS), BLOCK_ROWS
        n = max(1, -(-size // BLOCK_ROWS))
        blocks.append(list(range(at, at + n)))
        at, room = (at, room - size) if n == 1 else (at + n, BLOCK_ROWS)
    return blocks


def build_index(rows: DataFrame) -> Index | None:
    """Deal ``id, label, vector, anchor`` to the leaves of a tree; None without rows.

    The split points come from a bounded sample, the ranges from all rows.
    """
    facts = rows.select(F.max(F.size("vector")), F.count("*"), F.max(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()
    width, n, longest = facts[0], facts[1], (facts[2] or 0.0) ** 0.5
    if not n:
        return None
    share = int(min(1.0, SAMPLE_ROWS / n) * 2**20)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(2**20)) <= share).select("id", "vector").toPandas()
    nodes = grow_tree(_lifted(_stacked(sample.sort_values("id").vector, width), longest))

    def with_leaf(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaf, _ = _descend(nodes, _lifted(_stacked(frame.vector, width), longest))
            yield frame.assign(leaf=leaf)

    def spans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            _, ranges = _descend(nodes, _lifted(_stacked(frame.vector, width), longest))
            for k, (low, high) in ranges.items():
                point, child = np.nonzero(high >= low)
                yield pd.DataFrame({"node": k, "point": point, "child": child,
                                    "low": low[point, child], "high": high[point, child]})

    rows = _stored(rows.mapInPandas(with_leaf, "id long, label int, vector array<double>, anchor boolean, leaf int"),
                   "leaves")
    ranges = {k: tuple(np.full((len(node.points),) * 2, x) for x in (np.inf, -np.inf)) for k, node in enumerate(nodes)}
    for r in rows.select("vector").mapInPandas(spans, "node int, point int, child int, low double, high double").groupBy(
            "node", "point", "child").agg(F.min("low"), F.max("high")).collect():  # bounded by the tree's size
        ranges[r.node][0][r.point, r.child], ranges[r.node][1][r.point, r.child] = r[3], r[4]
    count = dict(rows.groupBy("leaf").count().collect())
    blocks = _blocks_of_leaves([count.get(k, 0) for k in range(-min(c for node in nodes for c in node.children))])
    own = F.get(F.lit(blocks), F.col("leaf"))
    return Index(rows.withColumn("block", F.get(own, F.pmod(F.xxhash64("id"), F.size(own)).cast("int"))),
                 nodes, ranges, longest, width, blocks)


def search(index: Index, anchors: DataFrame, k: int, same_label: bool, home: bool = False) -> DataFrame:
    """``anchor, place, id, score``: the k best rows in each of an anchor's ranges of scores.

    ``anchors`` has ``id, label, vector, leaf`` and the bounds ``low, high``, two lists
    of hundredfold scores.  Rows have the anchor's label or another one, and are never
    the anchor itself.  With ``home`` only the anchor's own leaf is searched.
    """
    width, blocks = index.width, index.blocks
    nodes, ranges, longest = index.nodes, index.ranges, index.longest
    n_anchors, n_bounds = anchors.select(F.count("*"), F.max(F.size("low"))).first()
    n_bounds, batches = n_bounds or 0, max(1, -(-n_anchors // BLOCK_ANCHORS))

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = _stacked(frame.vector, width)
            squares = (vectors**2).sum(1)[:, None] + longest**2
            inner, outer = (np.sqrt(np.maximum(squares - bound / 50, 0)) for bound in (
                _stacked(frame.high, n_bounds, -np.inf), _stacked(frame.low, n_bounds, np.inf)))
            reached = _leaves_in_reach(nodes, ranges, np.column_stack([vectors, np.zeros(len(vectors))]),
                                       inner, outer, SLACK * longest)
            if home:
                reached &= np.arange(reached.shape[1]) == frame.leaf.to_numpy()[:, None]
            row, leaf = np.nonzero(reached)
            stops = pd.DataFrame({"row": row, "leaf": leaf, "block": [blocks[x] for x in leaf]}).explode("block")
            stops = stops.groupby(["row", "block"]).leaf.agg(list).reset_index()
            yield frame.drop(columns="leaf").iloc[stops.row.to_numpy(int)].assign(
                leaves=stops.leaf.to_numpy(), block=stops.block.to_numpy(int))

    def best_of_block(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        vectors, bounds = _stacked(anchors.vector, width), [
            _stacked(anchors.low, n_bounds, np.inf), _stacked(anchors.high, n_bounds, -np.inf)]
        ids, labels = anchors.id.to_numpy(), anchors.label.to_numpy()
        visitor = np.repeat(np.arange(len(anchors)), anchors.leaves.map(len).to_numpy(int))
        visited = np.concatenate([*anchors.leaves, []])
        for leaf, part in rows.groupby("leaf"):
            here, part_vectors = visitor[visited == leaf], _stacked(part.vector, width).T
            part_ids, part_labels = part.id.to_numpy(), part.label.to_numpy()
            step = max(1, SCORES // len(part))
            for some in (here[i:i + step] for i in range(0, len(here), step)):
                scores = 100 * (vectors[some] @ part_vectors)
                fit = ((labels[some, None] == part_labels) == same_label) & (ids[some, None] != part_ids)
                for place, (low, high) in enumerate(zip(*(b[some].T[:, :, None] for b in bounds))):
                    row, col = _best(np.where(fit & (scores >= low) & (scores <= high), scores, -np.inf), part_ids, k)
                    found.append((ids[some[row]], np.full(len(row), place), part_ids[col], scores[row, col] / 100))
        out = pd.DataFrame(dict(zip(["anchor", "place", "id", "score"], map(np.concatenate, zip(*found)))))
        out = out.sort_values(["anchor", "place", "score", "id"], ascending=[True, True, False, True])
        return out.groupby(["anchor", "place"]).head(k)

    stops = anchors.select("id", "label", "vector", "leaf", "low", "high").mapInPandas(
        visits, "id long, label int, vector array<double>, low array<double>, high array<double>, "
                "leaves array<int>, block int").withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)))
    rows = index.rows.select("id", "label", "vector", "leaf", "block",
                             F.explode(F.expr(f"sequence(0L, {batches - 1}L)")).alias("batch"))
    found = stops.groupBy("block", "batch").cogroup(rows.groupBy("block", "batch")).applyInPandas(
        best_of_block, "anchor long, place int, id long, score double")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                        low: float = 50, high: float = 95) -> DataFrame:
    """The negatives that score ``low`` to ``high`` percent of each positive of each anchor.

    ``anchors`` marks the anchors among the rows.  Components are rounded down to
    1/``scale`` and counted in that unit, so scores are whole numbers.  An anchor's
    positives are its best other rows of the same label; per positive the best
    rows of other labels within the range return, ties going to the smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows without id, label or vector, or with a null or non-finite component, take no
    part.  Shorter vectors count as filled up with zeros.  Of rows that repeat an
    id the least one counts.  Positives without a negative in range have no row.
    """
    spark = vectors.sparkSession
    unit = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    least = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).groupBy(
        F.col(id_col).cast("long").alias("id")).agg(F.min(F.struct(
            F.col(label_col).cast("int").alias("label"), unit.alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("anchor"))).alias("row"))
    index = build_index(_stored(least.select("id", "row.*"), "vectors"))
    if index is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score double, negative_score double")

    # The best rows of its own leaf tell how well an anchor's positives score at least.
    own = index.rows.where("anchor").select("id", "label", "vector", "leaf")
    all_scores = own.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = _stored(search(index, all_scores, positives, True, home=True), "near").where(F.col("rank") == positives)
    bounded = all_scores.join(near.select(F.col("anchor").alias("id"), "score"), "id", "left").withColumn(
        "low", F.array(F.coalesce(100 * F.col("score"), F.lit(float("-inf")))))
    chosen = _stored(search(index, bounded, positives, True).selectExpr(
        "anchor", "rank - 1 AS place", "id AS positive_id", "score AS positive_score"), "positives")

    ranges = chosen.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        "place", (low * F.col("positive_score")).alias("low"), (high * F.col("positive_score")).alias("high")))).alias("r"))
    windows = own.join(ranges.select("id", F.col("r.low").alias("low"), F.col("r.high").alias("high")), "id")
    found = search(index, windows, negatives, False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return found.join(chosen, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
