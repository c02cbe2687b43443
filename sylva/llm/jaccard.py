"""Exact Jaccard join of texts on sets of word shingles.

Jaccard distance is a metric, so the distances of two documents to a common
pivot bound their own distance.  Over a whole corpus nearly every document lies
at distance 1 from any pivot, which separates nothing; documents are therefore
first brought into regions where distances are small, and pivots divide those:

1. Documents with equal sets are one node.
2. A node's shingles are dealt by hash into slightly more parts than two sets
   within the threshold can have differing shingles.  Two such sets agree on at
   least one whole part; the nodes that agree on a part form a region.  Sizes
   are cut into windows, and nodes near a window's edge enter the next one too.
3. Each region's pivot is its smallest node.  Every member's exact distance to
   the pivot links it or places it on a shell around the pivot.
4. Members still in different components are compared, exactly, if the triangle
   inequality allows a link between their shells, the shingles that no other
   node has leave enough to share, and both deviate from the pivot in a common
   shingle.  Two members that differ from each other by no less than they differ
   from the pivot together would both be linked to it, so any other link shows
   in the deviations, and in their rarest ones first.  The links found so far
   spare all other pairs, so a group of copies costs a star and not a clique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.llm.components import connected_components
from sylva.llm.textblocks import U64, blocks, column_texts, mix, shingle_sets
from sylva.session import work_dir

#: Parts beyond the pigeonhole bound, as a share of it.  Linked sets agree on all that many and one more, which
#: tells them from sets that share a passage; parts empty on both sides can go unreported.
SPARE_SHARE = 1 / 6
WINDOW_RATIO = 1.5
#: Times that nodes with too few shared signatures for any link leave, which may leave others with too few.
PRUNINGS = 2


def _differing(size: int, percent: int) -> int:
    """Most shingles in just one of two linked sets of at most ``size`` shingles."""
    return 2 * size * (100 - percent) // (100 + percent)


def _windows(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of the size windows, from the smallest size that allows an unequal link."""
    low = next(n for n in range(1, 1000) if _differing(n, percent))
    out = [low]
    while len(out) < 3 or out[-1] <= largest:
        out.append(int(out[-1] * WINDOW_RATIO) + 1)
    return np.array(out, np.int64)


def _signatures(text: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, percent: int):
    """(text index, signature) of every part of every text, for its window and the next.

    Also returns how many signatures each text at least shares with a linked one.
    """
    bounds = _windows(int(sizes.max(initial=0)) * 2, percent)
    window = np.searchsorted(bounds, sizes, "right") - 1
    out_text, out_value, need = [], [], np.full(len(sizes), 1 << 30)
    for ahead in (0, 1):
        w = window + ahead
        inside = (w >= 0) & (sizes > 0)
        if ahead:
            inside &= 100 * sizes >= percent * bounds[np.maximum(w, 0)]
        upper = bounds[np.maximum(w, 0) + 1] - 1
        differing = 2 * upper * (100 - percent) // (100 + percent)
        spare = 2 + (differing * SPARE_SHARE).astype(np.int64)
        parts = np.where(inside, differing + 1 + spare, 0)
        base = np.cumsum(parts) - parts
        use = inside[text]
        key = base[text[use]] + ((shingle[use] >> U64(33)) % parts[text[use]].astype(U64)).astype(np.int64)
        value, total = mix(shingle[use] + U64(77)), int(parts.sum())
        low = np.bincount(key, (value & U64(0xFFFFFFFF)).astype(float), total).astype(U64)
        high = np.bincount(key, (value >> U64(32)).astype(float), total).astype(U64)
        filled = np.bincount(key, minlength=total) > 0
        owner = np.repeat(np.arange(len(sizes)), parts)
        empty = np.bincount(owner[~filled], minlength=len(sizes))
        report = filled | (empty > spare)[owner]
        # A linked set with fewer empty parts may not report those that both have.
        need = np.where(inside, np.minimum(need, 1 + spare - np.minimum(empty, spare)), need)
        part = (np.arange(total) - base[owner]).astype(U64)
        signature = mix(mix(low + (high << U64(32)) + part) + w[owner].astype(U64))
        out_text.append(owner[report])
        out_value.append(signature[report])
    return np.concatenate(out_text), np.concatenate(out_value), need


def _sign(percent: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(column_texts(batch.column("text"))):
                n = len(texts.offsets) - 1
                text, shingle = shingle_sets(texts, words)
                sizes = np.bincount(text, minlength=n)
                ends = np.cumsum(sizes)
                run1 = np.concatenate([[U64(0)], np.cumsum(mix(shingle + U64(5)))])
                run2 = np.concatenate([[U64(0)], np.cumsum(mix(shingle ^ U64(0x5555)))])
                owner, signature, need = _signatures(text, shingle, sizes, percent)
                order = np.argsort(owner, kind="stable")
                bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, n), pa.array(sizes),
                    pa.array((run1[ends] - run1[ends - sizes]).view(np.int64)),
                    pa.array((run2[ends] - run2[ends - sizes]).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                             pa.array(signature[order].view(np.int64))),
                    pa.array(need),
                ], ["id", "n_shingles", "set_a", "set_b", "signatures", "need"])
    return run


def _shingle_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for first, texts in blocks(column_texts(batch.column("text"))):
                text, shingle = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[first + text]), pa.array(shingle.view(np.int64))],
                                                 ["node", "shingle"])
    return run


def _column_sets(column, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the set of each row starts, and the shingles of all rows."""
    groups, values = [np.zeros(0, np.int64)], [np.zeros(0, U64)]
    for first, texts in blocks(column_texts(column)):
        text, shingle = shingle_sets(texts, words)
        groups.append(text + first)
        values.append(shingle)
    group = np.concatenate(groups)
    return np.searchsorted(group, np.arange(len(column) + 1)), np.concatenate(values)


def _overlaps(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                (ends_a, a), (ends_b, b) = (_column_sets(batch.column(c), words) for c in ("text_a", "text_b"))
                shared = [len(np.intersect1d(a[ends_a[i]:ends_a[i + 1]], b[ends_b[i]:ends_b[i + 1]], True))
                          for i in range(len(batch))]
                either = np.diff(ends_a) + np.diff(ends_b) - shared
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(either)],
                    ["a", "b", "shared", "either"])
    return run


def _deviations(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 32):
                batch = whole.slice(at, 32)
                (ends_a, a), (ends_b, b) = (_column_sets(batch.column(c), words) for c in ("text_a", "text_b"))
                apart = [np.setxor1d(a[ends_a[i]:ends_a[i + 1]], b[ends_b[i]:ends_b[i + 1]], True)
                         for i in range(len(batch))]
                row = np.repeat(np.arange(len(batch)), [len(x) for x in apart])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").take(pa.array(row)), batch.column("b").take(pa.array(row)),
                     pa.array(np.concatenate(apart).view(np.int64))], ["node", "pivot", "shingle"])
    return run


def _with_texts(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Node pairs ``a, b`` with both texts."""
    left = nodes.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")


def _compare(pairs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """Exact set overlap of node pairs ``a, b``."""
    return _with_texts(pairs, nodes).mapInArrow(_overlaps(words), "a long, b long, shared long, either long")


def _rarest_deviations(shells: DataFrame, nodes: DataFrame, words: int, percent: int, stored) -> DataFrame:
    """``node, pivot, shingle, place``: enough of the shingles that only one of node and pivot has, rarest first.

    A linked node differs in at most ``size * (100 - percent) / percent``
    shingles, so it shares one of the rarest that many and one more.
    """
    apart = stored(_with_texts(shells.selectExpr("node AS a", "pivot AS b"), nodes).mapInArrow(
        _deviations(words), "node long, pivot long, shingle long"), "deviations")
    holders = apart.groupBy("pivot", "shingle").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("node", "pivot").orderBy("holders", "shingle")
    return (apart.join(holders, ["pivot", "shingle"]).withColumn("place", F.row_number().over(rarest))
            .join(shells.select("node", "pivot", "size"), ["node", "pivot"])
            .where(f"holders > 1 AND place <= size * {100 - percent} div {percent} + 1")
            .select("node", "pivot", "shingle", "place"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document under links of Jaccard similarity of at least ``percent`` / 100.

    Returns ``id, n_shingles, component`` for each row, the component being the
    smallest id reachable by links, itself included.  Texts are lower-cased
    (A-Z) and cut into words at ASCII white space; a text with fewer than
    ``words`` words has one shingle; null, empty and blank texts have none and
    link with nothing.  Repeated rows give repeated result rows; a null id gets
    the smallest id of its class, or null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "jaccard")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    signed = stored(docs.mapInArrow(
        _sign(percent, words), "id long, n_shingles long, set_a long, set_b long, signatures array<long>, need long"),
        "signed")
    sets = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("node"))
    members = signed.select("id", "n_shingles", "set_a", "set_b").join(
        sets, ["set_a", "set_b", "n_shingles"], "left").select("id", "n_shingles", "node")

    def shared_cells(cells: DataFrame) -> DataFrame:
        """Cells with two nodes or more; dealt out once for both the pivots and the join with them."""
        cells = cells.select("cell", "node").repartition("cell")
        pivots = cells.groupBy("cell").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        return cells.join(pivots.where("pivot < last").select("cell", "pivot"), "cell").distinct()

    needs = signed.select(F.col("id").alias("node"), "need", "signatures").join(sets.select("node"), "node", "left_semi")
    regions = stored(shared_cells(needs.select("node", F.explode("signatures").alias("cell"))), "shared")
    for k in range(PRUNINGS):
        enough = (regions.groupBy("node").agg(F.count("*").alias("n"))
                  .join(signed.select(F.col("id").alias("node"), "need").distinct(), "node").where("n >= need"))
        regions = stored(shared_cells(regions.join(enough.select("node").distinct(), "node", "left_semi")), f"regions-{k}")
    nodes = stored(docs.withColumnRenamed("id", "node").join(regions.select("node").distinct(), "node", "left_semi")
                   .dropDuplicates(["node"]), "nodes")

    to_pivot = stored(_compare(regions.where("node <> pivot").select(
        F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), nodes, words), "to_pivot")
    linked = f"100 * shared >= {percent} * either"
    links = to_pivot.where(linked).select("a", "b")
    component = stored(connected_components(links), "component")

    # Shingles of no other node: they bound what a node can share with any.
    own = (nodes.select("node", "text").mapInArrow(_shingle_rows(words), "node long, shingle long")
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
           .groupBy("node").agg(F.count("*").alias("own")))
    common = stored(sets.join(own, "node").selectExpr("node", "n_shingles - own AS common"), "common")

    shells = (to_pivot.selectExpr("a AS node", "b AS pivot", "1 - shared / either AS distance", "either - shared AS gap")
              .join(component, "node", "left").join(common, "node", "left")
              .join(sets.select("node", F.col("n_shingles").alias("size")), "node")
              .select("pivot", "node", "distance", "gap", F.coalesce("component", "node").alias("component"), "size",
                      F.coalesce("common", "size").alias("common"))
              .where(f"100 * common >= {percent} * size"))
    open_regions = shells.groupBy("pivot").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("pivot")
    shells = stored(shells.join(open_regions, "pivot"), "shells")
    marked = stored(_rarest_deviations(shells, nodes, words, percent, stored).join(shells, ["node", "pivot"]), "marked")
    a, b = marked.alias("a"), marked.alias("b")
    reach = (100 - percent) / 100 + 1e-9
    # From a shared deviation on, both must have as many left as a link makes them share.
    room = f"{100 - percent} * (a.size + b.size)"
    rest = a.join(b, F.expr(f"""a.pivot = b.pivot AND a.shingle = b.shingle AND a.component < b.component
                                AND abs(a.distance - b.distance) <= {reach}
                                AND {100 + percent} * least(a.common, b.common) >= {percent} * (a.size + b.size)
                                AND {100 + percent} * (b.gap - a.gap + 2 * a.place - 2) <= {room}
                                AND {100 + percent} * (a.gap - b.gap + 2 * b.place - 2) <= {room}
                                """)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    more = stored(_compare(rest, nodes, words), "rest").where(linked).select("a", "b")
    component = connected_components(component.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                     .union(more))
    return (members.join(component, "node", "left")
            .select("id", "n_shingles", F.coalesce("component", "node", "id").alias("component")))
