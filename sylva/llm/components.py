"""Connected components of an undirected link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has integer columns ``a`` and ``b``.  Returns ``node, component``
    for every node that has a link.  Alternates large-star and small-star
    steps: each re-hangs neighbours on the smallest node in sight, so the
    number of links never grows and depth shrinks geometrically.  No group is
    gathered: every step is a grouped minimum and a join.
    """
    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = materialize(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = digest(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")))
        done = materialize(small.where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        after = digest(done)
        if after == before:
            break
        links, before = done, after
    return (done.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(done.select("b", "b").distinct()))
