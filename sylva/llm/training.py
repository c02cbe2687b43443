"""Bounded, class-balanced samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id") -> DataFrame:
    """``label, text`` of at most ``per_class`` labelled documents of either class.

    Rows are taken in the order of a hash of their id, so a fit can be repeated.
    Null labels are skipped; an id labelled twice counts once per document row.
    """
    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    chosen = [labels.where(F.col("label") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for y in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["_id"]))  # at most 2 * per_class rows
    return docs.join(picked, F.col(id_col) == F.col("_id")).select("label", "text")


def positive_share(labels: DataFrame, label_col: str) -> float:
    """Share of label 1 among all labelled rows, kept off 0 and 1."""
    row = labels.select(F.sum(F.col(label_col).cast("double")).alias("s"), F.count(label_col).alias("n")).first()
    return ((row.s or 0) + 1) / (row.n + 2)
