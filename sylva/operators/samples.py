"""Build labeled samples (id, label, features) from the typed plots table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.layout import FEATURE_COLUMNS, feature_array
from sylva.session import task_count


def assemble_features(plots: DataFrame) -> DataFrame:
    """Separate the class from the attributes and pack the 54 attributes.

    One row per input row, repeated rows included.  A null attribute gives a
    null element in its place, so the vector always has 54 elements.
    """
    return plots.select(
        F.col("plot_id").cast("bigint").alias("id"),
        F.col("cover_type").cast("int").alias("label"),
        feature_array().alias("features"),
    )


def one_per_plot(rows: DataFrame, plots: DataFrame) -> DataFrame:
    """One of the rows of each plot_id; ``rows`` are rows of the table ``plots``.

    Nearly every plot comes once, so combining rows before the shuffle would only
    hold them all in memory.  They are dealt by plot_id first, to a number of
    tasks that grows with the table.
    """
    return rows.repartition(task_count(plots), "plot_id").dropDuplicates(["plot_id"])


def clean_plots(plots: DataFrame) -> DataFrame:
    """The samples table: one complete, labeled row per plot.

    Keeps rows whose 54 features and cover type are all present, then one
    row per plot_id (re-delivered rows are exact copies).  No other cleaning:
    sentinel values and flag rows that are not one-hot stay as delivered.
    The de-duplication runs on the raw integer columns before they are widened
    to a double vector, so the shuffled rows stay narrow.
    """
    complete = F.col("cover_type").isNotNull()
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    raw = one_per_plot(plots.where(complete).select(
        "plot_id", "cover_type", *FEATURE_COLUMNS, "site_id", "surveyed_at"), plots)
    return raw.select(
        F.col("plot_id").cast("bigint").alias("id"),
        F.col("cover_type").cast("int").alias("label"),
        feature_array().alias("features"),
        F.col("site_id").cast("bigint").alias("site_id"),
        F.col("surveyed_at"),
    )
