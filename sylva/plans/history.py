"""Plots without gaps, and the dated history of every plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.layout import FEATURE_COLUMNS, MEASURES, feature_array
from sylva.operators.mending import mend_measures
from sylva.operators.samples import one_per_plot
from sylva.plans.arrivals import ARRIVALS_CTES
from sylva.plans.common import store
from sylva.plans.sqltext import FEATURE_LIST
from sylva.plans.upkeep import usable_arrivals
from sylva.session import read_table

#: Elevation of plots where none was measured.
NO_ELEVATION = -9999


def mend_plots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plot with its missing terrain measures replaced by typical ones of its site; stored."""
    table = read_table(spark, data_dir, "plots")
    plots = one_per_plot(table.select("plot_id", "site_id", "cover_type", *FEATURE_COLUMNS), table)
    known = F.when(F.col("elevation") != NO_ELEVATION, F.col("elevation"))
    mended = mend_measures(store(plots.withColumn("elevation", known), "plots_once"), MEASURES, "site_id", store)
    return store(mended.select(
        F.col("plot_id").cast("bigint").alias("id"), F.col("site_id").cast("bigint").alias("site_id"),
        F.col("cover_type").cast("int").alias("label"), feature_array().alias("features"), "n_mended"), "mended_plots")


def survey_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All complete surveys of every plot in order, each with the time for which it held; stored.

    Rows with ``valid_from <= t`` and a ``valid_to`` that is later or null are the
    plots as they were at t; ``known_at <= t`` leaves out what came in later.
    """
    whole = F.forall("features", lambda x: x.isNotNull())
    table = read_table(spark, data_dir, "plots")
    recorded = one_per_plot(table, table).select(
        F.col("plot_id").alias("id"), F.lit(None).cast("bigint").alias("event_id"), F.col("cover_type").alias("label"),
        feature_array().alias("features"), "surveyed_at", F.col("loaded_at").alias("known_at")).where(whole)
    arrived = usable_arrivals(spark, data_dir).withColumnRenamed("arrived_at", "known_at")
    # Nulls sort first, so a record of the plots table precedes arrivals of the same time.
    in_order = Window.partitionBy("id").orderBy("surveyed_at", F.col("event_id").isNotNull(), "known_at", "event_id")
    return store(recorded.unionByName(arrived).select(
        F.col("id").cast("bigint").alias("id"), F.row_number().over(in_order).alias("survey_no"),
        F.col("event_id").cast("bigint").alias("event_id"), F.col("label").cast("int").alias("label"), "features",
        F.col("surveyed_at").alias("valid_from"), F.lead("surveyed_at").over(in_order).alias("valid_to"), "known_at"),
        "survey_history")


_KNOWN = {m: f"nullif({m}, {NO_ELEVATION})" if m == "elevation" else m for m in MEASURES}
_MEDIAN = "list_sort(list({0}) FILTER ({0} IS NOT NULL))[((count({0}) + 1) // 2)::BIGINT]"
_MEDIANS = ", ".join(f"{_MEDIAN.format(m)} AS m_{m}" for m in MEASURES)
_FILLED = {m: f"coalesce(p.{m}, s.m_{m}, a.m_{m})" for m in MEASURES}

# Reference SQL: every plot with missing measures replaced by lower medians.
MEND_PLOTS_JOB_SQL = f"""WITH once AS (
  SELECT DISTINCT ON (plot_id) * REPLACE ({_KNOWN['elevation']} AS elevation) FROM plots),
by_site AS (SELECT site_id, {_MEDIANS} FROM once WHERE site_id IS NOT NULL GROUP BY site_id),
overall AS (SELECT {_MEDIANS} FROM once)
SELECT plot_id::BIGINT AS id, p.site_id::BIGINT AS site_id, cover_type::INT AS label,
       [{', '.join(f"{_FILLED.get(c, c)}::DOUBLE" for c in FEATURE_COLUMNS)}] AS features,
       ({' + '.join(f"(p.{m} IS NULL AND {_FILLED[m]} IS NOT NULL)::INT" for m in MEASURES)})::INT AS n_mended
FROM once p LEFT JOIN by_site s ON p.site_id = s.site_id, overall a"""

# Reference SQL: dated surveys of every plot.
SURVEY_HISTORY_JOB_SQL = f"""WITH {ARRIVALS_CTES},
surveys AS (
  SELECT DISTINCT ON (plot_id) plot_id AS id, NULL::BIGINT AS event_id, cover_type AS label, {FEATURE_LIST} AS features,
         surveyed_at, loaded_at AS known_at, 0 AS source
  FROM plots WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURE_COLUMNS)}
  UNION ALL
  SELECT plot_id, event_id, cover_type, features, surveyed_at, arrived_at, 1 FROM ok)
SELECT id, row_number() OVER w AS survey_no, event_id, label, features, surveyed_at AS valid_from,
       lead(surveyed_at) OVER w AS valid_to, known_at
FROM surveys WINDOW w AS (PARTITION BY id ORDER BY surveyed_at, source, known_at, event_id)"""
