"""Reports and preparations over the samples table built from plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.layout import N_MEASURES
from sylva.operators import metrics, ranking
from sylva.operators.samples import assemble_features as _assemble
from sylva.operators.selection import chi_squared, select_top
from sylva.operators.scaling import column_ranges as _ranges
from sylva.operators.scaling import equal_width_bins as _bins
from sylva.operators.scaling import fit_ranges, minmax_scale as _scale
from sylva.operators.splits import random_split as _split
from sylva.plans.common import BAYES_WEIGHTS, TREE_WEIGHTS, SEED, samples, store
from sylva.plans.sqltext import (BINNED_EXPR, FEATURE_LIST, SAMPLES_CTE, SCALED_EXPR, ranges_cte,
                                 unit_draw_sql)
from sylva.session import read_spread_table


def clean_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples table (one complete, labeled row per plot), stored."""
    return store(samples(spark, data_dir), "samples")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plots row as (id, label, 54-element features)."""
    return _assemble(read_spread_table(spark, data_dir, "plots"))


def _plain(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples(spark, data_dir).select("id", "label", "features")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 measures scaled to [0, 1] by their range over all samples."""
    s = _plain(spark, data_dir)
    return _scale(s, fit_ranges(s))


def minmax_scale_train_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures scaled with ranges fitted on the 70% training part only."""
    tagged = _split(_plain(spark, data_dir), TREE_WEIGHTS, SEED).withColumn(
        "is_train", F.col("part") == 0).drop("part").cache()
    ranges = fit_ranges(tagged.where("is_train"))
    return _scale(tagged, ranges).select("id", "label", "is_train", "features")


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 measures cut into 3 equal-width bins over all samples."""
    s = _plain(spark, data_dir)
    return _bins(s, fit_ranges(s))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of each of the 54 features over all samples."""
    return _ranges(_plain(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 60/40 part of every sample."""
    return _split(_plain(spark, data_dir).select("id"), BAYES_WEIGHTS, SEED).select("id", "part")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and share per cover type."""
    return metrics.class_counts(_plain(spark, data_dir))


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent cover type per site, ties to the smallest."""
    voted = ranking.majority_vote(samples(spark, data_dir), ["site_id"], "label")
    return voted.select("site_id", F.col("label").alias("cover_type"), "votes", "n")


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Per site, the k lowest-elevation samples, ties to the smaller id."""
    s = samples(spark, data_dir).select("site_id", "id", F.col("features")[0].alias("elevation"))
    top = ranking.top_k_per_group(s, ["site_id"], [F.col("elevation"), F.col("id")], k)
    return top.select("site_id", "id", "elevation", F.col("rank").cast("int"))


def kth_smallest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median of each terrain measure per site."""
    s = samples(spark, data_dir)
    values = s.select("site_id", F.posexplode(F.slice("features", 1, N_MEASURES)).alias("p", "value"))
    values = values.select("site_id", (F.col("p") + 1).cast("int").alias("feature"), "value")
    return ranking.kth_smallest(values, ["site_id", "feature"], "value")


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             relative_error: float = 0.001) -> DataFrame:
    """Deciles of each measure within a rank error of ``relative_error`` * n.

    One pass of mergeable quantile sketches (``percentile_approx``), so the
    cost is linear in rows and the state per feature is bounded.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    accuracy = int(1 / relative_error)
    s = _plain(spark, data_dir)
    aggs = [F.percentile_approx(F.col("features")[j], qs, accuracy).alias(f"q{j}")
            for j in range(N_MEASURES)]
    wide = s.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(j + 1).alias("feature"), F.col(f"q{j}").alias("values"))
        for j in range(N_MEASURES)]))
    per_feature = wide.select(rows.alias("r")).select("r.feature", "r.values")
    return per_feature.select(
        F.col("feature").cast("int"),
        F.posexplode("values").alias("i", "value")
    ).select("feature", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
             F.col("value").cast("double"))


_S = f"WITH {SAMPLES_CTE}"

# Reference SQL: the samples table.
CLEAN_PLOTS_SQL = f"{_S}\nSELECT id, label, features, site_id, surveyed_at FROM samples"

# Reference SQL: every plots row assembled.
ASSEMBLE_FEATURES_SQL = f"""SELECT plot_id::BIGINT AS id, cover_type::INT AS label, {FEATURE_LIST} AS features
FROM plots"""

# Reference SQL: min-max scaling over all samples.
MINMAX_SCALE_SQL = f"""{_S},
{ranges_cte('r', 'samples')}
SELECT id, label, {SCALED_EXPR} AS features FROM samples, r"""

# Reference SQL: scaling with ranges of the 70% training part.
MINMAX_SCALE_TRAIN_RANGES_SQL = f"""{_S},
tagged AS (SELECT *, {unit_draw_sql('id')} < 0.7 AS is_train FROM samples),
{ranges_cte('r', '(SELECT * FROM tagged WHERE is_train)')}
SELECT id, label, is_train, {SCALED_EXPR} AS features FROM tagged, r"""

# Reference SQL: equal-width bins over all samples.
EQUAL_WIDTH_BINS_SQL = f"""{_S},
{ranges_cte('r', 'samples')}
SELECT id, label, {BINNED_EXPR} AS features FROM samples, r"""

# Reference SQL: per-feature ranges.
COLUMN_RANGES_SQL = f"""{_S}
SELECT (j - 1)::INT AS feature, min(features[j]) AS min_value, max(features[j]) AS max_value
FROM samples, range(1, 55) t(j) GROUP BY j"""

# Reference SQL: seeded 60/40 parts.
RANDOM_SPLIT_SQL = f"""{_S}
SELECT id, (CASE WHEN {unit_draw_sql('id')} < 0.6 THEN 0 ELSE 1 END)::INT AS part FROM samples"""

# Reference SQL: class counts and shares.
CLASS_COUNTS_SQL = f"""{_S}
SELECT label, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM samples GROUP BY label"""

# Reference SQL: majority cover type per site.
MAJORITY_VOTE_SQL = f"""{_S},
c AS (SELECT site_id, label, count(*) AS v FROM samples GROUP BY ALL)
SELECT site_id, cover_type, votes, n FROM (
  SELECT site_id, label AS cover_type, v::BIGINT AS votes, (sum(v) OVER (PARTITION BY site_id))::BIGINT AS n,
         row_number() OVER (PARTITION BY site_id ORDER BY v DESC, label) AS rn FROM c)
WHERE rn = 1"""

# Reference SQL: 6 lowest elevations per site.
TOP_K_PER_GROUP_SQL = f"""{_S}
SELECT site_id, id, elevation, rank::INT AS rank FROM (
  SELECT site_id, id, features[1] AS elevation,
         row_number() OVER (PARTITION BY site_id ORDER BY features[1], id) AS rank FROM samples)
WHERE rank <= 6"""

# Reference SQL: lower median of each measure per site.
KTH_SMALLEST_SQL = f"""{_S},
v AS (SELECT site_id, j::INT AS feature, features[j] AS value FROM samples, range(1, 11) t(j)),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id, feature ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY site_id, feature) AS n FROM v)
SELECT site_id, feature, value FROM r WHERE rn = (n + 1) // 2"""



def select_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank the 54 attributes by Cramer's V against the cover type.

    The measures are cut into the same 3 equal-width bins as the naive
    Bayes input, so every attribute is discrete; the k strongest are
    marked selected.  Constant attributes score 0.
    """
    s = store(_plain(spark, data_dir), "samples")  # read for the ranges and for the counts
    binned = _bins(s, fit_ranges(s))
    return select_top(chi_squared(binned), k).select(
        "feature", "chi2", "dof", "cramers_v", "rank", "selected")
