"""Keeping models and tables up to date: audits, drift, time-based holdout and retraining."""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.layout import AREA_FLAGS, MEASURES, N_MEASURES, SOIL_FLAGS
from sylva.operators.audit import broken_rules
from sylva.operators.bayes import NaiveBayesModel, nb_fit, nb_prediction, save_nb
from sylva.operators.drift import distribution_distance
from sylva.operators.metrics import accuracy_by
from sylva.operators.scaling import Ranges, equal_width_bins, fit_ranges
from sylva.plans.arrivals import ARRIVALS_CTES
from sylva.plans.common import BINS, SMOOTHING, samples, store
from sylva.plans.sqltext import CLIPPED_BINS_EXPR, SAMPLES_CTE, nb_predictions_ctes, ranges_cte
from sylva.session import read_spread_table, read_table, work_dir
from sylva.streaming.arrivals import arrival_features, merge_samples, usable, utc_month

#: Surveys from this time on test the time-based holdout.
HOLDOUT_FROM = "2023-01-01 00:00:00+00:00"
#: Arrivals from this time on decide between the current and the retrained model.
COMPARE_FROM = "2025-01-01 00:00:00+00:00"


def usable_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete arrivals, each event once, with their 54 features."""
    arrivals = read_table(spark, data_dir, "arrivals")
    return arrivals.where(usable(arrivals)).dropDuplicates(["event_id"]).select(
        F.col("plot_id").alias("id"), F.col("cover_type").alias("label"), arrival_features().alias("features"),
        "surveyed_at", "arrived_at", "event_id")


def audit_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule that a typed plot breaks, stored."""
    found = broken_rules(read_spread_table(spark, data_dir, "plots"), read_table(spark, data_dir, "sites"))
    return store(found, "broken_rules")


def _measures(df: DataFrame, *keep: Column) -> DataFrame:
    values = df.select(*keep, F.posexplode(F.slice("features", 1, N_MEASURES)).alias("_p", "value"))
    return values.withColumn("feature", (F.col("_p") + 1).cast("int")).drop("_p")


def arrivals_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's arrivals stray from the samples, measure by measure."""
    arrivals = usable_arrivals(spark, data_dir).withColumn("month", utc_month("arrived_at", spark)).persist(
        StorageLevel.MEMORY_AND_DISK)
    distances = store(distribution_distance(
        _measures(arrivals, F.col("month")), _measures(samples(spark, data_dir)), ["month"]), "drift")
    sizes = store(arrivals.groupBy("month").agg(F.count(F.lit(1)).alias("n")), "arrivals_by_month")
    arrivals.unpersist()
    return distances.join(sizes, "month").select("month", "feature", "n", "distance")


class BinnedBayes(NamedTuple):
    """A naive Bayes model with the bin ranges that its input needs."""

    ranges: Ranges
    model: NaiveBayesModel
    n_train: int

    def prediction(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the predicted label; values outside the fitted ranges count to the end bins."""
        binned = equal_width_bins(rows.withColumn("_binned", F.col("features")), self.ranges, BINS, features="_binned",
                                  clip=True)
        return binned.withColumn(name, nb_prediction(self.model, "_binned")).drop("_binned")

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model, its parameters table and the bin ranges."""
        save_nb(self.model, path)
        rows = [(j, lo, hi) for j, (lo, hi) in enumerate(zip(*self.ranges.__dict__.values()))]
        spark.createDataFrame(rows, "feature INT, minimum DOUBLE, maximum DOUBLE").write.parquet(f"{path}/ranges")


def fit_binned_bayes(train: DataFrame) -> BinnedBayes:
    """Fit bins and naive Bayes on the same training rows."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    ranges = fit_ranges(train)
    fitted = BinnedBayes(ranges, nb_fit(equal_width_bins(train, ranges, BINS, clip=True), SMOOTHING), train.count())
    train.unpersist()
    return fitted


def time_holdout_job(spark: SparkSession, data_dir: str, cut_off: str = HOLDOUT_FROM) -> DataFrame:
    """Accuracy per survey year of a model that has only seen surveys before ``cut_off``; stored.

    ``cut_off`` names its time zone.  Bins are fitted on the training rows too.
    """
    rows, later = samples(spark, data_dir), F.col("surveyed_at") >= F.lit(cut_off).cast("timestamp")
    model = fit_binned_bayes(rows.where(~later).select("label", "features"))
    year = utc_month("surveyed_at", spark).substr(1, 4).cast("int")
    tested = model.prediction(rows.where(later).select("label", "features", year.alias("year")), "prediction")
    return store(accuracy_by(tested, ["year"]), "time_holdout_score")


def retrain_job(spark: SparkSession, data_dir: str, cut_off: str = COMPARE_FROM) -> DataFrame:
    """Compare the current model with one that has learned from arrivals; store the better one.

    The current model knows the samples surveyed before ``cut_off``; the other one
    also the labelled arrivals that came in by then, merged in by plot.  Both score
    the labelled arrivals since.  The current model stays if they score alike.
    """
    cut = F.lit(cut_off).cast("timestamp")
    arrivals = store(usable_arrivals(spark, data_dir).where("label IS NOT NULL"), "labelled_arrivals")
    known = store(samples(spark, data_dir).where(F.col("surveyed_at") < cut), "known_samples")
    merged = merge_samples(known, arrivals.where(F.col("arrived_at") < cut))
    models = {"current": fit_binned_bayes(known.select("label", "features")),
              "retrained": fit_binned_bayes(merged.select("label", "features"))}

    tested = arrivals.where(F.col("arrived_at") >= cut)
    for name, model in models.items():
        tested = model.prediction(tested, name)
    hits = tested.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col(name) == F.col("label")).alias(name) for name in models]).first()
    best = "retrained" if hits["retrained"] > hits["current"] else "current"
    models[best].save(spark, work_dir(spark, "kept_model"))
    rows = [(name, model.n_train, hits["n"], hits[name], hits[name] / hits["n"] if hits["n"] else None, name == best)
            for name, model in models.items()]
    return store(spark.createDataFrame(
        rows, "model STRING, n_train BIGINT, n_test BIGINT, n_correct BIGINT, accuracy DOUBLE, kept BOOLEAN"), "retrain_score")


def _flags_sql(flags: list[str]) -> str:
    ones, zeros = (" + ".join(f"coalesce(({f} = {x})::INT, 0)" for f in flags) for x in (1, 0))
    return f"({ones}) = 1 AND ({zeros}) = {len(flags) - 1}"


# Reference SQL: rules broken by each plot.
AUDIT_PLOTS_SQL = "\nUNION\n".join(f"SELECT plot_id AS id, '{rule}' AS rule FROM plots p WHERE {test}" for rule, test in {
    "missing_measure": " OR ".join(f"{m} IS NULL" for m in MEASURES),
    "sentinel_elevation": "elevation = -9999",
    "area_flags": f"NOT ({_flags_sql(AREA_FLAGS)})",
    "soil_flags": f"NOT ({_flags_sql(SOIL_FLAGS)})",
    "missing_label": "cover_type IS NULL",
    "label_range": "cover_type < 1 OR cover_type > 7",
    "unknown_site": "site_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = p.site_id)",
}.items())

# Reference SQL: largest gap between the distributions of a month's arrivals and of the samples.
ARRIVALS_DRIFT_SQL = f"""WITH {SAMPLES_CTE},
{ARRIVALS_CTES},
own AS (SELECT strftime(timezone('UTC', arrived_at), '%Y-%m') AS month, j::INT AS feature, features[j] AS x
        FROM ok, range(1, 11) t(j)),
ref AS (SELECT j::INT AS feature, features[j] AS x FROM samples, range(1, 11) t(j)),
months AS (SELECT month, feature, count(*) AS n FROM own GROUP BY ALL),
points AS (SELECT feature, x, count(*) AS c FROM ref GROUP BY ALL),
every AS (
  SELECT month, feature, x, sum(a) AS a, sum(b) AS b FROM (
    SELECT month, feature, x, count(*) AS a, 0 AS b FROM own GROUP BY ALL
    UNION ALL
    SELECT m.month, p.feature, p.x, 0, p.c FROM months m JOIN points p USING (feature)) GROUP BY ALL),
run AS (
  SELECT month, feature, sum(a) OVER w / sum(a) OVER g AS own_share, sum(b) OVER w / sum(b) OVER g AS ref_share
  FROM every WINDOW w AS (PARTITION BY month, feature ORDER BY x), g AS (PARTITION BY month, feature))
SELECT month, feature, n::BIGINT AS n, max(abs(own_share - ref_share))::DOUBLE AS distance
FROM run JOIN months USING (month, feature) GROUP BY ALL"""

# Reference SQL: accuracy by survey year of a model fitted on earlier surveys.
TIME_HOLDOUT_JOB_SQL = f"""WITH {SAMPLES_CTE},
{ranges_cte('r', f"(SELECT * FROM samples WHERE surveyed_at < TIMESTAMPTZ '{HOLDOUT_FROM}')")},
binned AS (SELECT id, label, surveyed_at, {CLIPPED_BINS_EXPR} AS features FROM samples, r),
train AS (SELECT * FROM binned WHERE surveyed_at < TIMESTAMPTZ '{HOLDOUT_FROM}'),
test AS (SELECT * FROM binned WHERE surveyed_at >= TIMESTAMPTZ '{HOLDOUT_FROM}'),
{nb_predictions_ctes('train', 'test')}
SELECT year(timezone('UTC', t.surveyed_at))::INT AS year, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE p.prediction = p.label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE p.prediction = p.label))::DOUBLE / count(*) AS accuracy
FROM nb_pred p JOIN test t USING (id) GROUP BY 1"""

_MODEL_CTES = {name: f"""{ranges_cte(f'r_{name}', name)},
train_{name} AS (SELECT label, {CLIPPED_BINS_EXPR} AS features FROM {name}, r_{name}),
test_{name} AS (SELECT event_id AS id, label, {CLIPPED_BINS_EXPR} AS features FROM newer, r_{name}),
{nb_predictions_ctes(f'train_{name}', f'test_{name}').replace('nb_', f'nb_{name}_')},
score_{name} AS (SELECT '{name}' AS model, (SELECT count(*) FROM {name})::BIGINT AS n_train, count(*)::BIGINT AS n_test,
  (count(*) FILTER (WHERE prediction = label))::BIGINT AS n_correct FROM nb_{name}_pred)""" for name in ("current", "retrained")}

# Reference SQL: score rows of the current and the retrained model.
RETRAIN_JOB_SQL = f"""WITH {SAMPLES_CTE},
{ARRIVALS_CTES},
newer AS (SELECT event_id, cover_type AS label, features FROM ok
          WHERE cover_type IS NOT NULL AND arrived_at >= TIMESTAMPTZ '{COMPARE_FROM}'),
current AS (SELECT id, label, features, surveyed_at FROM samples WHERE surveyed_at < TIMESTAMPTZ '{COMPARE_FROM}'),
best AS (
  SELECT * FROM (
    SELECT plot_id AS id, cover_type AS label, features, surveyed_at,
           row_number() OVER (PARTITION BY plot_id ORDER BY surveyed_at DESC, arrived_at DESC, event_id DESC) AS rn
    FROM ok WHERE cover_type IS NOT NULL AND arrived_at < TIMESTAMPTZ '{COMPARE_FROM}') WHERE rn = 1),
retrained AS (
  SELECT c.id, c.label, c.features FROM current c LEFT JOIN best b USING (id)
  WHERE b.id IS NULL OR b.surveyed_at <= c.surveyed_at
  UNION ALL
  SELECT b.id, b.label, b.features FROM best b LEFT JOIN current c USING (id)
  WHERE c.id IS NULL OR b.surveyed_at > c.surveyed_at),
{_MODEL_CTES['current']},
{_MODEL_CTES['retrained']},
scores AS (SELECT * FROM score_current UNION ALL SELECT * FROM score_retrained)
SELECT model, n_train, n_test, n_correct, n_correct::DOUBLE / nullif(n_test, 0) AS accuracy,
       model = (SELECT model FROM scores ORDER BY n_correct DESC, model LIMIT 1) AS kept
FROM scores"""
