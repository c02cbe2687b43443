"""Naive Bayes over the samples table: model, predictions and reports.

The standard setting: the 10 measures in 3 equal-width bins over all
samples, a seeded 60/40 hash split (seed 0), smoothing 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.hashing import unit_draw
from sylva.operators.bayes import NaiveBayesModel, nb_fit, nb_predict, save_nb
from sylva.operators.metrics import (accuracy, accuracy_by, confusion_counts as _confusion,
                                     per_class_recall as _recall)
from sylva.plans.common import (BAYES_WEIGHTS, SMOOTHING, binned_samples, split_samples,
                                store)
from sylva.operators.scaling import equal_width_bins, fit_ranges
from sylva.plans.common import BINS
from sylva.plans.sqltext import (BAYES_SPLIT_CTES, BINNED_EXPR, CSV_CHECKED_CTES, nb_predictions_ctes,
                                 ranges_cte, unit_draw_sql)
from sylva.session import read_spread_table, work_dir
from sylva.sources import delimited, feed
from sylva.sources.text import read_text_lines, write_text_lines

_NB = f"WITH {BAYES_SPLIT_CTES},\n{nb_predictions_ctes('train', 'test')}"

# Reference SQL: held-out naive Bayes predictions.
NB_PREDICTIONS_SQL = f"{_NB}\nSELECT id, label, prediction FROM nb_pred"

# Reference SQL: score row of the held-out predictions.
HOLDOUT_ACCURACY_SQL = f"""{_NB}
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / nullif(count(*), 0) AS accuracy
FROM nb_pred"""

# Reference SQL: fitted parameters, one row per (label, feature).
NB_PARAMS_SQL = f"""{_NB}
SELECT label, (j - 1)::INT AS feature, log_prior, theta[j] AS log_theta
FROM nb_params, range(1, 55) r(j)"""

# Reference SQL: confusion matrix.
CONFUSION_COUNTS_SQL = f"{_NB}\nSELECT label, prediction, count(*)::BIGINT AS n FROM nb_pred GROUP BY ALL"

# Reference SQL: per-class recall.
PER_CLASS_RECALL_SQL = f"""{_NB}
SELECT label, count(*)::BIGINT AS n_test, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS recall
FROM nb_pred GROUP BY label"""

# Reference SQL: accuracy per site.
ACCURACY_BY_SITE_SQL = f"""{_NB}
SELECT t.site_id, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE p.prediction = p.label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE p.prediction = p.label))::DOUBLE / count(*) AS accuracy
FROM nb_pred p JOIN test t USING (id) GROUP BY t.site_id"""


def _fitted(spark: SparkSession, data_dir: str) -> tuple[NaiveBayesModel, DataFrame]:
    train, test = split_samples(binned_samples(spark, data_dir), BAYES_WEIGHTS)
    return nb_fit(train, SMOOTHING), test


def bayes_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters (label, feature, log_prior, log_theta) of a fitted model, stored with it."""
    model, _ = _fitted(spark, data_dir)
    path = work_dir(spark, "nb_model")
    save_nb(model, path)
    return spark.read.parquet(f"{path}/params")


def bayes_predictions(spark: SparkSession, data_dir: str, keep: list[str] | None = None
                      ) -> DataFrame:
    """Predictions (id, label, prediction) of the held-out 40%."""
    model, test = _fitted(spark, data_dir)
    return nb_predict(model, test, keep=keep)


def stored_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(bayes_predictions(spark, data_dir), "nb_predictions")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score row of the held-out predictions, stored."""
    return store(accuracy(bayes_predictions(spark, data_dir)), "nb_score")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _confusion(bayes_predictions(spark, data_dir))


def per_class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recall(bayes_predictions(spark, data_dir))


def accuracy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per survey site; null site is one group.

    The hot site is just a large group of a partially aggregated count, so
    it costs no more than any other.
    """
    preds = bayes_predictions(spark, data_dir, keep=["site_id"])
    return accuracy_by(preds, ["site_id"]).select("site_id", "n_test", "n_correct", "accuracy")


def nb_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 0
                        ) -> DataFrame:
    """k-fold accuracy; fold = floor(u * k) with u the seeded hash draw."""
    binned = binned_samples(spark, data_dir).withColumn(
        "fold", F.floor(unit_draw("id", seed) * F.lit(float(folds))).cast("int"))
    scores = None
    for f in range(folds):
        model = nb_fit(binned.where(F.col("fold") != f), SMOOTHING)
        preds = nb_predict(model, binned.where(F.col("fold") == f))
        row = accuracy(preds).select(F.lit(f).alias("fold"), "*")
        scores = row if scores is None else scores.unionByName(row)
    return scores


# --- whole jobs over the delivered lines ----------------------------------------

def _csv_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid CSV lines, numbered, with the measures binned over them."""
    lines = read_spread_table(spark, data_dir, "plot_lines")
    numbered = delimited.read_labeled_csv(lines, quarantine=lambda e: store(e, "csv_quarantine"))
    s = store(numbered.select("id", "label", "features"), "csv_samples")
    return equal_width_bins(s, fit_ranges(s), bins=BINS)


def prepare_bayes_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid CSV lines as labeled text with 3 bins, written in id order."""
    lines = store(feed.format_labeled(_csv_binned(spark, data_dir)), "labeled_rows")
    write_text_lines(lines, work_dir(spark, "labeled_text"))
    return lines


def _score_bayes(samples_df: DataFrame) -> DataFrame:
    train, test = split_samples(samples_df, BAYES_WEIGHTS)
    model = nb_fit(train, SMOOTHING)
    store(model.params(samples_df.sparkSession), "nb_params")
    preds = store(nb_predict(model, test), "nb_predictions")
    return store(accuracy(preds), "nb_score")


def bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole naive Bayes job: CSV lines -> labeled text folder -> model -> score."""
    path = work_dir(spark, "labeled_input")
    write_text_lines(feed.format_labeled(_csv_binned(spark, data_dir)), path)
    back = store(feed.read_labeled_text(read_text_lines(spark, path)), "labeled_samples")
    return _score_bayes(back)


def bayes_test_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive Bayes scoring job over the delivered labeled-text feed."""
    lines = read_spread_table(spark, data_dir, "feed_lines").where(F.col("fmt") == "labeled")
    back = feed.read_labeled_text(lines, lambda e: store(e, "labeled_quarantine"))
    return _score_bayes(store(back, "feed_labeled_samples"))


_CSV_BAYES = f"""WITH {CSV_CHECKED_CTES},
{ranges_cte('bin_ranges', 'csv_samples')},
binned AS (SELECT id, label, {BINNED_EXPR} AS features FROM csv_samples, bin_ranges),
tagged AS (SELECT *, {unit_draw_sql('id')} AS u FROM binned),
train AS (SELECT * FROM tagged WHERE u < 0.6),
test AS (SELECT * FROM tagged WHERE u >= 0.6),
{nb_predictions_ctes('train', 'test')}"""

_SCORE = """SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / nullif(count(*), 0) AS accuracy
FROM nb_pred"""

# Reference SQL: score row of the whole naive Bayes job.
BAYES_JOB_SQL = f"{_CSV_BAYES}\n{_SCORE}"

# Reference SQL: labeled-text lines of all valid CSV lines.
PREPARE_BAYES_TEXT_SQL = f"""WITH {CSV_CHECKED_CTES},
{ranges_cte('bin_ranges', 'csv_samples')},
binned AS (SELECT id, label, {BINNED_EXPR} AS features FROM csv_samples, bin_ranges)
SELECT id, label::VARCHAR || ',' || array_to_string(list_transform(features, lambda x: trunc(x)::BIGINT::VARCHAR), ' ') AS line
FROM binned"""

_U = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Reference SQL: the naive Bayes scoring job over the labeled-text feed.
BAYES_TEST_FROM_TEXT_SQL = f"""WITH lab AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\\r\\z', ''), ' +\\z', '') AS body
  FROM feed_lines WHERE fmt = 'labeled'),
parsed AS (
  SELECT file_name, line_no,
         TRY_CAST(regexp_replace(split_part(body, ',', 1), '\\.0\\z', '') AS INTEGER) AS label,
         list_transform(string_split(substr(body, strpos(body, ',') + 1), ' '), lambda t: TRY_CAST(t AS DOUBLE)) AS features
  FROM lab WHERE regexp_full_match(body, '-?[0-9]+(\\.0)?,{_U}( {_U}){{53}}')),
valid AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, label, features FROM parsed
  WHERE label BETWEEN 1 AND 7 AND list_bool_and(list_transform(features, lambda x: isfinite(x)))),
tagged AS (SELECT *, {unit_draw_sql('id')} AS u FROM valid),
train AS (SELECT * FROM tagged WHERE u < 0.6),
test AS (SELECT * FROM tagged WHERE u >= 0.6),
{nb_predictions_ctes('train', 'test')}
{_SCORE}"""

_FOLD_SUMS = ", ".join(f"sum(features[{j + 1}])" for j in range(54))

# Reference SQL: five-fold cross-validated accuracy.
NB_CROSS_VALIDATION_SQL = f"""WITH {BAYES_SPLIT_CTES},
folded AS (SELECT *, floor(u * 5.0)::INT AS fold FROM tagged),
folds AS (SELECT range::INT AS f FROM range(0, 5)),
cls AS (SELECT f, label, count(*) AS n, [{_FOLD_SUMS}] AS s
        FROM folds JOIN folded ON fold <> f GROUP BY f, label),
tot AS (SELECT f, sum(n) AS total, count(*) AS c FROM cls GROUP BY f),
params AS (SELECT f, label, ln(n + 1) - ln(total + c) AS log_prior,
                  list_transform(s, lambda v: ln(v + 1) - ln(list_sum(s) + 54)) AS theta
           FROM cls JOIN tot USING (f)),
scores AS (SELECT t.fold AS f, t.id, t.label, p.label AS cls,
                  list_reduce(list_concat([p.log_prior], list_transform(range(1, 55),
                              lambda j: t.features[j] * p.theta[j])), lambda a, b: a + b) AS score
           FROM folded t JOIN params p ON p.f = t.fold),
pred AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY f, id ORDER BY score DESC, cls) AS rn
                        FROM scores) WHERE rn = 1)
SELECT f AS fold, count(*)::BIGINT AS n_test, count(*) FILTER (WHERE cls = label)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE cls = label))::DOUBLE / count(*) AS accuracy
FROM pred GROUP BY f"""
