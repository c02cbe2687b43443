"""Multinomial naive Bayes with Laplace smoothing, as DataFrame work.

Fitting is one grouped aggregate (a count and 54 sums per class, combined
map-side), so its result has at most classes x features numbers whatever
the table size.  Scoring is a projection: one linear score per class built
from literals, then the best (score, smallest label) pair.  Predictions are
the real class values, never class indexes.

For N training rows, C classes present, d features, smoothing s, n_c rows of
class c and S_cj the sum of feature j over class c:

    log_prior_c   = ln(n_c + s) - ln(N + C s)
    log_theta_cj  = ln(S_cj + s) - ln(sum_j S_cj + d s)
    prediction    = argmax_c log_prior_c + sum_j x_j log_theta_cj
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.layout import N_FEATURES


@dataclass(frozen=True)
class NaiveBayesModel:
    labels: list[int]
    log_prior: list[float]
    log_theta: list[list[float]]
    smoothing: float = 1.0

    @property
    def n_features(self) -> int:
        return len(self.log_theta[0]) if self.log_theta else 0

    def params(self, spark: SparkSession) -> DataFrame:
        """The parameters table: one row per (label, feature)."""
        rows = [
            (label, j, self.log_prior[c], self.log_theta[c][j])
            for c, label in enumerate(self.labels)
            for j in range(self.n_features)
        ]
        return spark.createDataFrame(
            rows, "label INT, feature INT, log_prior DOUBLE, log_theta DOUBLE")

    def to_json(self) -> str:
        return json.dumps({"labels": self.labels, "log_prior": self.log_prior,
                           "log_theta": self.log_theta, "smoothing": self.smoothing})

    @staticmethod
    def from_json(text: str) -> "NaiveBayesModel":
        d = json.loads(text)
        return NaiveBayesModel(d["labels"], d["log_prior"], d["log_theta"], d["smoothing"])


def nb_fit(train: DataFrame, smoothing: float = 1.0, n_features: int = N_FEATURES,
           features: str = "features", label: str = "label") -> NaiveBayesModel:
    """Fit on the training rows; classes absent from them get no parameters."""
    vec = F.col(features)
    sums = [F.sum(vec.getItem(j)).alias(f"s{j}") for j in range(n_features)]
    rows = (train.where(F.col(label).isNotNull())
            .groupBy(label).agg(F.count(F.lit(1)).alias("n"), *sums)
            .collect())
    rows = sorted(rows, key=lambda r: r[label])
    total = sum(r["n"] for r in rows)
    n_classes = len(rows)
    labels, priors, thetas = [], [], []
    for r in rows:
        s = [float(r[f"s{j}"] or 0.0) for j in range(n_features)]
        denom = math.log(sum(s) + n_features * smoothing)
        labels.append(int(r[label]))
        priors.append(math.log(r["n"] + smoothing) - math.log(total + n_classes * smoothing))
        thetas.append([math.log(v + smoothing) - denom for v in s])
    return NaiveBayesModel(labels, priors, thetas, smoothing)


def nb_scores(model: NaiveBayesModel, features: str = "features") -> list[Column]:
    """One column per class: log_prior + sum_j x_j * log_theta_j, in feature order."""
    vec = F.col(features)
    out = []
    for c in range(len(model.labels)):
        score = F.lit(model.log_prior[c])
        for j, theta in enumerate(model.log_theta[c]):
            score = score + vec.getItem(j) * F.lit(theta)
        out.append(score)
    return out


def nb_prediction(model: NaiveBayesModel, features: str = "features") -> Column:
    """Label of the highest score; exact ties go to the smallest label."""
    if not model.labels:
        return F.lit(None).cast("int")
    best = F.greatest(*[
        F.struct(score.alias("score"), F.lit(-label).alias("neg_label"))
        for score, label in zip(nb_scores(model, features), model.labels)
    ]) if len(model.labels) > 1 else F.struct(
        nb_scores(model, features)[0].alias("score"), F.lit(-model.labels[0]).alias("neg_label"))
    return (-best.getField("neg_label")).cast("int")


def nb_predict(model: NaiveBayesModel, samples: DataFrame, features: str = "features",
               keep: list[str] | None = None) -> DataFrame:
    """Predictions table: id, label, prediction (plus any ``keep`` columns)."""
    keep = keep or []
    return samples.select("id", "label", *keep,
                          nb_prediction(model, features).alias("prediction"))


def save_nb(model: NaiveBayesModel, path: str) -> None:
    """Store a fitted model: its parameters table and its labels and smoothing."""
    spark = SparkSession.getActiveSession()
    model.params(spark).write.parquet(f"{path}/params")
    spark.createDataFrame([(model.to_json(),)], "model STRING").coalesce(1).write.text(f"{path}/model")


def load_nb(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Load a model stored by ``save_nb``."""
    return NaiveBayesModel.from_json(spark.read.text(f"{path}/model").collect()[0][0])
