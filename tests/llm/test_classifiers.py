"""Held-out accuracy of the classifiers, and their answers to odd rows."""

from __future__ import annotations

from sylva.llm.passage_quality import fit_quality, score_quality
from sylva.llm.queries import quality_scores, toxicity_scores
from sylva.llm.toxicity import fit_toxicity, score_toxicity
from sylva.session import read_table


def accuracy(spark, data_dir, scores, label):
    labels = read_table(spark, data_dir, "labels").select("doc_id", label)
    rows = scores(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    return sum(r.predicted == r[label] for r in rows) / len(rows)


def test_held_out_accuracy(spark, sf001):
    assert accuracy(spark, sf001, quality_scores, "quality") >= 0.95
    assert accuracy(spark, sf001, toxicity_scores, "toxic") >= 0.93


def test_odd_rows_and_missing_labels(spark):
    # The insults are made up for the test.
    rows = [(1, None, "x"), (2, "", "x"), (3, "you idiot", "x"), (4, "a " * 50_000, "x"), (None, "fine words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert toxic[3] > 0.5 and all(score < 0.5 for k, score in toxic.items() if k != 3)
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels)).count() == 0
