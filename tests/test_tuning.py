"""Learning curve, forest settings and class weights, checked by their laws."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from sylva.operators import trees
from sylva.operators.metrics import class_weights
from sylva.plans.common import samples, split_samples


@pytest.fixture(scope="module")
def split(spark, sf0001):
    train, test = split_samples(samples(spark, sf0001).select("id", "label", "features"), (0.7, 0.3), 0)
    return train.cache(), test.cache()


def majority(rows) -> float:
    return rows.groupBy("label").count().agg(F.max("count")).first()[0] / rows.count()


def test_classes_weigh_the_same(spark):
    rows = spark.createDataFrame([(1,)] * 6 + [(4,)] * 2 + [(7,)], "label INT")
    counts, weight = class_weights(rows)
    assert counts == {1: 6, 4: 2, 7: 1}
    assert {r[1] for r in rows.groupBy("label").agg(F.sum(weight)).collect()} == {3.0}
