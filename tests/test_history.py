"""Mended plots and dated surveys."""

from __future__ import annotations

import os
from statistics import median_low

import pytest

from sylva.operators.mending import mend_measures
from sylva.plans import history
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["mend_plots_job", "survey_history_job"])
def test_matches_sql(spark, name, folder):
    data = os.path.join(data_root(), folder)
    assert_same(getattr(history, name)(spark, data), duck(data), getattr(history, name.upper() + "_SQL"))


def test_gaps_take_medians_of_the_group_or_of_all(spark):
    rows = [(1, 1, 5, None), (2, 1, 7, None), (3, 1, None, None), (4, 2, None, None), (5, None, None, None), (6, None, 1, None),
            (7, 1, 7, None), (8, 3, 2, None)]
    got = {r.id: r for r in mend_measures(spark.createDataFrame(rows, "id INT, site INT, a INT, b INT"), ["a", "b"], "site").collect()}
    values = [a for _, _, a, _ in rows if a is not None]
    assert {k: r.a for k, r in got.items()} == {
        k: a if a is not None else 7 if site == 1 else median_low(values) for k, site, a, _ in rows}
    assert all(r.b is None for r in got.values())
    assert {k for k, r in got.items() if r.n_mended == 1} == {3, 4, 5} and max(r.n_mended for r in got.values()) == 1
    assert mend_measures(spark.createDataFrame([], "id INT, site INT, a INT"), ["a"], "site").count() == 0


def test_every_plot_has_one_survey_at_a_time(spark, sf001):
    rows = sorted(history.survey_history_job(spark, sf001).select("id", "survey_no", "valid_from", "valid_to").collect())
    for a, b in zip(rows, rows[1:]):
        assert (a.valid_to == b.valid_from and b.survey_no == a.survey_no + 1) if a.id == b.id else (
            a.valid_to is None and b.survey_no == 1)
