"""Laws the cohort tables obey whatever the data: checked on the small and odd tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cohortscan import jobs
from compare import canonical


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_dosages_of_a_typed_patient_sum_to_two(spark, folder):
    d = jobs.allele_dosage(spark, folder).toPandas()
    assert (d.groupby("patient_id")["allele_count"].sum() == 2).all()
    assert d["allele_count"].isin([0, 1, 2]).all()


@pytest.mark.parametrize("name", ["dss_milestones", "dss_milestones_at_least"])
def test_milestone_dates_never_decrease_with_the_level(spark, folder, name):
    m = getattr(jobs, name)(spark, folder).toPandas().dropna(subset=["date_of_first_dss"])
    m = m.sort_values(["patient_id", "level"])
    step = m.groupby("patient_id")["date_of_first_dss"].diff().dropna()
    assert (step >= pd.Timedelta(0)).all()


@pytest.mark.parametrize("name", ["irreversible_edss_visits", "irreversible_edss_confirmed"])
def test_irreversible_edss_never_decreases_over_visits(spark, folder, name):
    v = getattr(jobs, name)(spark, folder).toPandas()
    assert (v["iedss"] <= v["edss_entered"]).all()
    # A visit is confirmed by later days and by same-day visits of lower export line, so the
    # score never decreases over dates, and within a day it never decreases as the line falls.
    v = v.sort_values(["patient_id", "date", "export_line"], ascending=[True, True, False])
    step = v.groupby("patient_id")["iedss"].diff().dropna()
    assert (step >= 0).all()


def test_partitioning_changes_nothing(spark, folder):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        few = canonical([tuple(r) for r in jobs.patient_features(spark, folder).collect()])
        spark.conf.set(key, "13")
        many = canonical([tuple(r) for r in jobs.patient_features(spark, folder).collect()])
    finally:
        spark.conf.set(key, before)
    assert few == many
