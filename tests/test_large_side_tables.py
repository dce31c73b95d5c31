"""Side tables of many patients are dealt out before they are aggregated or joined."""

from __future__ import annotations

import re

import pytest

from cohortscan.operators import relational
from cohortscan.plans import features
from cohortscan.study import Study


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def below_last_shuffles(df) -> list[str]:
    """The step below each exchange that no other exchange comes before."""
    lines = plan_of(df).splitlines()
    at = [i for i, line in enumerate(lines) if "Exchange" in line]
    ends = [*at[1:], len(lines)]
    return [lines[i + 1] for i, end in zip(at, ends) if any("FileScan" in line for line in lines[i:end])]


@pytest.mark.parametrize("name, table", [("relapses", "episodes"), ("exposure", "courses"), ("first_high", "courses")])
def test_tasks_that_read_raw_rows_hold_no_results(spark, small, monkeypatch, name, table):
    study = Study(spark, small)
    rows = getattr(study, name).collect()
    monkeypatch.setattr(relational, "SORTED_ROWS", getattr(study, table).count() // 20)
    study = Study(spark, small)
    many = getattr(study, name)
    assert re.search(r"hashpartitioning\(patient_id#\w+, (date#\w+, )?2\d\)", plan_of(many))
    read = below_last_shuffles(many)
    assert read and not [step for step in read if "Aggregate" in step]
    assert sorted(many.collect(), key=str) == sorted(rows, key=str)


def test_a_large_cohort_is_joined_with_its_features_by_more_tasks(spark, small, monkeypatch):
    study = Study(spark, small)
    rows = study.whole_features.collect()
    monkeypatch.setattr(features, "JOINED_PATIENTS", study.cohort.count() // 20)
    many = Study(spark, small).whole_features
    assert re.search(r"hashpartitioning\(patient_id#\w+, 2\d\)", plan_of(many))
    assert sorted(many.collect(), key=str) == sorted(rows, key=str)
