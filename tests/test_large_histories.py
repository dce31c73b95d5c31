"""A patient with very many visits is dealt out to tasks, also where the cohort is too large to be broadcast."""

from __future__ import annotations

import re

import pytest

from cohortscan import jobs
from cohortscan.operators import relational
from cohortscan.plans import disability
from cohortscan.study import Study


def shuffled_by_patient(df) -> list[str]:
    """What the plan shuffles by patient alone: the step below each such exchange."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [below for line, below in zip(lines, lines[1:]) if re.search(r"Exchange hashpartitioning\(patient_id#\w+, \d+\)", line)]


@pytest.mark.parametrize("name", ["irreversible_edss_visits", "irreversible_edss_confirmed"])
def test_visits_are_not_gathered_by_patient(spark, small, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gathered = shuffled_by_patient(getattr(jobs, name)(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert gathered and not [step for step in gathered if "edss_entered" in step]


def test_side_tables_are_not_aggregated_while_all_features_are_joined(spark, small):
    plan = Study(spark, small).whole_features._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan


def test_no_task_sorts_its_visits_to_find_milestones(spark, small):
    plan = Study(spark, small).milestones_wide._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_a_large_table_is_sorted_by_more_tasks(spark, small, monkeypatch):
    study = Study(spark, small)
    rows = study.iedss.collect()
    monkeypatch.setattr(relational, "SORTED_ROWS", study.visits.count() // 300)
    many = disability.irreversible_edss(study.cohort, study.visits)
    assert re.search(r"hashpartitioning\(patient_id#\w+, date#\w+, 30\d\)", many._jdf.queryExecution().executedPlan().toString())
    assert sorted(many.collect(), key=str) == sorted(rows, key=str)


def test_no_task_sorts_its_days_to_find_the_latest(spark, small):
    plan = Study(spark, small).latest._jdf.queryExecution().executedPlan().toString()
    assert "max_by" in plan and not re.search(r"SortAggregate\(key=\[patient_id#\w+\]", plan)


def test_days_of_a_large_table_are_gathered_by_more_tasks(spark, small, monkeypatch):
    study = Study(spark, small)
    rows = study.latest.collect(), study.milestones_wide.collect()
    monkeypatch.setattr(relational, "SORTED_ROWS", study.visits.count() // 300)
    study = Study(spark, small)
    for many, few in zip((study.latest, study.milestones_wide), rows):
        assert re.search(r"hashpartitioning\(patient_id#\w+, 30\d\)", many._jdf.queryExecution().executedPlan().toString())
        assert sorted(many.collect(), key=str) == sorted(few, key=str)


def test_milestones_are_not_held_by_tasks_that_read_raw_visits(spark, small):
    lines = Study(spark, small).milestones_wide._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [below for line, below in zip(lines, lines[1:]) if "Exchange" in line]
    assert len(shuffled) == 2 and "Aggregate" not in shuffled[1]


def test_a_large_cohort_does_not_bring_days_to_fewer_tasks(spark, small, monkeypatch):
    study = Study(spark, small)
    monkeypatch.setattr(relational, "SORTED_ROWS", study.visits.count() // 300)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = disability.irreversible_edss(study.cohort, study.visits)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    tasks = re.findall(r"hashpartitioning\(patient_id#\w+, (\d+)\)", plan)
    assert tasks and min(map(int, tasks)) >= 300
