"""Every relational job equals its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cohortscan import jobs
from cohortscan.plans.reference_sql import BY_QUERY
from compare import assert_same


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_small(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), small, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, BY_QUERY[name])


@pytest.fixture(scope="module")
def skewed(spark, small, tmp_path_factory):
    """The small tables with one cohort patient owning roughly a third or more of all visits, many copied.

    The extra visits are made up for the test: the patient's own visits are
    copied twenty times (same export line) and shifted to new days under new
    export lines, and every relapse of the patient is repeated.
    """
    from pyspark.sql import functions as F

    from cohortscan.functions.cleaning import day_first_date
    from cohortscan.sources.tables import RAW_SCHEMAS, table_path

    folder = str(tmp_path_factory.mktemp("skewed"))
    visits = spark.read.parquet(table_path(small, "clinical_visits"))
    cohort = jobs.base_cohort(spark, small)
    hot = (
        visits.join(cohort.select("patient_id"), "patient_id", "left_semi")
        .groupBy("patient_id").count().orderBy(F.desc("count"), "patient_id").first()["patient_id"]
    )
    own = visits.filter(F.col("patient_id") == hot)
    top = visits.agg(F.max("export_line")).first()[0]
    copies = own.crossJoin(spark.range(20).withColumnRenamed("id", "k")).drop("k")
    shifted = own.crossJoin(spark.range(1, 40).withColumnRenamed("id", "k")).select(
        "patient_id",
        F.date_format(F.date_add(day_first_date("date"), F.col("k").cast("int")), "dd/MM/yyyy").alias("date"),
        "dss_entered", "edss_entered", "examiner_code", "comments",
        (F.col("export_line") + F.col("k") * top).alias("export_line"),
    )
    visits.unionByName(copies).unionByName(shifted).write.parquet(table_path(folder, "clinical_visits"))
    episodes = spark.read.parquet(table_path(small, "relapse_episodes"))
    hot_episodes = episodes.filter(F.col("patient_id") == hot).crossJoin(spark.range(30)).drop("id")
    episodes.unionByName(hot_episodes).write.parquet(table_path(folder, "relapse_episodes"))
    for name in RAW_SCHEMAS:
        if name not in ("clinical_visits", "relapse_episodes"):
            spark.read.parquet(table_path(small, name)).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize(
    "name",
    ["dss_milestones", "irreversible_edss_visits", "irreversible_edss_confirmed", "latest_irreversible_edss",
     "relapse_rate", "time_to_event"],
)
def test_matches_reference_with_a_hot_patient(spark, skewed, name):
    assert_same(getattr(jobs, name)(spark, skewed), skewed, BY_QUERY[name])
