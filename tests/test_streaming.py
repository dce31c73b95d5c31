"""Incremental typing equals the batch typing of the same files, and restarts resume."""

from __future__ import annotations

import datetime
import os
import tempfile

from cohortscan import jobs
from cohortscan.plans import cleaning
from cohortscan.sources.tables import RAW_SCHEMAS, read_raw
from cohortscan.streaming.features import deciding_visits, follow_visits
from cohortscan.streaming.typing import start_typing
from compare import canonical


def test_two_deliveries_are_typed_once_each(spark, small):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, target, ckpt = (os.path.join(work, p) for p in ("landing", "typed", "ckpt"))
    visits = read_raw(spark, small, "clinical_visits")
    first, second = visits.filter("export_line % 2 = 0"), visits.filter("export_line % 2 = 1")
    first.write.parquet(os.path.join(landing, "delivery=1"))
    start_typing(spark, "clinical_visits", landing, target, ckpt).awaitTermination()
    assert spark.read.parquet(target).count() == first.count()
    second.write.parquet(os.path.join(landing, "delivery=2"))
    start_typing(spark, "clinical_visits", landing, target, ckpt).awaitTermination()
    got = spark.read.schema(cleaning.clean_visits(spark.createDataFrame([], RAW_SCHEMAS["clinical_visits"])).schema)
    got = got.parquet(target)
    want = cleaning.clean_visits(visits)
    assert canonical([tuple(r) for r in got.collect()]) == canonical([tuple(r) for r in want.collect()])


def test_features_follow_visits_in_any_order(spark, small):
    cohort = jobs.base_cohort(spark, small)
    features = jobs.patient_features(spark, small)
    want = [tuple(r) for r in features.select("patient_id", *[f"date_of_first_dss_{k}" for k in range(1, 11)], "iedss_global", "iedss_rr_phase").collect()]
    visits = read_raw(spark, small, "clinical_visits")
    work = tempfile.mkdtemp(prefix="features-")
    landing, home = os.path.join(work, "landing"), os.path.join(work, "home")
    # Late lines first, one delivery twice; each run is a restart.
    for delivery in ("export_line % 3 = 2", "export_line % 3 = 0", "export_line % 3 = 2", "export_line % 3 = 1"):
        visits.filter(delivery).repartition(2).write.mode("append").parquet(os.path.join(landing, "clinical_visits.parquet"))
        got = follow_visits(cohort, landing, home, files_at_once=1)
    assert canonical([tuple(r) for r in got.collect()]) == canonical(want)
    assert canonical([tuple(r) for r in follow_visits(cohort, landing, home).collect()]) == canonical(want)


def test_few_visits_of_a_day_decide(spark):
    rows = [(1, datetime.date(2020, 1, 1), line, float(line % 7), float(9 - line % 5)) for line in range(3000)]
    visits = spark.createDataFrame(rows, "patient_id long, date date, export_line long, dss_entered double, edss_entered double")
    once = deciding_visits(visits)
    assert once.count() <= 12 and canonical(once.collect()) == canonical(deciding_visits(once).collect())
