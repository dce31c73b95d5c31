"""A hand-worked seven-patient cohort through the feature jobs.

The registry rows below are invented for the test.  Everyone is born on
1970-01-01, has onset on 2000-01-01 and was last seen on 2004-01-01; the
rows exercise first-typing picks, null alleles, the unmatched relapse pair,
skipped milestone levels, the six-month rule and unknown course lengths.
"""

from __future__ import annotations

import datetime
import tempfile

import pytest

from cohortscan import jobs
from cohortscan.plans import genetics
from cohortscan.sources.tables import RAW_SCHEMAS, table_path

D = datetime.date
DOB, ONSET, LAST = "01/01/1970", "01/01/2000", "01/01/2004"


def _personal(pid, wait):
    row = {c.name: None for c in RAW_SCHEMAS["patient_registry"].fields}
    row.update(patient_id=pid, local_identifier=100 + pid, other_identifier=f"00{pid}", gender="F",
               wait_and_see=wait, date_of_birth=DOB, ms_onset=ONSET, last_clinical_follow_up=LAST,
               export_line=pid + 1)
    return tuple(row[c.name] for c in RAW_SCHEMAS["patient_registry"].fields)


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="cohort-case-")
    tables = {
        "patient_registry": [_personal(1, "0"), _personal(2, "0"), _personal(3, "0"), _personal(4, "0"),
                             _personal(5, "1"), _personal(6, None), _personal(7, "0")],
        "diagnosis_registry": [(1, ONSET, None, "1", 2), (2, ONSET, None, "2", 3), (3, ONSET, "01/01/2002", "4", 4),
                               (4, ONSET, ONSET, "5", 5), (5, ONSET, None, "1", 6), (6, ONSET, None, "1", 7),
                               (7, ONSET, None, "1", 8)],
        "clinical_visits": [
            (1, "01/06/2000", 2.0, 2.0, None, None, 1), (1, "01/01/2001", 4.0, 4.5, None, None, 2),
            (1, "02/07/2002", 3.0, 3.0, None, None, 3), (1, "03/07/2002", 1.0, 1.5, None, None, 4),
            (1, "01/01/2003", 1.0, 1.0, None, None, 5), (2, "01/01/2001", 0.0, 0.0, None, None, 6),
            (3, "01/01/2001", 3.5, 3.5, None, None, 7), (3, "01/01/2002", 4.0, 4.0, None, None, 8),
            (3, "01/01/2003", 6.0, 6.0, None, None, 9), (3, "01/01/2004", 6.0, 6.5, None, None, 10),
        ],
        "relapse_episodes": [(1, "01/01/2000", "mild", 1), (1, "01/06/2001", "mild", 2), (3, "01/01/2000", "mild", 3),
                             (3, "01/01/2002", "mild", 4), (3, "sin fecha", "?", 5)],
        "drug_courses": [
            (1, "REBIF", "Stopped", "01/03/2000", "11/03/2000", "01/01/2004", 1),
            (1, None, "Stopped", "01/01/2001", "02/01/2001", "01/01/2004", 2),
            (1, "NATALIZUMAB", "Ongoing", "02/12/2003", None, "01/01/2004", 3),
            (3, "RITUXIMAB", "Stopped", "01/02/2002", None, "01/01/2004", 4),
            (3, "RITUXIMAB", "Stopped", "01/01/2003", "11/01/2003", "01/01/2004", 5),
        ],
        "hla_typing": [(1, 101, "A", "a", "15", "03"), (2, 101, "A", "a", "4", "4"), (3, 102, "B", "b", "15", "15"),
                       (4, 103, "C", "c", "7", "X"), (5, 104, "D", "d", "3", "3"), (6, 105, "E", "e", "1", "1"),
                       (7, 106, "F", "f", "1", "1")],
        "biobank_samples": [("0101", "S1", 101, "DNA", "01/01/2000", 1)],
        "severity_norms": [("age", 30, 3.0, 5.0), ("duration", 3, 3.0, 7.0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(table_path(out, name))
    return out


def by_patient(df):
    return {r.patient_id: r for r in df.collect()}


def test_cohort_and_dosage(spark, folder):
    cohort = by_patient(jobs.base_cohort(spark, folder))
    assert sorted(cohort) == [1, 2, 3, 4]
    assert [cohort[p].drb1_haplotype for p in (1, 2, 3, 4)] == ["3/15", "15/15", None, "3/3"]
    assert cohort[1].age_at_onset == pytest.approx(29.998631, abs=1e-6) and cohort[1].disease_duration == 4.0
    assert [r.allele for r in jobs.observed_alleles(spark, folder).orderBy("allele").collect()] == [3, 7, 15]
    wide = by_patient(jobs.patient_features(spark, folder))
    counts = {p: (wide[p].drb1_03_count, wide[p].drb1_07_count, wide[p].drb1_15_count) for p in wide}
    assert counts == {1: (1, 0, 1), 2: (0, 0, 2), 3: (None, None, None), 4: (2, 0, 0)}
    dosage = jobs.allele_dosage(spark, folder).groupBy("patient_id").sum("allele_count").collect()
    assert all(r[1] == 2 for r in dosage)


def test_relapses(spark, folder):
    r = by_patient(jobs.relapse_rate(spark, folder))
    assert [r[p].relapse_count_until_progression for p in (1, 2, 3, 4)] == [2, 1, 1, 0]
    assert [r[p].duration_of_rr_phase // 86400 for p in (1, 2, 3, 4)] == [1461, 1461, 731, 0]
    assert r[1].arr_during_rr_phase == pytest.approx(0.5) and r[2].arr_during_rr_phase == pytest.approx(0.25)
    assert r[3].arr_during_rr_phase == pytest.approx(0.499658, abs=1e-6) and r[4].arr_during_rr_phase is None
    m = by_patient(jobs.relapse_rate_matched_only(spark, folder))
    assert m[2].relapse_count_until_progression == 0


def test_milestones(spark, folder):
    rows = jobs.dss_milestones(spark, folder).collect()
    got = {(r.patient_id, r.level): r.date_of_first_dss for r in rows}
    assert [got[(1, k)] for k in range(1, 6)] == [D(2000, 6, 1), D(2000, 6, 1), D(2001, 1, 1), D(2001, 1, 1), None]
    assert [got[(3, k)] for k in range(1, 8)] == [D(2002, 1, 1)] * 4 + [D(2003, 1, 1)] * 2 + [None]
    assert all(got[(2, k)] is None for k in range(1, 11))
    at_least = {(r.patient_id, r.level): r.date_of_first_dss for r in jobs.dss_milestones_at_least(spark, folder).collect()}
    assert at_least[(3, 3)] == D(2001, 1, 1) and at_least[(3, 4)] == D(2002, 1, 1)


def test_irreversible_edss(spark, folder):
    rows = sorted(jobs.irreversible_edss_visits(spark, folder).collect(), key=lambda r: (r.patient_id, r.date))
    assert [(r.patient_id, r.iedss) for r in rows] == [(1, 2.0), (1, 3.0), (1, 3.0), (3, 3.5), (3, 4.0), (3, 6.0)]
    latest = by_patient(jobs.latest_irreversible_edss(spark, folder))
    assert (latest[1].iedss_global, latest[1].iedss_rr_phase) == (3.0, 3.0)
    assert (latest[3].iedss_global, latest[3].iedss_rr_phase) == (6.0, 4.0)
    assert sorted(latest) == [1, 3]


def test_treatment(spark, folder):
    f = by_patient(jobs.patient_features(spark, folder))
    days = {p: tuple(None if v is None else v // 86400 for v in (
        f[p].time_on_high_efficacy_treatment, f[p].time_on_moderate_efficacy_treatment, f[p].time_on_other_treatments))
        for p in f}
    assert days == {1: (30, 10, 1), 2: (None, None, None), 3: (None, 0, 0), 4: (None, None, None)}
    assert f[1].date_of_high_efficacy_trt_start == D(2003, 12, 2)
    assert f[3].date_of_high_efficacy_trt_start == D(2002, 2, 1)


def test_published_features_replace_earlier_runs(spark, folder):
    target = tempfile.mkdtemp(prefix="features-")
    first = jobs.write_patient_features(spark, folder, target=target)
    second = jobs.write_patient_features(spark, folder, target=target)
    assert first.count() == second.count() == 4
    assert second.columns == jobs.patient_features(spark, folder).columns


def test_allele_frequencies_without_typed_patients(spark):
    one = spark.createDataFrame([(1, 15, None)], "patient_id long, drb1_allele_1 int, drb1_allele_2 int")
    (row,) = genetics.allele_frequencies(one).collect()
    assert (row.allele, row.patients, row.carriers, row.allele_frequency, row.carrier_frequency) == (15, 0, 0, None, None)
