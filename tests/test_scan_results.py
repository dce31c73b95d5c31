"""The long table of the scan holds every figure of every test, and is written whole."""

from __future__ import annotations

import math

import pytest

from cohortscan import jobs
from cohortscan.study import Study

TESTS = (
    "shapiro_wilk", "welch_t_test", "rank_sum_test", "one_way_anova", "kruskal_wallis", "chi_square_test",
    "fisher_exact_test", "linear_model_scan", "negative_binomial_scan", "cox_model_scan", "log_rank_test",
)
CELL = ("allele", "encoding", "outcome")
TEXTS = {*CELL, "level", "term", "method", "status"}


def _same(a, b):
    return a == b or (a is None and b is None) or (a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-9) or math.isnan(a) and math.isnan(b)))


@pytest.fixture(scope="module")
def scan(spark, small):
    return Study(spark, small).scan


def test_every_figure_of_every_test(scan):
    rows = scan.association_scan().collect()
    found = {(r.allele, r.encoding, r.outcome, r.test, r.term, r.metric): r.value for r in rows}
    assert len(found) == len(rows)
    expected = {}
    for test in TESTS:
        for row in (r.asDict() for r in getattr(scan, test)().collect()):
            term = row.get("term", f"level{row['level']}" if "level" in row else "")
            for metric in row.keys() - TEXTS:
                expected[*(row[c] for c in CELL), test, term, metric] = row[metric]
    assert {key[3] for key in expected} == set(TESTS)
    assert found.keys() == expected.keys()
    assert [key for key, value in expected.items() if not _same(found[key], value)] == []


def test_written_results_read_back(spark, small, scan, tmp_path):
    key = ["allele", "encoding", "outcome", "test", "term", "metric"]
    written = jobs.write_scan_results(spark, small, target=str(tmp_path / "scan")).select(*key).collect()
    assert sorted(written) == sorted(scan.association_scan().select(*key).collect())
