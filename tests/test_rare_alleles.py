"""The tests of the scan on data that rare alleles give; all rows are invented."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from cohortscan.plans.disability import severity_scores
from cohortscan.stats import means, models, props, survival
from cohortscan.stats.exact_tables import fisher_p
from test_statistics import SLEEP, cells, hist_frame, values_frame


def test_two_levels_need_not_be_neighbours(spark):
    """Copy counts 0 and 2, no patient with one copy."""
    groups = {0: SLEEP[0], 2: SLEEP[1]}
    hist = hist_frame(spark, groups)
    welch = means.welch_t_test(means.level_moments(hist), cells(spark)).first()
    assert (welch.t, welch.p) == pytest.approx((-1.860813, 0.079394), abs=1e-6)
    ranked, ties = means.pooled_ranks(values_frame(spark, groups))
    rank = means.rank_sum_test(means.level_rank_sums(hist, ranked), ties, cells(spark)).first()
    assert rank.w == 25.5 and rank.p == pytest.approx(0.069328, abs=1e-6)


def test_rates_of_a_level_that_are_all_zero(spark):
    rates = {0: [0, 0, 0.5, 1.5, 2, 8], 1: [0.0, 0.0]}
    out = {r.term: r for r in models.negative_binomial_scan(hist_frame(spark, rates, outcome="arr_during_rr_phase")).collect()}
    assert out["(Intercept)"].estimate == pytest.approx(math.log(2), abs=1e-6)
    assert math.isfinite(out["(Intercept)"].se) and out["(Intercept)"].theta > 0
    assert out["level1"].estimate == -math.inf and out["level1"].se == math.inf


def test_one_early_event_in_a_large_cohort():
    """Ten carriers among 30,000; the score equation has a closed solution."""
    events = np.array([[0.0, 1.0], [1.0, 0.0]])
    at_risk = np.array([[30_000.0, 29_990.0], [10.0, 9.0]])
    ((_, coefficient, *_, status),) = survival.fit_cox("has_allele", [0, 1], events, at_risk)
    assert status == "ok"
    assert coefficient == pytest.approx(math.log(math.sqrt(30_000 * 29_990 / 90)), abs=1e-6)


def test_fisher_of_thousands_of_patients_against_the_plain_sum():
    table = np.array([[40, 55, 25], [2_100, 3_000, 2_180]])
    row, cols = int(table[0].sum()), table.sum(axis=0)
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    def log_p(a, b):
        return sum(log_choose(int(n), k) for n, k in zip(cols, (a, b, row - a - b), strict=True)) - log_choose(int(cols.sum()), row)

    observed = log_p(*table[0, :2].tolist())
    every = (log_p(a, b) for a in range(row + 1) for b in range(row + 1 - a))
    assert fisher_p(table) == pytest.approx(sum(math.exp(p) for p in every if p <= observed + 1e-7), rel=1e-6)


def test_unknown_age_has_no_severity_score(spark):
    latest = spark.createDataFrame(
        [(1, None, 40.0, 5.0, None, 3.0, 3.0), (2, 12.0, 95.0, 5.0, 0.5, 3.0, 3.0)],
        "patient_id long, age_global double, age_rr_phase double, dd_global double, dd_rr_phase double, iedss_global double, iedss_rr_phase double",
    )
    norms = spark.createDataFrame([("age", 16, 3.0, 1.0), ("age", 40, 3.0, 5.0), ("duration", 5, 3.0, 7.0)], "scale string, bucket int, edss double, score double")
    found = {r.patient_id: tuple(r)[1:] for r in severity_scores(latest, norms).collect()}
    assert found == {1: (None, 5.0, 7.0, None), 2: (1.0, 5.0, 7.0, None)}


def test_fisher_p_of_three_by_three_tables_at_every_size():
    small = np.array([[9, 2, 1], [3, 4, 2], [0, 2, 5]])
    rows, cols, total = small.sum(axis=1), small.sum(axis=0), 0.0
    constant = sum(math.lgamma(x + 1) for x in (*rows, *cols)) - math.lgamma(small.sum() + 1)

    def logp(table):
        return constant - sum(math.lgamma(x + 1) for x in table.ravel())

    for a, b, c, d in itertools.product(*(range(int(n) + 1) for n in (rows[0], rows[0], rows[1], rows[1]))):
        table = np.array([[a, b, rows[0] - a - b], [c, d, rows[1] - c - d], [0, 0, 0]])
        table[2] = cols - table.sum(axis=0)
        if table.min() >= 0 and logp(table) <= logp(small) + 1e-7:
            total += math.exp(logp(table))
    assert fisher_p(small) == pytest.approx(total, rel=1e-6)

    large = np.array([[1440, 430, 320], [480, 190, 110], [60, 18, 14]])
    drawn = props.simulate_fisher_hits(large, 200_000, 1) / 200_000
    assert fisher_p(large) == pytest.approx(drawn, abs=0.005)
    assert fisher_p(large.T) == pytest.approx(fisher_p(large), rel=1e-6)
