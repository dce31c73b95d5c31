"""Medians, concordance errors and the test of lasting hazards, against patient-by-patient calculations."""

from __future__ import annotations

import numpy as np
import pytest

from cohortscan.stats import cox_checks, survival
from test_statistics import CELL_SCHEMA, _risk


def risk_of(spark, patients, encoding="allele_count"):
    """Risk table of (level, day, event) rows."""
    rows = [(1, encoding, "progression_onset", lv, day, int(event), int(not event)) for lv, day, event in patients]
    frame = spark.createDataFrame(rows, CELL_SCHEMA + ", duration_days int, events bigint, censored bigint")
    return frame.groupBy("allele", "encoding", "outcome", "level", "duration_days").agg({"events": "sum", "censored": "sum"}) \
        .withColumnRenamed("sum(events)", "events").withColumnRenamed("sum(censored)", "censored")


@pytest.fixture(scope="module")
def patients():
    rng = np.random.default_rng(5)
    return [(int(lv), int(rng.exponential(300 / (1 + lv))) // 20, bool(rng.random() < 0.7)) for lv in rng.integers(0, 3, 90)]


def test_medians_of_the_remission_data(spark):
    curves = survival.kaplan_meier_curves(_risk(spark))
    found = {r.level: r for r in survival.survival_medians(survival.curve_limits(curves)).collect()}
    days = {k: [x and round(x * 365.25, 6) for x in (r.median, r.ci_low, r.ci_high)] for k, r in found.items()}
    assert days == {0: [23, 16, None], 1: [8, 4, 12]}
    assert [(r.n, r.events) for r in (found[0], found[1])] == [(21, 9), (21, 21)]


def test_a_curve_that_rests_on_one_half(spark):
    rows = risk_of(spark, [(0, 10, True), (0, 20, True), (0, 40, True), (0, 50, True), (1, 5, True), (1, 9, False), (2, 7, False)])
    found = {r.level: r.median for r in survival.survival_medians(survival.curve_limits(survival.kaplan_meier_curves(rows))).collect()}
    assert found[0] * 365.25 == pytest.approx(30) and found[1] * 365.25 == pytest.approx(5) and found[2] is None


def test_checks_of_the_remission_data(spark):
    r = cox_checks.cox_concordance(_risk(spark)).first()
    assert (r.pairs, r.concordant, r.discordant, r.tied) == (713, 335, 64, 314)
    assert (r.concordance, r.se) == pytest.approx((0.690042, 0.041135), abs=1e-6)
    r = cox_checks.proportional_hazards_test(_risk(spark)).first()
    assert r.df == 1 and (r.chi2, r.p) == pytest.approx((0.000197, 0.988812), abs=1e-6)


def test_concordance_by_pairs(spark, patients):
    table = risk_of(spark, patients)
    terms = survival.cox_model_scan(table).collect()
    hazards = np.exp(survival.design("allele_count", [0, 1, 2])[0][:, 1:] @ [t.coefficient for t in sorted(terms, key=lambda t: t.term)])
    kinds, a, b = {"concordant": 0, "discordant": 0, "tied": 0}, np.zeros(len(patients)), np.zeros(len(patients))
    for i, (lv, day, event) in enumerate(patients):
        for j, (other, later, also) in enumerate(patients):
            if i != j and event and (later > day or later == day and not also):
                kind = "tied" if lv == other else "concordant" if hazards[lv] > hazards[other] else "discordant"
                kinds[kind] += 1
                for k in (i, j):
                    b[k] += 1
                    a[k] += {"concordant": 1, "tied": 0.5, "discordant": 0}[kind]
    r = cox_checks.cox_concordance(table).first()
    assert {k: r[k] for k in kinds} == kinds and r.pairs == sum(kinds.values())
    c = (kinds["concordant"] + kinds["tied"] / 2) / r.pairs
    assert (r.concordance, r.se) == pytest.approx((c, np.sqrt((((a - c * b) / r.pairs) ** 2).sum())))


def test_lasting_hazards_by_derivatives(spark, patients):
    """Gradient and curvature of the extended likelihood, by differences."""
    table = risk_of(spark, patients)
    terms = sorted(survival.cox_model_scan(table).collect(), key=lambda t: t.term)
    z = survival.design("allele_count", [0, 1, 2])[0][:, 1:]
    beta = np.array([*(t.coefficient for t in terms), 0, 0])
    level, day, event = (np.array(x) for x in zip(*patients))

    def loglik(parameters):
        out = 0.0
        for t in np.unique(day[event]):
            eta = np.hstack([z, z * t / 365.25])[level] @ parameters
            failed, risk = event & (day == t), np.exp(eta)
            for r in range(failed.sum()):
                out -= np.log(risk[day >= t].sum() - r / failed.sum() * risk[failed].sum())
            out += eta[failed].sum()
        return out

    step = np.diag([1e-3, 1e-3, 1e-2, 1e-2])
    gradient = np.array([(loglik(beta + s) - loglik(beta - s)) / (2 * s.max()) for s in step])
    info = -np.array([[(loglik(beta + s + u) - loglik(beta + s - u) - loglik(beta - s + u) + loglik(beta - s - u)) / (4 * s.max() * u.max()) for u in step] for s in step])
    r = cox_checks.proportional_hazards_test(table).first()
    assert r.df == 2 and r.chi2 == pytest.approx(gradient @ np.linalg.solve(info, gradient), rel=1e-3)


def test_degenerate_cells(spark):
    one_time = risk_of(spark, [(0, 10, True), (0, 20, False), (1, 10, True), (1, 30, False), (1, 30, False)], "has_allele")
    r = cox_checks.proportional_hazards_test(one_time).first()
    assert (r.chi2, r.df, r.p) == (None, 1, None)
    no_events = risk_of(spark, [(0, 10, False), (1, 20, False)], "has_allele")
    r = cox_checks.cox_concordance(no_events).first()
    assert (r.pairs, r.concordant, r.concordance, r.se) == (0, None, None, None)
    assert cox_checks.proportional_hazards_test(no_events).first().chi2 is None
    diverging = risk_of(spark, [(0, 10, False), (0, 12, False), (1, 5, True), (1, 6, True)], "has_allele")
    r = cox_checks.cox_concordance(diverging).first()
    assert (r.pairs, r.concordant, r.concordance) == (5, None, None)
