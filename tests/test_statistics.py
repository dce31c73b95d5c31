"""Known answers for every test of the scan, through the same Spark code the jobs use.

The data sets are small public classics (Student's sleep data, Dobson's plant
weights, Fisher's tea tasting, Freireich's remission times) plus a few
invented tables; each is fed in as a level histogram.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscan.stats import means, models, props, survival
from cohortscan.stats.distributions import gamma_steps
from cohortscan.stats.exact_tables import fisher_p

SLEEP = {
    0: [0.7, -1.6, -0.2, -1.2, -0.1, 3.4, 3.7, 0.8, 0.0, 2.0],
    1: [1.9, 0.8, 1.1, 0.1, -0.1, 4.4, 5.5, 1.6, 4.6, 3.4],
}
PLANTS = {
    0: [4.17, 5.58, 5.18, 6.11, 4.5, 4.61, 5.17, 4.53, 5.33, 5.14],
    1: [4.81, 4.17, 4.41, 3.59, 5.87, 3.83, 6.03, 4.89, 4.32, 4.69],
    2: [6.31, 5.12, 5.54, 5.5, 5.37, 5.29, 4.92, 6.15, 5.8, 5.26],
}
# Remission weeks; a negative number marks a censored time.
REMISSION = {
    0: [6, 6, 6, -6, 7, -9, 10, -10, -11, 13, 16, -17, -19, -20, 22, 23, -25, -32, -32, -34, -35],
    1: [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23],
}
CELL_SCHEMA = "allele int, encoding string, outcome string, level int"


def hist_frame(spark, groups, encoding="has_allele", outcome="disease_duration"):
    rows = [(1, encoding, outcome, lv, float(v), n) for lv, vals in groups.items() for v, n in Counter(vals).items()]
    return spark.createDataFrame(rows, CELL_SCHEMA + ", value double, n bigint")


def cells(spark, encoding="has_allele", outcome="disease_duration"):
    return spark.createDataFrame([(1, encoding, outcome)], "allele int, encoding string, outcome string")


def values_frame(spark, groups, outcome="disease_duration"):
    rows = [(outcome, float(v)) for vals in groups.values() for v in vals]
    return spark.createDataFrame(rows, "outcome string, value double")


def test_welch(spark):
    h = hist_frame(spark, SLEEP)
    r = means.welch_t_test(means.level_moments(h), cells(spark)).collect()[0]
    assert r.t == pytest.approx(-1.860813, abs=1e-6)
    assert r.df == pytest.approx(17.776474, abs=1e-6)
    assert r.p == pytest.approx(0.079394, abs=1e-6)
    assert (r.ci_low, r.ci_high) == pytest.approx((-3.365483, 0.205483), abs=1e-6)


def test_ranks_of_many_values_are_spread_over_tasks(spark):
    rng = np.random.default_rng(2)
    outcomes = {name: np.round(rng.normal(size=4000), 3) for name in ("a", "b")}
    values = spark.createDataFrame([(k, float(v)) for k, vals in outcomes.items() for v in vals], "outcome string, value double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = values.groupBy("outcome", "value").agg(F.count("*").alias("t"))
        assert means.range_totals(counts)[1].groupBy("outcome").count().agg(F.min("count")).first()[0] > 2
        ranked, ties = means.pooled_ranks(values)
        found = {(r.outcome, r.value): r.midrank for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for name, vals in outcomes.items():
        ordered = np.sort(vals)
        for v in np.unique(vals):
            assert found[name, v] == (np.searchsorted(ordered, v) + 1 + np.searchsorted(ordered, v, "right")) / 2
    assert {r.outcome: r.pooled for r in ties.collect()} == {"a": 4000, "b": 4000}


def test_rank_sum_normal_with_ties(spark):
    h = hist_frame(spark, SLEEP)
    ranked, ties = means.pooled_ranks(values_frame(spark, SLEEP))
    r = means.rank_sum_test(means.level_rank_sums(h, ranked), ties, cells(spark)).collect()[0]
    assert r.w == 25.5 and r.method == "normal"
    assert r.p == pytest.approx(0.069328, abs=1e-6)


def test_rank_sum_exact_matches_enumeration():
    # All 10 ways to pick 2 ranks out of 5: W = rank sum - 3.
    ws = sorted(a + b - 3 for a in range(1, 6) for b in range(a + 1, 6))
    assert means.rank_sum_p(0, 2, 3, 0.0, True) == pytest.approx(min(1, 2 * ws.count(0) / 10))


def test_anova_and_kruskal(spark):
    h = hist_frame(spark, PLANTS, encoding="allele_count")
    c = cells(spark, encoding="allele_count")
    a = means.one_way_anova(means.level_moments(h), c).collect()[0]
    assert (a.ss_between, a.ss_within) == pytest.approx((3.76634, 10.49209), abs=1e-5)
    assert a.f == pytest.approx(4.846088, abs=1e-6) and a.p == pytest.approx(0.015910, abs=1e-6)
    assert a.residual_se == pytest.approx(0.623375, abs=1e-6)
    ranked, ties = means.pooled_ranks(values_frame(spark, PLANTS))
    k = means.kruskal_wallis(means.level_rank_sums(h, ranked), ties, c).collect()[0]
    assert k.h == pytest.approx(7.988229, abs=1e-6) and k.p == pytest.approx(0.018424, abs=1e-6)


def test_shapiro_exact_small_sample(spark):
    h = hist_frame(spark, {0: [1, 2, 4]})
    levels = spark.createDataFrame([(1, "has_allele", "disease_duration", 0)], CELL_SCHEMA)
    r = means.shapiro_wilk(h, means.level_moments(h), levels).collect()[0]
    assert r.w == pytest.approx(0.964286, abs=1e-6) and r.p == pytest.approx(0.636887, abs=1e-5)


def test_shapiro_of_plant_weights(spark):
    h = hist_frame(spark, {0: PLANTS[0]})
    levels = spark.createDataFrame([(1, "has_allele", "disease_duration", 0)], CELL_SCHEMA)
    r = means.shapiro_wilk(h, means.level_moments(h), levels).first()
    assert (r.w, r.p) == pytest.approx((0.95668, 0.7475), abs=1e-4)


@pytest.mark.parametrize("size", [3, 6, 7, 40, 201, 3_000, 20_001])
def test_normal_score_sums_against_every_rank(size):
    scores = np.array([means._qnorm((i - 0.375) / (size + 0.25)) for i in range(1, size + 1)])
    ranks = np.unique(np.linspace(0, size, 500).astype(int))
    plain, square = means._scores_up_to(ranks, size)
    assert plain == pytest.approx(np.append(0, np.cumsum(scores))[ranks], abs=1e-8)
    assert square == pytest.approx(np.append(0, np.cumsum(scores**2))[ranks], abs=1e-8)


def test_points_of_a_value_that_most_patients_share(spark):
    levels = spark.createDataFrame([(1, "has_allele", "disease_duration", 0)], CELL_SCHEMA)
    hist = hist_frame(spark, {0: [0.0] * 25_000 + [1.0, 2.0]})
    rows = sorted((r["rank"], r["sample"]) for r in means.qq_points(hist, levels).collect())
    assert rows == [(i, 0.0) for i in range(1, 25_001)] + [(25_001, 1.0), (25_002, 2.0)]


def test_qq_points(spark):
    h = hist_frame(spark, {0: [1, 2, 4, 8]})
    levels = spark.createDataFrame([(1, "has_allele", "disease_duration", 0)], CELL_SCHEMA)
    rows = sorted(means.qq_points(h, levels).collect(), key=lambda r: r["rank"])
    assert [r.sample for r in rows] == [1, 2, 4, 8]
    assert [r.theoretical for r in rows] == pytest.approx([-1.049131, -0.299307, 0.299307, 1.049131], abs=1e-6)
    assert rows[0].line_slope == pytest.approx(2.409229, abs=1e-6)


def test_linear_model_ordered_contrasts(spark):
    h = hist_frame(spark, PLANTS, encoding="allele_count", outcome="age_at_onset")
    out = {r.term: r for r in models.linear_model_scan(means.level_moments(h)).collect()}
    assert out["(Intercept)"].estimate == pytest.approx(5.073, abs=1e-9)
    assert out["(Intercept)"].se == pytest.approx(0.113812, abs=1e-6)
    assert out[".L"].estimate == pytest.approx(0.349311, abs=1e-6)
    assert out[".Q"].estimate == pytest.approx(0.504595, abs=1e-6)
    assert out[".Q"].se == pytest.approx(0.197128, abs=1e-6)
    assert out[".L"].r2 == pytest.approx(0.264148, abs=1e-6)


def test_negative_binomial(spark):
    rates = {0: [0, 0, 0.5, 1.5, 2, 8], 1: [0, 0.5, 3.5, 5, 9, 18]}
    h = hist_frame(spark, rates, outcome="arr_during_rr_phase")
    out = {r.term: r for r in models.negative_binomial_scan(h).collect()}
    assert out["(Intercept)"].estimate == pytest.approx(0.693147, abs=1e-6)
    assert out["(Intercept)"].se == pytest.approx(0.554833, abs=1e-5)
    assert out["level1"].estimate == pytest.approx(1.098612, abs=1e-6)
    assert out["level1"].se == pytest.approx(0.748415, abs=1e-5)
    assert out["level1"].theta == pytest.approx(0.742368, abs=1e-5)
    assert out["level1"].status == "ok"


def test_negative_binomial_under_dispersed_caps_theta(spark):
    flat = {0: [0.2, 0.4, 0.6], 1: [0.5, 0.7, 0.9]}
    h = hist_frame(spark, flat, outcome="arr_during_rr_phase")
    out = {r.term: r for r in models.negative_binomial_scan(h).collect()}
    assert out["(Intercept)"].estimate == pytest.approx(-0.916291, abs=1e-6)
    assert out["level1"].estimate == pytest.approx(0.559616, abs=1e-6)
    assert out["level1"].status == "theta_cap"


def _risk(spark):
    rows = Counter()
    for lv, times in REMISSION.items():
        for t in times:
            rows[(lv, abs(t), t > 0)] += 1
    data = [(1, "has_allele", "date_of_first_dss_6", lv, d, n if e else 0, 0 if e else n) for (lv, d, e), n in rows.items()]
    frame = spark.createDataFrame(data, CELL_SCHEMA + ", duration_days int, events bigint, censored bigint")
    return frame.groupBy("allele", "encoding", "outcome", "level", "duration_days").sum("events", "censored") \
        .withColumnRenamed("sum(events)", "events").withColumnRenamed("sum(censored)", "censored")


def test_cox_efron(spark):
    r = survival.cox_model_scan(_risk(spark)).collect()[0]
    assert r.coefficient == pytest.approx(1.572125, abs=1e-6)
    assert r.se == pytest.approx(0.412397, abs=1e-6)
    assert r.lr == pytest.approx(16.351691, abs=1e-5)
    assert r.wald == pytest.approx(14.532617, abs=1e-5)
    assert r.score == pytest.approx(17.246537, abs=1e-5)
    assert r.concordance == pytest.approx(0.690042, abs=1e-6)


def test_cox_ties_against_a_term_for_each_event():
    events = np.array([[3.0, 1.0, 90.0], [2.0, 0.0, 40.0]])
    at_risk = np.array([[5_000.0, 900.0, 400.0], [3_000.0, 700.0, 50.0]])
    z, beta = np.array([[0.0], [1.0]]), np.array([0.7])
    risk = np.exp(z @ beta)
    loglik, score, info = float(events[1].sum() * 0.7), events[1].sum(), 0.0
    for e, n in zip(events.T, at_risk.T, strict=True):
        for r in range(int(e.sum())):
            left = risk * (n - r * e / e.sum())
            share = left[1] / left.sum()
            loglik, score, info = loglik - np.log(left.sum()), score - share, info + share * (1 - share)
    found = survival.cox_terms(beta, z, events, at_risk)
    assert (found[0], found[1][0], found[2][0, 0]) == pytest.approx((loglik, score, info), rel=1e-11)


@pytest.mark.parametrize("x", [0.3, 2.0, 50.0, 1e7])
def test_gamma_steps_are_sums(x):
    terms = x + np.arange(7)
    found = gamma_steps(x, 7)
    assert [float(f) for f in found] == pytest.approx([np.log(terms).sum(), (1 / terms).sum(), (1 / terms**2).sum()], rel=1e-10)


def test_log_rank_and_kaplan_meier(spark):
    risk = _risk(spark)
    lr = survival.log_rank_test(risk).collect()[0]
    assert lr.chi2 == pytest.approx(16.792941, abs=1e-5) and lr.p == pytest.approx(4.1688e-05, rel=1e-3)
    km = {(r.level, round(r.time * 365.25)): r.survival for r in survival.kaplan_meier_curves(risk).collect()}
    assert km[(0, 6)] == pytest.approx(0.857143, abs=1e-6)
    assert km[(0, 10)] == pytest.approx(0.752941, abs=1e-6)
    assert km[(0, 23)] == pytest.approx(0.448179, abs=1e-6)
    curve = [km[k] for k in sorted(km) if k[0] == 1]
    assert all(a >= b for a, b in zip(curve, curve[1:]))
    assert curve[-1] == 0.0


def _counts(spark, table, outcome="gender"):
    rows = [(1, "allele_count", outcome, i, f"c{j}", int(n)) for i, row in enumerate(table) for j, n in enumerate(row)]
    return spark.createDataFrame(rows, CELL_SCHEMA + ", category string, n bigint")


def test_chi_square(spark):
    tea = props.chi_square_test(_counts(spark, [[3, 1], [1, 3]])).collect()[0]
    assert tea.x2 == pytest.approx(0.5) and tea.p == pytest.approx(0.479500, abs=1e-6)
    wide = props.chi_square_test(_counts(spark, [[3, 1, 0], [0, 2, 3]])).collect()[0]
    assert wide.x2 == pytest.approx(6.3) and wide.df == 2 and wide.p == pytest.approx(0.042852, abs=1e-6)


def test_fisher_exact(spark):
    tea = props.fisher_exact_test(_counts(spark, [[3, 1], [1, 3]])).collect()[0]
    assert tea.p == pytest.approx(0.485714, abs=1e-6)
    assert tea.odds_ratio == pytest.approx(6.408320, abs=1e-5)
    assert (tea.ci_low, tea.ci_high) == pytest.approx((0.211736, 626.2435), rel=1e-5)
    wide = props.fisher_exact_test(_counts(spark, [[3, 1, 0], [0, 2, 3]])).collect()[0]
    assert wide.p == pytest.approx(0.142857, abs=1e-6) and wide.odds_ratio is None


def test_fisher_monte_carlo_close_to_exact(spark):
    table = [[6, 3, 2], [2, 5, 4], [1, 2, 7]]
    exact = fisher_p(np.array(table))
    mc = props.fisher_exact_monte_carlo(_counts(spark, table)).collect()[0]
    assert mc.draws >= 100_000 and mc.method == "monte_carlo"
    assert abs(mc.p - exact) < 0.005


def test_fisher_simulation_with_rows_filled_early():
    # Rows that fill before their last column once left no column to draw from.
    table = np.array([[2, 1, 2], [0, 0, 2], [2, 0, 0]])
    hits = props.simulate_fisher_hits(table, 200_000, 7)
    assert abs((1 + hits) / (1 + 200_000) - fisher_p(table)) < 0.005
