"""The scan jobs against a brute-force calculation on patient rows.

The jobs work on level histograms built without a patient-by-allele product.
Here every cell is rebuilt the slow way, one patient at a time in pandas,
and the statistics are computed from the raw values with NumPy: validity,
means, the t and rank tests, the analysis of variance, contingency tables,
least squares, the log-rank test, Cox fits and Kaplan-Meier curves.  The
odd tables add null outcomes, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from cohortscan import jobs
from cohortscan.stats.cells import LREG_OUTCOMES, MEANS_OUTCOMES, PROPS_OUTCOMES, COX_OUTCOMES

ENCODINGS = ("has_allele", "is_homozigous", "allele_count")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def typed(spark, folder):
    f = jobs.patient_features(spark, folder).toPandas()
    return f[f["drb1_allele_1"].notna() & f["drb1_allele_2"].notna()].reset_index(drop=True)


def _level(copies: pd.Series, encoding: str) -> pd.Series:
    if encoding == "has_allele":
        return (copies > 0).astype(int)
    if encoding == "is_homozigous":
        return (copies == 2).astype(int)
    return copies


def allele_levels(typed: pd.DataFrame):
    """(allele, encoding, level of each patient) for encodings with two or more levels."""
    alleles = sorted(set(typed["drb1_allele_1"].astype(int)) | set(typed["drb1_allele_2"].astype(int)))
    for a in alleles:
        copies = (typed["drb1_allele_1"] == a).astype(int) + (typed["drb1_allele_2"] == a).astype(int)
        for enc in ENCODINGS:
            level = _level(copies, enc)
            if level.nunique() >= 2:
                yield a, enc, level


def brute_cells(typed: pd.DataFrame, outcomes) -> dict:
    """(allele, encoding, outcome) -> {level: values}, one patient row at a time."""
    out = {}
    for a, enc, level in allele_levels(typed):
        for o in outcomes:
            out[(a, enc, o)] = {
                int(lv): typed.loc[(level == lv) & typed[o].notna(), o].to_numpy() for lv in sorted(level.unique())
            }
    return out


def _valid(groups: dict) -> bool:
    return all(len(v) >= 3 and len(set(v.tolist())) >= 2 for v in groups.values())


def _by_cell(df) -> dict:
    return {(r["allele"], r["encoding"], r["outcome"]): r for r in (row.asDict() for row in df.collect())}


def test_sample_validity(spark, folder, typed):
    got = {
        (r.allele, r.encoding, r.outcome, r.level): (r.n, r.distinct_values, r.cell_ok)
        for r in jobs.sample_validity(spark, folder).collect()
        if r.family != "cox"
    }
    want = {}
    for key, groups in brute_cells(typed, MEANS_OUTCOMES + PROPS_OUTCOMES + LREG_OUTCOMES).items():
        ok = _valid(groups)
        for lv, v in groups.items():
            want[(*key, lv)] = (len(v), len(set(v.tolist())), ok)
    assert got == want


def test_welch_and_means(spark, folder, typed):
    got = _by_cell(jobs.welch_t_test(spark, folder))
    want = {k: g for k, g in brute_cells(typed, MEANS_OUTCOMES).items() if len(g) == 2 and _valid(g)}
    assert set(got) == set(want)
    for key, g in want.items():
        x, y = g[0].astype(float), g[1].astype(float)
        sx, sy = x.var(ddof=1) / len(x), y.var(ddof=1) / len(y)
        t = (x.mean() - y.mean()) / math.sqrt(sx + sy)
        df = (sx + sy) ** 2 / (sx**2 / (len(x) - 1) + sy**2 / (len(y) - 1))
        r = got[key]
        assert (r["mean_0"], r["mean_1"]) == pytest.approx((x.mean(), y.mean()), rel=1e-9)
        assert r["t"] == pytest.approx(t, rel=1e-7, abs=1e-9)
        assert r["df"] == pytest.approx(df, rel=1e-7)


def _midranks(groups: dict) -> dict:
    pooled = pd.Series(np.concatenate(list(groups.values())))
    ranks = pooled.rank(method="average").to_numpy()
    out, start = {}, 0
    for lv, v in groups.items():
        out[lv] = ranks[start:start + len(v)]
        start += len(v)
    return out


def test_rank_sum_and_kruskal_wallis(spark, folder, typed):
    cells = brute_cells(typed, MEANS_OUTCOMES)
    got_w = _by_cell(jobs.rank_sum_test(spark, folder))
    want_w = {k: g for k, g in cells.items() if len(g) == 2 and _valid(g)}
    assert set(got_w) == set(want_w)
    for key, g in want_w.items():
        r0 = _midranks(g)[0]
        assert got_w[key]["w"] == pytest.approx(r0.sum() - len(r0) * (len(r0) + 1) / 2, rel=1e-12)
    got_h = _by_cell(jobs.kruskal_wallis(spark, folder))
    want_h = {k: g for k, g in cells.items() if len(g) >= 3 and _valid(g)}
    assert set(got_h) == set(want_h)
    for key, g in want_h.items():
        ranks = _midranks(g)
        n = sum(len(v) for v in g.values())
        h = 12.0 / (n * (n + 1)) * sum(r.sum() ** 2 / len(r) for r in ranks.values()) - 3 * (n + 1)
        _, ties = np.unique(np.concatenate(list(g.values())), return_counts=True)
        h /= 1 - (ties**3 - ties).sum() / (n**3 - n)
        assert got_h[key]["h"] == pytest.approx(h, rel=1e-9)
        assert got_h[key]["df"] == len(g) - 1


def test_one_way_anova(spark, folder, typed):
    got = _by_cell(jobs.one_way_anova(spark, folder))
    want = {k: g for k, g in brute_cells(typed, MEANS_OUTCOMES).items() if len(g) >= 3 and _valid(g)}
    assert set(got) == set(want)
    for key, g in want.items():
        allv = np.concatenate([v.astype(float) for v in g.values()])
        within = sum(((v - v.mean()) ** 2).sum() for v in g.values())
        between = sum(len(v) * (v.mean() - allv.mean()) ** 2 for v in g.values())
        assert got[key]["ss_within"] == pytest.approx(within, rel=1e-9)
        assert got[key]["ss_between"] == pytest.approx(between, rel=1e-7, abs=1e-6 * within)


def test_contingency_counts(spark, folder, typed):
    got = {
        (r.allele, r.encoding, r.outcome, r.level, r.category): r.n
        for r in jobs.contingency_counts(spark, folder).collect()
    }
    want = {}
    for (a, enc, o), g in brute_cells(typed, PROPS_OUTCOMES).items():
        cats = sorted({c for v in g.values() for c in v.tolist()})
        for lv, v in g.items():
            for c in cats:
                want[(a, enc, o, lv, c)] = int((v == c).sum())
    assert got == want


def _poly_contrast(levels: list[int]) -> np.ndarray:
    if len(levels) == 2:
        return np.array([[-1.0], [1.0]]) / math.sqrt(2)
    return np.array([[-1.0, 1.0], [0.0, -2.0], [1.0, 1.0]]) / np.array([math.sqrt(2), math.sqrt(6)])


def test_linear_model_estimates(spark, folder, typed):
    got = {}
    for r in jobs.linear_model_scan(spark, folder).collect():
        got.setdefault((r.allele, r.encoding, r.outcome), {})[r.term] = (r.estimate, r.se)
    # "(Intercept)" sorts before the contrast terms (".L", ".Q", "level1").
    got = {k: [v[t] for t in sorted(v)] for k, v in got.items()}
    outcomes = tuple(o for o in LREG_OUTCOMES if not o.startswith("arr_"))
    checked = 0
    for key, g in brute_cells(typed, outcomes).items():
        if key not in got:
            continue
        levels = sorted(g)
        y = np.concatenate([g[lv].astype(float) for lv in levels])
        if key[1] == "allele_count":
            c = _poly_contrast(levels)
            rows = np.concatenate([np.repeat(c[i:i + 1], len(g[lv]), axis=0) for i, lv in enumerate(levels)])
        else:
            rows = np.concatenate([np.full((len(g[lv]), 1), float(lv)) for lv in levels])
        x = np.column_stack([np.ones(len(y)), rows])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        sigma2 = resid @ resid / (len(y) - x.shape[1])
        se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
        est = [v[0] for v in got[key]]
        ses = [v[1] for v in got[key]]
        assert est == pytest.approx(list(beta), rel=1e-7, abs=1e-9)
        assert ses == pytest.approx(list(se), rel=1e-7)
        checked += 1
    assert checked > 0


def test_log_rank(spark, folder, typed):
    got = _by_cell(jobs.log_rank_test(spark, folder))
    onset = pd.to_datetime(typed["ms_onset"])
    follow = pd.to_datetime(typed["last_clinical_follow_up"])
    checked = 0
    for o in COX_OUTCOMES:
        end = pd.to_datetime(typed[o])
        days = (end.fillna(follow) - onset).dt.days
        for a, enc, level in allele_levels(typed):
            key = (a, enc, o)
            if key not in got or got[key]["chi2"] is None:
                continue
            keep = days.notna()
            sub = pd.DataFrame({"_days": days[keep], "_event": end.notna()[keep], "_lv": level[keep]})
            levels = sorted(sub["_lv"].unique())
            times = np.sort(sub.loc[sub["_event"], "_days"].unique())
            k = len(levels)
            o_e = np.zeros(k)
            v = np.zeros((k, k))
            for t in times:
                at = sub["_days"] >= t
                dead = at & sub["_event"] & (sub["_days"] == t)
                n = at.sum()
                d = dead.sum()
                nj = np.array([(at & (sub["_lv"] == L)).sum() for L in levels], dtype=float)
                dj = np.array([(dead & (sub["_lv"] == L)).sum() for L in levels], dtype=float)
                o_e += dj - d * nj / n
                if n > 1:
                    v += d * (n - d) / (n - 1) * (np.diag(nj / n) - np.outer(nj, nj) / n**2)
            chi2 = float(o_e[1:] @ np.linalg.pinv(v[1:, 1:]) @ o_e[1:])
            assert got[key]["chi2"] == pytest.approx(chi2, rel=1e-6)
            checked += 1
    assert checked > 0


def _survival_rows(typed: pd.DataFrame, endpoint: str) -> pd.DataFrame:
    """Days from onset to the endpoint, or to last follow-up when it has no date."""
    onset = pd.to_datetime(typed["ms_onset"])
    end = pd.to_datetime(typed[endpoint])
    days = (end.fillna(pd.to_datetime(typed["last_clinical_follow_up"])) - onset).dt.days
    return pd.DataFrame({"days": days, "event": end.notna()})


def _efron_terms(beta: float, x: np.ndarray, days: np.ndarray, event: np.ndarray) -> tuple[float, float, float]:
    """Log partial likelihood (Efron ties), score and information of one covariate."""
    ll = u = info = 0.0
    w = np.exp(beta * x)
    for t in np.unique(days[event]):
        risk = days >= t
        dead = risk & event & (days == t)
        s = [np.sum(w[risk] * x[risk] ** k) for k in range(3)]
        e = [np.sum(w[dead] * x[dead] ** k) for k in range(3)]
        d = int(dead.sum())
        ll += beta * x[dead].sum()
        u += x[dead].sum()
        for j in range(d):
            f = j / d
            s0, s1, s2 = (s[k] - f * e[k] for k in range(3))
            ll -= math.log(s0)
            u -= s1 / s0
            info += s2 / s0 - (s1 / s0) ** 2
    return ll, u, info


def _efron_fit(x: np.ndarray, days: np.ndarray, event: np.ndarray) -> tuple[float, float]:
    """Newton steps, halved while they lower the likelihood; (coefficient, se)."""
    beta = 0.0
    ll, u, info = _efron_terms(beta, x, days, event)
    for _ in range(100):
        step = u / info
        while True:
            cand = _efron_terms(beta + step, x, days, event)
            if cand[0] >= ll - 1e-12 or abs(step) < 1e-14:
                break
            step /= 2
        beta += step
        ll, u, info = cand
        if abs(step) < 1e-11:
            break
    return beta, 1.0 / math.sqrt(info)


def test_cox_two_level_cells(spark, folder, typed):
    got = {
        (r.allele, r.encoding, r.outcome): (r.coefficient, r.se)
        for r in jobs.cox_model_scan(spark, folder).collect()
        if r.status == "ok" and r.term == "level1"
    }
    checked = 0
    for o in COX_OUTCOMES:
        surv = _survival_rows(typed, o)
        keep = surv["days"].notna().to_numpy()
        for a, enc, level in allele_levels(typed):
            key = (a, enc, o)
            if key not in got or checked >= 12:
                continue
            coef, se = _efron_fit(
                level.to_numpy(dtype=float)[keep], surv["days"].to_numpy()[keep], surv["event"].to_numpy()[keep]
            )
            assert got[key] == pytest.approx((coef, se), rel=1e-6, abs=1e-9)
            checked += 1
    assert checked > 0


def test_kaplan_meier_curves(spark, folder, typed):
    curves = {}
    for r in jobs.kaplan_meier_curves(spark, folder).collect():
        curves.setdefault((r.allele, r.encoding, r.outcome, r.level), []).append((r.time, r.survival))
    checked = 0
    for o in COX_OUTCOMES[:2]:
        surv = _survival_rows(typed, o)
        for a, enc, level in allele_levels(typed):
            for lv in sorted(level.unique()):
                rows = surv[(level == lv) & surv["days"].notna()]
                key = (a, enc, o, int(lv))
                if rows.empty or key not in curves:
                    continue
                s, want = 1.0, []
                for t in np.sort(rows["days"].unique()):
                    at = (rows["days"] >= t).sum()
                    d = ((rows["days"] == t) & rows["event"]).sum()
                    s *= 1 - d / at
                    want.append((t / 365.25, s))
                np.testing.assert_allclose(np.array(sorted(curves[key])), np.array(want), rtol=1e-9, atol=1e-12)
                checked += 1
    assert checked > 0


def test_fisher_monte_carlo_against_exact(spark, folder):
    exact = {(r.allele, r.encoding, r.outcome): r.p for r in jobs.fisher_exact_test(spark, folder).collect()}
    sims = {(r.allele, r.encoding, r.outcome): r.p for r in jobs.fisher_exact_monte_carlo(spark, folder).collect()}
    shared = [k for k in sims if k in exact]
    assert shared
    close = sum(abs(sims[k] - exact[k]) < 0.005 for k in shared)
    assert close >= 0.99 * len(shared)
