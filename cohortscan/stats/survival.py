"""Survival analysis of each endpoint across encoding levels.

Durations are whole days, so a cell reduces to a *risk table*: events and
censorings per (level, day).  Its size is bounded by the number of distinct
days, however many patients the cell has; Kaplan-Meier curves, the log-rank
test and the Cox model (Efron ties) are computed per cell from that table in
pandas UDFs.  Times are reported in years of 365.25 days.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.dates import DAYS_PER_YEAR
from cohortscan.stats.cells import CELL, spread_cells
from cohortscan.stats.distributions import chi2_sf, gamma_steps, normal_sf
from cohortscan.stats.models import design

Z975 = 1.959963984540054

#: Survival probabilities closer than this are equal.
SAME_SURVIVAL = 1e-8


def _exp(v: float) -> float:
    """exp that returns infinity instead of raising on overflow."""
    return math.exp(v) if v < 709.0 else float("inf")


def risk_table(hist: DataFrame) -> DataFrame:
    """(cell, level, duration_days, events, censored) from the survival histogram."""
    return hist.groupBy(*CELL, "level", "duration_days").agg(
        F.sum(F.when(F.col("event"), F.col("n")).otherwise(0)).cast("bigint").alias("events"),
        F.sum(F.when(~F.col("event"), F.col("n")).otherwise(0)).cast("bigint").alias("censored"),
    )


def _arrays(group: pd.DataFrame):
    """Distinct days, levels, and (level x day) matrices of events and censorings."""
    days, day = np.unique(group["duration_days"].to_numpy(), return_inverse=True)
    levels, level = np.unique(group["level"].to_numpy(), return_inverse=True)
    ev, ce = np.zeros((2, len(levels), len(days)))
    np.add.at(ev, (level, day), group["events"].to_numpy())
    np.add.at(ce, (level, day), group["censored"].to_numpy())
    at_risk = np.cumsum((ev + ce)[:, ::-1], axis=1)[:, ::-1]
    return days, levels.tolist(), ev, ce, at_risk


KM_SCHEMA = T.StructType(
    [
        T.StructField("allele", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("at_risk", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("censored", T.LongType()),
        T.StructField("survival", T.DoubleType()),
    ]
)


def _km_cell(group: pd.DataFrame) -> pd.DataFrame:
    key = group.iloc[0]
    days, levels, ev, ce, at_risk = _arrays(group)
    factor = np.where(at_risk > 0, 1.0 - ev / np.where(at_risk > 0, at_risk, 1.0), 1.0)
    survival = np.cumprod(factor, axis=1)
    at = np.nonzero(ev + ce > 0)
    return pd.DataFrame(
        {
            **{name: key[name] for name in CELL},
            "level": np.array(levels)[at[0]],
            "time": days[at[1]] / DAYS_PER_YEAR,
            "at_risk": at_risk[at].astype(np.int64),
            "events": ev[at].astype(np.int64),
            "censored": ce[at].astype(np.int64),
            "survival": survival[at],
        }
    )


def kaplan_meier_curves(table: DataFrame) -> DataFrame:
    """Survival per level at each distinct time of that level's rows."""
    return spread_cells(table).groupBy(*CELL).applyInPandas(_km_cell, KM_SCHEMA)


def curve_limits(curves: DataFrame) -> DataFrame:
    """``curves`` with the 95% limits of the survival at each time, ``lower`` and ``upper``.

    The variance of the logarithm is summed along the curve. There are no limits
    where nobody is left. A curve has a row per day at most.
    """
    so_far = Window.partitionBy(*CELL, "level").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("at_risk") - F.col("events")
    spread = F.sum(F.when(left > 0, F.col("events") / (F.col("at_risk") * left))).over(so_far)
    width = F.exp(F.lit(Z975) * F.sqrt(F.coalesce("spread", F.lit(0.0))))
    alive = F.col("survival") > 0
    return curves.withColumn("spread", spread).select(
        *curves.columns,
        F.when(alive, F.col("survival") / width).alias("lower"),
        F.when(alive, F.least(F.lit(1.0), F.col("survival") * width)).alias("upper"),
    )


def survival_medians(limits: DataFrame) -> DataFrame:
    """Patients, events and median survival time of each curve, with the interval that its limits give.

    A median is the first time at which the curve is down to one half; where it
    stays there for a while, the middle between that time and the next fall.
    """

    def halfway(curve: str) -> Column:
        reached = F.min(F.when(F.col(curve) <= 0.5 + SAME_SURVIVAL, F.col("time")))
        below = F.min(F.when(F.col(curve) < 0.5 - SAME_SURVIVAL, F.col("time")))
        return (reached + F.coalesce(below, reached)) / 2

    return limits.groupBy(*CELL, "level").agg(
        F.sum(F.col("events") + F.col("censored")).alias("n"),
        F.sum("events").alias("events"),
        halfway("survival").alias("median"),
        halfway("lower").alias("ci_low"),
        halfway("upper").alias("ci_high"),
    )


LOGRANK_SCHEMA = T.StructType(
    [
        T.StructField("allele", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("chi2", T.DoubleType()),
        T.StructField("df", T.LongType()),
        T.StructField("p", T.DoubleType()),
    ]
)


def log_rank(ev: np.ndarray, at_risk: np.ndarray) -> tuple[float, int]:
    """Log-rank chi-square and its degrees of freedom from (level x time) arrays."""
    k = ev.shape[0]
    d = ev.sum(axis=0)
    n = at_risk.sum(axis=0)
    use = (d > 0) & (n > 0)
    d, n, ev_u, r = d[use], n[use], ev[:, use], at_risk[:, use]
    expected = (d * r / n).sum(axis=1)
    o_e = ev_u.sum(axis=1) - expected
    factor = np.where(n > 1, d * (n - d) / np.where(n > 1, n - 1, 1), 0.0)
    share = r / n
    v = np.zeros((k, k))
    for a in range(k):
        for b in range(k):
            v[a, b] = (factor * share[a] * ((1.0 if a == b else 0.0) - share[b])).sum()
    sub = slice(0, k - 1)
    stat = float(o_e[sub] @ np.linalg.solve(v[sub, sub], o_e[sub]))
    return stat, k - 1


def _logrank_cell(group: pd.DataFrame) -> pd.DataFrame:
    key = group.iloc[0]
    days, levels, ev, ce, at_risk = _arrays(group)
    try:
        stat, df = log_rank(ev, at_risk)
        p = chi2_sf(stat, df)
    except np.linalg.LinAlgError:
        stat, df, p = float("nan"), len(levels) - 1, float("nan")
    return pd.DataFrame(
        [(key["allele"], key["encoding"], key["outcome"], stat, df, p)],
        columns=[f.name for f in LOGRANK_SCHEMA.fields],
    )


def log_rank_test(table: DataFrame) -> DataFrame:
    """Log-rank test across the levels of each cell with two or more levels."""
    return comparable_cells(table).groupBy(*CELL).applyInPandas(_logrank_cell, LOGRANK_SCHEMA)


def cox_steps(beta: np.ndarray, z: np.ndarray, ev: np.ndarray, at_risk: np.ndarray):
    """Efron partial log-likelihood, score and information at ``beta``, for each time with events.

    ``z`` holds the covariate row of each level; ``ev`` and ``at_risk`` are
    (level x time) arrays.  The d tied events of one time have the terms
    f(a - r * b) for r = 0 to d - 1, whose sums have a closed form in the
    gamma functions, so a time costs the same however many events it has.
    Times are the last axis of the results.
    """
    eta = z @ beta
    risk = np.exp(eta)
    times = np.nonzero(ev.sum(axis=0) > 0)[0]
    r_mat, e_mat = at_risk[:, times], ev[:, times]
    d = e_mat.sum(axis=0)
    zr = z * risk[:, None]
    zzr = np.einsum("li,lj,l->lij", z, z, risk)
    s0, e0 = risk @ r_mat, risk @ e_mat
    s1, e1 = zr.T @ r_mat, zr.T @ e_mat
    s2, e2 = np.einsum("lij,lt->ijt", zzr, r_mat), np.einsum("lij,lt->ijt", zzr, e_mat)
    b = e0 / d
    log, first, second = gamma_steps(s0 / b - d + 1, d)
    h1, h2 = first / b, second / (b * b)
    # (s1 - r * e1 / d) / (s0 - r * b) = c1 + g1 / (s0 - r * b), and likewise for the squares.
    c1, c2 = e1 / e0, e2 / e0
    g1, g2 = s1 - s0 * c1, s2 - s0 * c2
    loglik = eta @ e_mat - (d * np.log(b) + log)
    score = z.T @ e_mat - (d * c1 + g1 * h1)
    cross = (c1 * h1)[:, None] * g1
    squares = (d * c1)[:, None] * c1 + cross + cross.transpose(1, 0, 2) + (g1 * h2)[:, None] * g1
    return loglik, score, d * c2 + g2 * h1 - squares


def cox_terms(beta: np.ndarray, z: np.ndarray, ev: np.ndarray, at_risk: np.ndarray):
    """Efron partial log-likelihood, score and information at ``beta`` over all times."""
    loglik, score, info = cox_steps(beta, z, ev, at_risk)
    return float(loglik.sum()), score.sum(axis=1), info.sum(axis=2)


def concordance(lp: np.ndarray, ev: np.ndarray, at_risk: np.ndarray) -> float:
    """Harrell's concordance of the per-level linear predictor.

    A pair is comparable when one member has an event and the other is still
    at risk afterwards (later time, or censored at the same time).  Pairs
    with equal predictors count one half.
    """
    pairs = ev @ (at_risk - ev).T
    above = pairs[lp[:, None] > lp[None]].sum() + pairs[lp[:, None] == lp[None]].sum() / 2
    return above / pairs.sum() if pairs.sum() > 0 else float("nan")


COX_SCHEMA = T.StructType(
    [
        T.StructField("allele", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("hazard_ratio", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("concordance", T.DoubleType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("wald", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

COX_MAX_STEPS = 30


def fit_cox(encoding: str, levels: list[int], ev: np.ndarray, at_risk: np.ndarray) -> list[tuple]:
    """Newton-Raphson fit of the Cox model with Efron ties; one tuple per term."""
    x, names = design(encoding, levels)
    z = x[:, 1:]
    names = names[1:]
    p = z.shape[1]
    beta = np.zeros(p)
    status = "ok"
    if ev.sum() == 0:
        status = "no_events"
        nan = float("nan")
        return [(n, nan, nan, nan, nan, nan, nan, nan, nan, nan, nan, nan, status) for n in names]
    ll0, u0, i0 = cox_terms(beta, z, ev, at_risk)
    try:
        score_stat = float(u0 @ np.linalg.solve(i0, u0))
    except np.linalg.LinAlgError:
        score_stat = float("nan")
    ll, u, info = ll0, u0, i0
    converged = False
    for _ in range(COX_MAX_STEPS):
        try:
            step = np.linalg.solve(info, u)
        except np.linalg.LinAlgError:
            break
        new = beta + step
        ll_new, u_new, i_new = cox_terms(new, z, ev, at_risk)
        halvings = 0
        # A step so long that the likelihood overflows is halved as well.
        while not ll_new >= ll - 1e-12 and halvings < 30:
            step /= 2
            new = beta + step
            ll_new, u_new, i_new = cox_terms(new, z, ev, at_risk)
            halvings += 1
        beta, u, info, change = new, u_new, i_new, abs(ll_new - ll)
        ll = ll_new
        if change < 1e-11 * max(1.0, abs(ll)):
            converged = True
            break
    # A level without events (or with every member failing first) has no finite estimate.
    degenerate = np.any(ev.sum(axis=1) == 0)
    if not converged or degenerate or not np.all(np.isfinite(beta)) or np.any(np.abs(beta) > 30):
        status = "not_converged"
    try:
        cov = np.linalg.inv(info)
        se = np.sqrt(np.diag(cov))
        wald = float(beta @ info @ beta)
    except np.linalg.LinAlgError:
        se = np.full(p, float("nan"))
        wald = float("nan")
    lr = 2 * (ll - ll0)
    conc = concordance(z @ beta, ev, at_risk)
    rows = []
    for name, b, s in zip(names, beta, se):
        zval = b / s if s > 0 else float("nan")
        pval = 2 * normal_sf(abs(zval)) if math.isfinite(zval) else float("nan")
        rows.append(
            (name, float(b), _exp(b), float(s), zval, pval, _exp(b - Z975 * s), _exp(b + Z975 * s),
             conc, lr, wald, score_stat, status)
        )
    return rows


def _cox_cell(group: pd.DataFrame) -> pd.DataFrame:
    key = group.iloc[0]
    days, levels, ev, ce, at_risk = _arrays(group)
    rows = fit_cox(key["encoding"], levels, ev, at_risk)
    return pd.DataFrame(
        [(key["allele"], key["encoding"], key["outcome"], *r) for r in rows],
        columns=[f.name for f in COX_SCHEMA.fields],
    )


def comparable_cells(table: DataFrame) -> DataFrame:
    """Rows of the cells with two or more levels, spread over tasks by cell."""
    multi = table.groupBy(*CELL).agg(F.countDistinct("level").alias("k")).filter(F.col("k") >= 2)
    return spread_cells(table.join(multi.select(*CELL), list(CELL), "left_semi"))


def cox_model_scan(table: DataFrame) -> DataFrame:
    """Cox proportional hazards model per cell with two or more levels."""
    return comparable_cells(table).groupBy(*CELL).applyInPandas(_cox_cell, COX_SCHEMA)
