"""Regression of an outcome on one encoding: least squares and negative binomial.

With a single categorical predictor the fitted values are the level means:

* least squares needs (n, mean, sum of squared deviations) per level;
* the negative binomial log-link model has the level means as fitted
  values for every dispersion. Only the dispersion theta needs the data; each
  cell is fitted in one task from its histogram, which is bounded by the
  distinct rates and not by the patients.

Contrasts: boolean encodings compare level 1 with baseline 0 (term
'level1'); the ordered copy count uses orthogonal polynomial contrasts
('.L', '.Q').
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.stats.cells import CELL, spread_cells
from cohortscan.stats.distributions import f_sf, gamma_steps, normal_sf, t_two_sided

ORDERED_ENCODINGS = ("allele_count",)

# Dispersion beyond which the negative binomial is reported as capped (no finite optimum).
THETA_CAP = 1e7
THETA_MAX_STEPS = 60


def design(encoding: str, levels: list[int]) -> tuple[np.ndarray, list[str]]:
    """Model matrix rows per level (intercept first) and the term names."""
    k = len(levels)
    if encoding in ORDERED_ENCODINGS:
        if k == 2:
            c = np.array([[-1.0], [1.0]]) / math.sqrt(2)
            names = [".L"]
        elif k == 3:
            c = np.column_stack([np.array([-1.0, 0.0, 1.0]) / math.sqrt(2), np.array([1.0, -2.0, 1.0]) / math.sqrt(6)])
            names = [".L", ".Q"]
        else:
            raise ValueError("ordered contrasts are defined for two or three levels")
    else:
        c = np.zeros((k, k - 1))
        for i in range(1, k):
            c[i, i - 1] = 1.0
        names = [f"level{lv}" for lv in levels[1:]]
    return np.column_stack([np.ones(k), c]), ["(Intercept)", *names]


LM_SCHEMA = T.StructType(
    [
        T.StructField("allele", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("adj_r2", T.DoubleType()),
        T.StructField("f", T.DoubleType()),
        T.StructField("f_p", T.DoubleType()),
        T.StructField("residual_se", T.DoubleType()),
        T.StructField("df_residual", T.LongType()),
    ]
)


def fit_linear(encoding: str, levels: list[int], n: np.ndarray, mean: np.ndarray, m2: np.ndarray) -> list[tuple]:
    """Least-squares terms and fit statistics from per-level summaries."""
    x, names = design(encoding, levels)
    beta = np.linalg.solve(x, mean)
    big_n, k = n.sum(), len(levels)
    dfr = big_n - k
    ssw = m2.sum()
    grand = (n * mean).sum() / big_n
    ssb = (n * (mean - grand) ** 2).sum()
    sst = ssb + ssw
    sigma2 = ssw / dfr if dfr > 0 else float("nan")
    cov = sigma2 * np.linalg.inv(x.T @ (x * n[:, None]))
    se = np.sqrt(np.diag(cov))
    r2 = ssb / sst if sst > 0 else float("nan")
    adj = 1 - (1 - r2) * (big_n - 1) / dfr if dfr > 0 else float("nan")
    f = (ssb / (k - 1)) / sigma2 if dfr > 0 and sigma2 > 0 else float("nan")
    fp = f_sf(f, k - 1, dfr) if math.isfinite(f) else float("nan")
    rows = []
    for name, b, s in zip(names, beta, se):
        tval = b / s if s > 0 else float("nan")
        p = t_two_sided(tval, dfr) if math.isfinite(tval) else float("nan")
        rows.append((name, float(b), float(s), tval, p, r2, adj, f, fp, math.sqrt(sigma2), int(dfr)))
    return rows


def _linear_cell(group: pd.DataFrame) -> pd.DataFrame:
    g = group.sort_values("level")
    key = g.iloc[0]
    rows = fit_linear(
        key["encoding"], [int(v) for v in g["level"]], g["n"].to_numpy(float), g["mean"].to_numpy(float),
        g["m2"].to_numpy(float),
    )
    return pd.DataFrame(
        [(key["allele"], key["encoding"], key["outcome"], *r) for r in rows],
        columns=[f.name for f in LM_SCHEMA.fields],
    )


def linear_model_scan(moments: DataFrame) -> DataFrame:
    """OLS of each non-rate regression outcome on each encoding with two or more levels."""
    m = moments.filter(~F.col("outcome").startswith("arr_"))
    multi = m.groupBy(*CELL).agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= 2)
    cells = spread_cells(m.join(multi.select(*CELL), list(CELL), "left_semi"))
    return cells.groupBy(*CELL).applyInPandas(_linear_cell, LM_SCHEMA)


def linear_model_residuals(hist: DataFrame, moments: DataFrame) -> DataFrame:
    """Quantiles of each linear model's residuals, exact, from the level histogram.

    A level's fitted value is its mean, so the residuals of a cell are as many
    distinct values as its histogram has, each with its number of patients.
    """
    fitted = moments.select(*CELL, "level", "mean", F.count(F.lit(1)).over(_cell_window()).alias("levels"))
    residual = (F.col("value") - F.col("mean")).alias("residual")
    residuals = hist.join(fitted.filter("levels >= 2"), [*CELL, "level"]).select(*CELL, residual, "n")
    quantiles = F.percentile("residual", F.array(*[F.lit(q / 4) for q in range(5)]), F.col("n"))
    out = residuals.groupBy(*CELL).agg(F.sum("n").alias("n"), quantiles.alias("q"))
    names = ("min", "q1", "median", "q3", "max")
    return out.select(*CELL, "n", *[F.col("q")[i].alias(f"residual_{name}") for i, name in enumerate(names)])


# ---------------------------------------------------------------------------
# Negative binomial
# ---------------------------------------------------------------------------

NB_SCHEMA = T.StructType(
    [
        T.StructField("allele", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("theta", T.DoubleType()),
        T.StructField("theta_se", T.DoubleType()),
        T.StructField("null_deviance", T.DoubleType()),
        T.StructField("residual_deviance", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _fit_theta(y: np.ndarray, mu: np.ndarray, n: np.ndarray) -> tuple[float, float, str]:
    """Dispersion of largest likelihood, its information and status, by Newton steps in log(theta).

    ``y`` holds the distinct rates, ``mu`` their level means and ``n`` their
    patients. A theta that grows past ``THETA_CAP`` is reported there.
    """

    def derivatives(theta: float) -> tuple[float, float]:
        _, first, second = gamma_steps(theta, y)
        both = theta + mu
        score = first - np.log1p(mu / theta) + (mu - y) / both
        return float(n @ score), float(n @ (second - mu / (theta * both) + (mu - y) / both**2))

    spread = float(n @ np.where(mu > 0, y / np.where(mu > 0, mu, 1) - 1, 0) ** 2)
    theta, status = (n.sum() / spread if spread > 0 else 1.0), "theta_cap"
    for _ in range(THETA_MAX_STEPS):
        score, info = derivatives(theta)
        bend = theta * info - score
        step = max(-3.0, min(3.0, score / bend if bend > 0 else math.copysign(1.0, score)))
        theta *= math.exp(step)
        if abs(step) <= 1e-10:
            status = "ok"
            break
        if theta > THETA_CAP:
            theta = THETA_CAP
            break
    return theta, derivatives(theta)[1], status


def _deviance(y: np.ndarray, mu: np.ndarray, theta: float, n: np.ndarray) -> float:
    some = y > 0
    ratio = np.log(np.where(some, y, 1) / np.where(some, mu, 1))
    return 2 * float(n @ (y * ratio - (y + theta) * np.log1p((y - mu) / (mu + theta))))


def negative_binomial_scan(hist: DataFrame) -> DataFrame:
    """Negative binomial log-link fit of a rate outcome, theta by maximum likelihood.

    ``hist`` is the level histogram ``(cell, level, value, n)`` of rate
    outcomes. Cells with a single level have no rows. An under-dispersed
    outcome has no finite theta: its status is 'theta_cap', with estimates at
    the cap.
    """
    return spread_cells(hist).groupBy(*CELL).applyInPandas(_nb_cell, NB_SCHEMA)


def _cell_window() -> Window:
    return Window.partitionBy(*CELL)


def _nb_cell(group: pd.DataFrame) -> pd.DataFrame:
    columns = [f.name for f in NB_SCHEMA.fields]
    key = group.iloc[0]
    levels, level = np.unique(group["level"].to_numpy(), return_inverse=True)
    if len(levels) < 2:
        return pd.DataFrame(columns=columns)
    y, patients = group["value"].to_numpy(float), group["n"].to_numpy(float)
    x, names = design(key["encoding"], levels.tolist())
    n = np.bincount(level, patients)
    mu = np.bincount(level, patients * y) / n
    fitted = mu[level]
    theta, info, status = _fit_theta(y, fitted, patients)
    w = n * mu / (1 + mu / theta)
    # The model has a term per level, so each term is a contrast of the levels' log means.
    # A level whose rates are all zero has none: contrasts that involve it are infinite.
    contrasts = np.linalg.inv(x)
    contrasts[np.abs(contrasts) < 1e-12] = 0
    seen = mu > 0
    beta = contrasts[:, seen] @ np.log(mu[seen])
    se = np.sqrt(contrasts[:, seen] ** 2 @ (1 / w[seen]))
    unseen = contrasts[:, ~seen].sum(axis=1)
    beta[unseen != 0] = -np.inf * np.sign(unseen[unseen != 0])
    se[unseen != 0] = np.inf
    theta_se = 1 / math.sqrt(info) if info > 0 else float("nan")
    log_gammas = gamma_steps(theta, y)[0] - np.array([math.lgamma(v + 1) for v in y])
    log_mean = np.log(np.where(y > 0, fitted, 1))
    loglik = float(patients @ (log_gammas - theta * np.log1p(fitted / theta) + y * (log_mean - np.log(theta + fitted))))
    overall = np.full(len(y), (patients @ y) / patients.sum())
    deviances = _deviance(y, overall, theta, patients), _deviance(y, fitted, theta, patients)
    aic = -2 * loglik + 2 * (len(levels) + 1)
    rows = []
    for name, b, s in zip(names, beta, se):
        z = b / s if 0 < s < math.inf else float("nan")
        p = 2 * normal_sf(abs(z)) if math.isfinite(z) else float("nan")
        rows.append(
            (key["allele"], key["encoding"], key["outcome"], name, float(b), float(s), z, p, theta, theta_se,
             *deviances, aic, status)
        )
    return pd.DataFrame(rows, columns=columns)
