"""How well the Cox models of the scan order patients, and whether their hazard ratios last.

Both checks read the risk table of a cell, so their cost depends on the days of
follow-up and not on the number of patients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cohortscan.functions.dates import DAYS_PER_YEAR
from cohortscan.stats.cells import CELL
from cohortscan.stats.distributions import chi2_sf
from cohortscan.stats.models import design
from cohortscan.stats.survival import _arrays, comparable_cells, cox_steps, fit_cox

#: Hazards that differ by less are equal.
SAME_HAZARD = 1e-9

#: Least share of a term's information that the other terms leave to it.
LEAST_OWN = 1e-9

_CELL = "allele int, encoding string, outcome string"


def _fitted(key: pd.Series, levels: list[int], ev: np.ndarray, at_risk: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Covariates of each level, and the model's coefficients unless the fit is degenerate."""
    fit = fit_cox(key["encoding"], levels, ev, at_risk)
    return design(key["encoding"], levels)[0][:, 1:], np.array([term[1] for term in fit]) if fit[0][-1] == "ok" else None


def concordance_parts(hazard: np.ndarray, ev: np.ndarray, ce: np.ndarray, at_risk: np.ndarray) -> tuple[int, int, int, float, float]:
    """Comparable, concordant and tied pairs, the concordance and its standard error.

    ``hazard`` has one value per level. Of two comparable patients, the one who
    fails first should have the higher hazard. The error comes from how far each
    patient's own pairs depart from the whole; patients of one level who leave on
    one day are alike.
    """
    higher = hazard[:, None] - hazard > SAME_HAZARD
    tied = np.abs(hazard[:, None] - hazard) <= SAME_HAZARD
    later = at_risk - ev
    pairs = ev @ later.T
    total, concordant, equal = pairs.sum(), pairs[higher].sum(), pairs[tied].sum()
    c = (concordant + equal / 2) / total
    # Pairs of a patient as the one who fails first, and as the other one.
    right = higher + tied / 2
    own, own_right = later.sum(axis=0), right @ later
    failed = np.cumsum(ev, axis=1)
    squares = 0.0
    for patients, before, first in ((ev, failed - ev, 1), (ce, failed, 0)):
        excess = right.T @ before + first * own_right - c * (before.sum(axis=0) + first * own)
        squares += (patients * excess**2).sum()
    return int(total), int(concordant), int(equal), float(c), float(np.sqrt(squares) / total)


def _concordance_cell(group: pd.DataFrame) -> pd.DataFrame:
    key = group.iloc[0]
    _, levels, ev, ce, at_risk = _arrays(group)
    z, beta = _fitted(key, levels, ev, at_risk)
    pairs = int((ev.sum(axis=0) * (at_risk - ev).sum(axis=0)).sum())
    out = [pairs, None, None, None, None, None]
    if pairs and beta is not None:
        _, concordant, tied, c, se = concordance_parts(np.exp(z @ beta), ev, ce, at_risk)
        out = [pairs, concordant, pairs - concordant - tied, tied, c, se]
    columns = [*CELL, "pairs", "concordant", "discordant", "tied", "concordance", "se"]
    return pd.DataFrame([[*key[list(CELL)], *out]], columns=columns, dtype=object)


def cox_concordance(table: DataFrame) -> DataFrame:
    """Concordance of each cell's Cox model over all comparable pairs of patients, with its standard error."""
    schema = f"{_CELL}, pairs bigint, concordant bigint, discordant bigint, tied bigint, concordance double, se double"
    return comparable_cells(table).groupBy(*CELL).applyInPandas(_concordance_cell, schema)


def lasting_hazards(times: np.ndarray, score: np.ndarray, info: np.ndarray) -> float | None:
    """Score statistic for terms that grow with time, at the fitted model; null without enough different times.

    ``score`` and ``info`` are the model's own, by event time. A covariate times t
    has them times t and t squared, as all patients at risk share the time.
    """
    weight = np.einsum("iit->t", info)
    t = times - (times * weight).sum() / weight.sum()
    t = t / max(np.abs(t).max(), np.finfo(float).tiny)
    own, mixed, squared = info.sum(axis=2), (info * t).sum(axis=2), (info * t * t).sum(axis=2)
    try:
        left = squared - mixed.T @ np.linalg.solve(own, mixed)
        u = (score * t).sum(axis=1) - mixed.T @ np.linalg.solve(own, score.sum(axis=1))
        scale = np.sqrt(np.diag(own))
        if not np.linalg.eigvalsh(left / scale / scale[:, None]).min() > LEAST_OWN:
            return None
        return float(u @ np.linalg.solve(left, u) + score.sum(axis=1) @ np.linalg.solve(own, score.sum(axis=1)))
    except np.linalg.LinAlgError:
        return None


def _hazards_cell(group: pd.DataFrame) -> pd.DataFrame:
    key = group.iloc[0]
    days, levels, ev, _, at_risk = _arrays(group)
    z, beta = _fitted(key, levels, ev, at_risk)
    chi2 = None
    if beta is not None:
        _, score, info = cox_steps(beta, z, ev, at_risk)
        chi2 = lasting_hazards(days[ev.sum(axis=0) > 0] / DAYS_PER_YEAR, score, info)
    out = [chi2, z.shape[1], None if chi2 is None else chi2_sf(chi2, z.shape[1])]
    return pd.DataFrame([[*key[list(CELL)], *out]], columns=[*CELL, "chi2", "df", "p"], dtype=object)


def proportional_hazards_test(table: DataFrame) -> DataFrame:
    """Whether the hazard ratios of each cell's Cox model change with time: score test of terms times t."""
    return comparable_cells(table).groupBy(*CELL).applyInPandas(_hazards_cell, f"{_CELL}, chi2 double, df bigint, p double")
