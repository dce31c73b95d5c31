"""Probability functions for the tests.

* A Spark column expression for the standard normal quantile (Wichura's AS
  241), which is evaluated once per data row and stays inside whole-stage
  code generation.
* NumPy functions for differences of the log-gamma, digamma and trigamma
  functions, from which the models' sums over patients are built.
* Plain Python/NumPy functions for tail probabilities, evaluated once per
  result row inside pandas UDFs: the regularised incomplete beta and gamma
  functions (continued fractions and series), and from them the t, F,
  chi-square and normal tails.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Spark column expressions
# ---------------------------------------------------------------------------


def _poly(x: Column, coefs: list[float]) -> Column:
    """c0 + c1 x + c2 x^2 + ... by Horner's rule."""
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the normal quantile.
_AS241_A = [
    3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
    4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3,
]
_AS241_B = [
    1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
    2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3,
]
_AS241_C = [
    1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
    1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4,
]
_AS241_D = [
    1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
    1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9,
]
_AS241_E = [
    6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
    2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7,
]
_AS241_F = [
    1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
    7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15,
]


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1) as a column expression (AS 241)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(r_central, _AS241_A) / _poly(r_central, _AS241_B)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(r - F.lit(1.6), _AS241_C) / _poly(r - F.lit(1.6), _AS241_D)
    far = _poly(r - F.lit(5.0), _AS241_E) / _poly(r - F.lit(5.0), _AS241_F)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


def gamma_steps(x: np.ndarray, d: np.ndarray | float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-gamma and digamma at ``x + d`` less those at ``x``, and trigamma at ``x`` less that at ``x + d``.

    For a whole number ``d`` these are the sums of log(x + r), 1 / (x + r) and
    1 / (x + r)^2 over r = 0 to d - 1. Both arguments are shifted by 6, and the
    asymptotic series are subtracted term by term: nothing large cancels, so
    the digits hold for any ``x > 0`` and ``d >= 0``.
    """
    x, d = np.asarray(x, float), np.asarray(d, float)
    log, first, second = np.zeros(np.broadcast(x, d).shape), 0.0, 0.0
    for j in range(6):
        low, high = x + j, x + d + j
        log = log - np.log1p(d / low)
        first = first + d / (low * high)
        second = second + d * (low + high) / (low * high) ** 2
    z, y = x + 6, x + d + 6
    a, b = 1 / z, 1 / y
    grown = np.log1p(d / z)

    def less(power: int) -> np.ndarray:
        return b**power - a**power

    log = log + (z - 0.5) * grown + d * np.log(y) - d + less(1) / 12 - less(3) / 360 + less(5) / 1260 - less(7) / 1680 + less(9) / 1188
    first = first + grown + d * a * b / 2 - less(2) / 12 + less(4) / 120 - less(6) / 252 + less(8) / 240 - less(10) / 132
    second = second + d * a * b - less(2) / 2 - less(3) / 6 + less(5) / 30 - less(7) / 42 + less(9) / 30
    return log, first, second


# ---------------------------------------------------------------------------
# Python tail probabilities
# ---------------------------------------------------------------------------

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def gammainc_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    lead = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(lead))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(lead) * h


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or df is None or not math.isfinite(x) or df <= 0:
        return float("nan")
    return gammainc_upper(df / 2.0, max(x, 0.0) / 2.0)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if not math.isfinite(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of a t statistic."""
    if not math.isfinite(t) or not df > 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """Quantile of the t distribution by bisection on the tail (p in (0, 1))."""
    if not df > 0 or not 0.0 < p < 1.0:
        return float("nan")
    upper = p > 0.5
    tail = 1.0 - p if upper else p
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) / 2.0 > tail:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided(mid, df) / 2.0 > tail:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, hi):
            break
    q = 0.5 * (lo + hi)
    return q if upper else -q


def vectorize(fn):
    """Apply a scalar tail function row-wise to pandas Series (nulls stay null)."""

    def run(*cols: pd.Series) -> pd.Series:
        out = np.full(len(cols[0]), np.nan)
        arrays = [c.to_numpy(dtype=float, na_value=np.nan) for c in cols]
        for i in range(len(out)):
            args = [a[i] for a in arrays]
            if not any(math.isnan(v) for v in args):
                out[i] = fn(*args)
        return pd.Series(out)

    return run


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return vectorize(chi2_sf)(x, df)


@F.pandas_udf(T.DoubleType())
def f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return vectorize(f_sf)(f, d1, d2)


@F.pandas_udf(T.DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return vectorize(t_two_sided)(t, df)


@F.pandas_udf(T.DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return vectorize(t_quantile)(p, df)


@F.pandas_udf(T.DoubleType())
def normal_sf_udf(z: pd.Series) -> pd.Series:
    return vectorize(normal_sf)(z)
