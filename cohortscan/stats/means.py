"""Group comparisons of a numeric outcome across encoding levels.

All tests start from a level histogram ``(cell, level, value, n)`` (see
``cohortscan.stats.cells``).  Moments come from two small aggregations;
mid-ranks come from one cumulative window per outcome over its distinct
values, because every cell of an outcome pools the same patients.  Order
statistics (Shapiro-Wilk, Q-Q points) work on the range of ranks of each
distinct value; only the Q-Q points themselves have a row per patient.  Tail probabilities are evaluated once
per result row in pandas UDFs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.session import stored
from cohortscan.stats.cells import CELL
from cohortscan.stats.distributions import (
    chi2_sf_udf,
    f_sf_udf,
    normal_cdf,
    normal_quantile,
    normal_sf,
    t_quantile_udf,
    t_two_sided_udf,
)

CELL_LEVEL = [*CELL, "level"]


def level_moments(hist: DataFrame) -> DataFrame:
    """(cell, level, n, mean, m2) where m2 is the sum of squared deviations."""
    sums = hist.groupBy(*CELL_LEVEL).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("s")
    ).withColumn("mean", F.col("s") / F.col("n"))
    dev = hist.join(sums.select(*CELL_LEVEL, "mean"), CELL_LEVEL).groupBy(*CELL_LEVEL).agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("m2")
    )
    return sums.join(dev, CELL_LEVEL).select(*CELL_LEVEL, "n", "mean", "m2")


def valid_cells(validity: DataFrame, levels: int | None = None, min_levels: int | None = None) -> DataFrame:
    """Cells whose every level is valid, with exactly or at least the given number of levels."""
    per_cell = validity.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("k"), F.bool_and("level_ok").alias("ok")
    ).filter(F.col("ok"))
    if levels is not None:
        per_cell = per_cell.filter(F.col("k") == levels)
    if min_levels is not None:
        per_cell = per_cell.filter(F.col("k") >= min_levels)
    return per_cell.select(*CELL)


def _lower(name: str) -> F.Column:
    return F.min_by(name, "level")


def _higher(name: str) -> F.Column:
    return F.max_by(name, "level")


def welch_t_test(moments: DataFrame, cells: DataFrame) -> DataFrame:
    """Welch two-sample t test, the lower of a cell's two levels minus the higher, with a 95% interval."""
    m = moments.join(cells, list(CELL), "left_semi")
    wide = m.groupBy(*CELL).agg(
        _lower("n").alias("n0"), _higher("n").alias("n1"),
        _lower("mean").alias("mean_0"), _higher("mean").alias("mean_1"),
        _lower("m2").alias("m2_0"), _higher("m2").alias("m2_1"),
    )
    se0 = F.col("m2_0") / (F.col("n0") - 1) / F.col("n0")
    se1 = F.col("m2_1") / (F.col("n1") - 1) / F.col("n1")
    se = F.sqrt(se0 + se1)
    df = (se0 + se1) ** 2 / (se0**2 / (F.col("n0") - 1) + se1**2 / (F.col("n1") - 1))
    out = wide.select(
        *CELL, "mean_0", "mean_1",
        ((F.col("mean_0") - F.col("mean_1")) / se).alias("t"), df.alias("df"), se.alias("_se"),
    )
    half = t_quantile_udf(F.lit(0.975), F.col("df")) * F.col("_se")
    diff = F.col("mean_0") - F.col("mean_1")
    return out.select(
        *CELL, "mean_0", "mean_1", "t", "df",
        t_two_sided_udf(F.col("t"), F.col("df")).alias("p"),
        (diff - half).alias("ci_low"), (diff + half).alias("ci_high"),
    )


def range_totals(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``counts`` dealt out by ranges of (outcome, value), and how many patients each range has before it.

    The first table has a column ``range``; the second one row per outcome and range.
    """
    ranges = stored(counts.repartitionByRange("outcome", "value").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("outcome").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("outcome", "range").agg(F.sum("t").alias("total"))
    return ranges, totals.select("outcome", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))


def pooled_ranks(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mid-rank of each distinct value per outcome, and the tie term per outcome.

    ``values`` is one row per (patient, outcome); every cell of an outcome
    pools the same typed patients, so ranks are computed once per outcome.
    Values are ranked range by range, with the totals of earlier ranges carried
    over, so an outcome of very many distinct values keeps many tasks busy.
    """
    counts = values.groupBy("outcome", "value").agg(F.count(F.lit(1)).alias("t"))
    ranges, before = range_totals(counts)
    w = Window.partitionBy("outcome", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = ranges.withColumn("cum", F.sum("t").over(w)).join(before, ["outcome", "range"])
    ranked = up_to.select("outcome", "value", (F.col("before") + F.col("cum") - (F.col("t") - 1) / 2.0).alias("midrank"))
    ties = ranges.groupBy("outcome").agg(
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("ties"), F.sum("t").alias("pooled")
    )
    return ranked, ties


def level_rank_sums(hist: DataFrame, ranked: DataFrame) -> DataFrame:
    """(cell, level, n, rank_sum) from the pooled mid-ranks."""
    return hist.join(ranked, ["outcome", "value"]).groupBy(*CELL_LEVEL).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("midrank")).alias("rank_sum")
    )


def _wilcoxon_cdf(w: float, m: int, n: int) -> float:
    """P(W <= w) of the exact rank-sum null distribution (no ties)."""
    # counts[s] = number of m-subsets of 1..m+n whose rank sum minus m(m+1)/2 equals s
    size = m * n + 1
    counts = np.zeros((m + 1, size))
    counts[0, 0] = 1.0
    for item in range(1, m + n + 1):
        for j in range(min(item, m), 0, -1):
            shift = item - j
            if shift < size:
                counts[j, shift:] += counts[j - 1, : size - shift]
    dist = counts[m] / counts[m].sum()
    k = math.floor(w + 1e-7)
    if k < 0:
        return 0.0
    return float(dist[: min(k, size - 1) + 1].sum())


def rank_sum_p(w: float, n0: int, n1: int, ties: float, exact: bool) -> float:
    """Two-sided rank-sum p-value, exact or normal with tie and continuity corrections."""
    if exact:
        if w > n0 * n1 / 2:
            p = 1.0 - _wilcoxon_cdf(w - 1, n0, n1)
        else:
            p = _wilcoxon_cdf(w, n0, n1)
        return min(2.0 * p, 1.0)
    z = w - n0 * n1 / 2.0
    nn = n0 + n1
    sigma = math.sqrt((n0 * n1 / 12.0) * ((nn + 1) - ties / (nn * (nn - 1))))
    if sigma == 0:
        return float("nan")
    z = (z - math.copysign(0.5, z) if z != 0 else 0.0) / sigma
    return 2.0 * min(normal_cdf(z), normal_sf(z))


@F.pandas_udf(T.DoubleType())
def _rank_sum_p_udf(w: pd.Series, n0: pd.Series, n1: pd.Series, ties: pd.Series, exact: pd.Series) -> pd.Series:
    return pd.Series(
        [rank_sum_p(float(a), int(b), int(c), float(d), bool(e)) for a, b, c, d, e in zip(w, n0, n1, ties, exact)],
        dtype="float64",
    )


def rank_sum_test(rank_sums: DataFrame, ties: DataFrame, cells: DataFrame) -> DataFrame:
    """Wilcoxon rank-sum test; exact below 50 per level without ties, else normal."""
    r = rank_sums.join(cells, list(CELL), "left_semi")
    wide = r.groupBy(*CELL).agg(
        _lower("n").alias("n0"), _higher("n").alias("n1"), _lower("rank_sum").alias("r0"),
    ).join(ties, "outcome")
    w = F.col("r0") - F.col("n0") * (F.col("n0") + 1) / 2.0
    exact = (F.col("n0") < 50) & (F.col("n1") < 50) & (F.col("ties") == 0)
    out = wide.select(*CELL, w.alias("w"), "n0", "n1", "ties", exact.alias("exact"))
    return out.select(
        *CELL,
        "w",
        _rank_sum_p_udf("w", "n0", "n1", "ties", "exact").alias("p"),
        F.when(F.col("exact"), F.lit("exact")).otherwise(F.lit("normal")).alias("method"),
    )


def one_way_anova(moments: DataFrame, cells: DataFrame) -> DataFrame:
    """Between and within sums of squares, F and its p-value."""
    m = moments.join(cells, list(CELL), "left_semi")
    w = Window.partitionBy(*CELL)
    grand = F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w)
    per = m.withColumn("grand", grand)
    agg = per.groupBy(*CELL).agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("ss_between"),
        F.sum("m2").alias("ss_within"),
        (F.count(F.lit(1)) - 1).alias("df_between"),
        (F.sum("n") - F.count(F.lit(1))).alias("df_within"),
    )
    f = (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within"))
    return agg.select(
        *CELL, "ss_between", "ss_within",
        F.col("df_between").cast("bigint").alias("df_between"), F.col("df_within").cast("bigint").alias("df_within"),
        F.sqrt(F.col("ss_within") / F.col("df_within")).alias("residual_se"),
        f.alias("f"),
    ).withColumn("p", f_sf_udf(F.col("f"), F.col("df_between").cast("double"), F.col("df_within").cast("double")))


def kruskal_wallis(rank_sums: DataFrame, ties: DataFrame, cells: DataFrame) -> DataFrame:
    """Kruskal-Wallis H on pooled mid-ranks with the tie correction."""
    r = rank_sums.join(cells, list(CELL), "left_semi")
    agg = r.groupBy(*CELL).agg(
        F.sum(F.col("rank_sum") ** 2 / F.col("n")).alias("q"),
        F.sum("n").cast("double").alias("nn"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("df"),
    ).join(ties, "outcome")
    nn = F.col("nn")
    h = (F.lit(12.0) / (nn * (nn + 1)) * F.col("q") - 3 * (nn + 1)) / (1 - F.col("ties") / (nn**3 - nn))
    return agg.select(*CELL, h.alias("h"), "df").withColumn(
        "p", chi2_sf_udf(F.col("h"), F.col("df").cast("double"))
    )


def rank_ranges(hist: DataFrame, levels: DataFrame) -> DataFrame:
    """The ranks ``first`` to ``last`` that each distinct value takes among its level's ``size`` observations.

    Equal values take consecutive ranks. The window runs over a level's
    distinct values, never over its observations.
    """
    h = hist.join(levels, CELL_LEVEL, "left_semi")
    part = Window.partitionBy(*CELL_LEVEL)
    running = part.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = h.select(*CELL_LEVEL, "value", "n", F.sum("n").over(running).alias("last"), F.sum("n").over(part).alias("size"))
    return ranged.select(*CELL_LEVEL, "value", "size", (F.col("last") - F.col("n") + 1).alias("first"), "last")


def _value_at(rank: F.Column) -> F.Column:
    return F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("value")))


# Royston (1995) polynomial coefficients for the Shapiro-Wilk weights and p-value.
SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]

# Largest sample for which the Shapiro-Wilk p-value approximation holds.
SW_MAX_N = 5000


def _poly(coefs: list[float], x: float) -> float:
    return sum(c * x**i for i, c in enumerate(coefs))


def shapiro_w(n: int, ss: float, s_mid: float, m_mid: float, y1: float, y2: float, yn1: float, yn: float) -> float:
    """W from the order-statistic summaries of one sample (Royston's weights)."""
    if n < 3 or not ss > 0:
        return float("nan")
    if n == 3:
        return min(1.0, 0.5 * (yn - y1) ** 2 / ss)
    an25 = n + 0.25
    m1 = -_qnorm((1 - 0.375) / an25)
    m2 = -_qnorm((2 - 0.375) / an25)
    summ2 = m_mid + 2 * m1 * m1 + (2 * m2 * m2 if n > 5 else 0.0)
    ssumm2 = math.sqrt(summ2)
    rsn = 1.0 / math.sqrt(n)
    a1 = _poly(SW_C1, rsn) + m1 / ssumm2
    if n > 5:
        a2 = m2 / ssumm2 + _poly(SW_C2, rsn)
        fac = math.sqrt((summ2 - 2 * m1 * m1 - 2 * m2 * m2) / (1 - 2 * a1 * a1 - 2 * a2 * a2))
        sax = a1 * (yn - y1) + a2 * (yn1 - y2) + s_mid / fac
        ssa = 2 * a1 * a1 + 2 * a2 * a2 + m_mid / fac**2
    else:
        fac = math.sqrt((summ2 - 2 * m1 * m1) / (1 - 2 * a1 * a1))
        sax = a1 * (yn - y1) + s_mid / fac
        ssa = 2 * a1 * a1 + m_mid / fac**2
    return min(1.0, sax * sax / (ssa * ss))


def _qnorm(p: float) -> float:
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


def shapiro_p(w: float, n: int) -> float:
    """Royston's p-value for W; exact for n = 3, null above the supported size."""
    if n < 3 or n > SW_MAX_N or math.isnan(w):
        return float("nan")
    if n == 3:
        return max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3.0))
    w1 = 1.0 - w
    if w1 <= 0:
        return 1.0
    y = math.log(w1)
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        m = _poly(SW_C3, n)
        s = math.exp(_poly(SW_C4, n))
    else:
        xx = math.log(n)
        m = _poly(SW_C5, xx)
        s = math.exp(_poly(SW_C6, xx))
    return normal_sf((y - m) / s)


@F.pandas_udf(T.StructType([T.StructField("w", T.DoubleType()), T.StructField("p", T.DoubleType())]))
def _shapiro_udf(
    n: pd.Series, ss: pd.Series, s_mid: pd.Series, m_mid: pd.Series,
    y1: pd.Series, y2: pd.Series, yn1: pd.Series, yn: pd.Series,
) -> pd.DataFrame:
    ws, ps = [], []
    for row in zip(n, ss, s_mid, m_mid, y1, y2, yn1, yn):
        w = shapiro_w(int(row[0]), *[float(v) if v is not None else float("nan") for v in row[1:]])
        ws.append(w)
        ps.append(shapiro_p(w, int(row[0])))
    return pd.DataFrame({"w": ws, "p": ps})


#: Normal scores at either end of a sample that are added one by one.
_END_SCORES = 100


def _scores_up_to(rank: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the first ``rank`` of ``n`` normal scores, and of their squares.

    Score i is the normal quantile of (i - 3/8) / (n + 1/4). The first ones are
    added one by one. Between them and the middle, the Euler-Maclaurin formula
    gives the sum from the integral and the derivatives at both ends, to about
    13 digits; scores mirror each other around the middle.
    """
    step = 1 / (n + 0.25)
    few = min(_END_SCORES, n // 2)
    ends = np.array([_qnorm((i - 0.375) * step) for i in range(1, few + 1)])
    plain, square = np.append(0.0, np.cumsum(ends)), np.append(0.0, np.cumsum(ends**2))

    def integrals(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = (after + 0.125) * step
        x = np.array([_qnorm(v) for v in p])
        slope = step * math.sqrt(2 * math.pi) * np.exp(x * x / 2)
        first = -1 / slope - slope / 24 + 7 / 5760 * (1 + 2 * x * x) * slope**3
        second = p / step - x / slope - 2 * x * slope / 24 + 7 / 5760 * x * (8 + 4 * x * x) * slope**3
        return first, second

    def lower_half(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = plain[np.minimum(count, few)], square[np.minimum(count, few)]
        far = count > few
        if far.any():
            for total, upper, lower in zip(sums, integrals(count[far]), integrals(np.array([few])), strict=True):
                total[far] += upper - lower
        return sums

    mirrored = rank > n // 2
    first, second = lower_half(np.where(mirrored, n - rank, rank))
    whole = 2 * lower_half(np.array([n // 2]))[1]
    return first, np.where(mirrored, whole - second, second)


@F.pandas_udf(T.StructType([T.StructField("scores", T.DoubleType()), T.StructField("squares", T.DoubleType())]))
def _score_sums(first: pd.Series, last: pd.Series, size: pd.Series) -> pd.DataFrame:
    """Sums of the normal scores of ranks ``first`` to ``last``, and of their squares."""
    before, to, n = first.to_numpy() - 1, last.to_numpy(), size.to_numpy()
    out = np.zeros((len(n), 2))
    for own in np.unique(n):
        rows = np.flatnonzero((n == own) & (to > before))
        out[rows] = np.transpose(_scores_up_to(to[rows], int(own))) - np.transpose(_scores_up_to(before[rows], int(own)))
    return pd.DataFrame(out, columns=["scores", "squares"])


def shapiro_wilk(hist: DataFrame, moments: DataFrame, levels: DataFrame) -> DataFrame:
    """Shapiro-Wilk W and p per valid level; p is null above 5000 observations.

    Equal observations share a weight sum, so the work grows with a level's
    distinct values and not with its patients.
    """
    n = F.col("size")
    ranges = rank_ranges(hist, levels)
    # The outermost ranks have weights of their own.
    outer = F.when(n > 5, 2).otherwise(1)
    sums = _score_sums(F.greatest("first", outer + 1), F.least("last", n - outer), n)
    agg = ranges.withColumn("m", sums).groupBy(*CELL_LEVEL).agg(
        F.max("size").alias("n"),
        F.sum(F.col("m.scores") * F.col("value")).alias("s_mid"),
        F.sum("m.squares").alias("m_mid"),
        _value_at(F.lit(1)).alias("y1"),
        _value_at(F.lit(2)).alias("y2"),
        _value_at(n - 1).alias("yn1"),
        _value_at(n).alias("yn"),
    ).join(moments.select(*CELL_LEVEL, "m2"), CELL_LEVEL)
    res = _shapiro_udf("n", "m2", "s_mid", "m_mid", "y1", "y2", "yn1", "yn")
    return agg.select(*CELL_LEVEL, F.col("n").cast("bigint").alias("n"), res.alias("r")).select(
        *CELL_LEVEL, "n", F.col("r.w").alias("w"), F.col("r.p").alias("p")
    )


#: Points that one row is expanded to at a time.
_POINTS = 10_000


def qq_points(hist: DataFrame, levels: DataFrame) -> DataFrame:
    """Sorted values against normal quantiles, with the line through the quartiles.

    A value that most patients share is cut into runs of ranks, which are dealt
    out to all tasks before they become points.
    """
    ranges, n = rank_ranges(hist, levels), F.col("size")
    aggs = []
    for name, q in (("25", 0.25), ("75", 0.75)):
        h = (n - 1) * q + 1
        aggs += [_value_at(F.floor(h)).alias(f"lo{name}"), _value_at(F.floor(h) + 1).alias(f"hi{name}"), F.max(h - F.floor(h)).alias(f"fr{name}")]
    quart = ranges.groupBy(*CELL_LEVEL).agg(*aggs)
    q25, q75 = (F.col(f"lo{t}") + F.col(f"fr{t}") * (F.coalesce(f"hi{t}", f"lo{t}") - F.col(f"lo{t}")) for t in ("25", "75"))
    z25, z75 = _qnorm(0.25), _qnorm(0.75)
    slope = (q75 - q25) / F.lit(z75 - z25)
    line = quart.select(*CELL_LEVEL, slope.alias("line_slope"), (q25 - slope * F.lit(z25)).alias("line_intercept"))

    runs = ranges.join(line, CELL_LEVEL).withColumn("start", F.explode(F.sequence("first", "last", F.lit(_POINTS).cast("bigint"))))
    # An explicit count, since adaptive execution would pack the few short rows into one task.
    dealt = runs.repartition(max(1, hist.sparkSession.sparkContext.defaultParallelism), *CELL_LEVEL, "start")
    points = dealt.withColumn("rank", F.explode(F.sequence("start", F.least(F.col("start") + _POINTS - 1, "last"))))
    a = F.when(n <= 10, F.lit(3.0 / 8)).otherwise(F.lit(0.5))
    theoretical = normal_quantile((F.col("rank") - a) / (n + 1 - 2 * a))
    return points.select(*CELL_LEVEL, "rank", F.col("value").alias("sample"), theoretical.alias("theoretical"), "line_slope", "line_intercept")
