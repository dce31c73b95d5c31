"""Contingency tests of a categorical outcome against encoding levels.

Counts come from the categorical level histogram; the table of a cell has at
most a few levels by a few categories, so the exact tests run in pandas UDFs
over those counts (never over patient rows).  Tables of many patients are dealt
out to several tasks, as are the seeded draws of the Monte Carlo test.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.stats.cells import CELL
from cohortscan.stats.distributions import chi2_sf_udf
from cohortscan.stats.exact_tables import TOLERANCE, fisher_p, log_factorials

# Patients per part of an exact test, and most parts of one table.
FISHER_PART_PATIENTS, FISHER_PARTS = 5_000, 16

# Monte Carlo draws: per Spark task and in total per cell.
MC_BATCH = 20_000
MC_DRAWS = 200_000


def contingency_counts(hist: DataFrame) -> DataFrame:
    """(cell, level, category, n) over every level and category of each cell, zeros included."""
    levels = hist.select(*CELL, "level").distinct()
    categories = hist.select("outcome", "category").distinct()
    grid = levels.join(categories, "outcome")
    counts = hist.groupBy(*CELL, "level", "category").agg(F.sum("n").alias("n"))
    return grid.join(counts, [*CELL, "level", "category"], "left").select(
        *CELL, "level", "category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def table_shape(counts: DataFrame) -> DataFrame:
    """(cell, rows, cols) of each contingency table."""
    return counts.groupBy(*CELL).agg(
        F.countDistinct("level").alias("rows"), F.countDistinct("category").alias("cols")
    )


def chi_square_test(counts: DataFrame) -> DataFrame:
    """Pearson chi-square; Yates' continuity correction on 2x2 tables only."""
    shape = table_shape(counts).filter((F.col("rows") >= 2) & (F.col("cols") >= 2))
    c = counts.join(shape, list(CELL))
    cell = Window.partitionBy(*CELL)
    row = F.sum("n").over(Window.partitionBy(*CELL, "level"))
    col = F.sum("n").over(Window.partitionBy(*CELL, "category"))
    total = F.sum("n").over(cell)
    e = c.withColumn("e", row * col / total).withColumn("dev", F.abs(F.col("n") - F.col("e")))
    two_by_two = (F.col("rows") == 2) & (F.col("cols") == 2)
    e = e.withColumn("y", F.when(two_by_two, F.least(F.lit(0.5), F.min("dev").over(cell))).otherwise(0.0))
    out = e.groupBy(*CELL).agg(
        F.sum((F.col("dev") - F.col("y")) ** 2 / F.col("e")).alias("x2"),
        F.max((F.col("rows") - 1) * (F.col("cols") - 1)).cast("bigint").alias("df"),
    )
    return out.withColumn("p", chi2_sf_udf(F.col("x2"), F.col("df").cast("double")))


#: Standard deviations, and counts besides, beyond which a count has no probability that a double could add to the sum.
FAR_SPREADS, FAR_COUNTS = 20, 400


def _likely_counts(x: int, m: int, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts that matter to a 2x2 table, and their log probabilities up to a constant.

    ``k`` of ``m + n`` items are drawn, ``x`` of them among the first ``m``. The
    counts reach beyond ``x`` and beyond its mirror image on the other side of
    the mode, so their number grows with the spread and not with the items.
    """
    mode = (k + 1) * (m + 1) // (m + n + 2)
    spread = max(1 / math.sqrt(sum(1 / (c + 1) for c in (y, m - y, k - y, n - k + y))) for y in (x, min(max(mode, 0, k - n), m, k)))
    reach = 2 * abs(x - mode) + FAR_COUNTS + math.ceil(FAR_SPREADS * spread)
    support = np.arange(max(0, k - n, mode - reach), min(k, m, mode + reach) + 1)
    c = support[:-1].astype(float)
    steps = np.log((m - c) * (k - c)) - np.log((c + 1) * (n - k + c + 1))
    return support, np.concatenate([[0.0], np.cumsum(steps)])


def _noncentral(support: np.ndarray, logdc: np.ndarray, log_ncp: float) -> np.ndarray:
    d = logdc + log_ncp * support
    d = np.exp(d - d.max())
    return d / d.sum()


def _solve_log(f, target: float, increasing: bool) -> float:
    """Root of f(log ncp) = target by bisection over a wide bracket."""
    lo, hi = -200.0, 200.0
    for _ in range(300):
        mid = 0.5 * (lo + hi)
        v = f(mid)
        if (v < target) == increasing:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13:
            break
    return 0.5 * (lo + hi)


def fisher_2x2(t: np.ndarray, conf: float = 0.95) -> tuple[float, float, float, float]:
    """p-value, conditional MLE odds ratio and its conditional interval for a 2x2 table."""
    x = int(t[0, 0])
    m, n, k = int(t[:, 0].sum()), int(t[:, 1].sum()), int(t[0, :].sum())
    lo, hi = max(0, k - n), min(k, m)
    support, logdc = _likely_counts(x, m, n, k)
    d = _noncentral(support, logdc, 0.0)
    p = float(d[d <= d[x - support[0]] * (1 + TOLERANCE)].sum())
    p = min(1.0, p)

    def mean(log_ncp: float) -> float:
        return float((support * _noncentral(support, logdc, log_ncp)).sum())

    def upper_tail(log_ncp: float) -> float:
        return float(_noncentral(support, logdc, log_ncp)[support >= x].sum())

    def lower_tail(log_ncp: float) -> float:
        return float(_noncentral(support, logdc, log_ncp)[support <= x].sum())

    if x == lo:
        estimate = 0.0
    elif x == hi:
        estimate = math.inf
    else:
        estimate = math.exp(_solve_log(mean, x, increasing=True))
    alpha = (1 - conf) / 2
    ci_low = 0.0 if x == lo else math.exp(_solve_log(upper_tail, alpha, increasing=True))
    ci_high = math.inf if x == hi else math.exp(_solve_log(lower_tail, alpha, increasing=False))
    return p, estimate, ci_low, ci_high


def simulate_fisher_hits(t: np.ndarray, draws: int, seed: int) -> int:
    """Random tables with the margins of ``t`` that are no likelier than ``t``."""
    rng = np.random.default_rng(seed)
    rows, cols = t.sum(axis=1), t.sum(axis=0)
    lf = log_factorials(int(t.sum()))
    observed = -lf[t].sum()
    threshold = observed + math.log1p(TOLERANCE)
    remaining = np.tile(cols.astype(np.int64), (draws, 1))
    score = np.zeros(draws)
    for r in rows[:-1]:
        left = np.full(draws, int(r), dtype=np.int64)
        for j in range(len(cols) - 1):
            good = remaining[:, j]
            bad = remaining[:, j + 1:].sum(axis=1)
            # A row already filled draws nothing; with zero to draw the other columns may be empty too.
            x = rng.hypergeometric(good, bad, left)
            score -= lf[x]
            remaining[:, j] -= x
            left -= x
        score -= lf[left]
        remaining[:, -1] -= left
    score -= lf[remaining].sum(axis=1)
    return int((score <= threshold).sum())


def _seed(*parts) -> int:
    return zlib.crc32("|".join(str(p) for p in parts).encode())


FISHER_SCHEMA = T.StructType(
    [
        T.StructField("allele", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("odds_ratio", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
        T.StructField("method", T.StringType()),
    ]
)


def packed_tables(counts: DataFrame) -> DataFrame:
    """One row per cell with at least two levels and categories: (cell, rows, cols, table), row by row."""
    shape = table_shape(counts).filter((F.col("rows") >= 2) & (F.col("cols") >= 2))
    return (
        counts.join(shape, list(CELL))
        .groupBy(*CELL, "rows", "cols")
        .agg(F.sort_array(F.collect_list(F.struct("level", "category", "n"))).alias("cells"))
        .select(*CELL, "rows", "cols", F.transform("cells", lambda x: x["n"]).alias("table"))
    )


def _fisher_parts(batches):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            t = np.array(row.table, dtype=np.int64).reshape(int(row.rows), int(row.cols))
            result = fisher_2x2(t) if t.shape == (2, 2) else (fisher_p(t, row.part, row.parts), None, None, None)
            out.append((row.allele, row.encoding, row.outcome, *result, "exact"))
        yield pd.DataFrame(out, columns=[f.name for f in FISHER_SCHEMA.fields])


def fisher_exact_test(counts: DataFrame) -> DataFrame:
    """Fisher exact test per cell with at least two levels and categories.

    2x2 tables also get the conditional MLE odds ratio and its 95% interval.
    The p-value is exact for tables of every size: that of a table of many
    patients is summed in parts, which run as tasks of their own.
    """
    total = F.aggregate("table", F.lit(0).cast("bigint"), lambda a, n: a + n)
    parts = F.when(F.col("rows") + F.col("cols") == 4, 1).otherwise(F.least(F.lit(FISHER_PARTS), F.ceil(total / FISHER_PART_PATIENTS)))
    jobs = packed_tables(counts).withColumn("parts", parts.cast("int")).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    slots = counts.sparkSession.sparkContext.defaultParallelism
    summed = jobs.repartition(max(1, slots), *CELL, "part").mapInPandas(_fisher_parts, FISHER_SCHEMA)
    return summed.groupBy(*CELL).agg(
        F.least(F.lit(1.0), F.sum("p")).alias("p"), *(F.max(c).alias(c) for c in ("odds_ratio", "ci_low", "ci_high", "method"))
    )


MC_SCHEMA = T.StructType(
    [
        T.StructField("allele", T.IntegerType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("hits", T.LongType()),
        T.StructField("draws", T.LongType()),
    ]
)


def _simulate_batches(batches):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            t = np.array(row.table, dtype=np.int64).reshape(int(row.rows), int(row.cols))
            hits = simulate_fisher_hits(t, int(row.draws), _seed(row.allele, row.encoding, row.outcome, row.batch))
            out.append((row.allele, row.encoding, row.outcome, hits, int(row.draws)))
        yield pd.DataFrame(out, columns=[f.name for f in MC_SCHEMA.fields])


def fisher_exact_monte_carlo(counts: DataFrame, draws: int = MC_DRAWS, batch: int = MC_BATCH) -> DataFrame:
    """Simulated Fisher p-value, (1 + hits) / (1 + draws), for tables larger than 2x2.

    Each cell's table (a handful of counts) is packed into one row, replicated
    once per batch of draws, and the batches run as independent, seeded Spark
    tasks whose hit counts are summed.
    """
    packed = packed_tables(counts).filter(F.col("rows") + F.col("cols") > 4)
    batches = -(-draws // batch)
    jobs = packed.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"),
    ).withColumn(
        "draws", F.least(F.lit(batch), F.lit(draws) - F.col("batch") * batch).cast("bigint")
    ).repartition(max(1, batches), *CELL, "batch")
    sims = jobs.mapInPandas(_simulate_batches, MC_SCHEMA)
    total = sims.groupBy(*CELL).agg(F.sum("hits").alias("hits"), F.sum("draws").alias("draws"))
    return total.select(
        *CELL,
        ((F.col("hits") + 1) / (F.col("draws") + 1)).alias("p"),
        F.col("draws").cast("bigint").alias("draws"),
        F.lit("monte_carlo").alias("method"),
    )
