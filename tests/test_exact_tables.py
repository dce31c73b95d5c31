"""Exact contingency tests against plain sums over all tables, and on cohorts too large for those."""

from __future__ import annotations

import math
import tracemalloc
from itertools import product

import numpy as np
import pytest

from cohortscan.stats import props
from cohortscan.stats.distributions import chi2_sf
from cohortscan.stats.exact_tables import fisher_p
from test_statistics import _counts


def compositions(total: int, caps: tuple[int, ...]):
    if len(caps) == 1:
        return [(total,)] if total <= caps[0] else []
    return [(x, *rest) for x in range(min(total, caps[0]) + 1) for rest in compositions(total - x, caps[1:])]


def plain_sum(table: np.ndarray) -> float:
    rows, cols = table.sum(axis=1).tolist(), tuple(table.sum(axis=0).tolist())
    constant = sum(math.lgamma(x + 1) for x in (*rows, *cols)) - math.lgamma(sum(rows) + 1)
    found = []

    def fill(left, rest, log):
        if len(rest) == 1:
            found.append(log - sum(math.lgamma(x + 1) for x in left))
            return
        for own in compositions(rest[0], left):
            fill(tuple(a - b for a, b in zip(left, own, strict=True)), rest[1:], log - sum(math.lgamma(x + 1) for x in own))

    fill(cols, rows, constant)
    observed = constant - sum(math.lgamma(x + 1) for x in table.ravel().tolist())
    return sum(math.exp(p) for p in found if p <= observed + 1e-7)


def test_tables_of_all_shapes():
    rng = np.random.default_rng(8)
    for shape, high in product([(2, 3), (3, 2), (3, 3), (2, 5), (4, 2), (3, 4)], (2, 5)):
        for _ in range(4):
            table = rng.integers(0, high, shape)
            table[:, 0] += 1
            table[0] += 1
            want = plain_sum(table)
            assert fisher_p(table) == pytest.approx(want, rel=1e-9)
            assert sum(fisher_p(table, part, 3) for part in range(3)) == pytest.approx(want, rel=1e-9)


def test_two_rows_of_a_large_cohort():
    # Small enough to list all tables at once, far too unlikely for a difference from one.
    table = np.array([[400, 150, 250], [60_000, 31_000, 30_000]])
    row, cols = 800, table.sum(axis=0)
    log = np.array([math.lgamma(x + 1) for x in range(int(cols.sum()) + 1)])
    a, b = np.meshgrid(np.arange(row + 1), np.arange(row + 1), indexing="ij")
    a, b = a[a + b <= row], b[a + b <= row]
    p = sum(log[n] - log[x] - log[n - x] for n, x in zip(cols, (a, b, row - a - b), strict=True)) - (log[cols.sum()] - log[row] - log[cols.sum() - row])
    observed = p[(a == 400) & (b == 150)][0]
    assert 1e-12 < np.exp(p[p <= observed + 1e-7]).sum() < 1e-6
    assert fisher_p(table) == pytest.approx(np.exp(p[p <= observed + 1e-7]).sum(), rel=1e-6)


def test_a_small_p_value_of_300_000_patients(spark):
    table = np.array([[169_000, 33_700, 22_300], [49_300, 9_900, 6_800], [6_680, 1_510, 810]])
    expected = table.sum(axis=1)[:, None] * table.sum(axis=0) / table.sum()
    close = chi2_sf(float(((table - expected) ** 2 / expected).sum()), 4)
    assert close < 1e-6
    found = props.fisher_exact_test(_counts(spark, table.tolist())).first()
    assert found.p == pytest.approx(close, rel=0.5)


def test_a_table_of_millions_of_patients_takes_little_memory():
    tracemalloc.start()
    p, odds, low, high = props.fisher_2x2(np.array([[2_800_000, 1_120_099], [1_200_000, 480_000]]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(p - 0.9658089) < 1e-6 and low < odds < high
    assert peak < 20_000_000


def test_34_607_patients():
    # The p-value comes from a sum over all first rows that takes every count's logarithm anew.
    table = np.array([[3353, 17365, 4171], [1211, 6262, 1500], [120, 492, 133]])
    assert fisher_p(table) == pytest.approx(0.22226459252024, rel=1e-10)


def test_a_part_without_work_takes_no_memory():
    # Tables of two rows are summed at once, so their other parts have nothing to add.
    tracemalloc.start()
    assert fisher_p(np.array([[400_000, 150_000, 250_000], [600_000, 310_000, 300_000]]), 1, 16) == 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000


def test_larger_tables_of_millions_of_patients_take_little_memory():
    table = np.array([[5_100_000, 3_405_100, 1_700_000], [3_400_000, 2_267_800, 1_132_200]])
    expected = table.sum(axis=1)[:, None] * table.sum(axis=0) / table.sum()
    tracemalloc.start()
    p, hits = fisher_p(table), props.simulate_fisher_hits(table, 20_000, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert p == pytest.approx(chi2_sf(float(((table - expected) ** 2 / expected).sum()), 2), rel=1e-3)
    assert hits / 20_000 == pytest.approx(p, abs=0.02)
    assert peak < 80_000_000
