"""Exact p-values of contingency tables of any size, summed over a network of partial tables.

The tables with given margins are drawn count by count, each count being
hypergeometric given those before it. What a partial table can still become
depends only on the margins that are left, so no table is listed to its end:

* a partial table whose likeliest completion is no likelier than the observed
  table counts whole;
* of the last free row, only the counts up to the last two are tried. The last
  one's likelier values form an interval, and the probability outside of it is
  carried from one value of the count before to the next: drawing one item more
  or less changes a hypergeometric tail by a single term.

The work thus grows with the partial tables that decide the p-value, one free
count fewer than the tables have, and it can be dealt out by the first count.
"""

from __future__ import annotations

import math

import numpy as np

#: Relative tolerance under which a table counts as "no likelier" than the observed one.
TOLERANCE = 1e-7

#: Partial tables less likely than the observed table by this factor (natural logarithm) cannot change the sum.
NEGLIGIBLE = 30.0

#: Partial tables held at once.
HELD = 200_000

#: Partial tables followed together.
WALKED = 64_000


#: Log factorials that are summed at a time, and most that are held.
_SUMMED = 1_000_000


def fill_log_factorials(out: np.ndarray) -> np.ndarray:
    """Sets ``out`` to log(k!) for k = 0, 1, 2 and so on, without other arrays of its length."""
    out[0], total = 0.0, np.longdouble(0)
    for start in range(1, len(out), _SUMMED):
        logs = np.log(np.arange(start, min(start + _SUMMED, len(out)), dtype=float)).astype(np.longdouble)
        logs[0] += total
        sums = np.cumsum(logs)
        out[start : start + len(sums)], total = sums, sums[-1]
    return out


class _LongFactorials:
    """log(k!) - k * (log(n) - 1), read like an array: small numbers are held, others follow from Stirling's series.

    The multiple of ``k`` cancels in probabilities, as the numbers on both sides of
    their fractions add up to the same. Without it the logarithms are smaller and
    lose fewer digits.
    """

    def __init__(self, n: int):
        self.n = n
        self.held = np.full(_SUMMED + 2, np.inf)  # the last one stands for numbers below zero
        fill_log_factorials(self.held[:-1])
        self.held[:-1] -= np.arange(_SUMMED + 1) * (math.log(n) - 1)

    def __getitem__(self, k) -> np.ndarray:
        k = np.asarray(k)
        x = np.maximum(k, _SUMMED).astype(float)
        series = x * np.log(x / self.n) + 0.5 * np.log(2 * np.pi * x) + 1 / (12 * x)
        return np.where(k > _SUMMED, series, self.held[np.clip(k, -1, _SUMMED)])


def log_factorials(n: int) -> np.ndarray | _LongFactorials:
    """log(k!) for k up to ``n``, up to a multiple of k; infinite below zero. A large ``n`` takes no more memory."""
    if n > _SUMMED:
        return _LongFactorials(n)
    out = np.full(2 * n + 3, np.inf)
    fill_log_factorials(out[: n + 1])
    return out


class _Factorials:
    """log(k!) for whole numbers up to ``n``; infinite below zero, so that impossible counts have probability zero."""

    def __init__(self, n: int):
        self.log = log_factorials(n)

    def draw(self, x, good, bad, drawn):
        """Log probability of ``x`` good ones among ``drawn``."""
        f = self.log
        return self.group(good, bad, drawn) - (f[x] + f[good - x] + f[drawn - x] + f[bad - drawn + x])

    def group(self, good, bad, drawn):
        f = self.log
        return f[good] + f[bad] - f[good + bad] + f[drawn] + f[good + bad - drawn]


def _mode(good, bad, drawn):
    return np.clip((drawn + 1) * (good + 1) // (good + bad + 2), np.maximum(0, drawn - bad), np.minimum(drawn, good))


def _bisect(low: np.ndarray, high: np.ndarray, rises) -> np.ndarray:
    """The first number from ``low`` on for which ``rises`` is false, or ``high``."""
    while (low < high).any():
        middle = (low + high) // 2
        up = rises(middle) & (low < high)
        low, high = np.where(up, middle + 1, low), np.where(up, high, middle)
    return low


def _likelier(f: _Factorials, base, good, bad, drawn, cut) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last count whose log probability, ``base`` included, is above ``cut``, and whether there is any."""
    low, high, mode = np.maximum(0, drawn - bad), np.minimum(drawn, good), _mode(good, bad, drawn)

    def above(x):
        return base + f.draw(x, good, bad, drawn) > cut

    return _bisect(low, mode, lambda x: ~above(x)), _bisect(mode, high + 1, above) - 1, above(mode)


def _tail(f: _Factorials, start, step: int, good, bad, drawn) -> np.ndarray:
    """Probability of the counts from ``start`` on, upwards or downwards, away from the mode."""
    if step < 0:  # the others among the drawn become more
        start, good, bad = drawn - start, bad, good
    total, open_ = np.zeros(len(start)), np.arange(len(start))
    term = np.exp(f.draw(start, good, bad, drawn))
    state = np.array([term, term, good - start, drawn - start, start + 1, bad - drawn + start + 1], dtype=float)
    while len(open_):
        term, sums, more, left, x, rest = state
        with np.errstate(all="ignore"):  # impossible counts start at zero and end here
            term *= more * left / (x * rest)
        going = term > 1e-17 * sums
        if not going.all():
            total[open_[~going]] = sums[~going]
            open_, state = open_[going], state[:, going]
        state[1] += state[0]
        state[2:4] -= 1
        state[4:] += 1
    return total


def _last_row(f: _Factorials, a, b, c, drawn, score, cut: float) -> float:
    """Probability of the completions of partial tables that are no likelier than ``cut``.

    All counts of the last free row but three are set; ``drawn`` items are left
    for columns with ``a``, ``b`` and ``c`` items. The log probability of the
    partial table itself is ``score``.
    """
    rest = b + c

    def best(y):
        return f.draw(y, a, rest, drawn) + f.draw(_mode(b, c, drawn - y), b, c, drawn - y)

    # The likeliest completion by the first count rises up to its peak and falls from there.
    peak = _bisect(np.maximum(0, drawn - rest), np.minimum(drawn, a), lambda y: best(np.minimum(y + 1, np.minimum(drawn, a))) > best(y))
    likelier = score + best(peak) > cut
    total = float(np.exp(score[~likelier]).sum())
    a, b, c, drawn, score, peak = (x[likelier] for x in (a, b, c, drawn, score, peak))
    if not len(peak):
        return total
    rest, n = b + c, drawn - peak
    first, last, _ = _likelier(f, score + f.draw(peak, a, rest, drawn), b, c, n, cut)
    left, right = _tail(f, first - 1, -1, b, c, n), _tail(f, last + 1, 1, b, c, n)
    total += float((np.exp(score + f.draw(peak, a, rest, drawn)) * (left + right)).sum())
    # Downwards is upwards with the last two rows swapped.
    for side in ((drawn, peak, first, last, left, right), (a + rest - drawn, a - peak, b - last, b - first, right, left)):
        for start in range(0, len(a), WALKED):
            total += _walk(f, *(x[start : start + WALKED] for x in (a, b, c, score, *side)), cut)
    return total


def _walk(f: _Factorials, a, b, c, score, drawn, y, first, last, left, right, cut: float) -> float:
    """The part of ``_last_row`` above the peak ``y``, value by value of the first count.

    Both ends of the likelier interval are treated alike, one by its count in the
    second column and one by its count in the third. Each has the probability of
    the table there and the sum of those beyond it, in units of ``exp(cut)``. They
    follow from those of the value before by ratios of counts, without logarithms.
    """
    n, size = drawn - y, b + c
    base = score + f.draw(y, a, size, drawn) - cut
    with np.errstate(divide="ignore"):
        ends = [
            (count, np.exp(base + f.draw(edge, b, c, n)), np.exp(base + np.log(beyond)), own, other)
            for count, edge, beyond, own, other in ((first, first, left, b, c), (n - last, last, right, c, b))
        ]
    state = np.array([*ends[0], *ends[1], score, y, a, size, drawn], dtype=float)
    live, total, ended = np.ones(len(y), dtype=bool), 0.0, []
    while True:
        low, high, (score, y, a, size, drawn) = state[:5], state[5:10], state[10:]
        closed = low[0] + high[0] > drawn - y
        ended.append(state[10:, live & closed])
        live &= ~closed & (y < np.minimum(a, drawn))
        count = np.count_nonzero(live)
        if not count:
            break
        if count < 0.9 * len(live):
            state, live = state[:, live], np.ones(count, dtype=bool)
            continue
        with np.errstate(all="ignore"):  # what has ended is carried along for a while
            # One item more is drawn from the first column and one fewer from the other two.
            n, up, spare = drawn - y, (a - y) / (y + 1), size - drawn + y + 1
            for x, at, beyond, own, other in (low, high):
                fewer = 2 * x > n  # else the other column has one fewer
                passed = at * up * x
                at *= up * np.where(fewer, x / (own - x + 1), (n - x) / (other - n + x + 1))
                beyond *= up * n / spare
                beyond += np.where(fewer, -at * (other - n + x), passed) / spare
                x -= fewer
            y += 1
            n -= 1
            _follow(f, low, high[0], n, live)
            _follow(f, high, low[0], n, live)
        total += float((low[2] + high[2])[live & (low[0] + high[0] <= n)].sum())
    # From an empty interval on, all that is left on this side counts.
    score, *counts = np.concatenate(ended, axis=1)
    y, a, size, drawn = (x.astype(int) for x in counts)
    return total * math.exp(cut) + float((np.exp(score) * _tail(f, y, 1, a, size, drawn)).sum())


def _follow(f: _Factorials, end: np.ndarray, opposite: np.ndarray, n: np.ndarray, live: np.ndarray) -> None:
    """Moves one end of each likelier interval to where its tables are likelier than the observed one."""
    x, at, beyond, own, other = end
    next_ = at * x * (other - n + x) / ((n - x + 1) * (own - x + 1))
    rows = np.flatnonzero(live & (next_ > 1))
    while len(rows):  # outwards, while the next count is likelier as well
        at[rows] = next_[rows]
        beyond[rows] -= at[rows]
        x[rows] -= 1
        k, m = x[rows], n[rows]
        next_[rows] = at[rows] * k * (other[rows] - m + k) / ((m - k + 1) * (own[rows] - k + 1))
        rows = rows[next_[rows] > 1]
    rows, moves = np.flatnonzero(live & (at <= 1) & (x + opposite <= n)), 0
    while len(rows):  # inwards, while the end itself is not
        beyond[rows] += at[rows]
        k, m = x[rows], n[rows]
        at[rows] *= (m - k) * (own[rows] - k) / ((k + 1) * (other[rows] - m + k + 1))
        x[rows] += 1
        rows, moves = rows[(at[rows] <= 1) & (x[rows] + opposite[rows] <= m)], moves + 1
        if moves == 4:  # what moves far has mostly no likelier table left
            k, m, good, bad = (z[rows].astype(int) for z in (x, n, own, other))
            empty = np.log(at[rows]) + f.draw(_mode(good, bad, m), good, bad, m) - f.draw(k, good, bad, m) <= 0
            x[rows[empty]] = m[empty] - opposite[rows[empty]] + 1
            rows = rows[~empty]


def fisher_p(table: np.ndarray, part: int = 0, parts: int = 1) -> float:
    """Probability of all tables with these margins that are no likelier than ``table``.

    ``table`` has at least two rows and columns, more than two of one kind. Of
    ``parts`` parts that add up to the whole, this is one.
    """
    table = table if table.shape[1] > 2 else table.T
    rows, cols = np.sort(table.sum(axis=1)), np.sort(table.sum(axis=0))
    steps = [(i, j) for i in range(len(rows) - 1) for j in range(len(cols) - 1)][:-2]
    if not steps and part:
        return 0.0
    f = _Factorials(int(table.sum()))
    cut = float(f.log[rows].sum() + f.log[cols].sum() - f.log[table.sum()] - f.log[table].sum()) + math.log1p(TOLERANCE)

    def follow(step: int, left: np.ndarray, drawn: np.ndarray, score: np.ndarray) -> float:
        if step == len(steps):
            if len(cols) == 3:
                drawn = np.full(len(score), rows[-2])
            return _last_row(f, *left[:, -3:].T, drawn, score, cut)
        i, j = steps[step]
        if j == 0:
            drawn = np.full(len(score), rows[i])
        good, bad = left[:, j], left[:, j + 1 :].sum(axis=1)
        first, last, some = _likelier(f, score, good, bad, drawn, cut - NEGLIGIBLE)
        ends = np.cumsum(np.where(some, last - first + 1, 0))
        total, start = 0.0, 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + HELD, "right")))
            sizes = np.diff(ends[start:end], prepend=before)
            own = np.repeat(np.arange(start, end), sizes)
            x = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            if step == 0:
                own, x = own[x % parts == part], x[x % parts == part]
            if len(own):
                rest, remaining = left[own], drawn[own] - x
                rest[:, j] -= x
                if j == len(cols) - 2:
                    rest[:, -1] -= remaining
                total += follow(step + 1, rest, remaining, score[own] + f.draw(x, good[own], bad[own], drawn[own]))
            start = end
        return total

    return min(1.0, follow(0, cols[None], rows[:1], np.zeros(1)))
