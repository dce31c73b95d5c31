"""Hard negatives against all pairs scored one by one."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cohortscan.llm import hard_negatives


def expected(rows):
    """(anchor, positive, rank, negative, positive score, negative score) by plain loops."""
    usable = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) or abs(x) >= 131_072 for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(usable.get(i, row), row)
    out = []
    for a, (label, anchor) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, k) for i, (k, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, k in scored if k != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def found(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("positive_id", F.lit("clash"))
    return sorted(map(tuple, hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0).collect()))


def test_all_pairs(spark, monkeypatch):
    # Made-up vectors in clusters: many ties, odd rows, a repeated id, a vector that a third of the rows share.
    rng = random.Random(3)
    rows = []
    for i in range(1, 240):
        label = rng.randrange(4)
        vector = [float(np.float32(0.5 * (k % 4 == label) + rng.choice([-0.2, 0.0, 0.1, 0.3]))) for k in range(11)]
        rows.append((i, [0.25] * 11 if i % 3 == 0 else vector, label))
    rows += [(250, None, 1), (260, [0.5] * 11, None), (270, [0.5, None], 1), (280, [float("nan")] * 11, 1), (None, [0.5] * 11, 1)]
    rows += [(290, [float("inf")] * 11, 2), (300, [3e38] * 11, 2), (310, [], 2), (320, [1000.5, -70000.25], 3), (20, [0.5] * 11, 0)]
    want = expected(rows)
    assert len(want) > 300
    assert found(spark, rows) == want
    monkeypatch.setattr(hard_negatives, "SENT_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 2)
    assert found(spark, rows) == want


def test_few_and_no_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(10, [1.0], 1)]) == []
    assert found(spark, [(10, [1.0], 1), (11, [1.0], 1), (12, [0.5], 2)]) == [(10, 11, 1, 12, 65536, 32768)]


def test_scores_equal_inner_products(monkeypatch):
    monkeypatch.setattr(hard_negatives, "_CHUNK", 16)
    rng = np.random.default_rng(1)
    for largest in (0, 1, 200, hard_negatives.LARGEST - 1):
        rows, anchors = (rng.integers(-largest, largest + 1, (n, 13)) for n in (50, 3))
        scored = hard_negatives.scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
        assert (scored == anchors @ rows.T).all()
