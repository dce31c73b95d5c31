"""Filter effects against filters that run one by one."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from cohortscan.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(rows, labels):
    fails = []
    for doc, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails.append({
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows),
        })
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    out = {}
    for part in {p or "" for *_, p in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                before, left = left, [i for i in left if not fails[i][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(fails[i][f] for i in own if i not in before),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own),
                    sum(rows[i][0] in good for i in gone),
                    sum(rows[i][0] in toxic for i in gone),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def found(spark, rows, labels):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, kept int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit_filters(docs, marks).collect()}


def test_every_order_of_the_filters(spark):
    # Made-up texts that fail all kinds of filter sets, with copies across sources, nulls and repeated rows.
    rng, texts = random.Random(2), [None, "", "é" * 300]
    for _ in range(60):
        words = [f"w{i}" for i in range(rng.choice([50, 199, 200, 260]))]
        if rng.random() < 0.4:
            words = [w[:2] for w in words]
        if rng.random() < 0.4:
            words = [w.upper() for w in words]
        if rng.random() < 0.4:
            words[3] = rng.choice("#$%&*|")
        texts.append(rng.choice(" \n").join(words))
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "", None])) for i in range(150)]
    rows += [rows[7], rows[7], (None, texts[5], "a"), (None, texts[5], "a"), (-4, texts[9], "only")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    want = expected(rows, labels)
    assert len(want) == 4 * 600
    assert found(spark, rows, labels) == want


def test_no_rows(spark):
    assert found(spark, [], []) == {}


def test_positional_popcount():
    rng = np.random.default_rng(4)
    for size in (0, 1, 2, 3, 4, 1000):
        words = rng.integers(0, 1 << 32, size, np.uint32)
        assert filter_audit.positional_popcount(words).tolist() == [int((words >> k & 1).sum()) for k in range(32)]
