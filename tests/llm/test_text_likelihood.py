"""Text scores against sums over every segmentation, written out."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortscan.llm import text_likelihood

PIECES = [b" ba", b" b", b"an", b"ana", b"na", "é".encode(), b" ", *(bytes([i]) for i in range(256) if i != 32)]


def held_out():
    return F.col("doc_id") % 3 == 1


def splits(word: bytes):
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if word[:end] in PIECES:
            yield from ((word[:end], *rest) for rest in splits(word[end:]))


def learned(counts: Counter) -> dict[bytes, float]:
    """Probabilities of the pieces after the expectation steps, by listing all segmentations."""
    first = [1 / k for k in range(1, len(PIECES) + 1)]
    weights = {p: w / sum(first) for p, w in zip(PIECES, first, strict=True)}
    for _ in range(text_likelihood.STEPS):
        expected = Counter()
        for word, times in counts.items():
            ways = [(s, math.prod(weights[p] for p in s)) for s in splits(word)]
            for pieces, p in ways:
                for piece in pieces:
                    expected[piece] += times * p / sum(w for _, w in ways)
        total = sum(expected.values()) + 0.5 * len(PIECES)
        weights = {p: (expected[p] + 0.5) / total for p in PIECES}
    return weights


def tokens(text: str | None) -> list[bytes]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [b" " + w.encode() for w in re.findall("[^\x20\x09-\x0d]+", lower)] + [b"\n"]


@pytest.mark.parametrize("frequent", [1e-6, 0.1, 2.0])
def test_scores_sum_over_all_segmentations(docs, frequent):
    texts = {0: "banana bana", 1: "Banana\tnéé É", 2: None, 3: "", 4: "na na  na na banana", 5: "bandana", 6: "ba ba ba", 7: "unseen ba"}
    train = [t for i, text in texts.items() if i % 3 != 1 for t in tokens(text)]
    counts = Counter(train)
    weights = learned(counts)
    rows = text_likelihood.score_texts(docs(texts), PIECES, held_out(), frequent).collect()
    assert [r.doc_id for r in sorted(rows)] == list(texts)
    for row in rows:
        own = tokens(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (row.doc_id % 3 == 1, len(own), sum(t in counts for t in own), len(train))
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (len(train) + 0.5 * (len(counts) + 1))) for t in own))
        assert row.score == pytest.approx(sum(math.log10(sum(math.prod(weights[p] for p in s) for s in splits(t))) for t in own))


def test_odd_tables(spark, docs):
    assert text_likelihood.score_texts(docs({}), PIECES, held_out()).collect() == []
    (row,) = text_likelihood.score_texts(docs({1: "all held out"}), PIECES, held_out()).collect()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.base_score == 0 and row.score < 0
    repeated = spark.createDataFrame([(None, "ba"), (None, "ba"), (1, "ba")], "doc_id long, text string")
    rows = text_likelihood.score_texts(repeated, PIECES, held_out()).collect()
    assert [(r.held_out, r.n_known, r.train_tokens) for r in sorted(rows, key=lambda r: r.held_out)] == [(False, 2, 4), (False, 2, 4), (True, 2, 4)]


def test_probabilities_of_a_real_vocabulary():
    pieces = text_likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lattice = text_likelihood.Lattice(pieces, text_likelihood.first_weights(len(pieces)))
    words = pa.array([b" the", b" xqzj", " naïve".encode(), b" " + b"a" * 30_000, "東".encode()], pa.binary())
    log = np.zeros(len(words))
    for rows, texts in text_likelihood._by_length(words):
        log[rows] = lattice.log_probability(texts)
    assert np.isfinite(log).all() and (log < 0).all() and log[0] > log[1] > log[3]
