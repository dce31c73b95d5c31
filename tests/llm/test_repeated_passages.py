"""Factors of repeated text, batch by batch, against every passage looked up on its own."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cohortscan.llm import substring_dedup


def test_factors_cover_what_earlier_documents_hold():
    # Made-up passages of one anchor and a second one, dealt over small batches.
    rng = random.Random(3)
    reference = [rng.randrange(1 << 62) for _ in range(30)]
    phrases = []
    for doc in range(120):
        anchor, at = doc // 90, rng.randrange(20)
        own = [p + anchor for p in reference[at : at + rng.randrange(1, 10)]] + [rng.randrange(1 << 62)] * rng.randrange(3)
        own += [p + anchor for p in reference[: rng.randrange(4)]]
        phrases.append((anchor, doc // 2, rng.randrange(50), own))
    first: dict[int, int] = {}
    for _, doc, _, own in phrases:
        for passage in own:
            first[passage] = min(first.get(passage, doc), doc)
    want = {(doc, start, k) for _, doc, start, own in phrases for k, p in enumerate(own) if first[p] < doc}
    want = {(doc, start + k) for doc, start, k in want}
    for size in (1, 7, 120):
        batches = [
            pa.RecordBatch.from_pydict({
                "place": [a << 32 | s for a, _, s, _ in part], "doc_id": [d for _, d, _, _ in part], "passages": [np.array(o, np.uint64).tobytes() for *_, o in part]
            })
            for part in (phrases[i : i + size] for i in range(0, len(phrases), size))
        ]
        found = [f for batch in substring_dedup._factor(iter(batches)) for f in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        assert {(doc, start + k) for doc, start, length in found for k in range(length)} == want
        assert size < 120 or max(length for *_, length in found) > 3
