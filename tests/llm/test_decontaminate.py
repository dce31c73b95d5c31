"""Benchmark passages against edit distances worked out in full; all texts are made up."""

from __future__ import annotations

import random
import re
import subprocess
import sys

import numpy as np

from cohortscan.llm import decontaminate

LETTERS = "abcdefghijklmnopé東 "


def least_edits(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any stretch of ``text``."""
    row = np.zeros(len(text) + 1, int)
    for char in item:
        new = row[:-1] + (np.array(list(text)) != char)
        row = np.concatenate([[row[0] + 1], np.minimum(new, row[1:] + 1)])
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return int(row.min())


def changed(rng: random.Random, text: str, edits: int) -> str:
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + 1] = rng.choice([[], ["Z"], [out[at], "Z"]])
    return "".join(out)


def test_items_of_all_lengths_are_found(spark):
    rng = random.Random(9)

    def noise(size):
        return " ".join("".join(rng.choice(LETTERS) for _ in range(size)).split()).ljust(size, "x")

    items = {k: noise(size) for k, size in enumerate([3, 5, 9, 15, 19, 20, 25, 39, 40, 47, 59, 60, 63, 79, 80, 100, 140, 200])}
    texts = {}
    for k, item in items.items():
        for edits in range(0, len(item) // 20 + 3):
            texts[len(texts)] = f"{noise(60)} {changed(rng, item, edits) if edits else item} {noise(40)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t) for i, t in texts.items()}
    want = set()
    for i, text in lower.items():
        for k, item in items.items():
            if len(item) < 20:
                hit = f" {item} " in f" {text} "
            else:
                hit = least_edits(item, text) <= len(item) // 20
            if hit:
                want.add((i, k))
    assert set(found) == want and len(want) > 40
    for (i, k), r in found.items():
        assert least_edits(lower[i][r.start : r.end], items[k]) <= r.edits + 1 and r.edits <= len(items[k]) // 20
        if r.edits == 0:
            assert lower[i][r.start : r.end] == items[k]


def test_long_runs_take_little_memory():
    code = (
        "import resource; from cohortscan.llm.decontaminate import *; "
        "items = index_items([1], ['=' * 200 + ' end']).long[0]; "
        "text = normalise(characters(b'=' * 1_000_000 + b' end'))[0]; found = list(find_in_text(text, items)); "
        "print(found[-1][2], resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024)"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    end, megabytes = map(int, done.stdout.split())
    assert 999_800 < end <= 1_000_004 and megabytes < 1000


def test_rows_are_dropped_whatever_their_ids(spark):
    item = "a passage of the benchmark that nobody should train on, as it is a question"
    rows = [(None, f"x {item} y", 1), (None, "clean", 2), (7, f"{item}", 3), (7, "clean too", 4), (8, None, 5), (9, "Yes or no?", 6), (10, "yes or not?", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, "yes  OR no?")], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.row for r in kept.collect()) == [2, 4, 5, 7]
