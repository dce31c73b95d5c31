"""Links within groups: what is compared, and that no link between components is lost."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortscan.llm import groups, minhash_dedup

BLOCK = 50


def linked(spark, values: dict[int, int], near: int) -> tuple[dict[int, int], int]:
    """Components of one group whose rows are linked if their values differ by at most ``near``; and rows compared."""
    compared = []
    rows = spark.createDataFrame(list(values.items()), "doc_id long, value long")
    blocks = -(-len(values) // BLOCK)
    members = rows.selectExpr("1L as group", "doc_id", f"{1 / BLOCK}D as weight", f"{len(values)}L as n", f"{blocks}L as blocks", f"{min(values)}L as least")

    def links(tiles):
        tiles = tiles.join(rows, "doc_id")
        compared.append(tiles.groupBy("tile").count().agg(F.coalesce(F.sum(F.col("count") * F.col("count")), F.lit(0))).first()[0])
        other = tiles.toDF("b", "tile", "other")
        return tiles.join(other, "tile").where(f"doc_id < b and abs(value - other) <= {near}").select(F.col("doc_id").alias("a"), "b")

    found = dict(map(tuple, groups.linked_components(members, links).collect()))
    return found, sum(compared)


def test_near_copies_are_compared_in_proportion(spark):
    costs = []
    for size in (1_000, 4_000):
        found, cost = linked(spark, dict.fromkeys(range(size), 0), 0)
        assert found == dict.fromkeys(range(size), 0)
        costs.append(cost)
    assert costs[1] < 5 * costs[0]


def test_rows_apart_meet_the_whole_group(spark):
    # A crowd of equal rows, a chain that leads away from it, pairs of their own and single rows.
    values = dict.fromkeys(range(100, 500), 0) | {k: k + 1 for k in range(60)} | {500 + k: 1_000 + 10 * (k // 2) for k in range(40)} | {600: 5_000}
    ids = list(values)
    random.Random(3).shuffle(ids)
    values = dict(zip(ids, values.values(), strict=True))
    expected, order = {}, sorted(values, key=values.get)
    part = [order[0]]
    for before, node in zip(order, [*order[1:], None], strict=True):
        if node is None or values[node] - values[before] > 1:
            expected |= dict.fromkeys(part, min(part)) if len(part) > 1 else {}
            part = []
        part.append(node)
    assert linked(spark, values, 1)[0] == expected


@pytest.mark.parametrize("rows, shingles", [(4, 500_000), (500, 300)])
def test_small_blocks_give_the_same_components(docs, monkeypatch, rows, shingles):
    # Made-up texts: a chain in which each has one word more changed, and copies around its start.
    words = [f"w{k}" for k in range(100)]
    texts = {0: " ".join(words)}
    for k in range(1, 12):
        words[8 * k] = "changed"
        texts[k] = " ".join(words)
    texts |= {20 + k: f"{texts[0]} end{k}" for k in range(20)} | {50: "quite another text of seven words"}
    usual = sorted(minhash_dedup.near_duplicates(docs(texts)).collect())
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", rows)
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", shingles)
    assert sorted(minhash_dedup.near_duplicates(docs(texts)).collect()) == usual
    assert [r.component_id for r in usual] == [0] * 32 + [50]


def test_a_link_beside_rows_without_any_is_kept():
    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in "abc"]
    texts.append(texts[0] + " more")
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "tile": [7, 7, 7, 7], "text": texts})
    found = [row for edges in minhash_dedup._similar_sets(85)(iter([batch])) for row in edges.to_pylist()]
    assert [{row["a"], row["b"]} for row in found] == [{1, 4}]
