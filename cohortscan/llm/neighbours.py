"""Nearest neighbours by kd-trees over low-dimensional stable projections.

Gaussian projections keep distances up to a chi-square factor: the squared
projected distance of two vectors over their squared distance is distributed
as chi-square with one degree per projected dimension. Each block of rows is
indexed by a kd-tree over its projections. A query reads the leaves in order of
their projected distance and verifies the vectors in them, until a vector
nearer than the k-th found would lie within the projected distance already read
with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.session import ship

#: Projected dimensions (even, for the closed form of the distribution).
DIMENSIONS = 8
#: Probability with which each true neighbour is found.
CONFIDENCE = 0.98
LEAF_ROWS = 64
#: Rows of one index block.
BLOCK_ROWS = 50_000
#: Size of the queries that are sent to all blocks at once: so many that building the trees again for the next ones is a small part of the work.
QUERY_BYTES = 32 * 2**20

_FOUND = "query_id long, vec_id long, score double"


def chi_square_cdf(x: np.ndarray, degrees: int = DIMENSIONS) -> np.ndarray:
    """Closed form for an even number of degrees."""
    half = np.minimum(x, 1400.0) / 2
    term, total = np.ones_like(half), np.ones_like(half)
    for k in range(1, degrees // 2):
        term = term * half / k
        total = total + term
    return 1 - np.exp(-half) * total


def _threshold(confidence: float) -> float:
    """The quantile of the distribution, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(np.array(middle)) < confidence else (low, middle)
    return high


def projection(dimensions: int) -> np.ndarray:
    return np.random.default_rng(20_240_229).standard_normal((dimensions, DIMENSIONS))


@dataclass
class Tree:
    """A kd-tree's leaves: ``order[bounds[i]:bounds[i + 1]]`` are the rows in box ``i``."""

    order: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(points: np.ndarray) -> Tree:
    """Splits the widest side at its median until a part has at most ``LEAF_ROWS`` rows."""
    order, waiting, leaves = np.arange(len(points)), [(0, len(points))], []
    while waiting:
        start, end = waiting.pop()
        if end - start <= LEAF_ROWS:
            leaves.append((start, end))
            continue
        part = points[order[start:end]]
        axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(part[:, axis], middle)]
        waiting += [(start, start + middle), (start + middle, end)]
    leaves.sort()
    bounds = np.array([start for start, _ in leaves] + [len(points)])
    boxes = [points[order[start:end]] for start, end in leaves]
    return Tree(order, bounds, np.array([b.min(axis=0) for b in boxes]), np.array([b.max(axis=0) for b in boxes]))


def _collapse(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of each distinct vector, and the ids by vector, smallest first, with the bounds of each vector's."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    _, first, group, sizes = np.unique(rows[order], return_index=True, return_inverse=True, return_counts=True)
    return order[first], ids[order[np.argsort(group, kind="stable")]], np.concatenate([[0], np.cumsum(sizes)])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest rows of a block for each query but itself; ties go to the smaller id."""
    first, sharing, bounds = _collapse(ids, vectors)
    vectors = vectors[first]
    basis = projection(vectors.shape[1])
    tree, projected = build_tree(points := vectors @ basis), queries @ basis
    del points
    limit = _threshold(CONFIDENCE)
    for query_id, query, near in zip(query_ids, queries, projected, strict=True):
        gaps = np.maximum(0, np.maximum(tree.low - near, near - tree.high))
        reach = (gaps * gaps).sum(axis=1)
        leaves = np.argsort(reach)
        found: list[tuple[float, int]] = []
        at, step = 0, 4
        while at < len(leaves):
            # Unread vectors lie at least this far from the query in the projection.
            if len(found) == k and reach[leaves[at]] > limit * found[-1][0] ** 2:
                break
            rows = np.concatenate([tree.order[tree.bounds[leaf] : tree.bounds[leaf + 1]] for leaf in leaves[at : at + step]])
            difference = vectors[rows] - query
            distances = np.sqrt((difference * difference).sum(axis=1))
            nearest = rows if len(rows) <= k else rows[distances <= np.partition(distances, k)[k]]
            by_row = dict(zip(rows.tolist(), distances.tolist(), strict=True))
            found += [(by_row[row], int(i)) for row in nearest.tolist() for i in sharing[bounds[row] : min(bounds[row] + k + 1, bounds[row + 1])] if i != query_id]
            found = sorted(found)[:k]
            at, step = at + step, min(64, 2 * step)
        yield from ((int(query_id), i, distance) for distance, i in found)


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query by Euclidean distance, in double precision.

    Both tables have ``vec_id`` and ``embedding``; a query does not find rows of
    its own id. Returns query_id, rank (from 1), vec_id and score, the distance;
    ties go to the smaller id. Vectors that are null, zero, hold null or
    non-finite numbers, or differ in length from the queries take no part. With
    fewer than ``k`` other rows, all are returned. Every row is indexed; queries
    go to the blocks ``QUERY_BYTES`` at a time, so what is sent is bounded.
    """
    spark = rows.sparkSession
    ship(spark)

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null").where(finite & F.exists(vector, lambda x: x != 0))

    rows, queries = usable(rows), usable(queries)
    sizes = [r[0] for r in queries.select(F.size("embedding")).distinct().collect()]
    found = spark.createDataFrame([], _FOUND)
    for size in sizes:
        own = queries.where(F.size("embedding") == size)
        blocks = max(1, -(-own.count() * size * 8 // QUERY_BYTES))
        same = rows.where(F.size("embedding") == size)
        for block in range(blocks):
            sent = own.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
            shared = spark.sparkContext.broadcast((sent["vec_id"].to_numpy(), _vectors(sent["embedding"].combine_chunks(), size)))
            found = found.unionAll(same.mapInArrow(_searcher(shared, size, k), _FOUND))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searcher(shared, size: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value

        def answer(block: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(block)
            hits = list(search_block(table["vec_id"].to_numpy(), _vectors(table["embedding"].combine_chunks(), size), query_ids, queries, k))
            columns = list(zip(*hits, strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

        block: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                block.append(batch)
            if sum(b.num_rows for b in block) >= BLOCK_ROWS:
                yield answer(block)
                block = []
        if block:
            yield answer(block)

    return search
