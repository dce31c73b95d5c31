"""Hard negatives for contrastive training, by exact scores from lookup tables.

Vectors are whole numbers, and a score is an inner product. For each anchor and
each group of eight dimensions, a table holds the sums of all subsets of the
anchor's eight components. A candidate's components are packed by bit plane: one
byte holds the same bit of eight components, and that byte finds the sum of the
anchor's components where the bit is set. Adding the groups and shifting from
plane to plane gives the full score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.session import ship, stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scaled components stay below this, so that scores of up to 4,096 dimensions fit in 64 bits.
LARGEST = 1 << 25
#: Anchors that are sent to all tasks at once, anchors whose tables are held at a time, and rows scored together.
SENT_ANCHORS, ANCHORS, ROWS = 50_000, 64, 50_000

_CHUNK = 4_096
_NONE = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled components of the rows that take part, one for each id."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    inside = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(inside)
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector"))).alias("row"))
    return one.select("vec_id", "row.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros, and what goes beyond is left out."""
    lengths, values = pc.list_value_length(column).to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(lengths), max(width, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out[:, :width]


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane (the sign first), group of eight dimensions and row."""
    bits = max(1, int(np.abs(vectors).max(initial=0)).bit_length()) + 1
    groups = -(-vectors.shape[1] // 8)
    planes = [np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits - 1, -1, -1)]
    return np.array(planes, np.uint8).reshape(bits, len(vectors), groups).transpose(0, 2, 1).copy()


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By group of eight dimensions, subset and anchor, the sum of the anchor's components in the subset."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), np.int64)
    padded[: anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 1, len(anchors)), np.int64)
    for k in range(8):
        tables = np.concatenate([tables, tables + padded[k::8, None]], axis=1)
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner product of each anchor (rows of the result) and each row of the planes."""
    out = np.empty((tables.shape[2], planes.shape[2]), np.int64)
    for at in range(0, planes.shape[2], _CHUNK):
        part = planes[:, :, at : at + _CHUNK].astype(np.intp)
        total = np.zeros((part.shape[2], tables.shape[2]), np.int64)
        found = np.empty_like(total)
        for number, plane in enumerate(part):
            # The first plane holds the signs, which count negatively.
            total *= -2 if number == 1 else 2
            for table, byte in zip(tables, plane, strict=True):
                np.take(table, byte, axis=0, out=found, mode="clip")
                total += found
        out[:, at : at + _CHUNK] = total.T
    return out


def best(values: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest allowed values of each row; the first of equal ones are taken."""
    values = np.where(allowed, values, _NONE)
    if values.shape[1] > count:
        least = np.partition(values, values.shape[1] - count, axis=1)[:, -count, None]
        above, equal = values > least, values == least
        allowed = allowed & (above | equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1, keepdims=True)))
    return np.nonzero(allowed)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and bit planes of many rows at a time, by id."""
    waiting: list[pa.RecordBatch] = []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(waiting).sort_by("vec_id").combine_chunks()
        return table["vec_id"].to_numpy(), table["label"].to_numpy(), bit_planes(_matrix(table["vector"].chunk(0), width))

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= ROWS:
            yield block()
            waiting = []
    if waiting:
        yield block()


def _positive_finder(shared, count: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors = shared.value
        by_label = np.argsort(anchor_labels, kind="stable")
        for ids, labels, planes in _blocks(batches, anchors.shape[1]):
            for label in np.intersect1d(anchor_labels, labels):
                rows = np.flatnonzero(labels == label)
                own = by_label[slice(*np.searchsorted(anchor_labels[by_label], [label, label + 1]))]
                same = planes[:, :, rows]
                for at in range(0, len(own), ANCHORS):
                    some = own[at : at + ANCHORS]
                    found = scores(subset_sums(anchors[some]), same)
                    a, r = best(found, anchor_ids[some, None] != ids[rows], count)
                    yield _batch(anchor_id=anchor_ids[some[a]], positive_id=ids[rows[r]], positive_score=found[a, r])

    return find


def _negative_finder(shared, count: int, low: int, high: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, anchors, positives = shared.value
        order = np.argsort(positives["anchor_id"].to_numpy(), kind="stable")
        owner, positive_ids, positive_scores = (positives[k].to_numpy()[order] for k in ("anchor_id", "positive_id", "positive_score"))
        bounds = np.searchsorted(owner, anchor_ids), np.searchsorted(owner, anchor_ids, "right")
        # The least and the greatest whole score within the shares of the positive's.
        least, most = -(-low * positive_scores // 100), high * positive_scores // 100
        for ids, labels, planes in _blocks(batches, anchors.shape[1]):
            for at in range(0, len(anchors), ANCHORS):
                some = slice(at, at + ANCHORS)
                found = scores(subset_sums(anchors[some]), planes)
                other = anchor_labels[some, None] != labels
                first, last = bounds[0][some], bounds[1][some]
                for k in range((last - first).max(initial=0)):
                    having = np.flatnonzero(first + k < last)
                    positive = first[having] + k
                    inside = (found[having] >= least[positive, None]) & (found[having] <= most[positive, None])
                    p, r = best(found[having], inside & other[having], count)
                    yield _batch(
                        anchor_id=owner[positive[p]], positive_id=positive_ids[positive[p]], positive_score=positive_scores[positive[p]], negative_id=ids[r], negative_score=found[having[p], r]
                    )

    return find


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))


def _ranked(found: DataFrame, by: list[str], which: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(f"{which}_score"), f"{which}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``rows`` has vec_id, label and embedding; ``anchors`` is a condition on
    ``vec_id``. Components are multiplied by 256 and rounded down; a score is the
    inner product of two rows. Higher scores come first, ties by smaller id. An
    anchor's positives are its first other rows of the same label. For each of
    them, the negatives are the first rows of another label whose score is
    ``low`` to ``high`` per cent of the positive's. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.

    Rows without id, label or vector take no part, nor do those with a component
    that is null, not finite or beyond 131,072. Of rows that share an id, the one
    with the smallest label and vector counts. Missing dimensions of shorter
    vectors count as zero. With fewer rows than asked for, all are returned;
    other columns are ignored; an empty table gives an empty one. Every anchor is
    scored against every row; anchors are sent to the tasks in blocks.
    """
    spark = rows.sparkSession
    ship(spark)
    rows = stored(whole_vectors(rows))
    chosen = rows.where(anchors)
    blocks = max(1, -(-chosen.count() // SENT_ANCHORS))
    results = []
    for block in range(blocks):
        sent = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        width = max(1, pc.max(pc.list_value_length(sent["vector"])).as_py() or 0)
        vectors = _matrix(sent["vector"].chunk(0), width) if len(sent) else np.zeros((0, width), np.int64)
        own = sent["vec_id"].to_numpy(), sent["label"].to_numpy(), vectors
        shared = spark.sparkContext.broadcast(own)
        near = rows.mapInArrow(_positive_finder(shared, positives), "anchor_id long, positive_id long, positive_score long")
        found = _ranked(near, ["anchor_id"], "positive", positives).drop("rank").toArrow()
        shared.destroy()
        shared = spark.sparkContext.broadcast((*own, found))
        hard = rows.mapInArrow(_negative_finder(shared, negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        # Stored block by block, so that no more than one block of anchors is held.
        results.append(stored(_ranked(hard, ["anchor_id", "positive_id"], "negative", negatives)))
        shared.destroy()
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
