"""How text filters interact: what each one removes, whatever the order they run in.

A document's fate under any set of filters is one bit of a 32-bit word: bit ``s``
tells whether it survives the filters in the set ``s``. Counting the bits of all
words, position by position, gives the survivors of every set at once, and these
counts alone give the result of every step of every order. Full adders count the
bits of many words in few operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.words import hashed_words, slices, utf8_column
from cohortscan.session import ship, stored

#: A: short; B: repetitive; C: many capitals; D: symbols; E: the text of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 200, 50, 2, b"#$%&*|"

#: Keys over which the copies of one text are dealt.
SHARES = 16

_SETS = 1 << len(FILTERS)
_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_FIRST_BYTE = np.arange(256) & 0xC0 != 0x80

_JUDGED = "doc_id long, part string, digest binary, fails int"
_SURVIVORS = "part string, filters int, kept long, good long, toxic long"
_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def survival_words() -> np.ndarray:
    """For each set of failed filters, the word of the filter sets that its documents survive."""
    sets = np.arange(_SETS)
    return ((sets[:, None] & sets == 0) << sets).sum(axis=1).astype(np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set, from the lowest bit on."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        # A full adder turns three words of one weight into one of that weight and one of twice that.
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that a text fails by itself, and a digest that equal texts share."""
    for batch in batches:
        data, offsets = utf8_column(batch["text"])
        fails, digests = [np.zeros(0, np.int64)], []
        for (row, end), words in zip(slices(offsets), hashed_words(batch["text"]), strict=True):
            part, at = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]

            def count(marked: np.ndarray, part=part, at=at) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(marked[part])])[at])

            total = np.diff(words.bounds)
            distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)], np.int64)
            failed = [total < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * total, 100 * count(_CAPITAL) > MOST_CAPITALS * count(_FIRST_BYTE), count(_SYMBOL) > 0]
            fails.append(sum(f.astype(np.int64) << i for i, f in enumerate(failed)))
            digests += [xxhash.xxh3_128_digest(part[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(digests, pa.binary()), pa.array(np.concatenate(fails), pa.int32())],
            ["doc_id", "part", "digest", "fails"],
        )


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = survival_words()
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch["part"].dictionary_encode()
        number, names = parts.indices.to_numpy(), parts.dictionary
        order = np.argsort(number, kind="stable")
        words = table[batch["fails"].to_numpy()][order]
        good, toxic = (batch[k].to_numpy(zero_copy_only=False)[order] for k in ("good", "toxic"))
        bounds = np.searchsorted(number[order], np.arange(len(names) + 1))
        counts = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = words[a:b]
            counts.append([positional_popcount(own), positional_popcount(own[good[a:b]]), positional_popcount(own[toxic[a:b]])])
        kept, good, toxic = np.array(counts).transpose(1, 0, 2).reshape(3, -1)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(np.repeat(np.arange(len(names)), _SETS))), pa.array(np.tile(np.arange(_SETS), len(names)), pa.int32()), pa.array(kept), pa.array(good), pa.array(toxic)],
            ["part", "filters", "kept", "good", "toxic"],
        )


def _every_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of all orders, from the survivors of all sets of filters."""
    orders = list(permutations(range(len(FILTERS))))
    one = np.array([1 << f for order in orders for f in order])
    before = np.array([sum(1 << f for f in order[:i]) for order in orders for i in range(len(order))])
    names = pa.array(["".join(FILTERS[f] for f in order) for order in orders for _ in order])
    steps = np.tile(np.arange(1, len(FILTERS) + 1), len(orders))
    sets, full = np.arange(_SETS), _SETS - 1
    size = np.array([int(s).bit_count() for s in sets])
    # Orders in which just the filters of a set run before a given other one.
    weight = np.array([factorial(k) * factorial(max(0, len(FILTERS) - 1 - k)) for k in size])
    for batch in batches:
        for row in range(batch.num_rows):
            survivors = batch["survivors"].slice(row, 1).flatten()
            kept, good, toxic = (survivors.field(k).to_numpy() for k in ("kept", "good", "toxic"))
            removed = kept[before] - kept[before | one]
            shapley = {f: int((weight * (kept - kept[sets | f]))[sets & f == 0].sum()) for f in (1 << i for i in range(len(FILTERS)))}
            columns = [
                kept[before | one],
                removed,
                kept[0] - kept[one] - removed,
                kept[full ^ one] - kept[full],
                good[before] - good[before | one],
                toxic[before] - toxic[before | one],
                np.array([shapley[f] for f in one.tolist()], np.int64),
            ]
            part = pa.array([batch["part"][row].as_py()] * len(one), pa.string())
            yield pa.RecordBatch.from_arrays(
                [part, names, pa.array(steps, pa.int32()), *map(pa.array, columns)],
                ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"],
            )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row for each part of ``docs``, order of the five filters and step of that order.

    A document fails A with under 200 words, B if under half of its words are
    distinct, C if over 2 per cent of its characters are capitals A to Z, D if
    it holds one of ``#$%&*|``, and E if a document with a smaller ``doc_id``
    has the same text, whatever its part and whether or not it is removed.
    Words are runs of characters other than ASCII white space.

    Counts are of documents within the part: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but were removed before),
    ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost``
    (removed by it, and labelled quality 1 or toxic 1), and ``shapley``, the
    documents that its filter removes, summed over all orders.

    Null texts are empty, null parts the empty string. Repeated rows count one by
    one; a row without ``doc_id`` has no label and no earlier document. Of
    several labels of a document, any 1 counts. Other columns are ignored, and
    an empty table gives an empty one.
    """
    ship(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("string").alias("text"),
    )
    judged = stored(texts.mapInArrow(_judge, _JUDGED))
    # Only texts of several documents are joined back; the rest have no earlier one.
    earliest = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    # A text may be a large share of all documents; its rows are dealt over several keys.
    earliest = earliest.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = judged.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).cast("int") * (1 << FILTERS.index("E"))
    documents = dealt.join(earliest, ["digest", "share"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("fails") + repeated).alias("fails"), *(F.coalesce(k, F.lit(False)).alias(k) for k in ("good", "toxic"))
    )
    counts = documents.mapInArrow(_count_survivors, _SURVIVORS).groupBy("part", "filters").agg(*(F.sum(k).alias(k) for k in ("kept", "good", "toxic")))
    by_part = counts.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("filters", "kept", "good", "toxic"))).alias("survivors"))
    return by_part.mapInArrow(_every_order, _STEPS)
