"""Benchmark passages in documents, found by the q-gram lemma and banded alignment.

An occurrence of an item of ``m`` characters with at most ``e`` edits shares at
least ``m - q + 1 - q * e`` of its q-grams with the text, and all of them lie on
``e + 1`` neighbouring diagonals (text position minus item position). Shared
q-grams are counted in overlapping bands of diagonals; bands that reach the
bound are verified by an alignment that stays within the band. Shorter items get
shorter q-grams, so that the bound can tell their edits; the shortest, which
allow none, are looked up as whole words.

Texts are compared character by character, with ASCII letters in lower case and
each run of white space as one blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.rows import numbered
from cohortscan.llm.words import hashed_words, slices, utf8_column, windows
from cohortscan.session import ship

#: Edits allowed per character of an item.
EDIT_RATE = 0.05
#: Length of the q-grams by the least length of an item; shorter items are searched as whole words.
GRAMS = {80: 16, 20: 8}
#: Item text that is sent to all tasks at once; a longer benchmark is searched in several passes.
BLOCK_BYTES = 4_000_000
#: Pairs of equal q-grams that are counted at a time.
PAIRS = 1_000_000

_FOUND = "doc_id long, item_id long, start int, end int, edits int"
_FILTER_BITS = 22
_OUTSIDE = 0xFFFFFFFF


def characters(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def normalise(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters as they are compared, and the position of each in ``text``."""
    space = (text == 0x20) | (text - np.uint32(9) < 5)
    kept = np.flatnonzero(~space | ~np.concatenate([[False], space[:-1]]))
    out = text[kept]
    out = np.where(out - np.uint32(65) < 26, out + np.uint32(32), out)
    out[space[kept]] = 0x20
    return out, kept


def qgrams(text: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` characters from each position on; ``q`` is a power of two."""
    hashes, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < q and len(hashes):
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (hashes[width:] ^ np.uint64(width))
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    return hashes * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Items:
    """Items of like length: q-gram ``grams[k]`` stands at ``item[j], position[j]`` for ``j`` in ``first[k]:first[k + 1]``."""

    q: int
    ids: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    position: np.ndarray
    filter: np.ndarray

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        """Positions whose q-gram may be one of these."""
        return np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])


@dataclass
class Benchmark:
    """Items by q-gram length, and the short ones as hashes of their words, by number of words."""

    long: list[Items]
    short: dict[int, dict[int, list[int]]]


def _index(q: int, ids: list[int], texts: list[np.ndarray]) -> Items:
    grams = [qgrams(t, q) for t in texts]
    flat, sizes = np.concatenate(grams), [len(g) for g in grams]
    item, position = np.repeat(np.arange(len(grams)), sizes), np.concatenate([np.arange(n) for n in sizes])
    order = np.argsort(flat, kind="stable")
    distinct, first = np.unique(flat[order], return_index=True)
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[distinct >> np.uint64(64 - _FILTER_BITS)] = True
    edits = np.array([int(EDIT_RATE * len(t)) for t in texts], np.int64)
    return Items(q, ids, texts, edits, distinct, np.append(first, len(flat)), item[order], position[order], seen)


def index_items(ids: list[int], texts: list[str | None]) -> Benchmark:
    """Items without a word are left out."""
    by_gram: dict[int, tuple[list, list]] = {}
    short: dict[int, dict[int, list[int]]] = {}
    for i, text in zip(ids, texts, strict=True):
        normal = normalise(characters((text or "").encode()))[0]
        normal = normal[(normal[:1] == 0x20).sum() : len(normal) - (len(normal) > 1 and normal[-1] == 0x20)]
        q = next((q for least, q in GRAMS.items() if len(normal) >= least), None)
        if q:
            own = by_gram.setdefault(q, ([], []))
            own[0].append(i)
            own[1].append(normal)
            continue
        for words in hashed_words(pa.array([text or ""]), lower=True):
            if count := len(words.hashes):
                short.setdefault(count, {}).setdefault(int(windows(words, count)[0][0]), []).append(i)
    return Benchmark([_index(q, *own) for q, own in by_gram.items()], short)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text``, and where the stretch ends.

    The alignment may begin anywhere but stays on the diagonals from ``low`` to
    ``high``; what lies outside of the text matches nothing.
    """
    width = high - low + 1
    padded = np.full(width + len(item), _OUTSIDE, np.uint32)
    start, end = max(0, low), min(len(text), low + len(padded))
    if end > start:
        padded[start - low : end - low] = text[start:end]
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, char in enumerate(item):
        new = cost + (padded[i : i + width] != char)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), low + best + len(item)


def _bands(at: np.ndarray, entry: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Item and band of diagonals, as one number, and the q-grams that the text shares there.

    ``at`` are positions of the text and ``entry`` the q-grams found there. Pairs
    are counted block by block: a long run of one character has very many.
    """
    places = items.first[entry + 1] - items.first[entry]
    ends = np.cumsum(places)
    pairs, counts, start = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    while start < len(at):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PAIRS, "right")))
        own = places[start:end]
        listed = np.arange(own.sum()) + np.repeat(items.first[entry[start:end]] - (np.cumsum(own) - own), own)
        item = items.item[listed]
        # Bands of 2 (e + 1) diagonals that begin every e + 1: any e + 1 neighbours share one.
        band = (np.repeat(at[start:end], own) - items.position[listed]) // (items.edits[item] + 1)
        low, width = band.min() - 1, int(band.max() - band.min()) + 2
        if len(items.ids) * width <= len(band):
            # Many pairs on few diagonals, as in a run of one character.
            table = np.bincount(item * width + band - low, minlength=len(items.ids) * width).reshape(-1, width)
            table[:, :-1] += table[:, 1:]
            row, column = np.nonzero(table)
            found, count = (row << 40) + (1 << 39) + column + low, table[row, column]
        else:
            key = (item << 40) + (1 << 39) + band
            found, count = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        pairs, which = np.unique(np.concatenate([pairs, found]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([counts, count]), len(pairs)).astype(np.int64)
        start = end
    return pairs, counts


def find_in_text(text: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Item id, start, end and edits of each occurrence in normalised characters; those of one item don't overlap."""
    hashes = qgrams(text, items.q)
    maybe = items.maybe(hashes)
    entry = np.minimum(np.searchsorted(items.grams, hashes[maybe]), len(items.grams) - 1)
    right = items.grams[entry] == hashes[maybe]
    at, entry = maybe[right], entry[right]
    if not len(at):
        return
    pairs, count = _bands(at, entry, items)
    item, band = pairs >> 40, (pairs & ((1 << 40) - 1)) - (1 << 39)
    lengths = np.array([len(t) for t in items.texts])
    enough = count >= np.maximum(1, lengths[item] - items.q + 1 - items.q * items.edits[item])
    done: dict[int, int] = {}
    for k, b in zip(item[enough].tolist(), band[enough].tolist(), strict=True):
        passage, edits = items.texts[k], int(items.edits[k])
        low, high = b * (edits + 1), (b + 2) * (edits + 1) - 1
        # Whatever begins in this band overlaps the occurrence before.
        if high + edits < done.get(k, -1):
            continue
        cost, end = align(passage, text, low, high)
        if cost > edits:
            continue
        back, start = align(passage[::-1], text[::-1], len(text) - end - edits, len(text) - end + edits)
        start = max(0, len(text) - start if back <= edits else end - len(passage))
        if start < done.get(k, -1) - edits:
            continue
        done[k] = end
        yield items.ids[k], start, end, cost


def _long_items(column: pa.Array, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item id, start, end and edits of each occurrence."""
    data, offsets = utf8_column(column)
    for row, end in slices(offsets):
        part = data[offsets[row] : offsets[end]]
        chars = characters(part.tobytes())
        bounds = np.concatenate([[0], np.cumsum(part & 0xC0 != 0x80)])[offsets[row : end + 1] - offsets[row]]
        # One look at the whole slice tells which texts hold any q-gram of the benchmark.
        normal, kept = normalise(chars)
        hits = kept[items.maybe(qgrams(normal, items.q))]
        for k in np.unique(np.searchsorted(bounds, hits, "right") - 1):
            text, places = normalise(chars[bounds[k] : bounds[k + 1]])
            for item, start, stop, edits in find_in_text(text, items):
                yield int(row + k), item, int(places[start]), int(places[min(stop, len(places)) - 1]) + 1, edits


def _short_items(column: pa.Array, short: dict[int, dict[int, list[int]]]) -> Iterator[tuple[int, int, int, int, int]]:
    offsets = utf8_column(column)[1]
    for words in hashed_words(column, lower=True) if short else ():
        characters_before = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
        for count, items in short.items():
            hashes, whole = windows(words, count)
            for at in np.flatnonzero(whole & np.isin(hashes, np.array(list(items), np.uint64))).tolist():
                row = words.first_row + int(np.searchsorted(words.bounds, at, "right")) - 1
                begin = characters_before[offsets[row] - offsets[words.first_row]]
                start, end = (int(characters_before[i] - begin) for i in (words.starts[at], words.ends[at + count - 1]))
                yield from ((row, item, start, end, 0) for item in items[int(hashes[at])])


def _searcher(shared):
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark: Benchmark = shared.value
        for batch in batches:
            found = [hit for items in benchmark.long for hit in _long_items(batch["text"], items)]
            found += _short_items(batch["text"], benchmark.short)
            if found:
                rows, *columns = zip(*found, strict=True)
                ids = batch["doc_id"].take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns, kinds[1:], strict=True))], ["doc_id", "item_id", "start", "end", "edits"])

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each place where a document repeats a benchmark item with few edits.

    Returns doc_id, item_id, start and end (code points, end exclusive) and
    edits, at most one for every 20 characters of the item. ``benchmark`` has
    item_id and text; an item of under 20 characters is found where its words
    stand as whole words, and items without a word are not searched. Occurrences
    of an item that overlap count once. Null texts hold nothing, repeated rows are
    each reported, and other columns are ignored. Every document is read whole,
    once for each block of the benchmark.
    """
    spark = docs.sparkSession
    ship(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    found = spark.createDataFrame([], _FOUND)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(index_items(own["item_id"].to_pylist(), own["text"].to_pylist()))
        found = found.unionAll(docs.mapInArrow(_searcher(shared), _FOUND))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows are judged one by one, whatever their ids."""
    rows = numbered(docs)
    found = find_benchmark_passages(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")
