"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

1. Each document's set of five-word shingles is sketched by the minima of many
   universal hash functions. Documents with equal sets become one class.
2. Minima are cut into bands; classes that agree on a band meet in a bucket.
3. Within buckets, whole signatures are compared. Those that may reach the
   similarity are joined to candidate groups.
4. Within candidate groups, full shingle sets are compared. The links that hold
   give the components, by alternating large-star and small-star steps.

Buckets and groups of any size are dealt out in tiles, at a cost in proportion
to their near copies (see ``groups``), and only edges that join components are
written, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.groups import linked_components, links_by_group
from cohortscan.llm.words import hashed_words, mix, shingle_sets
from cohortscan.session import ship, stored

SHINGLE_WORDS = 5
HASHES = 256
#: Probability with which the bands may miss a link of just the wanted similarity.
MISSED = 1e-5
#: Rows of a signature tile's block, and shingles of a set tile's block.
BLOCK_ROWS, BLOCK_SHINGLES = 500, 500_000

_RANDOM = np.random.default_rng(19_970_611)
_FACTORS = (_RANDOM.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, np.uint32)[:, None]

_SKETCH = "doc_id long, n_shingles int, set_a long, set_b long, signature binary, bands array<long>"


def band_rows(similarity: float) -> int:
    """Most rows per band with which a link of this similarity is missed with at most ``MISSED``."""
    fits = [rows for rows in range(1, 17) if (1 - similarity**rows) ** (HASHES // rows) <= MISSED]
    return max(fits, default=1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2_048):
        np.minimum(least, (_FACTORS * short[start : start + 2_048] + _SHIFTS).min(axis=1), out=least)
    return least


def _sketcher(similarity: float):
    rows = band_rows(similarity)
    bands = HASHES // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], lower=True):
                sets, bounds = shingle_sets(words, SHINGLE_WORDS)
                sizes = np.diff(bounds)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(salt)))]) for salt in (1, 2)]
                least = np.stack([minima(sets[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                keys = np.tile(np.arange(bands, dtype=np.uint64), (len(least), 1))
                for k in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, k : bands * rows : rows])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(least) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                signature = (least & np.uint32(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(words.first_row, len(words)),
                        pa.array(sizes, pa.int32()),
                        *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                        lists,
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
                )

    return sketch


def _similar_signatures(similarity: float):
    """Links signatures unless the similarity is out of reach: 4.5 standard deviations below it."""
    spread = math.sqrt(similarity * (1 - similarity) / HASHES)
    least = math.floor(HASHES * (similarity - 4.5 * spread))

    def read(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)

    def link(values: np.ndarray) -> np.ndarray:
        if len(values) <= 32:
            return (values[:, None] == values[None]).sum(axis=2) >= least
        return np.stack([(values == own).sum(axis=1) >= least for own in values])

    return lambda batches: links_by_group(batches, "tile", read, link)


def _similar_sets(percent: int):
    """Links shingle sets with ``100 * intersection >= percent * union``."""

    def read(table: pa.Table) -> list[np.ndarray]:
        out = []
        for words in hashed_words(table["text"].combine_chunks(), lower=True):
            sets, bounds = shingle_sets(words, SHINGLE_WORDS)
            out += [sets[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return out

    def link(values: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(v) for v in values], np.int64)
        owner = np.repeat(np.arange(len(values)), sizes)
        _, column, count = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(values), len(values)), np.int64)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4_096):
            a, b = np.searchsorted(column, [start, start + 4_096])
            holds = np.zeros((len(values), 4_096), np.float32)
            holds[owner[a:b], column[a:b] - start] = 1
            common += np.rint(holds @ holds.T).astype(np.int64)
        return 100 * common >= percent * (sizes[:, None] + sizes[None] - common)

    return lambda batches: links_by_group(batches, "tile", read, link)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document with its shingle count, component and whether it is kept.

    Documents are linked when their sets of five-word shingles (A-Z folded to
    lower case) share at least ``percent`` per cent of their union.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` is true for that document alone. A text of one to four words has
    its whole sequence as its only shingle; null and blank texts have an empty
    set, no link, and are kept. Repeated rows are copies of each other; other
    columns are ignored; an empty table gives an empty one.
    """
    ship(docs.sparkSession)
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(_sketcher(similarity), _SKETCH))

    classes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id"))
    single = stored(sketches.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    in_bands = single.select("doc_id", F.explode("bands").alias("band"))
    buckets = in_bands.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    # Bands in which the same documents meet are read once.
    buckets = buckets.where("n > 1").groupBy("n", "least", "members").agg(F.min("band").alias("band"))
    buckets = buckets.select(F.col("band").alias("group"), "n", "least", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"), F.lit(1 / BLOCK_ROWS).alias("weight"))
    meeting = in_bands.withColumnRenamed("band", "group").join(buckets, "group")

    def similar_signatures(tiles: DataFrame) -> DataFrame:
        signed = tiles.join(single.select("doc_id", "signature"), "doc_id").repartition("tile").sortWithinPartitions("tile")
        return signed.mapInArrow(_similar_signatures(similarity), "a long, b long")

    candidates = linked_components(meeting, similar_signatures)

    weight = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_ROWS))
    sized = candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).join(single.select("doc_id", weight.alias("weight")), "doc_id")
    totals = sized.groupBy("group").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.ceil(F.sum("weight")).alias("blocks"))

    def similar_sets(tiles: DataFrame) -> DataFrame:
        read = tiles.join(docs, "doc_id").repartition("tile").sortWithinPartitions("tile")
        return read.mapInArrow(_similar_sets(percent), "a long, b long")

    found = linked_components(sized.join(totals, "group"), similar_sets)

    named = classes.join(found, F.col("first") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    out = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    return out.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
