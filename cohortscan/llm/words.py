"""Word and shingle hashes of whole text columns, computed on UTF-8 bytes with numpy.

Words are the runs of bytes other than ASCII white space (space and U+0009 to
U+000D). No byte of a multi-byte UTF-8 character is ASCII, so this equals the
same rule on characters. Hashes have 64 bits: two different words or shingles
share one with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that near values get unrelated hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@cache
def _powers(log2_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        for k in range(log2_size):
            out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
        return out

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """The words of consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def hashed_words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of every text of a column, slice by slice; ``lower`` folds A-Z."""
    data, offsets = utf8_column(column)
    for row, end in slices(offsets):
        part = data[offsets[row] : offsets[end]]
        bounds = offsets[row : end + 1] - offsets[row]
        if lower:
            part = _LOWER[part]
        yield _words(row, part, bounds)


def _words(row: int, part: np.ndarray, bounds: np.ndarray) -> Words:
    if not len(part):
        none = np.zeros(0, np.int64)
        return Words(row, np.zeros(len(bounds), np.int64), none.astype(np.uint64), none, none, part)
    inside = ~_IS_SPACE[part]
    edge = np.zeros(len(part) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    power, inverse = _powers(max(1, int(len(part) - 1).bit_length()))
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[part] * power[: len(part)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(row, np.searchsorted(starts, bounds), hashes, starts, ends, part)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, and whether it lies within one text.

    The result has an entry for every word, taken as the first of its run.
    """
    count = len(words.hashes)
    hashes = np.zeros(count, np.uint64)
    for k in range(min(size, count)):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        hashes[: count - k] += words.hashes[k:] * factor
    lengths = np.diff(words.bounds)
    last = np.repeat(words.bounds[1:], lengths)
    return mix(hashes), np.arange(count) + size <= last


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within it, and their bounds by text.

    A text of fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    hashes, whole = windows(words, size)
    lengths = np.diff(words.bounds)
    texts = np.repeat(np.arange(len(lengths)), lengths)
    keep = whole
    for text in np.flatnonzero((lengths > 0) & (lengths < size)):
        at, end = words.bounds[text], words.bounds[text + 1]
        factors = np.array([pow(_BASE, 2 * k + 3, 1 << 64) for k in range(end - at)], np.uint64)
        hashes[at] = mix(np.array([(words.hashes[at:end] * factors).sum() + np.uint64(end - at)], np.uint64))[0]
        keep[at] = True
    hashes, texts = hashes[keep], texts[keep]
    bounds = np.searchsorted(texts, np.arange(len(lengths) + 1))
    out = [np.unique(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(lengths))]
    sizes = np.array([len(x) for x in out], np.int64)
    return (np.concatenate(out) if out else hashes), np.concatenate([[0], np.cumsum(sizes)])
