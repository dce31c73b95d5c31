"""Records of quoted, separated text files, read by many tasks however large a file is.

Spark deals a file out by byte ranges and gives each task the lines that begin in
its range. A line break inside quotes does not end a record, and a task cannot
see from its own lines whether it begins inside quotes. So the files are read
twice: first each range counts its quotes, and its records for both cases; running
sums over the ranges then tell how each one begins. Only records of several lines,
which may cross a range, are put together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.session import ship

#: Byte-order marks, and the encoding that each one announces.
BYTE_ORDERS = {b"\xff\xfe": "UTF-16LE", b"\xfe\xff": "UTF-16BE"}

_RANGE = "path string, start long, quotes long, after_even long, after_odd long"
_LINE = "path string, number long, header boolean, start long, line long, whole boolean, text string"


def files_by_encoding(spark: SparkSession, paths: Sequence[str], encoding: str) -> dict[str, list[str]]:
    """The files that ``paths`` (files, folders or patterns) stand for; for UTF-16, by the byte order that their first bytes tell."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found: dict[str, list[str]] = {}
    for path in paths:
        system = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        matches = system.globStatus(hadoop(path))
        if not matches:
            raise FileNotFoundError(path)
        for match in matches:
            for status in system.listStatus(match.getPath()) if match.isDirectory() else [match]:
                name = status.getPath().getName()
                if status.isDirectory() or name.startswith(("_", ".")):
                    continue
                own = encoding
                if encoding.upper() == "UTF-16":
                    stream = system.open(status.getPath())
                    own = BYTE_ORDERS.get(bytes(max(0, stream.read()) for _ in range(2)), "UTF-16BE")
                    stream.close()
                found.setdefault(own, []).append(status.getPath().toString())
    return found


def _lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """(path, start, text): the lines of all files in order, each with the byte range that it begins in."""
    parts = []
    for encoding, paths in files.items():
        # The reader compares bytes, so the line break is given as it is encoded.
        raw = spark.read.option("lineSep", "\n".encode(encoding).decode("latin-1")).text(paths)
        text = F.decode(F.col("value").cast("binary"), encoding)
        parts.append(raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), text.alias("text")))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionAll(more)
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray, np.ndarray]]:
    """Range, texts, quotes and blank lines of neighbouring lines of one range."""
    for batch in batches:
        if not batch.num_rows:
            continue
        start, path = batch["start"].to_numpy(), batch["path"].dictionary_encode().indices.to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], (start[1:] != start[:-1]) | (path[1:] != path[:-1]), [True]]))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            text = batch["text"].slice(a, b - a)
            blank = pc.is_in(text, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
            yield (batch["path"][a].as_py(), int(start[a])), text, pc.count_substring(text, '"').to_numpy().astype(np.int64), blank


def _ends(quotes: np.ndarray, blank: np.ndarray, before: int) -> np.ndarray:
    """Lines that end a record, if ``before`` quotes stand before them; blank lines between records are none."""
    after = before + np.cumsum(quotes)
    return (after % 2 == 0) & ~(blank & ((after - quotes) % 2 == 0))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges: dict[tuple[str, int], list[int]] = {}
    for key, _, quotes, blank in _runs(batches):
        own = ranges.setdefault(key, [0, 0, 0])
        for odd in (0, 1):
            own[1 + odd] += int(_ends(quotes, blank, own[0] + odd).sum())
        own[0] += int(quotes.sum())
    rows = [(*key, *own) for key, own in ranges.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(("path", "start", "quotes", "after_even", "after_odd"), r, strict=True)) for r in rows], pa.schema([("path", pa.string()), *((k, pa.int64()) for k in ("start", "quotes", "after_even", "after_odd"))]))


def range_starts(ranges: list[tuple[str, int, int, int, int]]) -> dict[tuple[str, int], tuple[int, int, int]]:
    """For each range: quotes before it (0 or 1, odd or even), records of its file that end before it, and the file's first number."""
    out, first = {}, 1
    for _, own in groupby(sorted(ranges), key=lambda r: r[0]):
        odd = ended = 0
        for path, start, quotes, after_even, after_odd in own:
            out[path, start] = odd, ended, first
            ended += after_odd if odd else after_even
            odd = (odd + quotes) % 2
        # Quotes that are never closed make a last record; headers are not counted.
        first += max(0, ended + odd - 1)
    return out


def _number(shared):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple[str, int], list[int]] = {}
        for key, text, quotes, blank in _runs(batches):
            odd, ended, first = shared.value[key]
            own = state.setdefault(key, [odd, ended, 0])
            ends, after = _ends(quotes, blank, own[0]), own[0] + np.cumsum(quotes)
            record = own[1] + np.cumsum(ends) - ends
            inside = (after - quotes) % 2 == 1
            kept = np.flatnonzero(ends | inside | (after % 2 == 1))
            columns = [first + record, record == 0, np.full(len(ends), key[1]), own[2] + np.arange(len(ends)), ends & ~inside]
            state[key] = [int(after[-1]), own[1] + int(ends.sum()), own[2] + len(ends)]
            arrays = [pa.array([key[0]] * len(kept), pa.string()), *(pa.array(c[kept]) for c in columns), text.take(pa.array(kept))]
            yield pa.RecordBatch.from_arrays(arrays, ["path", "number", "header", "start", "line", "whole", "text"])

    return number


def read_records(spark: SparkSession, paths: Sequence[str], encoding: str) -> DataFrame:
    """(number, header, text): the records of all files, header lines included.

    Records are numbered from 2 on through the files in path order; blank lines
    between records do not count. Line breaks inside quotes stay in the text. What
    reaches the driver is a row for each byte range.
    """
    ship(spark)
    lines = _lines(spark, files_by_encoding(spark, paths, encoding))
    ranges = [tuple(r) for r in lines.mapInArrow(_count, _RANGE).collect()]
    shared = spark.sparkContext.broadcast(range_starts(ranges))
    numbered = lines.mapInArrow(_number(shared), _LINE)
    pieces = F.array_sort(F.collect_list(F.struct("start", "line", "text")))
    joined = numbered.where("not whole").groupBy("path", "number", "header").agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    return numbered.where("whole").select("number", "header", "text").unionByName(joined.drop("path"))
