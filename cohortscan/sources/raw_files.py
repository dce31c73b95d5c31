"""Raw files of other centres, kept whole in a table, turned into typed tables.

Centres send visits as UTF-16 text and laboratories send genotypes as
workbooks. Each task decodes its own files. A file that lacks a needed column
gives no rows; it is listed in the table ``rejected``, which is published
together with the typed one. A damaged file is listed with all needed columns.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.cleaning import DECIMAL_PATTERN, clean_text, parse_day_first, truncated_int
from cohortscan.operators.names import normalize_name
from cohortscan.session import ship, stored
from cohortscan.sources import writers
from cohortscan.sources.workbooks import DamagedWorkbook, sheet_rows

VISIT_COLUMNS = ("patient_id", "date", "dss_entered", "edss_entered", "examiner_code", "comments")
#: The fifth column has no header; it holds the given name.
TYPING_COLUMNS = ("codi_edm", "nombre_paciente", "_5", "tipatge_hla_drb1_1", "tipatge_hla_drb1_2")

#: So many columns at least are there, with or without a header.
NAMED_BY_POSITION = 5

#: Records that leave a task at once.
BATCH_RECORDS = 10_000

Records = Iterator[tuple[int, list[str | None]]]


def text_records(content: bytes) -> tuple[list[str], Records]:
    """Header, and the numbered records (from 1) of a tab-separated UTF-16 file."""
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="utf-16", newline=""), delimiter="\t")
    records = (record for record in lines if record)
    return [normalize_name(name) for name in next(records, [])], enumerate(records, 1)


def sheet_records(content: bytes) -> tuple[list[str], Records]:
    """Header, and the rows of a workbook's first sheet with their row numbers."""
    rows = sheet_rows(content)
    number, names = next(rows, (0, []))
    if number != 1:
        return [], iter(())
    # A column without a header is named by its position; the last ones may have no cell for it.
    names = names + [None] * (NAMED_BY_POSITION - len(names))
    return [normalize_name((name or "").strip() or str(i)) for i, name in enumerate(names, 1)], rows


def _decoder(read: Callable[[bytes], tuple[list[str], Records]], columns: tuple[str, ...]):
    names = ["file_no", "file_name", "record", *columns, "missing_column"]
    types = [pa.int64(), pa.string(), pa.int64(), *[pa.string()] * (len(columns) + 1)]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, name, content in zip(*(batch[c] for c in ("file_no", "file_name", "content")), strict=True):
                file = (number.as_py(), name.as_py())
                missing = columns
                try:
                    header, records = read(content.as_py())
                    missing = [c for c in columns if c not in header]
                    places = [header.index(c) for c in columns if not missing]
                    while not missing and (some := list(islice(records, BATCH_RECORDS))):
                        yield batch_of([(*file, at, *[r[i] if i < len(r) else None for i in places], None) for at, r in some])
                except (DamagedWorkbook, UnicodeError, csv.Error):
                    missing = columns
                if missing:
                    yield batch_of([(*file, None, *[None] * len(columns), c) for c in missing])

    return decode


def _decoded(files: DataFrame, read: Callable, columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Cleaned text of all records, and the columns that files lack."""
    ship(files.sparkSession)
    schema = "file_no long, file_name string, record long, " + ", ".join(f"{c} string" for c in (*columns, "missing_column"))
    rows = stored(files.select("file_no", "file_name", "content").mapInArrow(_decoder(read, columns), schema))
    rejected = rows.filter("missing_column is not null").select("file_no", "file_name", "missing_column")
    # A file may turn out to be damaged after its first records.
    records = rows.filter("missing_column is null").join(rejected.select("file_no"), "file_no", "left_anti")
    return records.withColumns({c: clean_text(c) for c in columns}), rejected


def _published(typed: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    spark = typed.sparkSession
    version = writers.publish_many({name: (typed, []), "rejected": (rejected, [])}, writers.output_root(spark, f"imported_{name}"))
    return spark.read.schema(typed.schema).parquet(f"{version}/{name}")


def _number(column: str, kind: str) -> Column:
    if kind != "double":
        return truncated_int(column, kind).alias(column)
    return F.when(F.col(column).rlike(DECIMAL_PATTERN), F.col(column).try_cast(kind)).alias(column)


def import_visits(files: DataFrame) -> DataFrame:
    """Typed visits of raw export files, numbered within their file."""
    records, rejected = _decoded(files, text_records, VISIT_COLUMNS)
    typed = records.select(
        "file_no",
        "file_name",
        F.col("record").alias("record_no"),
        _number("patient_id", "bigint"),
        parse_day_first("date").alias("date"),
        _number("dss_entered", "double"),
        _number("edss_entered", "double"),
        _number("examiner_code", "bigint"),
        "comments",
    )
    return _published(typed, rejected, "visits")


def import_typings(files: DataFrame) -> DataFrame:
    """Typed genotypes of raw workbooks, with their row in the sheet."""
    records, rejected = _decoded(files, sheet_records, TYPING_COLUMNS)
    typed = records.select(
        "file_no",
        "file_name",
        F.col("record").alias("sheet_row"),
        _number("codi_edm", "bigint"),
        F.col("nombre_paciente").alias("apellidos"),
        F.col("_5").alias("nombre"),
        truncated_int("tipatge_hla_drb1_1").alias("drb1_allele_1"),
        truncated_int("tipatge_hla_drb1_2").alias("drb1_allele_2"),
    )
    return _published(typed, rejected, "typings")
