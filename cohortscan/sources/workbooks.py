"""Reading the first sheet of ``.xlsx`` workbooks (genotype and biobank lists).

The laboratories deliver their lists as workbooks.  Spark has no workbook
reader, so the files are loaded with the ``binaryFile`` source and decoded
by ``mapInPandas``: each task opens its own files (a workbook is a zip of
XML parts), so the read is parallel over files and nothing passes through
the driver.  A workbook cannot be split; its rows are decoded one by one and
leave the task in batches, so a large sheet takes time but little memory.

Only what a data sheet needs is decoded: shared and inline strings, numbers,
booleans, formula results, and numbers formatted as dates, which become
day-first text (``dd/mm/yyyy``) like the rest of the raw exports.  Every
value is text until the declared schema types it.
"""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortscan.operators.names import normalize_name
from cohortscan.session import ship
from cohortscan.sources.exports import declared_columns
from cohortscan.sources.tables import RAW_SCHEMAS

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Built-in number formats that display a date (ECMA-376, part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 22, 27, 30, 36, 50, 57})

#: Rows that leave a task at once.
BATCH_ROWS = 10_000

_EPOCH = datetime.date(1899, 12, 30)


def _is_date_format(code: str) -> bool:
    """A custom number format displays a date when, outside quotes and brackets, it has d, m or y."""
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dy]", bare)) or ("m" in bare and "h" not in bare and "s" not in bare)


class DamagedWorkbook(ValueError):
    """The file is no workbook, or its parts cannot be read to the end."""


def _elements(file: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Each element of one kind, dropped from memory once it is used."""
    open_: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(file, ("start", "end")):
        if event == "start":
            open_.append(element)
            continue
        open_.pop()
        if element.tag == tag:
            yield element
            open_[-1].remove(element)


def _column(ref: str) -> int:
    """'B12' -> 1, the zero-based column."""
    col = 0
    for ch in ref.rstrip("0123456789"):
        col = col * 26 + (ord(ch) - 64)
    return col - 1


def _text(element: ElementTree.Element) -> str:
    """The text of a string item, plain or in runs; how it is pronounced is left out."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in element.findall(path, _NS))


def _number_text(v: str) -> str:
    x = float(v)
    return str(int(x)) if x.is_integer() and abs(x) < 2**63 else repr(x)


def _first_sheet(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rid = book.find("m:sheets/m:sheet", _NS).get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}[rid]
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as file:
        return [_text(si) for si in _elements(file, f"{{{_NS['m']}}}si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of the cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): _is_date_format(f.get("formatCode", ""))
        for f in root.findall("m:numFmts/m:numFmt", _NS)
    }
    xfs = root.findall("m:cellXfs/m:xf", _NS)
    out = set()
    for i, xf in enumerate(xfs):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def _cell(c: ElementTree.Element, strings: list[str], dates: set[int]) -> str | None:
    kind, v = c.get("t", "n"), c.find("m:v", _NS)
    if kind == "inlineStr":
        inline = c.find("m:is", _NS)
        return None if inline is None else _text(inline)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind == "n" and int(c.get("s", "0")) in dates:
        return (_EPOCH + datetime.timedelta(days=int(float(v.text)))).strftime("%d/%m/%Y")
    return _number_text(v.text) if kind == "n" else v.text


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(sheet row number, cell texts) for every non-empty row of the first sheet, one at a time.

    Rows and cells may say where they stand; those that do not follow the one
    before. Besides the shared strings, one row is held at a time.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            strings, dates, number = _shared_strings(zf), _date_styles(zf), 0
            with zf.open(_first_sheet(zf)) as file:
                for row in _elements(file, f"{{{_NS['m']}}}row"):
                    number = int(row.get("r", number + 1))
                    cells: dict[int, str | None] = {}
                    for c in row.findall("m:c", _NS):
                        at = _column(c.get("r")) if c.get("r") else max(cells, default=-1) + 1
                        cells[at] = _cell(c, strings, dates)
                    if any(cells.values()):
                        yield number, [cells.get(i) for i in range(max(cells) + 1)]
    except (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, KeyError, IndexError, ValueError, AttributeError) as error:
        raise DamagedWorkbook(f"{type(error).__name__}: {error}") from error


def _decoder(columns: list[str], line_column: str | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = sheet_rows(bytes(content))
                # A blank header is named by its position ("...5" for the fifth column).
                header = [normalize_name(h if h else f"...{i + 1}") for i, h in enumerate(next(rows, (1, []))[1])]
                unclear = [c for c in columns if header.count(c) != 1] if header else []
                if unclear:
                    raise ValueError(f"workbook lacks or repeats declared columns: {unclear}")
                where = {h: i for i, h in enumerate(header)}
                while some := list(islice(rows, BATCH_ROWS)):
                    data = {c: [vals[where[c]] if where[c] < len(vals) else None for _, vals in some] for c in columns}
                    if line_column:
                        data[line_column] = [r for r, _ in some]
                    yield pd.DataFrame(data, columns=columns + ([line_column] if line_column else []))

    return decode


def read_workbooks(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | str,
    *,
    line_column: str | None = "sheet_row",
) -> DataFrame:
    """Rows of the first sheet of each workbook, with the declared columns typed.

    ``schema`` is a raw table name (``"hla_typing"``, ``"biobank_samples"``)
    or a ``StructType``.  Sheet headers are normalised to snake case and
    matched to the schema's fields (a blank header is named by position, so
    the fifth column's is ``_5``); a workbook in which a field has no header, or several, is an error.
    When the schema has a field named ``line_column``, it is filled with the
    sheet row number (the header is row 1).
    """
    ship(spark)
    fields = RAW_SCHEMAS[schema] if isinstance(schema, str) else schema
    if line_column not in fields.fieldNames():
        line_column = None
    columns = [f.name for f in fields.fields if f.name != line_column]
    text = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + ([T.StructField(line_column, T.LongType(), True)] if line_column else [])
    )
    files = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths))
    decoded = files.select("content").mapInPandas(_decoder(columns, line_column), text)
    typed = declared_columns(decoded, fields, skip=[line_column] if line_column else [])
    return typed.select(*[f.name for f in fields.fields])
