"""Reading the registry's tab-separated exports into the raw table form.

The registry writes each table as a UTF-16 text file: one header line, then
one record per line, tab-separated.  Free-text fields may hold line breaks in
quotes.  Files are read in parallel by byte range, so one large file keeps many
tasks busy.  Convert the exports to Parquet once with :func:`write_raw_table`
and run the jobs on the Parquet folder.

Records keep their position as ``export_line``: the header is line 1 and
the first record line 2, counting on across files in path order.  Every
"first row" rule of the jobs breaks ties by this number.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.cleaning import clean_text
from cohortscan.operators.names import normalize_names
from cohortscan.sources.tables import RAW_SCHEMAS, table_path
from cohortscan.sources.text_records import read_records


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def declared_columns(df: DataFrame, schema: T.StructType, skip: Sequence[str] = ()) -> DataFrame:
    """Select the declared fields of ``schema`` from text columns, in schema order.

    Text stays text; typed fields are cast leniently (unreadable values become
    null).  A declared field missing from ``df`` is an error, so a changed
    export fails here instead of producing an empty column.
    """
    fields = [f for f in schema.fields if f.name not in skip]
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"export lacks declared columns: {missing}")
    cols = [
        F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)
        for f in fields
    ]
    return df.select(*[c.alias(f.name) for c, f in zip(cols, fields)], *skip)


def read_registry_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    name: str | None = None,
    *,
    encoding: str = "UTF-16",
    line_column: str = "export_line",
) -> DataFrame:
    """Read tab-separated export files of one table.

    Headers are normalised to snake case (empty or clashing headers raise, and so
    do files with different headers); every value is read as trimmed text, and an
    empty field or ``?`` as null.  With ``name`` one of the registry tables, the
    declared columns are selected and typed as the jobs expect; otherwise all
    columns are kept as text.
    """
    records = read_records(spark, _paths(paths), encoding)
    headers = {r.text.lstrip("\ufeff").rstrip("\r") for r in records.where("header").select("text").distinct().collect()}
    if len(headers) != 1:
        raise ValueError(f"expected one header line in all export files, found {len(headers)}")
    titles = next(csv.reader(io.StringIO(headers.pop(), newline=""), delimiter="\t"))
    fields = ", ".join(f"c{i} string" for i in range(len(titles)))
    options = {"sep": "\t", "quote": '"', "escape": '"', "maxCharsPerColumn": "-1", "maxColumns": str(len(titles) + 1_000)}
    parsed = records.where("not header").select("number", F.from_csv(F.regexp_replace("text", r"\r$", ""), fields, options).alias("r"))
    named = normalize_names(spark.createDataFrame([], T.StructType([T.StructField(t, T.StringType()) for t in titles]))).columns
    numbered = parsed.select(*[clean_text(f"r.c{i}").alias(n) for i, n in enumerate(named)], F.col("number").alias(line_column))
    if name is None:
        return numbered
    return declared_columns(numbered, RAW_SCHEMAS[name], skip=[line_column]).select(
        *[f.name for f in RAW_SCHEMAS[name].fields]
    )


def write_raw_table(df: DataFrame, folder: str, name: str) -> str:
    """Store a raw table as ``<folder>/<name>.parquet``, the layout the jobs read.

    The target must not exist yet; an earlier conversion is never overwritten.
    """
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return path
