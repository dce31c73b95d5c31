"""Typing of the raw exports.

Each ``clean_*`` function is a single projection over its export (no
shuffle): text is trimmed, ``""``/``"?"`` become null, day-first dates are
parsed, flags and identifiers are read leniently.  The audit jobs at the end
report what the projection could not parse.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.cleaning import (
    clean_text,
    day_first_date,
    parse_day_first,
    digits_identifier,
    disease_course,
    flag_to_bool,
    is_missing_text,
    truncated_int,
)
from cohortscan.functions.dates import days_between
from cohortscan.operators.names import header_mapping, normalize_names, rename_columns
from cohortscan.sources.tables import ALL_EXPORTS, raw_header

# Patient-export dates named explicitly; irreversible_dss_K and *_date follow by pattern.
PERSONAL_DATES = (
    "date_of_birth",
    "first_exam",
    "date_consent_form",
    "created",
    "last_modified",
    "last_info",
    "last_clinical_assessment",
    "last_clinical_follow_up",
)


def personal_date_columns(columns: list[str]) -> list[str]:
    """Columns of the patient export that hold dates, in export order."""
    out = []
    for c in columns:
        if c.endswith("_unknown_date") or c == "unknown_decease_date":
            continue
        if c in PERSONAL_DATES or c.startswith("irreversible_") or c.endswith("_date"):
            out.append(c)
    return out


def _cleaned_text(raw: DataFrame) -> DataFrame:
    """Every string column trimmed, with empty text and '?' as null (one projection)."""
    return raw.select(
        *[
            clean_text(c).alias(c) if isinstance(raw.schema[c].dataType, T.StringType) else F.col(c)
            for c in raw.columns
        ]
    )


def clean_personal(raw: DataFrame) -> DataFrame:
    """One typed row per patient with a non-null id; ``ms_onset`` is dropped."""
    dates = set(personal_date_columns(raw.columns))
    text = _cleaned_text(raw.filter(F.col("patient_id").isNotNull()).drop("ms_onset"))
    cols = []
    for c in text.columns:
        if c in dates:
            cols.append(parse_day_first(c).alias(c))
        elif c == "wait_and_see":
            cols.append(flag_to_bool(c).alias(c))
        elif c == "other_identifier":
            cols.append(digits_identifier(c).alias(c))
        else:
            cols.append(F.col(c))
    return text.select(*cols)


def clean_diagnosis(raw: DataFrame) -> DataFrame:
    """Onset and progression dates and the detailed disease course per export line."""
    text = _cleaned_text(raw.filter(F.col("patient_id").isNotNull()))
    return text.select(
        "export_line",
        "patient_id",
        parse_day_first("ms_onset").alias("ms_onset"),
        parse_day_first("progression_onset").alias("progression_onset"),
        disease_course("disease_course").alias("disease_course"),
    )


def clean_visits(raw: DataFrame) -> DataFrame:
    """Visit date and entered scores; no row is dropped."""
    return _cleaned_text(raw).select(
        "export_line",
        "patient_id",
        parse_day_first("date").alias("date"),
        "dss_entered",
        "edss_entered",
        "examiner_code",
        "comments",
    )


def clean_episodes(raw: DataFrame) -> DataFrame:
    """One relapse per row with its parsed date; no row is dropped."""
    return _cleaned_text(raw).select(
        "export_line",
        "patient_id",
        parse_day_first("date").alias("date"),
        "severity",
    )


def course_days(status: str = "status") -> F.Column:
    """Length of a drug course in days, chosen by its status.

    ``Stopped`` courses run to their end date and ``Ongoing`` ones to the
    export's latest date; any other status (case matters) has no length.
    """
    s = F.col(status)
    return (
        F.when(s == "Stopped", days_between("onset_date", "end_date"))
        .when(s == "Ongoing", days_between("onset_date", "latest_date"))
        .cast("int")
    )


def clean_drug_courses(raw: DataFrame) -> DataFrame:
    """Typed drug courses with their length in days."""
    typed = _cleaned_text(raw).select(
        "export_line",
        "patient_id",
        "inn",
        "status",
        parse_day_first("onset_date").alias("onset_date"),
        parse_day_first("end_date").alias("end_date"),
        parse_day_first("latest_date").alias("latest_date"),
    )
    return typed.withColumn("course_days", course_days())


def clean_genotypes(raw: DataFrame) -> DataFrame:
    """Local id and the two DRB1 allele groups as integers, keyed by sheet row."""
    named = normalize_names(raw).withColumnsRenamed({"nombre_paciente": "apellidos", "_5": "nombre"})
    named = rename_columns(named, r"^tipatge_hla_drb1_", "drb1_allele_")
    return _cleaned_text(named).select(
        "row_no",
        "codi_edm",
        "apellidos",
        "nombre",
        truncated_int("drb1_allele_1").alias("drb1_allele_1"),
        truncated_int("drb1_allele_2").alias("drb1_allele_2"),
    )


def clean_biobank(raw: DataFrame) -> DataFrame:
    """Biobank crosswalk with the ``fc_`` prefix stripped and identifiers kept as text."""
    named = rename_columns(normalize_names(raw), r"^fc_", "")
    return _cleaned_text(named).select(
        "sheet_row",
        "nhc",
        "sap",
        "n_edmus",
        "sample_type",
        parse_day_first("extraction_date").alias("extraction_date"),
    )


# Raw columns that the typing step parses as dates, per registry export.
def date_columns_of(table: str, columns: list[str]) -> list[str]:
    if table == "patient_registry":
        return personal_date_columns([c for c in columns if c != "ms_onset"])
    if table == "diagnosis_registry":
        return ["ms_onset", "progression_onset"]
    if table in ("clinical_visits", "relapse_episodes"):
        return ["date"]
    if table == "drug_courses":
        return ["onset_date", "end_date", "latest_date"]
    return []


def date_values(table: str, raw: DataFrame) -> DataFrame:
    """Long form (table, column, export_line, raw text, status) of every date value.

    ``status`` is ``missing``, ``parsed`` or ``rejected``.  One pass over the
    export; the unpivot is a per-row generator, not a join.
    """
    cols = date_columns_of(table, raw.columns)
    stacked = raw.select(
        "export_line",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
                    for c in cols
                ]
            )
        ).alias("v"),
    ).select(F.lit(table).alias("table_name"), "v.column_name", "export_line", "v.raw_value")
    status = (
        F.when(is_missing_text("raw_value"), F.lit("missing"))
        .when(day_first_date("raw_value").isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("rejected"))
    )
    return stacked.withColumn("status", status)


def date_parse_audit(values: DataFrame) -> DataFrame:
    """Counts of missing, parsed and rejected date values per (table, column)."""
    return values.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "parsed").alias("parsed"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )


def rejected_dates(values: DataFrame) -> DataFrame:
    """Date values that are present but unparseable, with their export line."""
    return values.filter(F.col("status") == "rejected").drop("status")


def normalize_header_names(spark: SparkSession, folder: str, tables=ALL_EXPORTS) -> DataFrame:
    """Raw header to normalised name for every column of every export.

    Headers are schema metadata, read from the files' footers; the mapping is
    computed on the driver and returned as a small DataFrame.
    """
    rows = []
    for table in tables:
        for pos, (name_in, name_out, valid) in enumerate(header_mapping(raw_header(spark, folder, table)), 1):
            rows.append((table, pos, name_in, name_out, valid))
    schema = "table_name string, position int, name_in string, name_out string, valid boolean"
    return spark.createDataFrame(rows, schema)


def dss_levels_of(columns: list[str]) -> list[int]:
    """Levels K of the irreversible_dss_K columns of a patient export, in order."""
    out = []
    for c in columns:
        m = re.fullmatch(r"irreversible_dss_([0-9]+)", c)
        if m:
            out.append(int(m.group(1)))
    return out
