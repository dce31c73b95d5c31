"""Column expressions of the export typing, on hand-made odd values."""

from __future__ import annotations

import datetime

import pytest

from cohortscan.functions import cleaning, labels
from cohortscan.operators.names import header_mapping, normalize_name

D = datetime.date


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_day_first_dates(spark):
    values = ["3/2/2001", "31/02/2001", "03/02/75", "03/02/05", " 15/06/1980 ", "12.05.1998", "00/00/0000",
              "sin fecha", "?", "", None, "2001/02/03", "1-1-69"]
    assert one_column(spark, values, cleaning.day_first_date) == [
        D(2001, 2, 3), None, D(1975, 2, 3), D(2005, 2, 3), D(1980, 6, 15), D(1998, 5, 12), None,
        None, None, None, None, None, D(1969, 1, 1),
    ]


def test_flags_identifiers_alleles_courses(spark):
    assert one_column(spark, ["0", "1", "2.5", "TRUE", "f", "F", "?", None, "yes"], cleaning.flag_to_bool) == [
        False, True, True, True, None, False, None, None, None]
    assert one_column(spark, ["012345678", "000", "PENDIENTE", "123.0", None], cleaning.digits_identifier) == [
        "12345678", "0", None, None, None]
    assert one_column(spark, ["15.7", "03", "15:01", "X", "", "-3.5"], cleaning.truncated_int) == [15, 3, None, None, None, -3]
    assert one_column(spark, ["15.99999999999", "-0.9999999999999", ".5", "-7.", "99999999999"], cleaning.truncated_int) == [15, 0, 0, -7, None]
    assert one_column(spark, ["1", "02", "4", "7", "0", "9", "?", ""], cleaning.disease_course) == [
        "RR", "RR", "SP-R", "PP-R", None, None, None, None]


def test_labels(spark):
    df = spark.createDataFrame([(3,), (103,), (None,)], "a int")
    rows = df.select(labels.allele_tag("a"), labels.allele_column_name("a"), labels.allele_label("a")).collect()
    assert [tuple(r) for r in rows] == [("03", "drb1_03_count", "hla-drb1*03"), ("103", "drb1_103_count", "hla-drb1*103"),
                                       (None, None, None)]
    pair = spark.createDataFrame([(15, 3), (7, None), (3, 3)], "x int, y int")
    assert [r[0] for r in pair.select(labels.unordered_pair("x", "y")).collect()] == ["3/15", None, "3/3"]


@pytest.mark.parametrize(
    "raw, expected",
    [("Patient ID", "patient_id"), ("EDSS (entered)", "edss_entered"), ("...5", "_5"), ("1st Exam", "_1st_exam"),
     ("Año", "a_o"), ("%", "")],
)
def test_normalize_name(raw, expected):
    assert normalize_name(raw) == expected
    assert normalize_name(normalize_name(raw)) == normalize_name(raw)


def test_header_mapping_flags_clashes():
    assert [ok for _, _, ok in header_mapping(["A b", "a_b", "%", "c"])] == [False, False, False, True]
