"""Raw file imports, attrition, residual quantiles and adjusted p-values on small made-up rows."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest

from cohortscan import jobs
from cohortscan.plans import cohort
from cohortscan.stats import means, models
from cohortscan.stats.scan import adjusted_p_values

FILES = "file_no long, file_name string, content binary"


def workbook(*rows: list[str | None]) -> bytes:
    """A workbook whose cells are inline text; None leaves a cell out."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    link = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = [
        f'<row r="{i}">' + "".join(f'<c r="{"ABCDEFG"[k]}{i}" t="inlineStr"><is><t>{v}</t></is></c>' for k, v in enumerate(row) if v) + "</row>"
        for i, row in enumerate(rows, 1)
    ]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{link}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        file.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        file.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells)}</sheetData></worksheet>')
    return out.getvalue()


def test_every_patient_has_one_reason(spark):
    people = [(True, 1), (None, 1), (False, None), (False, 9), (False, 2), (False, 1), (False, 1)]
    typings = [(1, 1, 15, 3), (2, 1, None, None), (3, 2, 4, None), (4, None, 1, 1)]
    found = cohort.cohort_attrition(
        spark.createDataFrame(people, "wait_and_see boolean, local_identifier long"),
        spark.createDataFrame(typings, "row_no long, codi_edm long, drb1_allele_1 int, drb1_allele_2 int"),
    )
    assert [(r.stage, r.patients) for r in found.orderBy("stage").collect()] == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 2)]


def test_attrition_agrees_with_the_cohort(spark, small):
    counts = {r.reason: r.patients for r in jobs.cohort_attrition(spark, small).collect()}
    assert counts["analysed"] + counts["allele_missing"] == jobs.base_cohort(spark, small).count()
    assert counts["analysed"] == jobs.allele_dosage(spark, small).select("patient_id").distinct().count()


def test_residual_quantiles(spark):
    rows = [(0, 1.0, 1), (0, 2.0, 1), (0, 6.0, 1), (1, 4.0, 1), (1, 8.0, 1)]
    hist = spark.createDataFrame([(15, "has_allele", "x", *r) for r in rows] + [(3, "has_allele", "x", 0, 1.0, 4)], "allele int, encoding string, outcome string, level int, value double, n long")
    (row,) = models.linear_model_residuals(hist, means.level_moments(hist)).collect()
    assert tuple(row)[:4] == (15, "has_allele", "x", 5)
    assert tuple(row)[4:] == pytest.approx((-2, -2, -1, 2, 3))


def test_adjusted_p_values(spark):
    values = [0.02, 0.5, 0.01, 0.03]
    rows = [(k, "e", "o", "t", "", "p", v, "ok") for k, v in enumerate(values)]
    rows += [(9, "e", "o", "t", "(Intercept)", "p", 0.1, "ok"), (9, "e", "o", "t", "", "p", None, "ok"), (9, "e", "o", "t", "", "p", 0.1, "theta_cap"), (9, "e", "o", "t", "", "z", 0.1, "ok")]
    rows += [(1, "e", "o", "shapiro_wilk", "", "p", 0.1, "ok"), (1, "e", "o", "u", "", "p", 0.2, "ok"), (2, "e", "o", "u", "", "p", 0.2, "ok")]
    table = spark.createDataFrame(rows, "allele int, encoding string, outcome string, test string, term string, metric string, value double, status string")
    found = {(r.test, r.p, r.allele): (r.tests, r.p_holm, r.p_bh) for r in adjusted_p_values(table).collect()}
    assert len(found) == 6
    for p, holm, bh in ((0.01, 0.04, 0.04), (0.02, 0.06, 0.04), (0.03, 0.06, 0.04), (0.5, 0.5, 0.5)):
        assert found["t", p, values.index(p)] == pytest.approx((4, holm, bh))
    assert found["u", 0.2, 1] == found["u", 0.2, 2] == pytest.approx((2, 0.4, 0.2))


def test_typing_goes_on_where_it_stopped(spark, small, tmp_path):
    first = jobs.incremental_registry_typing(spark, small, str(tmp_path / "typed")).groupBy("export").count()
    counts = {r["export"]: r["count"] for r in first.collect()}
    again = jobs.incremental_registry_typing(spark, small, str(tmp_path / "typed")).groupBy("export").count()
    assert {r["export"]: r["count"] for r in again.collect()} == counts
    assert counts["clinical_visits"] == jobs.clean_visits(spark, small).count()
