"""Round trips through the export readers: text exports and workbooks give back the raw tables."""

from __future__ import annotations

import datetime
import io
import random
import subprocess
import sys
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortscan import jobs
from cohortscan.sources.exports import read_registry_export, write_raw_table
from cohortscan.sources.tables import RAW_SCHEMAS, table_path
from cohortscan.sources.workbooks import read_workbooks, sheet_rows
from compare import canonical


def _raw(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(table_path(folder, name)).to_pandas(integer_object_nulls=True)


def _write_export(df: pd.DataFrame, path: str) -> None:
    """Write a table the way the registry exports it: UTF-16 text, tab-separated, header first."""
    df.to_csv(path, sep="\t", index=False, encoding="utf-16")


def _rows(df, columns: list[str]) -> list[tuple]:
    """Canonical rows of a pandas or Spark frame; text is trimmed, and empty text or ``?`` counts as null."""
    if isinstance(df, pd.DataFrame):
        out = df[columns].astype(object).where(df[columns].notna(), None)
        rows = list(out.itertuples(index=False))
    else:
        rows = [tuple(r) for r in df.select(*columns).collect()]
    rows = [tuple(v.strip() if isinstance(v, str) else v for v in r) for r in rows]
    return canonical([tuple(None if isinstance(v, str) and v in ("", "?") else v for v in r) for r in rows])


@pytest.mark.parametrize("name", ["clinical_visits", "patient_registry", "drug_courses"])
def test_text_export_round_trip(spark, small, tmp_path, name):
    raw = _raw(small, name).sort_values("export_line")
    path = str(tmp_path / f"{name}.txt")
    _write_export(raw.drop(columns=["export_line"]), path)
    got = read_registry_export(spark, path, name)
    assert got.columns == [f.name for f in RAW_SCHEMAS[name].fields]
    back = got.toPandas()
    cols = [c for c in raw.columns if c != "export_line"]
    assert _rows(got, cols) == _rows(raw, cols)
    # Records are numbered from line 2 (the header is line 1) in file order.
    assert sorted(back["export_line"]) == list(range(2, len(raw) + 2))
    assert back.sort_values("export_line")["patient_id"].tolist() == raw["patient_id"].tolist()


def test_text_export_numbers_across_files(spark, tmp_path):
    # Made-up rows for the test; one free-text field spans two lines.
    part1 = pd.DataFrame({"Patient ID": [7, 8], "Date": ["01/02/2003", "?"], "Severity": ["mild", "x\ny"]})
    part2 = pd.DataFrame({"Patient ID": [9], "Date": ["05/06/2007"], "Severity": [None]})
    _write_export(part1, str(tmp_path / "a.txt"))
    _write_export(part2, str(tmp_path / "b.txt"))
    got = read_registry_export(spark, [str(tmp_path / "b.txt"), str(tmp_path / "a.txt")], "relapse_episodes")
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [(7, "01/02/2003", "mild", 2), (8, None, "x\ny", 3), (9, "05/06/2007", None, 4)]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-be"])
def test_one_large_file_is_read_by_many_tasks(spark, tmp_path, encoding):
    # Made-up records: line breaks, tabs and quotes inside quotes, blank lines, no line end at the end.
    rng = random.Random(1)
    comments = ["", "?", " plain ", 'say "hi"\tthen\n\n"leave"', "a\r\nb" * 40, "ñ" * 90, '"', "\n" * 30]
    rows = [(i, rng.choice(comments)) for i in range(2, 900)]
    lines = ["Patient ID\tComments"] + [f"{i}\t" + ('"' + c.replace('"', '""') + '"' if set(c) & set('\t\n"') else c) for i, c in rows]
    lines.insert(40, "")
    text = "\r\n".join(lines)
    path = tmp_path / "big.txt"
    path.write_bytes(text.encode(encoding) if encoding == "utf-16" else b"\xfe\xff" + text.encode(encoding))
    want = sorted((str(i), None if c.strip() in ("", "?") else c.strip(), i) for i, c in rows)
    for size in ("128m", "3001b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = read_registry_export(spark, str(path))
            assert sorted((r.patient_id, r.comments, r.export_line) for r in got.collect()) == want
            tasks = spark.read.text(str(path)).rdd.getNumPartitions()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks > 16


def test_text_export_without_schema_keeps_all_columns(spark, tmp_path):
    # Made-up rows for the test.
    _write_export(pd.DataFrame({"Código Año": ["1"], "Other  Field": ["a"]}), str(tmp_path / "x.txt"))
    got = read_registry_export(spark, str(tmp_path / "x.txt"))
    assert got.columns == ["c_digo_a_o", "other_field", "export_line"]


def test_jobs_run_on_converted_exports(spark, small, tmp_path):
    """Exports converted to Parquet give the same cohort as the original tables."""
    folder = str(tmp_path / "tables")
    for name in ("patient_registry", "diagnosis_registry"):
        raw = _raw(small, name).sort_values("export_line")
        path = str(tmp_path / f"{name}.txt")
        _write_export(raw.drop(columns=["export_line"]), path)
        write_raw_table(read_registry_export(spark, path, name), folder, name)
    for name in ("hla_typing", "biobank_samples", "clinical_visits", "severity_norms"):
        spark.read.parquet(table_path(small, name)).write.parquet(table_path(folder, name))
    want = canonical([tuple(r) for r in jobs.base_cohort(spark, small).collect()])
    got = canonical([tuple(r) for r in jobs.base_cohort(spark, folder).collect()])
    assert got == want


# --- workbooks ---------------------------------------------------------------------------------

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, rows: list[tuple[int, list]]) -> None:
    """A minimal one-sheet workbook: text as shared strings, numbers, and dates as styled serials."""
    shared: list[str] = []
    index: dict[str, int] = {}
    body = []
    for r, values in rows:
        cells = []
        for i, v in enumerate(values):
            ref = f"{_col_letters(i)}{r}"
            if v is None:
                continue
            if isinstance(v, datetime.date):
                serial = (v - datetime.date(1899, 12, 30)).days
                cells.append(f'<c r="{ref}" s="1"><v>{serial}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                if v not in index:
                    index[v] = len(shared)
                    shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
        '<sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">{sst}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '</numFmts><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)


def _day(text):
    """A date cell where the text is a zero-padded day-first date, so it reads back as the same text."""
    try:
        day = datetime.datetime.strptime(text, "%d/%m/%Y").date()
    except (TypeError, ValueError):
        return text
    return day if day.strftime("%d/%m/%Y") == text else text


def test_sheet_rows_decodes_cell_kinds(tmp_path):
    # Made-up cells for the test.
    path = str(tmp_path / "w.xlsx")
    write_xlsx(path, [(1, ["A", None, "C"]), (3, [1.5, datetime.date(2020, 2, 29), "01"])])
    with open(path, "rb") as f:
        assert list(sheet_rows(f.read())) == [(1, ["A", None, "C"]), (3, ["1.5", "29/02/2020", "01"])]


def rewritten(path: str, part: str, text: str) -> bytes:
    """The workbook at ``path`` with one part replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(path) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, text if name == part else old.read(name))
    return out.getvalue()


def test_cells_without_references_and_with_pronunciation(tmp_path):
    # Made-up cells: the format allows leaving out where rows and cells stand.
    path = str(tmp_path / "w.xlsx")
    write_xlsx(path, [(1, ["x"])])
    spoken = "<r><t>\u6771</t></r><r><t>B</t></r><rPh sb=\"0\" eb=\"1\"><t>\u30d2\u30ac\u30b7</t></rPh>"
    cells = f'<row><c t="inlineStr"><is>{spoken}</is></c><c><v>2</v></c></row><row r="5"><c r="C5"><v>7</v></c><c><v>8</v></c></row><row><c><v>9</v></c></row>'
    content = rewritten(path, "xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{cells}</sheetData></worksheet>')
    assert list(sheet_rows(content)) == [(1, ["\u6771B", "2"]), (5, [None, None, "7", "8"]), (6, ["9"])]


def test_a_sheet_of_a_million_rows_takes_little_memory(tmp_path):
    path = str(tmp_path / "w.xlsx")
    write_xlsx(path, [(1, ["x"])])
    rows = "".join(f"<row><c><v>{i}</v></c><c><v>15</v></c></row>" for i in range(1_000_000))
    (tmp_path / "big.xlsx").write_bytes(rewritten(path, "xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{rows}</sheetData></worksheet>'))
    code = (
        "import resource, sys; from cohortscan.sources.workbooks import sheet_rows; "
        "print(sum(1 for _ in sheet_rows(open(sys.argv[1], 'rb').read())), resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024)"
    )
    done = subprocess.run([sys.executable, "-c", code, str(tmp_path / "big.xlsx")], capture_output=True, text=True, check=True)
    count, megabytes = map(int, done.stdout.split())
    assert count == 1_000_000 and megabytes < 500


def test_genotype_workbook_round_trip(spark, small, tmp_path):
    raw = _raw(small, "hla_typing").sort_values("row_no")
    # The fourth column is not declared and is ignored; the fifth has a blank header.
    header = ["Row No", "Codi EDM", "Nombre Paciente", "Notes", None, "Tipatge HLA-DRB1 1", "Tipatge HLA-DRB1 2"]
    rows = [(1, header)] + [
        (i + 2, [r["row_no"], None if pd.isna(r["codi_edm"]) else int(r["codi_edm"]), r["nombre_paciente"], "n/a",
                 r["_5"], r["tipatge_hla_drb1_1"], r["tipatge_hla_drb1_2"]])
        for i, r in enumerate(raw.to_dict("records"))
    ]
    path = str(tmp_path / "hla.xlsx")
    write_xlsx(path, rows)
    got = read_workbooks(spark, path, "hla_typing")
    assert got.columns == list(raw.columns)
    cols = list(raw.columns)
    want = raw.assign(codi_edm=raw["codi_edm"].astype("Int64"))
    assert _rows(got, cols) == _rows(want, cols)


def test_biobank_workbooks_round_trip(spark, small, tmp_path):
    raw = _raw(small, "biobank_samples").drop_duplicates().sort_values("sheet_row")
    header = ["FC NHC", "FC SAP", "N EDMUS", "FC Sample Type", "FC Extraction Date"]
    half = len(raw) // 2
    paths = []
    for k, part in enumerate((raw.iloc[:half], raw.iloc[half:])):
        rows = [(1, header)] + [
            (int(r.sheet_row), [r.fc_nhc, r.fc_sap, None if pd.isna(r.n_edmus) else int(r.n_edmus),
                                r.fc_sample_type, _day(r.fc_extraction_date)])
            for r in part.itertuples(index=False)
        ]
        paths.append(str(tmp_path / f"biobank_{k}.xlsx"))
        write_xlsx(paths[-1], rows)
    got = read_workbooks(spark, paths, "biobank_samples")
    cols = list(raw.columns)
    want = raw.assign(n_edmus=raw["n_edmus"].astype("Int64"))
    assert _rows(got, cols) == _rows(want, cols)


def test_workbook_without_a_declared_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "renamed.xlsx")
    write_xlsx(path, [(1, ["Row No", "Codi EDM", "Nombre Paciente", "Notes", None, "Tipatge HLA-DRB1 1", "Typing 2"]), (2, [1, 2])])
    with pytest.raises(Exception, match="tipatge_hla_drb1_2"):
        read_workbooks(spark, path, "hla_typing").collect()
