"""Stata files and folders of mixed uploads, made up for the test."""

import datetime as dt
import io
import zipfile

import pandas as pd

from hierstat.sources import folder, stata

SHEET = (
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1" t="inlineStr"><is><t>{0}</t></is></c></row><row r="2"><c r="A2"><v>{1}</v></c></row></sheetData></worksheet>'
)


def _stata() -> bytes:
    out = io.BytesIO()
    pd.DataFrame({
        "Score": [1.5, None], "score": [3, 4], "remark": [" née ", "NA"], "seen": [dt.datetime(2026, 1, 2), None],
    }).to_stata(out, write_index=False, version=118, convert_dates={"seen": "td"})
    return out.getvalue()


def _workbook() -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="First" r:id="r1"/>'
                                       '<sheet name="Second" r:id="r2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                                  '<Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", SHEET.format("One", 1))
        zf.writestr("xl/worksheets/sheet2.xml", SHEET.format("Two", 2))
    return out.getvalue()


def test_stata_cells_and_broken_files(spark):
    whole = _stata()
    files = spark.createDataFrame(
        [(1, "a.DTA", whole), (2, "b.dta", whole[:-200]), (3, "c.txt", whole), (4, "d.dta", b"")],
        "file_id bigint, file_name string, content binary",
    )
    status = {r.file_id: r.status for r in stata.with_status(files).collect()}
    assert status == {1: "ok", 2: "broken", 3: "unsupported_format", 4: "broken"}
    cells = {(r.row_no, r.name): r for r in stata.read_stata(files).collect()}
    assert len(cells) == 8 and {r.file_id for r in cells.values()} == {1}
    assert cells[1, "score"].number == 1.5 and cells[2, "score"].number is None and cells[2, "score_2"].number == 4.0
    assert cells[1, "remark"].text == " née " and cells[2, "remark"].text is None
    assert cells[1, "seen"].moment == dt.datetime(2026, 1, 2) and cells[2, "seen"].moment is None


def test_folder_of_mixed_files(spark, tmp_path):
    uploads = tmp_path / "uploads"
    uploads.mkdir()
    (uploads / "1.CSV").write_text('Id,Full Name\n1,"a, b"\n\n2\n3,NA\n', encoding="utf-8")
    (uploads / "2.xlsx").write_bytes(_workbook())
    (uploads / "3.dta").write_bytes(_stata())
    (uploads / "4.txt").write_text("x\n1\n")
    rows = folder.import_folder(spark, str(uploads), "Second", str(tmp_path / "report")).collect()
    csv = {(r.row_no, r.name): (r.text, r.number) for r in rows if r.format == "csv"}
    assert csv == {(2, "id"): ("1", 1.0), (2, "full_name"): ("a, b", None), (5, "id"): ("3", 3.0), (5, "full_name"): (None, None)}
    assert [(r.file_id, r.sheet, r.name, r.number) for r in rows if r.format == "xlsx"] == [(2, "Second", "two", 2.0)]
    assert sum(r.format == "dta" for r in rows) == 8
    assert [r.extension for r in spark.read.parquet(str(tmp_path / "report/rejected")).collect()] == ["txt"]
    assert [r.line_no for r in spark.read.parquet(str(tmp_path / "report/quarantine")).collect()] == [4]
