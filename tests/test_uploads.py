"""Uploaded files: odd workbooks and headers, merged tables and a model for each file. All contents are made up."""

import io
import os
import zipfile
from datetime import datetime

import numpy as np
import pytest

from hierstat import jobs
from hierstat.operators.upload_fits import fit_uploads
from hierstat.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def book(rows: str, strings: str | None = None) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet name="S" r:id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
        if strings is not None:
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
    return out.getvalue()


@pytest.fixture(scope="module")
def odd_books(spark):
    header = '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><t>Age</t></is></c></row>'
    whole = book(header + "<row><c><v>1.5</v></c><c><v>30</v></c></row><row><c><v>x</v></c></row>", "<si><r><t>Jo</t></r><r><t>b</t></r></si>")
    broken = bytearray(whole)
    broken[60:90] = bytes(30)
    contents = [whole, book('<row r="1"><c t="s"><v>7</v></c></row>'), bytes(broken), whole[:200], b"", None]
    return spark.createDataFrame([(k, f"{k}.XLSX", c) for k, c in enumerate(contents)], "file_id long, file_name string, content binary")


def test_odd_workbooks_do_not_stop_the_others(odd_books):
    cells = {(r.file_id, r.row_no, r.name): (r.text, r.number) for r in workbooks.read_workbooks(odd_books).collect()}
    assert cells == {(0, 2, "job"): ("1.5", 1.5), (0, 2, "age"): ("30", 30.0), (0, 3, "job"): ("x", None)}
    assert {(r.file_id, r.sheet) for r in workbooks.list_sheets(odd_books).collect()} == {(0, "S"), (1, "S")}
    assert workbooks.workbook_profile(odd_books).count() == 2


LINES = "file_id long, file_name string, uploaded_at timestamp_ntz, line_no int, line string"


def lines_of(spark, files: dict[str, list[str]]):
    from datetime import datetime

    rows = [(k, name.split(":")[0], datetime(2026, 1, 1 + k), i, line) for k, (name, lines) in enumerate(files.items()) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


def test_each_file_gets_a_model_of_its_own_columns(spark, scratch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(40, 4)).round(3)
    sat = (x @ [1, -1, 0.5, 0] + rng.normal(size=40)).round(3)
    full = ["Support,Sat,Age,Work"] + [f"{a},{s},{b},{'NA' if k < 3 else c}" for k, (s, (a, b, c, _)) in enumerate(zip(sat, x))]
    twice = ["sat,workload,work again"] + [f"{s},{a},{2 * a}" for s, (a, *_) in zip(sat, x)]
    files = {"full.csv": full, "twice.csv": twice, "none.csv": ["age,work", "1,2"], "alone.csv": ["sat,name", "1,x"], "short.csv": ["sat,age", "1,2"], "x.txt": ["sat"]}
    blocks = [("People", "^age"), ("Work", "work"), ("Support", "support")]
    rows = fit_uploads(lines_of(spark, files), "sat", blocks, scratch).orderBy("file_id", "step").collect()
    assert [(r.file_id, r.status, r.step, r.block_name, r.n) for r in rows] == [
        (0, "ok", 1, "People", 37), (0, "ok", 2, "Work", 37), (0, "ok", 3, "Support", 37), (1, "ok", 1, "Work", 40),
        (2, "no_outcome", 0, None, None), (3, "no_predictors", 0, None, None), (4, "too_few_rows", 0, None, None),
    ]

    def r2(y, *columns):
        design = np.column_stack([np.ones(len(y)), *columns])
        errors = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
        return 1 - errors @ errors / ((y - y.mean()) ** 2).sum()

    y, (a, b, c, _) = sat[3:], x[3:].T
    assert [r.r_squared for r in rows[:4]] == pytest.approx([r2(y, b), r2(y, b, c), r2(y, b, c, a), r2(sat, x[:, 0])])
    lost = {r.file_id: (r.original_rows, r.removed_rows, r.final_rows) for r in spark.read.parquet(f"{scratch}/complete_cases").collect()}
    assert lost == {0: (40, 3, 37), 1: (40, 0, 40), 2: (1, None, None), 3: (1, None, None), 4: (1, 0, 1)}
    terms = {(r.file_id, r.step, r.term): r.estimate for r in spark.read.parquet(f"{scratch}/coefficients").collect()}
    design = np.column_stack([np.ones(37), b])
    assert [terms[0, 1, "(Intercept)"], terms[0, 1, "age"]] == pytest.approx(np.linalg.lstsq(design, y, rcond=None)[0])
    assert terms[1, 1, "work_again"] is None


def test_profile_and_columns_are_written(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    found = jobs.profile_upload(spark, small, scratch)
    assert spark.read.parquet(f"{scratch}/profile").count() == found.count() > 0
    report = jobs.import_upload(spark, small, scratch).where("status = 'ok'")
    assert spark.read.parquet(f"{scratch}/columns").select("file_id").distinct().count() == report.count()
