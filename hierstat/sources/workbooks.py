"""Uploaded spreadsheet workbooks (Office Open XML), stored as bytes per row.

A workbook is a zip of XML parts. Each task decodes its workbooks with
``zipfile`` and ``xml.etree`` inside ``mapInPandas``, row by row, and emits one
row per cell, so many workbooks read in parallel into one long table. Column types,
header names and profiles are then ordinary Spark aggregations.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.functions.names import with_unique_names

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_MAIN = f"{{{_NS['m']}}}"
#: What reading a damaged or unusual workbook may raise.
_UNREADABLE = (
    KeyError, IndexError, ValueError, TypeError, EOFError, NotImplementedError, RuntimeError, ElementTree.ParseError, zipfile.BadZipFile, zlib.error,
)
#: Cells that a task holds before it passes them on.
_CELLS = 50_000
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx


def sheet_list(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = {}
    if "xl/_rels/workbook.xml.rels" in zf.namelist():
        for r in ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels")):
            target = r.get("Target", "")
            target = target.lstrip("/")
            rels[r.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"
    out = []
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        out.append((s.get("name"), rels.get(s.get(_REL), "")))
    return out


def _elements(zf: zipfile.ZipFile, part: str, holder: str, item: str) -> Iterator[ElementTree.Element]:
    """The ``item`` elements directly in ``holder``, read one after the other, so that a large part never is in memory."""
    depth, held = 0, None
    with zf.open(part) as stream:
        for event, element in ElementTree.iterparse(stream, events=("start", "end")):
            if element.tag == f"{_MAIN}{holder}":
                held = element if event == "start" else None
            elif held is not None and element.tag == f"{_MAIN}{item}":
                depth += 1 if event == "start" else -1
                if depth == 0:
                    yield element
                    held.clear()


def _text(element: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def sheet_cells(zf: zipfile.ZipFile, part: str) -> Iterator[tuple[int, int, str, bool]]:
    """(row_no, column index, text, is_number) for every cell of a sheet part; rows without a number follow the one before."""
    strings = "xl/sharedStrings.xml"
    shared = [_text(si) for si in _elements(zf, strings, "sst", "si")] if strings in zf.namelist() else []
    row_no = 0
    for row in _elements(zf, part, "sheetData", "row"):
        row_no = int(row.get("r") or row_no + 1)
        col = 0
        for c in row.iterfind("m:c", _NS):
            m = _CELL_REF.match(c.get("r") or "")
            col = _column_index(m.group(1)) if m else col + 1
            kind = c.get("t", "n")
            if kind == "inlineStr":
                yield row_no, col, _text(c), False
            else:
                v = c.find("m:v", _NS)
                if v is None:
                    continue
                if kind == "s":
                    yield row_no, col, shared[int(v.text)], False
                else:
                    yield row_no, col, v.text or "", kind not in ("str", "b", "e")


def _open(content) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(bytes(content)))
    except (zipfile.BadZipFile, ValueError, TypeError):
        return None


def _catalog(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for rec in pdf.itertuples(index=False):
            zf = _open(rec.content)
            if zf is None:
                continue
            try:
                sheets = sheet_list(zf)
            except _UNREADABLE:
                continue
            for i, (name, _) in enumerate(sheets, start=1):
                out.append((rec.file_id, rec.file_name, i, name))
        yield pd.DataFrame(out, columns=["file_id", "file_name", "sheet_index", "sheet"])


def _cells_of(wanted: str | None):
    """Task that reads one sheet of each workbook: the one named ``wanted`` if there is one, else the first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rec in pdf.itertuples(index=False):
                zf = _open(rec.content)
                if zf is None:
                    continue
                try:
                    sheets = sheet_list(zf)
                    if not sheets:
                        continue
                    name, part = next((s for s in sheets if s[0] == wanted), sheets[0])
                    for _ in sheet_cells(zf, part):  # a workbook counts only if all of it can be read
                        pass
                except _UNREADABLE:
                    continue
                for cells in batched(sheet_cells(zf, part), _CELLS):
                    found = [(rec.file_id, name, *cell) for cell in cells]
                    yield pd.DataFrame(found, columns=["file_id", "sheet", "row_no", "col", "text", "is_number"])

    return run


def _xlsx(workbooks: DataFrame) -> DataFrame:
    return workbooks.where(F.lower("file_name").endswith(".xlsx")).select("file_id", "file_name", "content")


def list_sheets(workbooks: DataFrame) -> DataFrame:
    """Sheets of every .xlsx workbook, in workbook order."""
    return _xlsx(workbooks).mapInPandas(
        _catalog, "file_id bigint, file_name string, sheet_index int, sheet string"
    )


def one_sheet(workbooks: DataFrame, sheet: str | None = None) -> dict[str, DataFrame]:
    """Headers and data cells of one sheet of every .xlsx workbook: the one named ``sheet``, else the first."""
    cells = _xlsx(workbooks).mapInPandas(
        _cells_of(sheet), "file_id bigint, sheet string, row_no int, col int, text string, is_number boolean"
    )
    headers = cells.where(F.col("row_no") == 1).select("file_id", "sheet", F.col("col").alias("position"),
                                                       F.col("text").alias("raw"))
    headers = with_unique_names(headers, ["file_id", "sheet"])
    missing = (F.col("text") == "NA") | (F.col("text") == "")
    data = cells.where(F.col("row_no") > 1).select(
        "file_id", "row_no", F.col("col").alias("position"),
        F.when(missing, F.lit(None).cast("string")).otherwise(F.col("text")).alias("text"),
        F.when(missing, F.lit(None).cast("boolean")).otherwise(F.col("is_number")).alias("is_number"),
    )
    types = data.groupBy("file_id", "position").agg(
        F.bool_and(F.col("is_number").isNull() | F.col("is_number")).alias("numeric")
    )
    headers = headers.join(types, ["file_id", "position"], "left").withColumn(
        "numeric", F.coalesce(F.col("numeric"), F.lit(True))
    )
    rows = cells.where(F.col("row_no") > 1).groupBy("file_id").agg(F.count_distinct("row_no").alias("data_rows"))
    return dict(headers=headers, data=data, rows=rows)


def read_workbooks(workbooks: DataFrame, sheet: str | None = None) -> DataFrame:
    """One sheet of every workbook (see ``one_sheet``) as one long table with file, sheet, row and cleaned names."""
    parts = one_sheet(workbooks, sheet)
    joined = parts["data"].join(parts["headers"], ["file_id", "position"])
    return joined.select(
        "file_id", "sheet", "row_no", "position", "name", "text",
        F.when(F.col("numeric"), F.col("text").try_cast("double")).alias("number"),
    )


def workbook_profile(workbooks: DataFrame) -> DataFrame:
    """Missing values, distinct values and suggested role of every first-sheet column."""
    parts = one_sheet(workbooks)
    headers, data, rows = parts["headers"], parts["data"], parts["rows"]
    value = F.when(F.col("numeric"), F.col("text").try_cast("double").cast("string")).otherwise(F.col("text"))
    cells = data.join(headers.select("file_id", "position", "numeric"), ["file_id", "position"]).withColumn("_v", value)
    per_value = cells.where(F.col("_v").isNotNull()).groupBy("file_id", "position", "_v").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    per_col = per_value.groupBy("file_id", "position").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("cnt").alias("present"), F.max("cnt").alias("max_repeat")
    )
    out = headers.join(rows, "file_id", "left").join(per_col, ["file_id", "position"], "left")
    data_rows = F.coalesce(F.col("data_rows"), F.lit(0))
    n_missing = (data_rows - F.coalesce(F.col("present"), F.lit(0))).cast("long")
    nd = F.coalesce(F.col("n_distinct"), F.lit(0))
    role = (
        F.when(F.coalesce(F.col("max_repeat"), F.lit(1)) <= 1, F.lit("identifier"))
        .when(~F.col("numeric"), F.lit("categorical"))
        .when(nd <= 2, F.lit("categorical"))
        .otherwise(F.lit("continuous"))
    )
    return out.select(
        "file_id", "sheet", F.col("position").cast("int"), F.col("name").alias("variable"),
        F.when(F.col("numeric"), F.lit("double")).otherwise(F.lit("string")).alias("class"),
        n_missing.alias("n_missing"), F.try_divide(100.0 * n_missing, data_rows).alias("pct_missing"),
        (nd + F.when(n_missing > 0, 1).otherwise(0)).cast("long").alias("n_unique"), role.alias("suggested_type"),
    )
