"""Uploaded Stata data files (format 117 and later), stored as bytes per row."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pandas.api import types as dtypes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.functions.names import unique_names
from hierstat.session import work_dir

CELLS = "file_id bigint, row_no int, position int, name string, text string, number double, moment timestamp_ntz"
ROWS_AT_A_TIME = 10_000
_END = b"</stata_dta>"


def with_status(files: DataFrame) -> DataFrame:
    """``files`` with ``status``: 'ok', 'unsupported_format', or 'broken' for files whose end is missing."""
    ok = F.substring("content", -len(_END), len(_END)) == F.lit(_END)
    named = F.lower("file_name").endswith(".dta")
    return files.withColumn("status", F.when(~named, "unsupported_format").when(ok, "ok").otherwise("broken"))


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            done = 0
            with pd.read_stata(io.BytesIO(content), convert_categoricals=False, chunksize=ROWS_AT_A_TIME) as chunks:
                for chunk in chunks:
                    for position, name in enumerate(unique_names(list(chunk.columns)), start=1):
                        values = chunk.iloc[:, position - 1].reset_index(drop=True)
                        out = pd.DataFrame({"file_id": file_id, "row_no": range(done + 1, done + len(chunk) + 1)})
                        out["position"], out["name"], out["text"], out["number"], out["moment"] = position, name, None, None, pd.NaT
                        if dtypes.is_datetime64_any_dtype(values):
                            out["moment"] = values
                        elif dtypes.is_numeric_dtype(values):
                            out["number"] = values.astype("float64")
                        else:
                            out["text"] = values.where(~values.str.strip().isin(["", "NA"]), None)
                        yield out
                    done += len(chunk)


def read_stata(files: DataFrame) -> DataFrame:
    """All variables of all whole .dta files as one long table, one row per cell.

    A cell has its value in ``text``, ``number`` or ``moment``. Blank text, ``NA`` and Stata's missing numbers are null;
    other text stays as stored, and labelled numbers stay numbers. Broken files give no rows (see ``with_status``).
    """
    work_dir(files.sparkSession)  # makes this package known to the workers
    return with_status(files).where("status = 'ok'").select("file_id", "content").mapInPandas(_cells, CELLS)
