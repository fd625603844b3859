"""The analysis tables: the survey export as cleaned responses, and the test battery.

The survey export repeats re-delivered responses and marks some missing
numbers as NaN. The analysis table keeps one row per ``response_id`` and
reads NaN as null; nothing else is touched. It is written once per
application to the shared work folder and every later query reads it back,
so the de-duplicating shuffle runs once. Models have a table of their own,
without the columns that none of them can use.
"""

from __future__ import annotations

import threading
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hierstat.functions.columns import nan_to_null
from hierstat.session import files_key, run_dir, table_path

SURVEY = "survey_responses"
CANDIDATES = "candidate_scores"
ANALYSIS_SOURCES = (SURVEY, CANDIDATES)

# Row key and time order of each analysis table.
ROW_KEY = {SURVEY: "response_id", CANDIDATES: "candidate_id"}
ORDER_KEY = {SURVEY: "submitted_at", CANDIDATES: "assessed_at"}
# Survey columns that models are compared by.
GROUP_KEYS = ("respondent_id", "unit_id", "wave")

_lock = threading.Lock()
_written: dict[tuple[str, ...], str] = {}


def clean_responses(raw: DataFrame) -> DataFrame:
    """One row per response_id, NaN as null in floating columns, all else unchanged."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in raw.schema.fields
    ]
    return raw.select(*cols).dropDuplicates(["response_id"])


def write_clean_responses(spark: SparkSession, source_path: str, out_path: str, columns: Collection[str] | None = None) -> DataFrame:
    """Write the cleaned response table, or just ``columns`` of it; rerunning replaces it with the same rows."""
    raw = spark.read.parquet(source_path)
    clean_responses(raw.select(*columns) if columns else raw).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def analysis_table(spark: SparkSession, data_dir: str, name: str, columns: Collection[str] | None = None) -> DataFrame:
    """The analysis table ``name`` of the folder ``data_dir``.

    With ``columns`` the survey has only those of them that exist, its own keys and ``GROUP_KEYS``: its comments alone take
    more room than everything else.
    """
    source = table_path(data_dir, name)
    if name != SURVEY:
        return spark.read.parquet(source)
    wanted = None
    if columns is not None:
        used = {ROW_KEY[name], ORDER_KEY[name], *GROUP_KEYS, *columns}
        wanted = [c for c in spark.read.parquet(source).columns if c in used]
    key = (spark.sparkContext.applicationId, files_key(spark, source), *(wanted or ()))
    with _lock:
        out = _written.get(key)
        if out is None:
            out = run_dir(spark, "clean", key[1], f"{SURVEY}-{len(_written)}")
            write_clean_responses(spark, source, out, wanted)
            _written[key] = out
    return spark.read.parquet(out)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                              T.DoubleType, T.DecimalType))


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()
