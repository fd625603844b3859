"""A folder of mixed uploads, each file named ``<file_id>.<extension>``, as one long typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.plans.order import positions
from hierstat.sources.stata import read_stata
from hierstat.sources.uploads import parse
from hierstat.sources.workbooks import read_workbooks

FORMATS = ("csv", "xlsx", "dta")


def _any_case(extension: str) -> str:
    return "*." + "".join(f"[{c}{c.upper()}]" for c in extension)


def _named(path: Column) -> list[Column]:
    name = F.element_at(F.split(path, "/"), -1)
    return [F.try_to_number(F.substring_index(name, ".", 1), F.lit("9" * 19)).cast("long").alias("file_id"), name.alias("file_name")]


def _files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", _any_case(extension)).load(path)
    return files.select(*_named(F.col("path")), "content")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of the .csv files of a folder. Large files are read in splits, so lines are counted across tasks."""
    read = spark.read.option("pathGlobFilter", _any_case("csv")).option("lineSep", "\n").text(path)
    lines = read.select(
        *_named(F.col("_metadata.file_path")), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    return positions(lines, ["file_id"], ["block", "place"], "line_no").select(
        "file_id", "file_name", F.lit(None).cast("timestamp_ntz").alias("uploaded_at"), F.col("line_no").cast("int"), "line"
    )


def rejected_files(spark: SparkSession, path: str) -> DataFrame:
    """Files of the folder in no known format, with their extension."""
    files = spark.read.format("binaryFile").load(path).select(*_named(F.col("path")))
    extension = F.lower(F.element_at(F.split("file_name", r"\."), -1))
    return files.select("file_id", "file_name", extension.alias("extension")).where(~F.col("extension").isin(*FORMATS))


def import_folder(spark: SparkSession, path: str, sheet: str | None = None, report_dir: str | None = None) -> DataFrame:
    """One row per cell of the folder's csv, xlsx and dta files; the extension, in any case, decides.

    Workbooks are read from the sheet named ``sheet`` if they have it, else from their first. With ``report_dir`` the
    rejected files and the csv lines with a wrong number of fields are written there.
    """
    parsed = parse(text_lines(spark, path))
    if report_dir is not None:
        rejected_files(spark, path).write.mode("overwrite").parquet(f"{report_dir}/rejected")
        parsed["quarantine"].write.mode("overwrite").parquet(f"{report_dir}/quarantine")
    no_sheet, no_moment = F.lit(None).cast("string").alias("sheet"), F.lit(None).cast("timestamp_ntz").alias("moment")
    value = ["position", "name", "text", "number"]
    return (
        parsed["cells"].select(F.lit("csv").alias("format"), "file_id", no_sheet, F.col("line_no").alias("row_no"), *value, no_moment)
        .unionByName(read_workbooks(_files(spark, path, "xlsx"), sheet).select(
            F.lit("xlsx").alias("format"), "file_id", "sheet", "row_no", *value, no_moment))
        .unionByName(read_stata(_files(spark, path, "dta")).select(
            F.lit("dta").alias("format"), "file_id", no_sheet, "row_no", *value, "moment"))
    )
