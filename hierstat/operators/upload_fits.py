"""Every uploaded file as an analysis table of its own, with its own columns and its own block-wise model.

Files differ in their columns, so each data line brings the values of its file's model as a list. Tasks add up the products
by file, and every file's steps are solved on the executors: neither the number of files nor the size of one matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.plans.moments import listed_moments, solve
from hierstat.plans.specs import MIN_ROWS
from hierstat.session import work_dir
from hierstat.sources.uploads import cell_text, parse

_COEFFICIENTS = ("terms", "estimate", "std_error", "p_value")


def _models(parsed: dict[str, DataFrame], outcome: str, blocks: Sequence[tuple[str, str]]) -> DataFrame:
    """Each accepted file's model: ``columns`` in the order of its terms, the outcome last, and the layout of its steps."""
    usable = parsed["headers"].where("numeric and mean is not null")
    outcomes = usable.where(F.col("name").rlike(outcome)).groupBy("file_id").agg(F.min("position").alias("outcome"))
    block = F.when(F.col("position") == F.col("outcome"), len(blocks))
    for k, (_, pattern) in enumerate(blocks):
        block = block.when(F.col("name").rlike(pattern), k)
    columns = usable.join(outcomes, "file_id", "left").select("file_id", F.struct(block.alias("block"), "position", "name", "mean").alias("column"))
    per_file = columns.where("column.block is not null").groupBy("file_id").agg(F.array_sort(F.collect_list("column")).alias("columns"))
    files = parsed["report"].where("status = 'ok'").select("file_id", "data_rows").join(per_file, "file_id", "left")
    terms = F.filter(F.coalesce("columns", F.array().cast(per_file.schema["columns"].dataType)), lambda c: c.block < len(blocks))
    steps = F.array_distinct(F.transform(F.col("kept"), lambda c: c.block))
    names = F.array(*[F.lit(name) for name, _ in blocks])
    return files.withColumn("kept", terms).withColumn("steps", steps).select(
        "file_id", "data_rows", "columns", F.col("kept.name").alias("terms"),
        F.transform("steps", lambda b: F.size(F.filter("kept", lambda c: c.block <= b))).alias("step_sizes"),
        F.transform("steps", lambda b: F.get(names, b)).alias("block_names"),
        F.exists(F.coalesce("columns", "kept"), lambda c: c.block == len(blocks)).alias("has_outcome"),
    )


def fit_uploads(lines: DataFrame, outcome: str, blocks: Sequence[tuple[str, str]], out_dir: str) -> DataFrame:
    """Change statistics of each accepted file's block-wise model, one row per file and step.

    ``outcome`` and the patterns of ``blocks``, (name, pattern), are matched with the clean names of a file's numeric columns:
    the first match is the outcome, other columns join the first block they match, and blocks without columns are left out.
    ``status`` says why a file has no model. Coefficients of every step go to ``<out_dir>/coefficients``, the rows that each
    file lost to missing values to ``<out_dir>/complete_cases``.
    """
    work_dir(lines.sparkSession)
    parsed = parse(lines)
    models = _models(parsed, outcome, blocks).checkpoint()
    able = models.where("has_outcome and size(terms) > 0")
    numbers = F.transform("columns", lambda c: cell_text(F.get("_fields", c.position - 1)).try_cast("double") - c["mean"])
    values = parsed["data_lines"].join(able.select("file_id", "columns"), "file_id").select("file_id", numbers.alias("values"))
    moments = listed_moments(values.where(~F.exists("values", lambda v: v.isNull())), "file_id").join(able, "file_id")
    means = F.zip_with("means", "columns", lambda mean, c: mean + c["mean"])
    moments = moments.select("file_id", "n", means.alias("means"), "covs", "terms", "step_sizes", "block_names").checkpoint()
    fits = solve(moments.where(F.col("n") >= MIN_ROWS), ["file_id"]).checkpoint()

    coefficients = fits.select("file_id", "step", F.explode(F.arrays_zip(*_COEFFICIENTS)).alias("c"))
    coefficients.select("file_id", "step", F.col("c.terms").alias("term"), *[f"c.{c}" for c in _COEFFICIENTS[1:]]).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    counted = models.join(moments.select("file_id", "n"), "file_id", "left")
    kept = F.when(F.col("has_outcome") & (F.size("terms") > 0), F.coalesce("n", F.lit(0)))
    counted.select("file_id", F.col("data_rows").alias("original_rows"), (F.col("data_rows") - kept).alias("removed_rows"), kept.alias("final_rows")).write.mode("overwrite").parquet(f"{out_dir}/complete_cases")

    done = fits.select("file_id", F.lit("ok").alias("status"), "step", "block_name", "n", "r_squared", "delta_r2", "f_change", "p_change")
    why = F.when(~F.col("has_outcome"), "no_outcome").when(F.size("terms") == 0, "no_predictors").otherwise("too_few_rows")
    nothing = [F.lit(None).cast(done.schema[c].dataType).alias(c) for c in done.columns[3:]]
    others = counted.where(kept.isNull() | (kept < MIN_ROWS)).select("file_id", why.alias("status"), F.lit(0).alias("step"), *nothing)
    return done.unionByName(others)
