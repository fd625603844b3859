"""Block-wise regression on any table: the caller names the outcome and the blocks of predictors."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hierstat.plans.models import spec_fits
from hierstat.plans.specs import attach_levels, checked_spec, level_table
from hierstat.session import work_dir


def fit_blocks(
    df: DataFrame, outcome: str, blocks: Sequence[tuple[str, Sequence[str]]], as_factor: Collection[str] = ()
) -> DataFrame:
    """One row per step and term of the cumulative models, all fitted on the rows without nulls.

    ``blocks`` are (name, columns) in the order of their steps. Text columns and those in ``as_factor`` are factors.
    A table without complete rows gives no rows; columns that cannot be used raise a ``ValueError``.
    """
    work_dir(df.sparkSession)
    slots = [Row(block_no=i, block_name=name, predictor=column, as_factor=column in as_factor)
             for i, (name, columns) in enumerate(blocks) for column in columns]
    spec = checked_spec(0, None, "table", outcome, slots, {"table": df})
    if spec.reason is not None:
        raise ValueError(f"cannot model {outcome}: {spec.reason}")
    if spec.factors:
        attach_levels([spec], level_table(df, [spec]))
    fits = spec_fits(df, [spec])
    terms = F.explode(F.arrays_zip("terms", "estimate", "std_error", "p_value")).alias("c")
    return fits.select("step", "block_name", "n", "r_squared", "delta_r2", terms).select(
        "step", F.col("c.terms").alias("term"), "block_name", "n", "c.estimate", "c.std_error", "c.p_value", "r_squared", "delta_r2"
    )
