"""One spec fitted separately per group: per unit, wave or assessment site.

Moments are aggregated by group key in one pass (partial aggregation makes
a group holding a third of the rows no costlier than the others), and each
group's block-wise model is solved on the executors by ``mapInPandas``.
Only groups with at least ``MIN_ROWS`` complete rows are fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.operators.model import _COEF_ARRAYS
from hierstat.plans.models import ModelSet
from hierstat.plans.moments import grouped_moments, solve
from hierstat.plans.specs import MIN_ROWS


def grouped_fits(ms: ModelSet, spec_id: int, group: str) -> DataFrame | None:
    """Solve table of spec ``spec_id`` per value of ``group``; None if the spec is not valid."""
    spec = next((s for s in ms.fitted if s.spec_id == spec_id), None)
    if spec is None:
        return None
    k = len(spec.terms)
    cols = [f"t{i}" for i in range(k)] + ["y"]
    sample = ms.sample(spec, keep=(group,))
    m = grouped_moments(sample, group, cols).where(F.col("n") >= MIN_ROWS)
    m = m.select(
        group, "n", "means", "covs",
        F.array(*[F.lit(t) for t in spec.terms]).cast("array<string>").alias("terms"),
        F.array(*[F.lit(x) for x in spec.step_sizes]).cast("array<int>").alias("step_sizes"),
        F.array(*[F.lit(st.name) for st in spec.steps]).cast("array<string>").alias("block_names"),
    )
    return solve(m, [group])


def grouped_change(ms: ModelSet, spec_id: int, group: str, group_type: str) -> DataFrame:
    """Block-wise change statistics per group value."""
    fits = grouped_fits(ms, spec_id, group)
    if fits is None:
        return ms.spark.createDataFrame(
            [], f"{group} {group_type}, step int, n bigint, r_squared double, delta_r2 double, "
                "f_change double, p_change double"
        )
    return fits.select(group, "step", "n", "r_squared", "delta_r2", "f_change", "p_change")


def grouped_final(ms: ModelSet, spec_id: int, group: str, group_type: str) -> DataFrame:
    """Final-model coefficients per group value."""
    fits = grouped_fits(ms, spec_id, group)
    if fits is None:
        return ms.spark.createDataFrame(
            [], f"{group} {group_type}, term string, n bigint, estimate double, std_error double, "
                "p_value double, r_squared double"
        )
    final = fits.where("is_final").select(
        group, "n", "r_squared", F.explode(F.arrays_zip(*[F.col(c) for c in _COEF_ARRAYS])).alias("c")
    )
    return final.select(
        group, F.col("c.terms").alias("term"), "n", F.col("c.estimate").alias("estimate"),
        F.col("c.std_error").alias("std_error"), F.col("c.p_value").alias("p_value"), "r_squared",
    )
