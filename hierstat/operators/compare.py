"""Questions that compare models or groups: within persons, between groups of applicants, between units, between blocks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.functions.ols import find_aliased, fit_steps
from hierstat.plans.models import ModelSet
from hierstat.plans.moments import grouped_moments, solve
from hierstat.plans.specs import MIN_ROWS, Spec
from hierstat.session import work_dir

WITHIN = (
    "term string, n bigint, n_persons bigint, estimate double, std_error double, p_value double, r2_within double, pooled_estimate double"
)


def _spec(ms: ModelSet, spec_id: int) -> Spec | None:
    return next((s for s in ms.fitted if s.spec_id == spec_id), None)


def absorbed_products(rows: DataFrame, group: str, cols: Sequence[str]) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """Products of ``cols`` within and between groups of at least two rows.

    Gives the rows, the groups, the column means, and the products of deviations from each group's own means and of the
    groups' means from those of all rows. A factor of any number of levels is taken out of a model this way: the levels stay
    in a distributed table of their means and products, and only columns times columns numbers reach the driver.
    """
    work_dir(rows.sparkSession)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    groups = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in cols]).alias("means"),
        F.array(*[F.covar_pop(cols[i], cols[j]) for i, j in pairs]).alias("covs"),
    ).where("n > 1").checkpoint()
    size = F.col("n").cast("double")
    n, count, *sums = groups.agg(F.sum("n"), F.count(F.lit(1)), *[F.sum(size * F.get("means", F.lit(i))) for i in range(len(cols))]).first()
    if not n:
        return 0, 0, np.zeros(len(cols)), *np.zeros((2, len(cols), len(cols)))
    means = np.array(sums) / n
    apart = [F.get("means", F.lit(i)) - F.lit(float(m)) for i, m in enumerate(means)]
    totals = groups.agg(*[F.sum(size * F.get("covs", F.lit(k))) for k in range(len(pairs))], *[F.sum(size * apart[i] * apart[j]) for i, j in pairs]).first()
    products = np.zeros((2, len(cols), len(cols)))
    for part in (0, 1):
        for (i, j), value in zip(pairs, totals[part * len(pairs):]):
            products[part, i, j] = products[part, j, i] = value
    within, between = products
    # A column that is constant in every group leaves rounding errors only.
    constant = np.diag(within) <= 1e-20 * (np.diag(within + between) + n * means**2)
    within[constant], within[:, constant] = 0.0, 0.0
    return n, count, means, within, between


def within_person_fit(ms: ModelSet, spec_id: int, person: str) -> DataFrame:
    """The final model's slopes when every person has an intercept of their own, beside those with a common one.

    Only persons with two or more complete rows count. Terms that persons' intercepts and earlier terms explain are null.
    """
    spec = _spec(ms, spec_id)
    if spec is None:
        return ms.spark.createDataFrame([], WITHIN)
    terms = spec.terms
    rows = ms.sample(spec, keep=(person,)).where(F.col(person).isNotNull())
    n, persons, means, within, between = absorbed_products(rows, person, [*[f"t{i}" for i in range(len(terms))], "y"])
    if not n:
        return ms.spark.createDataFrame([], WITHIN)
    # Each person's intercept costs a degree of freedom; one of them is counted by the fit itself.
    fit = fit_steps(n - persons + 1, np.zeros(len(means)), within, [len(terms)]).final
    pooled = fit_steps(n, means, within + between, [len(terms)]).final
    found = [(t, n, persons, fit.coef[j], fit.se[j], fit.p_value[j], fit.r2, pooled.coef[j]) for j, t in enumerate(terms, start=1)]
    return ms.spark.createDataFrame(found, WITHIN)


DIFFERENCES = (
    "group_variable string, step int, n bigint, n_group bigint, r_squared double, delta_r2 double, f_change double, p_change double, gap double"
)


def differential_prediction(ms: ModelSet, spec_id: int, groups: Sequence[str]) -> DataFrame:
    """Whether a model predicts alike for both groups of each 0/1 column.

    Step 1 is the final model, step 2 adds the group, step 3 its products with all terms. ``gap`` is the mean residual of
    group 1 less that of group 0 under step 1. All groups are fitted from one scan.
    """
    spec = _spec(ms, spec_id)
    if spec is None:
        return ms.spark.createDataFrame([], DIFFERENCES)
    k, means = len(spec.terms), ms.final_models[spec_id].means
    each = F.explode(F.array(*[F.struct(F.lit(g).alias("name"), F.col(g).cast("double").alias("code")) for g in groups]))
    rows = ms.sample(spec, keep=tuple(groups)).withColumn("group", each).where("group.code is not null")
    centered = [F.col(f"t{j}") - F.lit(float(means[j])) for j in range(k)]  # products then span the same, with less rounding
    rows = rows.select(
        F.col("group.name").alias("group_variable"), *[c.alias(f"z{j}") for j, c in enumerate(centered)], F.col("group.code").alias("g"),
        *[(F.col("group.code") * c).alias(f"gz{j}") for j, c in enumerate(centered)], "y",
    )
    layout = [F.lit([*spec.terms, "group", *[f"group:{t}" for t in spec.terms]]).alias("terms"), F.lit([k, k + 1, 2 * k + 1]).alias("step_sizes")]
    moments = grouped_moments(rows, "group_variable", rows.columns[1:]).where(F.col("n") >= MIN_ROWS)
    fits = solve(moments.select("*", *layout, F.lit(["model", "group", "interaction"]).alias("block_names")), ["group_variable"]).collect()
    last = {r.group_variable: r for r in fits if r.is_final}
    found = []
    for r in fits:
        final = last[r.group_variable]
        cross, n_group = np.array(final.cross).reshape(2 * k + 2, -1), round(final.means[k] * r.n)
        gap = None
        if r.step == 1 and 0 < n_group < r.n:
            slopes = np.array([b or 0.0 for b in r.estimate[1:]])
            gap = float(cross[-1, k] - slopes @ cross[:k, k]) * r.n / (n_group * (r.n - n_group))
        found.append((r.group_variable, r.step, r.n, n_group, r.r_squared, r.delta_r2, r.f_change, r.p_change, gap))
    return ms.spark.createDataFrame(found, DIFFERENCES)


BENCHMARK = "unit_id bigint, unit_name string, n_units bigint, n bigint, observed double, expected double, gap double, gap_se double"


def units_above(units: DataFrame) -> DataFrame:
    """Pairs ``unit_id, above`` of each unit with itself and all units that its parents lead to, in a tree of any depth.

    Every round doubles the levels that are followed. Circles end when they add nothing new.
    """
    work_dir(units.sparkSession)
    known = units.where("parent_unit_id is not null").select("unit_id", F.col("parent_unit_id").alias("above")).distinct().checkpoint()
    before = -1
    while (size := known.count()) != before:
        before = size
        further = known.join(known.select(F.col("unit_id").alias("above"), F.col("above").alias("next")), "above")
        known = known.unionByName(further.select("unit_id", F.col("next").alias("above"))).distinct().checkpoint()
    return known.where("unit_id != above")


def unit_benchmark(ms: ModelSet, spec_id: int, units: DataFrame) -> DataFrame:
    """Observed outcome of each unit, with all units below it, against what the final model expects of its rows."""
    spec = _spec(ms, spec_id)
    if spec is None:
        return ms.spark.createDataFrame([], BENCHMARK)
    rows = ms.residuals(spec, keep=("unit_id",))
    sums = [F.sum(c).alias(c) for c in ("y", "fitted", "residual")]
    own = rows.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"), *sums, F.sum(F.col("residual") ** 2).alias("squares")).checkpoint()
    named = units.select("unit_id", "unit_name")
    listed = named.select("unit_id").unionByName(own.select("unit_id")).distinct().withColumnRenamed("unit_id", "above")
    above = units_above(units).join(listed, "above")
    placed = own.join(above, "unit_id").drop("unit_id").withColumnRenamed("above", "unit_id").unionByName(own)
    total = placed.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_units"), *[F.sum(c).alias(c) for c in own.columns[1:]])
    n = F.col("n")
    variance = F.greatest((F.col("squares") - F.col("residual") ** 2 / n) / F.nullif(n - 1, F.lit(0)), F.lit(0.0))
    return total.join(named, "unit_id", "left").select(
        "unit_id", "unit_name", "n_units", "n", (F.col("y") / n).alias("observed"), (F.col("fitted") / n).alias("expected"),
        F.round((F.col("y") - F.col("fitted")) / n, 10).alias("gap"), F.when(n > 1, F.sqrt(variance / n)).alias("gap_se"),
    )


IMPORTANCE = "spec_id bigint, step int, block_name string, alone double, last double, as_entered double, average double, share double"


def explained(cross: np.ndarray, terms: Sequence[int]) -> float:
    """R squared of the outcome, the last column of ``cross``, on the given terms."""
    chosen = [*terms, len(cross) - 1]
    part = cross[np.ix_(chosen, chosen)]
    kept = [j for j, aliased in enumerate(find_aliased(part, len(terms))) if not aliased]
    if not kept or not part[-1, -1] > 0:
        return 0.0
    scale = 1.0 / np.sqrt(np.diag(part)[kept])
    sides = part[kept, -1] * scale
    return float(sides @ np.linalg.solve(part[np.ix_(kept, kept)] * np.outer(scale, scale), sides)) / float(part[-1, -1])


def block_importance(ms: ModelSet) -> DataFrame:
    """How much each step of each valid spec explains alone, last, as entered, and on average over all orders of entry.

    Everything follows from the products that the fits already hold. The average needs every set of steps, so the work
    doubles with each further step; it does not depend on the number of rows.
    """
    found = []
    for spec in ms.fitted:
        cross, ends = ms.final_models[spec.spec_id].cross, [0, *spec.step_sizes]
        places, m = [range(a, b) for a, b in zip(ends, ends[1:])], len(spec.steps)
        value = {s: explained(cross, [j for i in s for j in places[i]]) for size in range(m + 1) for s in combinations(range(m), size)}
        whole = value[tuple(range(m))]
        for i, step in enumerate(spec.steps):
            others = [s for s in value if i not in s]
            gains = [(value[tuple(sorted((*s, i)))] - value[s]) / (m * comb(m - 1, len(s))) for s in others]
            entered = value[tuple(range(i + 1))] - value[tuple(range(i))]
            average = sum(gains)
            last = whole - value[tuple(j for j in range(m) if j != i)]
            found.append((spec.spec_id, step.step, step.name, value[i,], last, entered, average, average / whole if whole > 0 else None))
    return ms.spark.createDataFrame(found, IMPORTANCE)
