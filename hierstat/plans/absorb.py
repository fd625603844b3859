"""Fits of models with a factor of very many levels.

A factor with a million levels would need a million equations. Instead Spark reduces the sample to one row for each level:
its size, the means of the other terms and the products of deviations from them. The levels are then taken out of the
equations, which leaves as many as there are other terms, and their estimates follow from the level means.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hierstat.functions.ols import BlockFit, find_aliased, fit_steps_absorbing
from hierstat.plans.moments import STEP_FIELDS, step_rows
from hierstat.plans.rows import DIAGNOSTICS, diagnostic_columns, measures
from hierstat.plans.specs import Spec, complete_condition, level_label


def _level_sums(df: DataFrame, spec: Spec, terms: dict[str, object]) -> DataFrame:
    """One row for each level of the spec's absorbed factor: its rows, and the means and covariances of the columns ``terms``."""
    level, num = level_label(df, spec.absorbed)
    rows = df.where(complete_condition(spec.model_columns)).select(level.alias("level"), num.alias("num"), *[c.alias(name) for name, c in terms.items()])
    cols = list(terms)
    pairs = [F.covar_pop(cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))]
    sums = rows.groupBy("level", "num").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in cols]).alias("means"), F.array(*pairs).alias("covs"))
    return sums.select(F.lit(spec.spec_id).cast("long").alias("spec_id"), "*")


def _effect_sizes(fit: BlockFit, within: np.ndarray, spec: Spec, n_levels: int, before: int) -> dict[str, list]:
    """Scales of the final terms for standardized coefficients, and the variance inflation of each predictor."""
    final, total, n = fit.final, fit.cross, fit.n
    spread = np.sqrt(np.diag(total) / max(n - 1, 1))
    sources = spec.term_sources()
    others = [1.0 if p in spec.factors else float(s) for (_, p, _), s in zip(sources, spread)]
    terms = [*others[:before], *[1.0] * (n_levels - 1), *others[before:]]
    scales = [s / spread[-1] if spread[-1] > 0 else None for s in terms]

    places = [*range(1, before + 1), *range(before + n_levels, len(final.coef))]  # of the other terms among all
    alive = [j for j, at in enumerate(places) if final.coef[at] is not None]
    core = [j for j in alive if within[j, j] > 0]

    def log_det(matrix: np.ndarray, chosen: list[int]) -> float:
        return float(np.linalg.slogdet(matrix[np.ix_(chosen, chosen)])[1]) if chosen else 0.0

    found = []
    for predictor in spec.predictors:
        own = [j for j, (_, p, _) in enumerate(sources) if p == predictor]
        value, df = None, len(own)
        if predictor == spec.absorbed:
            df = n_levels - 1
            if None not in final.coef[before + 1 : before + n_levels]:
                value = float(np.exp(log_det(total, alive) - log_det(within, alive)))
        elif df == 1 and own[0] in alive and final.sse > 0 and final.df2 > 0:
            value = float(total[own[0], own[0]] * final.se[places[own[0]]] ** 2 / (final.sse / final.df2))
        elif own and all(j in core for j in own):
            value = float(np.exp(log_det(total, own) + log_det(within, [j for j in core if j not in own]) - log_det(within, core)))
        found.append(dict(predictor=predictor, df=df, gvif=value if value is not None and np.isfinite(value) else None))
    return dict(scales=scales, gvif=found)


def _solver(specs: dict[int, Spec]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(levels: pd.DataFrame) -> pd.DataFrame:
        spec = specs[int(levels["spec_id"].iloc[0])]
        levels = levels.assign(_text=levels["num"].isna(), _num=levels["num"].fillna(0.0)).sort_values(["_text", "_num", "level"], ascending=[False, True, True])
        sizes, means = levels["n"].to_numpy(float), np.vstack(levels["means"])
        k = means.shape[1]
        within = np.zeros((k, k))
        within[np.triu_indices(k)] = sizes @ np.vstack(levels["covs"])
        within += np.triu(within, 1).T
        constant = np.diag(within) <= 1e-20 * (sizes @ means**2)  # rounding errors of columns that are constant within levels
        within[constant], within[:, constant] = 0.0, 0.0

        before, steps, count = None, [], 0
        for step in spec.steps:
            for predictor in step.predictors:
                if predictor == spec.absorbed:
                    before = count
                count += len(spec.terms_of(predictor))
            steps.append((count, before is not None))
        fit = fit_steps_absorbing(sizes, means, within, before, steps)
        names = [f"{spec.absorbed}{level}" for level in levels["level"].iloc[1:]]
        rows = step_rows(fit, [*spec.terms[:before], *names, *spec.terms[before:]], [s.name for s in spec.steps])
        rows[-1] |= _effect_sizes(fit, within, spec, len(sizes), before)
        return pd.DataFrame([dict(spec_id=spec.spec_id) | row for row in rows], columns=["spec_id", *[name for name, _ in STEP_FIELDS]])

    return run


def absorbed_fits(df: DataFrame, specs: list[Spec], terms_of: Callable[[Spec], dict[str, object]]) -> DataFrame:
    """One row per spec and step, as ``moments.solve`` gives, for specs that have an absorbed factor.

    ``terms_of`` names a spec's other terms and, last, its outcome. A task solves one model; it holds that model's levels, as
    its result does.
    """
    sums = reduce(DataFrame.unionByName, [_level_sums(df, s, terms_of(s)) for s in specs])
    schema = T.StructType([T.StructField("spec_id", T.LongType()), *[T.StructField(name, kind) for name, kind in STEP_FIELDS]])
    return sums.groupBy("spec_id").applyInPandas(_solver({s.spec_id: s for s in specs}), schema)


@dataclass
class WithinModel:
    """What ``rows.measures`` needs of a model whose terms and outcome are given less the means of their level."""

    n: int
    p: int
    sse: float
    coef: list[float]
    means: np.ndarray
    inv: np.ndarray

    @property
    def kept(self) -> list[int]:
        return [*range(len(self.means))]

    @property
    def s2(self) -> float:
        return self.sse / (self.n - self.p) if self.n > self.p else np.nan


def absorbed_diagnostics(df: DataFrame, spec: Spec, terms: dict[str, object], keys: tuple[str, str], n: int, p: int, sse: float) -> DataFrame:
    """``rows.DIAGNOSTICS`` of a model with an absorbed factor; ``values`` holds the residual alone.

    ``keys`` are the source's row id and time. Every row meets the means of its level by a join, whose skewed levels Spark
    splits, so no task needs the table of all levels.
    """
    sums = _level_sums(df, spec, terms).checkpoint()
    k = len(terms)
    totals = sums.agg(*[F.sum(F.col("n") * F.get("covs", F.lit(i))) for i in range(k * (k + 1) // 2)], *[F.sum(F.col("n") * F.get("means", F.lit(i)) ** 2) for i in range(k)]).first()
    within = np.zeros((k, k))
    within[np.triu_indices(k)] = totals[: -k]
    within += np.triu(within, 1).T
    constant = np.diag(within) <= 1e-20 * np.array(totals[-k:])
    within[constant], within[:, constant] = 0.0, 0.0
    core = [j for j, aliased in enumerate(find_aliased(within, k - 1)) if not aliased]
    inverse = np.linalg.inv(within[np.ix_(core, core)]) if core else np.zeros((0, 0))
    model = WithinModel(n, p, sse, [0.0, *(inverse @ within[core, -1])], np.zeros(len(core)), inverse)
    schema = T.StructType.fromDDL(DIAGNOSTICS)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row_id, order_ts, size, means, *columns = batch.columns
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype("float64") for c in columns])
            center = means.flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
            m = measures(model, (x - center)[:, core], (x - center)[:, -1], 1.0 / size.to_numpy())
            m["fitted"] = m["fitted"] + center[:, -1]
            found = [pa.array(np.full(len(x), spec.spec_id)), row_id, order_ts, *diagnostic_columns(x[:, -1], m, m["residual"][:, None])]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(found, arrow)], schema=arrow)

    level, _ = level_label(df, spec.absorbed)
    rows = df.where(complete_condition(spec.model_columns)).select(
        level.alias("level"), F.col(keys[0]).cast("long").alias("row_id"), F.col(keys[1]).cast("timestamp_ntz").alias("order_ts"), *[c.alias(name) for name, c in terms.items()]
    )
    placed = rows.join(sums.select("level", "n", "means"), "level")
    return placed.select("row_id", "order_ts", "n", "means", *terms).mapInArrow(run, schema)
