"""Model queries: validation, samples, coefficients, block comparisons and effect sizes.

All take a ``ModelSet`` (see ``plans.models``); the heavy work, the moments
pass over each spec's sample, happens once per set. Tables with one row per
spec, step or term are projections of the checkpointed fit table, or small
frames built from the final models' O(terms^2) numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.functions.columns import stars
from hierstat.functions.frames import union_all
from hierstat.plans.models import ModelSet
from hierstat.plans.specs import complete_condition

_COEF_ARRAYS = ["terms", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high"]


def spec_validation(ms: ModelSet) -> DataFrame:
    """One row per submitted spec: status, first failed check, kept steps and sample size."""
    rows = [
        (
            s.spec_id, s.status, s.reason,
            len(s.steps), len(s.predictors),
            s.n_complete if s.reason in (None, "too_few_rows") else None,
        )
        for s in ms.specs
    ]
    return ms.spark.createDataFrame(
        rows,
        "spec_id bigint, status string, reason string, n_steps int, n_predictors int, n_complete bigint",
    )


def complete_cases(ms: ModelSet) -> DataFrame:
    """Rows before and after dropping rows missing any model variable, per valid spec."""
    parts = []
    for name, df in ms.sources.items():
        specs = [s for s in ms.valid if s.source == name]
        if specs:
            counts = df.agg(F.count(F.lit(1)).alias("original_rows"),
                            *[F.count_if(complete_condition(s.model_columns)).alias(f"n{s.spec_id}") for s in specs])
            per_spec = [F.struct(F.lit(s.spec_id).cast("bigint").alias("spec_id"), F.col(f"n{s.spec_id}").alias("final_rows"))
                        for s in specs]
            parts.append(counts.select("original_rows", F.inline(F.array(*per_spec))))
    out = union_all(ms.spark, parts, "original_rows bigint, spec_id bigint, final_rows bigint")
    return out.select(
        "spec_id", "original_rows",
        (F.col("original_rows") - F.col("final_rows")).alias("removed_rows"),
        "final_rows",
        F.try_divide(F.col("final_rows").cast("double"), F.col("original_rows")).alias("complete_case_rate"),
    )


def missing_summary(ms: ModelSet) -> DataFrame:
    """Missing values of each valid spec's outcome and kept predictors over its whole source."""
    parts = []
    for name, df in ms.sources.items():
        wanted = [(s.spec_id, v) for s in ms.valid if s.source == name for v in s.model_columns]
        if wanted:
            place = {v: f"m{i}" for i, v in enumerate(dict.fromkeys(v for _, v in wanted))}
            counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(v).isNull()).alias(m) for v, m in place.items()])
            cells = [F.struct(F.lit(k).cast("bigint").alias("spec_id"), F.lit(v).alias("variable"), F.col(place[v]).alias("n_missing"))
                     for k, v in wanted]
            parts.append(counts.select("_rows", F.inline(F.array(*cells))))
    return union_all(ms.spark, parts, "_rows bigint, spec_id bigint, variable string, n_missing bigint").select(
        "spec_id", "variable", "n_missing",
        F.try_divide(100.0 * F.col("n_missing"), F.col("_rows")).alias("pct_missing"),
    )


def encode_factors(ms: ModelSet) -> DataFrame:
    """Treatment coding of each valid spec's factors: levels, baseline and 0/1 terms."""
    key = F.struct("num", "level")
    first = ms.levels.groupBy("spec_id", "variable").agg(F.min(key).alias("_first"))
    # One row per spec and factor.
    coded = ms.levels.join(F.broadcast(first), ["spec_id", "variable"]).withColumn("is_baseline", key.eqNullSafe(F.col("_first")))
    return coded.select(
        "spec_id", "variable", "level", "is_baseline",
        F.when(~F.col("is_baseline"), F.concat("variable", "level")).alias("term"), "n",
    )


def standardize(ms: ModelSet) -> DataFrame:
    """Z-scores of the outcome and numeric predictors over each valid spec's sample."""
    parts = []
    for s in ms.fitted:
        fm = ms.final_models[s.spec_id]
        k = len(s.terms)
        n = fm.n
        variables = [(s.outcome, "y", k)]
        for j, (term, pred, level) in enumerate(s.term_sources()):
            if level is None and pred not in s.factors:
                variables.append((term, f"t{j}", j))
        structs = []
        for name, col, idx in variables:
            var = fm.cross[idx, idx] / (n - 1) if n > 1 else 0.0
            sd = math.sqrt(var) if var > 0 else 0.0
            z = (F.col(col) - F.lit(float(fm.means[idx]))) / F.lit(sd) if sd > 0 else F.lit(None).cast("double")
            structs.append(F.struct(F.lit(name).alias("variable"), z.alias("z")))
        parts.append(ms.sample(s).select("spec_id", "row_id", F.inline(F.array(*structs))))
    return union_all(ms.spark, parts, "spec_id bigint, row_id bigint, variable string, z double")


def _coef_rows(fits: DataFrame) -> DataFrame:
    zipped = fits.select(
        "spec_id", "step", "block_name", "n", "p",
        F.posexplode(F.arrays_zip(*[F.col(c) for c in _COEF_ARRAYS])).alias("pos", "c"),
    )
    return zipped.select(
        "spec_id", "step", "block_name", "n", "p", "pos",
        *[F.col(f"c.{c}").alias("term" if c == "terms" else c) for c in _COEF_ARRAYS],
    )


def ols_coefficients(ms: ModelSet) -> DataFrame:
    """Final-model coefficients with standard errors, t, p, 95% intervals and stars."""
    rows = _coef_rows(ms.fits.where("is_final"))
    return rows.select(
        "spec_id", "term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high",
        stars(F.col("p_value")).alias("stars"),
    )


def ols_fit_statistics(ms: ModelSet) -> DataFrame:
    """Final-model R squared, adjusted R squared, F test, sigma, likelihood and criteria."""
    return ms.fits.where("is_final").select(
        "spec_id", "n", "r_squared", "adj_r_squared", "f_statistic",
        (F.col("p") - 1).cast("int").alias("df1"),
        (F.col("n") - F.col("p")).cast("long").alias("df2"),
        "f_p_value", "sigma", "log_lik", "aic", "bic", F.col("sse").alias("deviance"),
    )


def hierarchical_models(ms: ModelSet) -> DataFrame:
    """Coefficients of every cumulative step, all on the spec's one sample."""
    return _coef_rows(ms.fits).select(
        "spec_id", "step", "block_name", "term", "estimate", "std_error", "t_value", "p_value"
    )


def _change_columns():
    return [
        "step", "block_name", "n", "r_squared", "adj_r_squared", "delta_r2",
        F.col("p").cast("int").alias("df_model"), "df_change",
        (F.col("n") - F.col("p")).cast("long").alias("df_residual"),
        "f_change", "p_change", "stars", "significant", "cohens_f2",
    ]


def hierarchical_change(ms: ModelSet) -> DataFrame:
    """R squared, its change, F-change with p and Cohen's f squared per step."""
    return ms.fits.select("spec_id", *_change_columns())


def change_table(fits: DataFrame, key: list[str]) -> DataFrame:
    return fits.select(*key, *_change_columns())


def nested_anova(ms: ModelSet) -> DataFrame:
    """All steps compared, each F against the final model's residual mean square."""
    return ms.fits.select(
        "spec_id", "step", (F.col("n") - F.col("p")).cast("long").alias("res_df"),
        F.col("sse").alias("rss"), F.col("anova_df").alias("df"), F.col("anova_sum_sq").alias("sum_sq"),
        F.col("anova_f").alias("f"), F.col("anova_p").alias("p_value"),
    )


def regression_run_steps(ms: ModelSet) -> DataFrame:
    return ms.fits.select("spec_id", "step", "block_name", "n", "r_squared", "delta_r2", "f_change", "p_change")


# -- effect sizes --------------------------------------------------------------


def _scales(ms: ModelSet) -> DataFrame:
    """Per final term: sd_x / sd_y, with factor terms unscaled (sd_x = 1)."""
    rows = []
    for s in ms.fitted:
        fm = ms.final_models[s.spec_id]
        n, k = fm.n, len(fm.terms)
        sd_y = math.sqrt(fm.cross[k, k] / (n - 1)) if n > 1 else math.nan
        for j, (term, pred, level) in enumerate(s.term_sources()):
            if pred in s.factors:
                sd_x = 1.0
            else:
                sd_x = math.sqrt(fm.cross[j, j] / (n - 1)) if n > 1 else math.nan
            factor = sd_x / sd_y if sd_y > 0 else None
            rows.append((s.spec_id, term, factor))
    dense = ms.spark.createDataFrame(rows, "spec_id bigint, term string, scale double")
    absorbed = ms.fits.where("scales is not null").select("spec_id", F.explode(F.arrays_zip(F.slice("terms", 2, F.size("scales")).alias("term"), "scales")).alias("c"))
    return dense.unionByName(absorbed.select("spec_id", "c.term", F.col("c.scales").alias("scale")))


def _final_terms(ms: ModelSet) -> DataFrame:
    rows = _coef_rows(ms.fits.where("is_final")).where(F.col("term") != "(Intercept)")
    return rows.withColumn("df_res", (F.col("n") - F.col("p")).cast("double"))


def standardized_coefficients(ms: ModelSet) -> DataFrame:
    """Beta weights with standard errors and intervals on the same scale."""
    rows = _final_terms(ms).where(F.col("estimate").isNotNull())
    scaled = rows.join(_scales(ms), ["spec_id", "term"], "left")
    f = F.col("scale")
    return scaled.select(
        "spec_id", "term", (F.col("estimate") * f).alias("beta"), (F.col("std_error") * f).alias("beta_se"),
        (F.col("ci_low") * f).alias("beta_ci_low"), (F.col("ci_high") * f).alias("beta_ci_high"),
    )


def _partial_expr():
    t = F.col("t_value")
    return t / F.sqrt(t * t + F.col("df_res"))


def partial_correlations(ms: ModelSet) -> DataFrame:
    """t / sqrt(t^2 + df) per non-aliased final term."""
    rows = _final_terms(ms).where(F.col("estimate").isNotNull())
    return rows.select("spec_id", "term", _partial_expr().alias("partial_r"))


def _with_r2(ms: ModelSet, rows: DataFrame) -> DataFrame:
    r2 = ms.fits.where("is_final").select("spec_id", F.col("r_squared").alias("_r2"))
    return rows.join(F.broadcast(r2), "spec_id", "left")


def _sr2_expr():
    t = F.col("t_value")
    return t * t * (1.0 - F.col("_r2")) / F.col("df_res")


def semipartial_correlations(ms: ModelSet) -> DataFrame:
    """Unique explained variance t^2 (1 - R^2) / df and its signed root, per final term."""
    rows = _with_r2(ms, _final_terms(ms).where(F.col("estimate").isNotNull()))
    sr2 = _sr2_expr()
    return rows.select(
        "spec_id", "term", sr2.alias("sr_squared"),
        (F.signum("estimate") * F.sqrt(F.greatest(sr2, F.lit(0.0)))).alias("semi_partial_r"),
    )


def coefficient_table(ms: ModelSet) -> DataFrame:
    """Raw and standardized coefficients, partial and semipartial correlations, stars and forest rank."""
    rows = _with_r2(ms, _final_terms(ms)).join(_scales(ms), ["spec_id", "term"], "left")
    alive = F.col("estimate").isNotNull()
    sr2 = _sr2_expr()
    from pyspark.sql import Window

    # One spec's terms per window partition: a few dozen rows.
    rank_w = Window.partitionBy("spec_id", alive.alias("_alive")).orderBy("estimate", "term")
    out = rows.select(
        "spec_id", "term", F.col("estimate").alias("b"), F.col("std_error").alias("se"),
        F.col("t_value").alias("t"), F.col("p_value").alias("p"), "ci_low", "ci_high",
        F.when(alive, F.col("estimate") * F.col("scale")).alias("beta"),
        F.when(alive, _partial_expr()).alias("partial_r"),
        F.when(alive, F.signum("estimate") * F.sqrt(F.greatest(sr2, F.lit(0.0)))).alias("semi_partial_r"),
        F.when(alive, sr2).alias("sr_squared"),
        stars(F.col("p_value")).alias("sig"),
        F.when(alive, F.col("p_value") < 0.05).otherwise(F.lit(False)).alias("significant"),
        F.when(alive, F.row_number().over(rank_w)).cast("int").alias("forest_rank"),
    )
    return out


def vif(ms: ModelSet) -> DataFrame:
    """Generalized variance inflation per kept predictor of final models with two or more predictors."""
    rows = []
    for s in ms.fitted:
        if len(s.predictors) < 2:
            continue
        fm = ms.final_models[s.spec_id]
        k = len(fm.terms)
        sources = s.term_sources()
        kept = fm.kept
        sx = fm.cross[:k, :k]
        if kept:
            d = 1.0 / np.sqrt(np.diag(sx)[kept])
            corr_all = sx[np.ix_(kept, kept)] * d[:, None] * d[None, :]
            det_all = float(np.linalg.det(corr_all))
        for pred in s.predictors:
            idx = [j for j, (_, p, _) in enumerate(sources) if p == pred]
            df = len(idx)
            if any(j not in kept for j in idx) or not kept:
                rows.append((s.spec_id, pred, df, None))
                continue
            pos = [kept.index(j) for j in idx]
            rest = [i for i in range(len(kept)) if i not in pos]
            det11 = float(np.linalg.det(corr_all[np.ix_(pos, pos)]))
            det22 = float(np.linalg.det(corr_all[np.ix_(rest, rest)])) if rest else 1.0
            gvif = det11 * det22 / det_all if det_all > 0 else None
            if gvif is None or not math.isfinite(gvif):
                rows.append((s.spec_id, pred, df, None))
                continue
            rows.append((s.spec_id, pred, df, gvif))
    dense = ms.spark.createDataFrame(rows, "spec_id bigint, predictor string, df int, gvif double")
    found = dense.unionByName(ms.fits.where("size(gvif) > 1").select("spec_id", F.inline("gvif")))
    gvif = F.col("gvif")
    severity = F.when(gvif < 5, "Low").when(gvif < 10, "Moderate").when(gvif.isNotNull(), "High")
    return found.select("*", F.pow(gvif, 1.0 / (2 * F.col("df"))).alias("gvif_adj"), severity.alias("severity"))

