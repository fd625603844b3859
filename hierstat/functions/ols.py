"""Least squares from moments.

A model with intercept is determined by the sample size ``n``, the means and
the centered cross-product matrix of its columns. Those are what the
distributed aggregation returns (see ``plans.moments``); this module turns
them into coefficients, standard errors and fit statistics for every step
of a block-wise model. The arrays are small (terms x terms), so NumPy on a
single core is the right tool here.

Terms are checked for aliasing in their given order: a term whose residual
sum of squares, after the intercept and the earlier kept terms, is
essentially zero relative to its own centered sum of squares is an exact
linear combination and gets null values, as in a pivoting QR solver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from hierstat.functions import distributions as dist

ALIAS_TOL = 1e-10


@dataclass
class StepFit:
    step: int
    n_terms: int
    kept: list[int]
    p: int
    sse: float
    coef: list[float | None]
    se: list[float | None]
    t: list[float | None]
    p_value: list[float | None]
    ci_low: list[float | None]
    ci_high: list[float | None]
    r2: float | None
    adj_r2: float | None
    f: float | None
    f_p: float | None
    df2: int
    sigma: float | None
    log_lik: float | None
    aic: float | None
    bic: float | None
    inv: np.ndarray = field(repr=False, default=None)


@dataclass
class BlockFit:
    n: int
    mean: np.ndarray
    cross: np.ndarray
    sst: float
    aliased: list[bool]
    steps: list[StepFit]

    @property
    def final(self) -> StepFit:
        return self.steps[-1]


def _num(x: float) -> float | None:
    if x is None or not math.isfinite(x):
        return None
    return float(x)


def find_aliased(cross: np.ndarray, k: int) -> list[bool]:
    """Sequentially flag terms that add nothing beyond the intercept and earlier terms."""
    kept: list[int] = []
    aliased = []
    for j in range(k):
        ss = cross[j, j]
        if not ss > 0:
            aliased.append(True)
            continue
        if kept:
            a = cross[np.ix_(kept, kept)]
            b = cross[kept, j]
            scale = 1.0 / np.sqrt(np.diag(a))
            try:
                sol = np.linalg.solve(a * scale[:, None] * scale[None, :], b * scale)
                resid = ss - float((b * scale) @ sol)
            except np.linalg.LinAlgError:
                resid = 0.0
        else:
            resid = ss
        if resid <= ALIAS_TOL * ss:
            aliased.append(True)
        else:
            aliased.append(False)
            kept.append(j)
    return aliased


def _step_fit(
    n: int, step: int, kept: list[int], p: int, sse: float, syy: float, estimates: list[float | None], unscaled: list[float | None],
    inv: np.ndarray | None = None,
) -> StepFit:
    """A step's statistics from its rank ``p`` and, intercept first, its estimates and their variances over that of the errors.

    Aliased terms have null in both lists.
    """
    df2 = n - p
    s2 = sse / df2 if df2 > 0 else math.nan
    q = dist.t_quantile(0.975, df2) if df2 > 0 else None
    coef, se, tv, pv, lo, hi = [], [], [], [], [], []
    for est, var in zip(estimates, unscaled):
        if est is None:
            for column in (coef, se, tv, pv, lo, hi):
                column.append(None)
            continue
        sd = math.sqrt(s2 * var) if s2 * var >= 0 else math.nan
        t = est / sd if sd > 0 else math.nan
        coef.append(_num(est))
        se.append(_num(sd))
        tv.append(_num(t))
        pv.append(dist.t_two_sided_p(_num(t), df2) if _num(t) is not None else None)
        lo.append(_num(est - q * sd) if q is not None else None)
        hi.append(_num(est + q * sd) if q is not None else None)
    r2 = 1.0 - sse / syy if syy > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / df2 if r2 is not None and df2 > 0 else None
    if r2 is not None and p > 1 and df2 > 0:
        f = (r2 / (p - 1)) / ((1.0 - r2) / df2) if r2 < 1 else math.inf
        f_p = dist.f_upper_p(f, p - 1, df2)
    else:
        f, f_p = None, None
    if sse > 0:
        ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0)
        aic = -2 * ll + 2 * (p + 1)
        bic = -2 * ll + math.log(n) * (p + 1)
    else:
        ll = aic = bic = None
    return StepFit(
        step=step, n_terms=len(estimates) - 1, kept=kept, p=p, sse=sse, coef=coef, se=se, t=tv, p_value=pv, ci_low=lo, ci_high=hi,
        r2=_num(r2) if r2 is not None else None, adj_r2=_num(adj) if adj is not None else None, f=_num(f) if f is not None else None,
        f_p=f_p, df2=df2, sigma=_num(math.sqrt(s2)) if df2 > 0 else None, log_lik=ll, aic=aic, bic=bic, inv=inv,
    )


def fit_steps(n: int, mean: np.ndarray, cross: np.ndarray, step_sizes: list[int]) -> BlockFit:
    """Fit every cumulative step. The outcome is the last column of ``mean`` and ``cross``.

    ``step_sizes`` gives the number of terms of each step's model (cumulative).
    """
    k = len(mean) - 1
    sxx = cross[:k, :k]
    sxy = cross[:k, k]
    syy = float(cross[k, k])
    xbar = mean[:k]
    ybar = float(mean[k])
    aliased = find_aliased(cross, k)
    steps = []
    for s, size in enumerate(step_sizes, start=1):
        kept = [j for j in range(size) if not aliased[j]]
        p = len(kept) + 1
        inv = np.zeros((k, k))
        if kept:
            a = sxx[np.ix_(kept, kept)]
            scale = 1.0 / np.sqrt(np.diag(a))
            r_inv = np.linalg.inv(a * scale[:, None] * scale[None, :])
            a_inv = r_inv * scale[:, None] * scale[None, :]
            b_kept = a_inv @ sxy[kept]
            sse = max(syy - float(b_kept @ sxy[kept]), 0.0)
            inv[np.ix_(kept, kept)] = a_inv
        else:
            b_kept = np.zeros(0)
            sse = syy
        estimates: list[float | None] = [None] * (size + 1)
        unscaled: list[float | None] = [None] * (size + 1)
        estimates[0] = ybar - float(b_kept @ xbar[kept]) if kept else ybar
        unscaled[0] = 1.0 / n + (float(xbar[kept] @ inv[np.ix_(kept, kept)] @ xbar[kept]) if kept else 0.0)
        for j, b in zip(kept, b_kept):
            estimates[j + 1], unscaled[j + 1] = float(b), float(inv[j, j])
        steps.append(_step_fit(n, s, kept, p, sse, syy, estimates, unscaled, inv))
    return BlockFit(n=n, mean=mean, cross=cross, sst=syy, aliased=aliased, steps=steps)


def change_rows(fit: BlockFit) -> list[dict]:
    """Block-wise change statistics: one dict per step."""
    rows = []
    prev_sse, prev_p, prev_r2 = fit.sst, 1, 0.0
    n = fit.n
    for st in fit.steps:
        r2 = st.r2
        delta = r2 - prev_r2 if r2 is not None and prev_r2 is not None else None
        df_change = st.p - prev_p
        df_res = n - st.p
        if df_change > 0 and df_res > 0 and st.sse > 0:
            f_change = ((prev_sse - st.sse) / df_change) / (st.sse / df_res)
            p_change = dist.f_upper_p(f_change, df_change, df_res)
        elif df_change > 0 and df_res > 0:
            f_change, p_change = math.inf, 0.0
        else:
            f_change, p_change = None, None
        f2 = delta / (1.0 - r2) if delta is not None and r2 is not None and r2 < 1 else None
        rows.append(
            dict(
                step=st.step, n=n, r_squared=r2, adj_r_squared=st.adj_r2, delta_r2=delta,
                df_model=st.p, df_change=df_change, df_residual=df_res,
                f_change=_num(f_change) if f_change is not None else None, p_change=p_change,
                stars=dist.stars(p_change), significant=(p_change < 0.05) if p_change is not None else None,
                cohens_f2=_num(f2) if f2 is not None else None, sse=st.sse, p=st.p,
            )
        )
        prev_sse, prev_p, prev_r2 = st.sse, st.p, r2
    return rows


def anova_rows(fit: BlockFit) -> list[dict]:
    """Nested-model comparison of all steps against the final residual mean square."""
    n = fit.n
    last = fit.final
    ms_final = last.sse / (n - last.p) if n - last.p > 0 else math.nan
    rows = []
    for i, st in enumerate(fit.steps):
        row = dict(step=st.step, res_df=n - st.p, rss=st.sse, df=None, sum_sq=None, f=None, p_value=None)
        if i > 0:
            prev = fit.steps[i - 1]
            df = st.p - prev.p
            ss = prev.sse - st.sse
            row["df"] = df
            row["sum_sq"] = ss
            if df > 0 and ms_final > 0:
                f = (ss / df) / ms_final
                row["f"] = _num(f)
                row["p_value"] = dist.f_upper_p(f, df, n - last.p)
        rows.append(row)
    return rows


def unpack_moments(n: int, means: list[float], covs: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Means and the centered cross-product matrix from sample covariances (upper triangle, row-major)."""
    m = len(means)
    cross = np.zeros((m, m))
    idx = 0
    for i in range(m):
        for j in range(i, m):
            v = covs[idx]
            v = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) * (n - 1)
            cross[i, j] = cross[j, i] = v
            idx += 1
    return np.asarray(means, dtype=float), cross


def fit_steps_absorbing(sizes: np.ndarray, means: np.ndarray, within: np.ndarray, before: int, steps: list[tuple[int, bool]]) -> BlockFit:
    """Fit every cumulative step of a model with one factor of any number of levels, without an equation for each level.

    ``sizes`` and ``means`` have a row for each level, the baseline first: its rows, and the means of the other terms and of
    the outcome, which is last. ``within`` holds the products of deviations from these means, over all levels. The factor
    enters after the first ``before`` terms; ``steps`` has for each step its number of other terms and whether it has the
    factor. Taking the factor out leaves equations in the other terms alone, from which the levels' estimates follow.

    A term that is constant within levels and comes before the factor keeps its estimate, and the last levels that it makes
    redundant have none, as when terms are checked one after the other.
    """
    n, k = int(sizes.sum()), means.shape[1] - 1
    mean = sizes @ means / n
    apart = means - mean
    total = within + (apart * sizes[:, None]).T @ apart
    syy = float(total[k, k])
    fits = []
    for number, (size, has_factor) in enumerate(steps, start=1):
        if not has_factor:
            part = [*range(size), k]
            fits.append(fit_steps(n, mean[part], total[np.ix_(part, part)], [size]).steps[0])
            fits[-1].step = number
            continue
        first = [j for j, aliased in enumerate(find_aliased(total, before)) if not aliased]
        order = [*first, *range(before, size)]
        flags = find_aliased(within[np.ix_(order, order)], len(order))
        core = [j for j, aliased in zip(order, flags) if not aliased]
        fixed = [j for j, aliased in zip(order, flags) if aliased and j < before]  # constant within levels, given the core
        inverse = np.linalg.pinv(within[np.ix_(core, core)], rcond=1e-14, hermitian=True) if core else np.zeros((0, 0))
        slopes, links = inverse @ within[core, k], inverse @ within[np.ix_(core, fixed)]
        sse = max(float(within[k, k] - slopes @ within[core, k]), 0.0)
        centers = means[:, core]
        effects = means[:, k] - centers @ slopes
        shape = np.column_stack([np.ones(len(sizes)), means[:, fixed] - centers @ links])  # what the fixed terms add to a level
        pivots = [0]
        for level in range(len(sizes) - 1, 0, -1):
            if len(pivots) == shape.shape[1]:
                break
            if np.linalg.matrix_rank(shape[[*pivots, level]]) > len(pivots):
                pivots.append(level)
        solved = np.linalg.inv(shape[pivots])
        # Every estimate is a sum over the core slopes and the levels' mean outcomes, which are independent.
        shares = solved @ effects[pivots]
        spread = solved @ centers[pivots]

        def variance(slope_part: np.ndarray, level_part: np.ndarray) -> np.ndarray:
            return np.einsum("ij,jk,ik->i", slope_part, inverse, slope_part) + level_part**2 @ (1.0 / sizes[pivots])

        found: dict[int, tuple[float, float]] = {}
        own = variance(-spread, solved)
        found |= {j: (shares[i], own[i]) for i, j in enumerate(fixed, start=1)}
        core_variance = variance(np.eye(len(core)) + links @ spread[1:], -links @ solved[1:])
        found |= {j: (b, v) for j, b, v in zip(core, slopes - links @ shares[1:], core_variance)}
        weights = shape @ solved
        level_estimates = effects - weights @ effects[pivots]
        level_variances = variance(weights @ centers[pivots] - centers, weights) + 1.0 / sizes
        redundant = {*pivots}
        levels = [(None, None) if g in redundant else (level_estimates[g], level_variances[g]) for g in range(1, len(sizes))]
        others = [found.get(j, (None, None)) for j in range(size)]
        pairs = [(shares[0], own[0]), *others[:before], *levels, *others[before:]]
        estimates, unscaled = ([None if x[i] is None else float(x[i]) for x in pairs] for i in (0, 1))
        fits.append(_step_fit(n, number, core + fixed, len(sizes) + len(core), sse, syy, estimates, unscaled))
    return BlockFit(n=n, mean=mean, cross=total, sst=syy, aliased=[], steps=fits)
