"""Factors of thousands of levels, against a dense fit with a column for every level."""

import numpy as np
import pandas as pd
import pytest

from hierstat.functions.ols import fit_steps, fit_steps_absorbing
from hierstat.operators import model
from hierstat.operators.custom import fit_blocks
from hierstat.plans import specs

SPEC = "spec_id long, spec_name string, source_table string, outcome string, block_no int, block_name string, position int, predictor string, as_factor boolean"


@pytest.mark.parametrize("first", [("a", "b"), ("a", "site"), ("site", "a"), ("a", "a + site"), ("a", "2a")])
def test_absorbed_fit_matches_a_dense_one(first):
    """With terms before the factor that are constant within its levels, or repeat each other, and the same after it."""
    rng = np.random.default_rng(1)
    level = np.concatenate([np.arange(40), rng.integers(0, 40, 800)])
    a, b, site = rng.normal(size=840), rng.normal(size=840), rng.normal(size=40)[level]
    columns = {"a": a, "b": b, "site": site, "a + site": a + site, "2a": 2 * a}
    before, after = [columns[c] for c in first], [rng.normal(size=840), site]
    y = a - b + site + 0.01 * level + rng.normal(size=840)
    whole = np.column_stack([*before, *(level[:, None] == np.arange(1, 40)).T.astype(float), *after, y])
    centered = whole - whole.mean(0)
    dense = fit_steps(840, whole.mean(0), centered.T @ centered, [1, 2, 42, 43]).steps
    few, sizes = np.column_stack([*before, *after, y]), np.bincount(level).astype(float)
    means = pd.DataFrame(few).groupby(level).mean().to_numpy()
    apart = few - means[level]
    apart[:, np.abs(apart).max(0) < 1e-12] = 0.0
    absorbed = fit_steps_absorbing(sizes, means, apart.T @ apart, 2, [(1, False), (2, False), (3, True), (4, True)]).steps
    for x, z in zip(dense, absorbed):
        assert (x.p, x.n_terms, x.sse) == (z.p, z.n_terms, pytest.approx(z.sse))
        for name in ("coef", "se", "p_value"):
            left, right = (pd.Series(getattr(s, name), dtype=float) for s in (x, z))
            pd.testing.assert_series_equal(left, right, rtol=1e-6, atol=1e-9)


@pytest.fixture(scope="module")
def wide(spark):
    """A factor of 5,000 levels, two rows each at least, and a number that differs between them."""
    rng = np.random.default_rng(2)
    unit = np.concatenate([np.arange(5000), np.arange(5000), rng.integers(0, 5000, 2000)])
    x = rng.normal(size=12000) + unit % 7
    rows = pd.DataFrame({"id": range(12000), "unit": [f"u{k:04}" for k in unit], "x": x, "y": 2 * x + unit % 11 + rng.normal(size=12000)})
    return rows, spark.createDataFrame(rows)


def test_five_thousand_levels_equal_a_dense_fit(wide):
    rows, df = wide
    fit = {r.term: r for r in fit_blocks(df, "y", [("number", ["x"]), ("unit", ["unit"])]).where("step = 2").collect()}
    deviations = rows[["x", "y"]] - rows.groupby("unit")[["x", "y"]].transform("mean")
    slope = deviations.x @ deviations.y / (deviations.x @ deviations.x)  # what a fit with 5,000 dummies gives
    free = len(rows) - 5001
    error = np.sqrt(((deviations.y - slope * deviations.x) ** 2).sum() / free / (deviations.x @ deviations.x))
    effects = rows.groupby("unit").y.mean() - slope * rows.groupby("unit").x.mean()
    assert len(fit) == 5001 and (fit["x"].estimate, fit["x"].std_error) == pytest.approx((slope, error))
    assert fit["(Intercept)"].estimate == pytest.approx(effects["u0000"])
    assert fit["unitu4999"].estimate == pytest.approx(effects["u4999"] - effects["u0000"])
