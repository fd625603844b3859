"""What the diagnostic charts draw, in a few thousand rows at any number of sample rows: point tiles and a trend with its band."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.functions import distributions as dist
from hierstat.operators.diagnostics import residual_panels
from hierstat.operators.series import trend_bins
from hierstat.plans.models import ModelSet

#: Tiles on each side of a panel, points of a trend, and the share of all points that a local fit takes in.
SIDE = 60
GRID = 80
SPAN = 0.75

_CHART = "spec_id bigint, panel string, kind string, i int, j int, n bigint, x double, y double, low double, high double"


def local_fits(at: np.ndarray, x: np.ndarray, size: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Local quadratic fits at the places ``at`` over binned points: rows of value, own weight and sum of squared weights.

    A bin holds ``size`` points near ``x`` with the mean outcome ``y``. The value is a weighted sum of all points' outcomes;
    the own weight is that of a point at the place itself.
    """
    q = max(1, math.floor(SPAN * size.sum()))
    found = []
    for place in at:
        apart = np.abs(x - place)
        order = np.argsort(apart, kind="stable")
        reach = apart[order[np.searchsorted(np.cumsum(size[order]), q)]] or apart.max() or 1.0
        t = (x - place) / reach
        near = np.abs(t) < 1
        weights = (1 - np.abs(t[near]) ** 3) ** 3
        powers = np.vander(t[near], 3, increasing=True)
        row = np.linalg.pinv((powers * (weights * size[near])[:, None]).T @ powers, hermitian=True)[0]
        each = powers @ row * weights
        found.append((each @ (size * y)[near], row[0], each**2 @ size[near]))
    return np.array(found).reshape(-1, 3)


def _trend(bins: pd.DataFrame) -> pd.DataFrame:
    """The trend of one panel with its 95% confidence band."""
    x, size, total = (bins[c].to_numpy(float) for c in ("mx", "cnt", "sy"))
    grid = np.linspace(bins["xlo"].iloc[0], bins["xhi"].iloc[0], GRID)
    value, _, squares = local_fits(grid, x, size, total / size).T
    at_points, own, _ = local_fits(x, x, size, total / size).T
    free = size.sum() - size @ own
    error = bins["syy"].sum() - 2 * total @ at_points + size @ at_points**2
    half = dist.t_quantile(0.975, free) * np.sqrt(max(error, 0.0) / free * squares) if free > 0 else np.full(GRID, np.nan)
    return pd.DataFrame({
        "spec_id": bins["spec_id"].iloc[0], "panel": bins["panel"].iloc[0], "kind": "trend", "i": np.arange(GRID), "j": 0, "n": None,
        "x": grid, "y": value, "low": value - half, "high": value + half,
    })


def diagnostic_charts(ms: ModelSet) -> DataFrame:
    """Point tiles of every residual panel, and the trend of residuals over fitted values with its confidence band.

    A panel is cut into 60 by 60 tiles over the ranges of its points; a ``tile`` row has the number of points and their mean
    place. ``trend`` rows have the local quadratic fit at 80 places, with ``i`` counting them.
    """
    points = residual_panels(ms).where("x is not null and y is not null")
    ends = points.groupBy("spec_id", "panel").agg(*[f(c).alias(f"{c}_{name}") for c in "xy" for name, f in (("low", F.min), ("high", F.max))])

    def part(c: str):
        width = F.col(f"{c}_high") - F.col(f"{c}_low")
        return F.when(width > 0, F.least(F.floor((F.col(c) - F.col(f"{c}_low")) / width * SIDE), F.lit(SIDE - 1))).otherwise(0).cast("int")

    placed = points.join(F.broadcast(ends), ["spec_id", "panel"])  # a row for each panel
    tiles = placed.groupBy("spec_id", "panel", part("x").alias("i"), part("y").alias("j")).agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"))
    no_band = [F.lit(None).cast("double").alias(c) for c in ("low", "high")]
    trends = trend_bins(ms).where("panel = 'residual_vs_fitted'").groupBy("spec_id", "panel").applyInPandas(_trend, _CHART)
    return tiles.select("spec_id", "panel", F.lit("tile").alias("kind"), "i", "j", "n", "x", "y", *no_band).unionByName(trends)
