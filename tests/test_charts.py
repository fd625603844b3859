"""Chart tiles and the confidence band of a trend, against direct computation over all points."""

import os

import numpy as np
import pytest

from hierstat import jobs
from hierstat.functions.distributions import t_quantile


def direct_band(x, y, places):
    """Local quadratic fits with every point's weight in them: values and half widths of the band."""
    q = int(0.75 * len(x))

    def weights(place):
        apart = np.abs(x - place)
        near = np.clip(1 - (apart / np.sort(apart)[q - 1]) ** 3, 0, None) ** 3
        design = np.vander(x - place, 3, increasing=True)
        return np.linalg.solve((design * near[:, None]).T @ design, (design * near[:, None]).T)[0]

    own = np.array([weights(place) for place in x])
    free = len(x) - np.trace(own)
    spread = np.sqrt(((y - own @ y) ** 2).sum() / free)
    rows = np.array([weights(place) for place in places])
    return rows @ y, t_quantile(0.975, free) * spread * np.sqrt((rows**2).sum(1))


@pytest.fixture(scope="module")
def tables(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    return jobs.diagnostic_charts(spark, small).toPandas(), jobs.residual_panels(spark, small).toPandas().dropna()


def test_tiles_hold_every_point_once(tables):
    charts, points = tables
    tiles = charts[charts.kind == "tile"]
    sizes = points.groupby(["spec_id", "panel"]).size()
    assert (tiles.groupby(["spec_id", "panel"]).n.sum() == sizes).all() and tiles.i.between(0, 59).all() and tiles.j.between(0, 59).all()
    for key, part in points.groupby(["spec_id", "panel"]):
        own = tiles[(tiles.spec_id == key[0]) & (tiles.panel == key[1])]
        assert (own.n * own.x).sum() == pytest.approx(part.x.sum()) and (own.n * own.y).sum() == pytest.approx(part.y.sum(), abs=1e-6)
        cells = [np.minimum((v - v.min()) / ((v.max() - v.min()) or 1) * 60, 59).astype(int) for v in (part.x, part.y)]
        assert len(own) == pytest.approx(len(set(zip(*cells))), abs=2)


def test_band_matches_one_over_all_points(tables):
    charts, points = tables
    sizes = points[points.panel == "residual_vs_fitted"].groupby("spec_id").size()
    for spec in sizes[sizes < 1500].index[:3]:
        part = points[(points.spec_id == spec) & (points.panel == "residual_vs_fitted")]
        trend = charts[(charts.spec_id == spec) & (charts.kind == "trend")].sort_values("i")
        value, half = direct_band(part.x.to_numpy(), part.y.to_numpy(), trend.x.to_numpy())
        assert len(trend) == 80 and np.abs(trend.y - value).max() < 0.02 * (part.y.max() - part.y.min())
        assert ((trend.high - trend.low) / 2).to_numpy() == pytest.approx(half, rel=0.05)
