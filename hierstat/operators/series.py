"""Chart series of the residual diagnostics: Q-Q points, histogram, density and loess lines.

The Q-Q series needs global ranks (``plans.order``). Histogram, density and
loess reduce the residuals to fixed-size bin tables by aggregation first,
so the per-spec curves are computed from a bounded number of rows however
large the sample is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.functions.columns import with_normal_ppf
from hierstat.plans.models import ModelSet
from hierstat.plans.order import interpolated_quantiles, positions

QQ_Z = 0.6744897502
BINS_PER_BANDWIDTH = 32
LOESS_BINS = 4096


def _quartile_lines(ms: ModelSet, by_raw: DataFrame) -> DataFrame:
    """A small row per spec: its size and the line through the quartiles of its ranked residuals."""
    places = {k: [1 + (n - 1) * p for p in (0.25, 0.75)] for k, (n, *_) in ms.sizes.items()}
    ends = sorted({(k, int(end(h))) for k, pair in places.items() for h in pair for end in (math.floor, math.ceil)})
    wanted = F.broadcast(ms.spark.createDataFrame(ends, "spec_id bigint, i bigint"))  # up to four rows per spec
    found = {(r.spec_id, r.i): r.residual for r in by_raw.join(wanted, ["spec_id", "i"]).collect()}
    rows = []
    for k, pair in places.items():
        q1, q3 = (found[k, math.floor(h)] + (h - math.floor(h)) * (found[k, math.ceil(h)] - found[k, math.floor(h)]) for h in pair)
        slope = (q3 - q1) / (2 * QQ_Z)
        rows.append((k, ms.sizes[k][0], slope, q1 + slope * QQ_Z))
    return ms.spark.createDataFrame(rows, "spec_id bigint, n bigint, line_slope double, line_intercept double")


def qq_points(ms: ModelSet) -> DataFrame:
    """Sorted standardized and raw residuals against normal quantiles, with the quartile line."""
    by_std = positions(ms.diagnostics("spec_id", "std_resid"), ["spec_id"], [F.col("std_resid").asc_nulls_last()], "i")
    by_raw = positions(ms.diagnostics("spec_id", "residual"), ["spec_id"], ["residual"], "i")
    joined = by_raw.withColumnRenamed("residual", "resid_sorted").join(
        by_std.withColumnRenamed("std_resid", "std_sorted"), ["spec_id", "i"]
    ).join(F.broadcast(_quartile_lines(ms, by_raw)), "spec_id")
    a = F.when(F.col("n") <= 10, F.lit(3.0 / 8)).otherwise(F.lit(0.5))
    joined = joined.withColumn("_prob", (F.col("i") - a) / (F.col("n") + 1 - 2 * a))
    joined = with_normal_ppf(joined, "_prob", "theoretical")
    return joined.select(
        "spec_id", F.col("i").cast("long").alias("i"), "theoretical", "std_sorted", "resid_sorted",
        "line_slope", "line_intercept",
    )


def residual_histogram(ms: ModelSet) -> DataFrame:
    """Thirty-bin density-scaled histogram of the residuals, empty bins included."""
    d = ms.diagnostics("spec_id", "residual")
    rng = d.groupBy("spec_id").agg(
        F.min("residual").alias("lo"), F.max("residual").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    w = (F.col("hi") - F.col("lo")) / 29.0
    binned = d.join(F.broadcast(rng), "spec_id").where(F.col("hi") > F.col("lo"))
    b = F.least(F.greatest(F.ceil((F.col("residual") - F.col("lo") + w / 2) / w), F.lit(1)), F.lit(30))
    counts = binned.groupBy("spec_id", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.where(F.col("hi") > F.col("lo")).select(
        "spec_id", "lo", "hi", "n", F.explode(F.sequence(F.lit(1), F.lit(30))).alias("bin")
    )
    center = F.col("lo") + (F.col("bin") - 1) * w
    full = grid.join(counts, ["spec_id", "bin"], "left").select(
        "spec_id", F.col("bin").cast("int").alias("bin"), center.alias("center"),
        (center - w / 2).alias("x_low"), (center + w / 2).alias("x_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * w)).alias("density"),
    )
    flat = rng.where(F.col("hi") <= F.col("lo")).select(
        "spec_id", F.lit(1).alias("bin"), F.col("lo").alias("center"), F.lit(None).cast("double").alias("x_low"),
        F.lit(None).cast("double").alias("x_high"), F.col("n").cast("long").alias("count"),
        F.lit(None).cast("double").alias("density"),
    )
    return full.unionByName(flat)


def _density_curve(pdf: pd.DataFrame) -> pd.DataFrame:
    spec = int(pdf["spec_id"].iloc[0])
    lo, hi, bw, n = (float(pdf[c].iloc[0]) for c in ("lo", "hi", "bw", "n"))
    centers = pdf["center"].to_numpy()
    counts = pdf["count"].to_numpy(dtype=float)
    j = np.arange(512)
    x = lo + j * (hi - lo) / 511.0
    if not bw > 0:
        dens = np.full(512, np.nan)
    else:
        kernel = [np.exp(-0.5 * ((point - centers) / bw) ** 2) @ counts for point in x]
        dens = np.array(kernel) / (math.sqrt(2 * math.pi) * n * bw)
    return pd.DataFrame({"spec_id": spec, "j": j.astype("int32"), "x": x, "bw": bw, "density": dens})


def residual_density(ms: ModelSet) -> DataFrame:
    """Gaussian kernel density of the residuals at 512 points.

    Residuals are first counted in bins of a 32nd of the bandwidth (a hash
    aggregation), and the kernel sum runs over the mean residual of each bin,
    so the error stays far below 1% of the peak at every size. The number of
    bins grows with the fifth root of the rows.
    """
    d = ms.diagnostics("spec_id", "residual")
    stats = d.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("residual").alias("sd"),
        F.min("residual").alias("lo"), F.max("residual").alias("hi"),
    )
    quart = interpolated_quantiles(d, ["spec_id"], "residual", [0.25, 0.75]).groupBy("spec_id").agg(
        (F.max(F.when(F.col("prob") == 0.75, F.col("quantile")))
         - F.max(F.when(F.col("prob") == 0.25, F.col("quantile")))).alias("iqr")
    )
    lo_hi = F.least(F.col("sd"), F.col("iqr") / 1.34)
    spread = F.when(lo_hi > 0, lo_hi).otherwise(F.col("sd"))
    consts = stats.join(quart, "spec_id").withColumn(
        "bw", 0.9 * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    width = F.col("bw") / BINS_PER_BANDWIDTH
    b = F.floor((F.col("residual") - F.col("lo")) / width)
    binned = (
        d.join(F.broadcast(consts), "spec_id")
        .withColumn("_b", F.when(width > 0, b).otherwise(F.lit(0)))
        .groupBy("spec_id", "_b")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("residual").alias("center"))
    )
    table = binned.join(F.broadcast(consts.select("spec_id", "lo", "hi", "bw", "n")), "spec_id")
    # One group per spec: its bins, not its rows.
    return table.groupBy("spec_id").applyInPandas(
        _density_curve, "spec_id bigint, j int, x double, bw double, density double"
    )


def _loess_curve(pdf: pd.DataFrame) -> pd.DataFrame:
    spec = int(pdf["spec_id"].iloc[0])
    panel = str(pdf["panel"].iloc[0])
    n = int(pdf["n"].iloc[0])
    xs = pdf["mx"].to_numpy()
    cnt = pdf["cnt"].to_numpy(dtype=float)
    sy = pdf["sy"].to_numpy()
    order = np.argsort(xs)
    xs, cnt, sy = xs[order], cnt[order], sy[order]
    lo, hi = float(pdf["xlo"].iloc[0]), float(pdf["xhi"].iloc[0])
    q = max(1, int(math.floor(0.75 * n)))
    g = np.arange(80)
    x0s = lo + g * (hi - lo) / 79.0
    out = []
    for x0 in x0s:
        dist_ = np.abs(xs - x0)
        idx = np.argsort(dist_, kind="stable")
        csum = np.cumsum(cnt[idx])
        pos = int(np.searchsorted(csum, q))
        d = float(dist_[idx[min(pos, len(idx) - 1)]])
        if d <= 0:
            d = float(dist_.max()) or 1.0
        u = dist_ / d
        w = np.where(u < 1, (1 - u**3) ** 3, 0.0) * cnt
        t = xs - x0
        mat = np.array([[np.sum(w * t ** (a + b)) for b in range(3)] for a in range(3)])
        rhs = np.array([np.sum(w * t**a * (sy / np.maximum(cnt, 1))) for a in range(3)])
        try:
            coef = np.linalg.lstsq(mat, rhs, rcond=None)[0]
            val = float(coef[0])
        except np.linalg.LinAlgError:
            val = float("nan")
        out.append(val)
    return pd.DataFrame({"spec_id": spec, "panel": panel, "g": g.astype("int32"), "x0": x0s, "smooth": out})


def loess_smooth(ms: ModelSet) -> DataFrame:
    """Local quadratic trend lines (span 0.75, tricube weights) at 80 grid points per panel.

    Points are aggregated into 4,096 x-bins per spec and panel (count, mean
    x and sum of y), and each grid point's weighted quadratic fit runs over
    those bins in one bounded group.
    """
    # One group per spec and panel with at most LOESS_BINS rows.
    return trend_bins(ms).groupBy("spec_id", "panel").applyInPandas(
        _loess_curve, "spec_id bigint, panel string, g int, x0 double, smooth double"
    )


def trend_bins(ms: ModelSet) -> DataFrame:
    """The points of the trend panels in 4,096 bins of x each: their number, mean x, and sums of y and its squares."""
    d = ms.diagnostics("spec_id", "fitted", "residual", "std_resid")
    panels = F.array(
        F.struct(F.lit("residual_vs_fitted").alias("panel"), F.col("fitted").alias("x"), F.col("residual").alias("y")),
        F.struct(F.lit("scale_location").alias("panel"), F.col("fitted").alias("x"),
                 F.sqrt(F.abs("std_resid")).alias("y")),
    )
    long = d.select("spec_id", F.inline(panels)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    rng = long.groupBy("spec_id", "panel").agg(
        F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.count(F.lit(1)).alias("n")
    )
    width = (F.col("xhi") - F.col("xlo")) / LOESS_BINS
    b = F.least(F.floor((F.col("x") - F.col("xlo")) / width), F.lit(LOESS_BINS - 1))
    return (
        long.join(F.broadcast(rng), ["spec_id", "panel"])
        .groupBy("spec_id", "panel", F.when(width > 0, b).otherwise(F.lit(0)).alias("_b"), "xlo", "xhi", "n")
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("x").alias("mx"), F.sum("y").alias("sy"), F.sum(F.col("y") ** 2).alias("syy"))
    )
