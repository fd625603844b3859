"""Correlation matrices: Pearson, Spearman (average ranks) and Kendall tau-b.

All three are listwise: rows with a null in any variable are dropped. Pearson
is one aggregation of all pairwise ``corr``. Spearman ranks each variable by
value counts and distributed running totals, joins the mid-ranks back and
reuses the Pearson aggregation. Kendall counts concordant and discordant
pairs from the joint (x, y) count table of each pair of variables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.functions.columns import fixed, nan_to_null, t_p_udf
from hierstat.plans.order import running_before



def _listwise(df: DataFrame, variables: list[str]) -> DataFrame:
    cond = F.lit(True)
    for v in variables:
        cond = cond & F.col(v).isNotNull()
    return df.where(cond).select(*[F.col(v).cast("double").alias(v) for v in variables])


def _label(r: str, p: str):
    star = F.when(F.col(p) < 0.001, "***").when(F.col(p) < 0.01, "**").when(F.col(p) < 0.05, "*").otherwise("")
    return F.when(F.col(r).isNull(), F.lit(None).cast("string")).otherwise(F.concat(fixed(F.col(r), 2), star))


def _matrix(wide: DataFrame, variables: list[str], r_name: str) -> DataFrame:
    """All ordered pairs from one aggregation of pairwise correlations."""
    k = len(variables)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i + 1, k):
            aggs.append(F.corr(variables[i], variables[j]).alias(f"c_{i}_{j}"))
        aggs.append(F.stddev_samp(variables[i]).alias(f"sd_{i}"))
    agg = wide.agg(*aggs)
    structs = []
    for i in range(k):
        for j in range(k):
            ok = (F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0)
            if i == j:
                r = F.when(ok, F.lit(1.0))
            else:
                a, b = min(i, j), max(i, j)
                r = F.when(ok, nan_to_null(F.col(f"c_{a}_{b}")))
            structs.append(
                F.struct(F.lit(variables[i]).alias("var1"), F.lit(variables[j]).alias("var2"),
                         F.lit(i == j).alias("diag"), r.alias("r"))
            )
    long = agg.select("n", F.inline(F.array(*structs)))
    t = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.col("r") * F.col("r")))
    p = (
        F.when(F.col("r").isNull(), F.lit(None).cast("double"))
        .when(F.col("diag") | (F.abs("r") >= 1.0), F.lit(0.0))
        .otherwise(t_p_udf(t, (F.col("n") - 2).cast("double")))
    )
    out = long.withColumn("p_value", p)
    return out.select("var1", "var2", F.col("r").alias(r_name), "p_value", F.col("n").cast("long"),
                      _label("r", "p_value").alias("label"))


def correlation_pearson(df: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson r, two-sided p, listwise n and heatmap label for every ordered pair."""
    return _matrix(_listwise(df, variables), variables, "r")


def _midranks(wide: DataFrame, variables: list[str]) -> DataFrame:
    """Average ranks of every variable, ties sharing the mean of their ranks."""
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables
    ])))
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_before(counts, ["variable"], ["value"], "cnt", "before")
    return ranked.select("variable", "value", (F.col("before") + (F.col("cnt") + 1) / 2.0).alias("rank"))


def _pair_cells(wide: DataFrame, variables: list[str]) -> DataFrame:
    """How often each pair of values occurs, for every pair of variables: ``var1, var2, x, y, cnt``."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs
    ])))
    return long.groupBy("var1", "var2", "x", "y").agg(F.count(F.lit(1)).alias("cnt"))


def _both_ways(upper: DataFrame, wide: DataFrame, variables: list[str], r_name: str) -> DataFrame:
    """The whole matrix from its upper half: both orders of each pair, and the diagonal."""
    lower = upper.select(F.col("var2").alias("var1"), F.col("var1").alias("var2"), r_name, "p_value", "n")
    size = wide.agg(F.count(F.lit(1)).alias("n"))
    diag = size.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("var1"), F.lit(v).alias("var2")) for v in variables
    ])), F.lit(1.0).alias(r_name), F.lit(0.0).alias("p_value"), F.col("n").cast("long").alias("n"))
    return upper.unionByName(lower).unionByName(diag)


def correlation_spearman(df: DataFrame, variables: list[str]) -> DataFrame:
    """Spearman rho (Pearson on average ranks) with large-sample p-values.

    The ranks are joined to the counts of each pair of values, in which ties have collapsed, never to the rows.
    """
    wide = _listwise(df, variables)
    ranks = _midranks(wide, variables)
    cells = _pair_cells(wide, variables)
    for var, value, rank in (("var1", "x", "rx"), ("var2", "y", "ry")):
        cells = cells.join(ranks.select(F.col("variable").alias(var), F.col("value").alias(value), F.col("rank").alias(rank)), [var, value])
    size = F.broadcast(wide.agg(F.count(F.lit(1)).alias("n")))
    x, y = (F.col(rank) - (F.col("n") + 1) / 2 for rank in ("rx", "ry"))
    sums = cells.crossJoin(size).groupBy("var1", "var2", "n").agg(*(
        F.sum(F.col("cnt") * product).alias(name) for name, product in (("xy", x * y), ("xx", x * x), ("yy", y * y))
    ))
    rho = F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))
    upper = sums.select("var1", "var2", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)).alias("rho"), F.col("n").cast("long").alias("n"))
    t = F.col("rho") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.col("rho") * F.col("rho")))
    p = F.when(F.abs("rho") >= 1, 0.0).when(F.col("rho").isNotNull(), t_p_udf(t, (F.col("n") - 2).cast("double")))
    out = _both_ways(upper.withColumn("p_value", p), wide, variables, "rho")
    return out.select("var1", "var2", "rho", "p_value", "n", _label("rho", "p_value").alias("label"))


def discordant(y: np.ndarray, weight: np.ndarray) -> float:
    """Sum of the products of weights of all pairs in which the earlier ``y`` is the larger one.

    Merges sorted runs of doubling length; each element of a right-hand run looks up the weight of the larger values on
    its left.
    """
    rank = np.unique(y, return_inverse=True)[1].astype(np.int64)
    total, width, n, span = 0.0, 1, len(y), int(rank.max(initial=0)) + 1
    place = np.arange(n)
    while width < n:
        block = place // width
        order = np.argsort(block * span + rank, kind="stable")
        key, run = (block * span + rank)[order], np.concatenate([[0.0], np.cumsum(weight[order])])
        right = np.flatnonzero(block % 2)
        left = (block[right] - 1) * span
        above = np.searchsorted(key, left + rank[right], "right")
        total += float((weight[right] * (run[np.searchsorted(key, left + span)] - run[above])).sum())
        width *= 2
    return total


def _pair_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Concordance and tie sums of one pair of variables."""
    pdf = pdf.sort_values(["x", "y"])
    c = pdf["cnt"].to_numpy(np.float64)
    tx, ty = (pdf.groupby(v)["cnt"].sum().to_numpy(np.float64) for v in ("x", "y"))
    n, same = float(c.sum()), float((c * c).sum())
    tied = (float((tx * tx).sum()) - same + float((ty * ty).sum()) - same) / 2
    untied = (n * n - same) / 2 - tied
    return pd.DataFrame({
        "var1": [pdf["var1"].iloc[0]], "var2": [pdf["var2"].iloc[0]], "s": [untied - 2 * discordant(pdf["y"].to_numpy(), c)],
        "n": [n],
        "n1": [float((tx * (tx - 1) / 2).sum())], "n2": [float((ty * (ty - 1) / 2).sum())],
        "st": [float((tx * (tx - 1) * (2 * tx + 5)).sum())], "su": [float((ty * (ty - 1) * (2 * ty + 5)).sum())],
        "t1": [float((tx * (tx - 1)).sum())], "u1": [float((ty * (ty - 1)).sum())],
        "t2": [float((tx * (tx - 1) * (tx - 2)).sum())], "u2": [float((ty * (ty - 1) * (ty - 2)).sum())],
    })


def correlation_kendall(df: DataFrame, variables: list[str]) -> DataFrame:
    """Kendall tau-b with the tie-corrected normal approximation, for every ordered pair.

    Each pair's rows are reduced to a table of (x, y) counts by aggregation;
    concordant and discordant pairs then follow from merging sorted runs of
    that table, never from pairs of rows.
    """
    wide = _listwise(df, variables)
    cells = _pair_cells(wide, variables)
    schema = ("var1 string, var2 string, s double, n double, n1 double, n2 double, st double, su double, "
              "t1 double, u1 double, t2 double, u2 double")
    # One group per pair of variables, sized by its distinct (x, y) cells.
    sums = cells.groupBy("var1", "var2").applyInPandas(_pair_counts, schema)
    n = F.col("n")
    n0 = n * (n - 1) / 2
    tau = F.try_divide(F.col("s"), F.sqrt((n0 - F.col("n1")) * (n0 - F.col("n2"))))
    v = (
        (n * (n - 1) * (2 * n + 5) - F.col("st") - F.col("su")) / 18.0
        + F.coalesce(F.try_divide(F.col("t2") * F.col("u2"), 9 * n * (n - 1) * (n - 2)), F.lit(0.0))
        + F.coalesce(F.try_divide(F.col("t1") * F.col("u1"), 2 * n * (n - 1)), F.lit(0.0))
    )
    z = F.try_divide(F.col("s"), F.sqrt(v))
    from hierstat.functions.columns import normal_cdf

    p = F.when(v > 0, 2.0 * normal_cdf(-F.abs(z)))
    upper = sums.select("var1", "var2", tau.alias("tau"), p.alias("p_value"), n.cast("long").alias("n"))
    return _both_ways(upper, wide, variables, "tau")
