"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` objects, so it runs inside
whole-stage code generation on the executors. The few Python helpers at the
bottom are Arrow-batched pandas UDFs for p-values of small result tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hierstat.functions import distributions as dist


def stars(p: Column, with_dot: bool = True) -> Column:
    """'***' below .001, '**' below .01, '*' below .05, optionally '.' below .10."""
    expr = (
        F.when(p.isNull(), F.lit(""))
        .when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
    )
    if with_dot:
        expr = expr.when(p < 0.10, F.lit("."))
    return expr.otherwise(F.lit(""))


def fixed(x: Column, digits: int, null_text: str = "NA") -> Column:
    """Fixed notation with exactly ``digits`` decimals after rounding; -0 prints as 0."""
    r = F.round(x.cast("double"), digits)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    return F.when(r.isNull(), F.lit(null_text)).otherwise(F.format_string(f"%.{digits}f", r))


def p_text(p: Column) -> Column:
    """'NA', '< .001', '= 0.004' below .01, else '= 0.04'."""
    return (
        F.when(p.isNull(), F.lit("NA"))
        .when(p < 0.001, F.lit("< .001"))
        .when(p < 0.01, F.concat(F.lit("= "), fixed(p, 3)))
        .otherwise(F.concat(F.lit("= "), fixed(p, 2)))
    )


def _poly(x: Column, coefs: list[float]) -> Column:
    """Horner evaluation, highest power first."""
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


# Hart's double-precision rational approximation of the normal tail
# (algorithm 5666, as published by West, 2005): numerator and denominator
# coefficients, highest power first.
_HART_NUM = [
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
_HART_DEN = [
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function, accurate to about 1e-15."""
    ax = F.abs(x)
    expo = F.exp(-ax * ax / 2.0)
    near = expo * _poly(ax, _HART_NUM) / _poly(ax, _HART_DEN)
    frac = ax + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = ax + F.lit(k) / frac
    far = expo / frac / F.lit(2.506628274631)
    lower = F.when(ax > 37.0, F.lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, 1.0 - lower).otherwise(lower)


def normal_pdf(x: Column) -> Column:
    return F.exp(-x * x / 2.0) / F.lit(2.5066282746310002)


# Acklam's rational approximation of the normal quantile: coefficients
# a, b (central region) and c, d (tails), lowest power first as published.
_ACK_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
          1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_ACK_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
          6.680131188771972e01, -1.328068155288572e01]
_ACK_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
          -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_ACK_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
          3.754408661907416e00]
_ACK_P_LOW = 0.02425


def with_normal_ppf(df, p_col: str, out: str):
    """Add column ``out`` = normal quantile of ``p_col``, staged so the refinement step
    reuses one computed first guess instead of inlining it several times."""
    p = F.col(p_col)
    staged = df.withColumn("_ppf_x0", _acklam(p))
    x0 = F.col("_ppf_x0")
    staged = staged.withColumn("_ppf_u", (normal_cdf(x0) - p) * F.lit(2.5066282746310002) * F.exp(x0 * x0 / 2.0))
    u = F.col("_ppf_u")
    refined = x0 - u / (1.0 + x0 * u / 2.0)
    result = (
        F.when(p.isNull() | (p < 0) | (p > 1), F.lit(None).cast("double"))
        .when(p == 0, F.lit(float("-inf")))
        .when(p == 1, F.lit(float("inf")))
        .otherwise(refined)
    )
    return staged.withColumn(out, result).drop("_ppf_x0", "_ppf_u")


def _acklam(p: Column) -> Column:
    q = p - 0.5
    r = q * q
    central = q * _poly(r, _ACK_A) / (_poly(r, _ACK_B) * r + 1.0)
    ql = F.sqrt(-2.0 * F.log(p))
    low = _poly(ql, _ACK_C) / (_poly(ql, _ACK_D) * ql + 1.0)
    qu = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -_poly(qu, _ACK_C) / (_poly(qu, _ACK_D) * qu + 1.0)
    return F.when(p < _ACK_P_LOW, low).when(p > 1.0 - _ACK_P_LOW, high).otherwise(central)


def normal_ppf(p: Column) -> Column:
    """Standard normal quantile: Acklam's approximation and one Halley step."""
    q = p - 0.5
    r = q * q
    central = q * _poly(r, _ACK_A) / (_poly(r, _ACK_B) * r + 1.0)
    ql = F.sqrt(-2.0 * F.log(p))
    low = _poly(ql, _ACK_C) / (_poly(ql, _ACK_D) * ql + 1.0)
    qu = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -_poly(qu, _ACK_C) / (_poly(qu, _ACK_D) * qu + 1.0)
    x0 = (
        F.when(p < _ACK_P_LOW, low)
        .when(p > 1.0 - _ACK_P_LOW, high)
        .otherwise(central)
    )
    err = normal_cdf(x0) - p
    u = err * F.lit(2.5066282746310002) * F.exp(x0 * x0 / 2.0)
    refined = x0 - u / (1.0 + x0 * u / 2.0)
    return (
        F.when(p.isNull() | (p < 0) | (p > 1), F.lit(None).cast("double"))
        .when(p == 0, F.lit(float("-inf")))
        .when(p == 1, F.lit(float("inf")))
        .otherwise(refined)
    )


def _series_map(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        clean = [None if v is None or pd.isna(v) else float(v) for v in values]
        res = fn(*clean)
        out.append(float("nan") if res is None else res)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided t p-value, for result tables with one row per term or pair."""
    return _series_map(dist.t_two_sided_p, t, df)


@F.pandas_udf(T.DoubleType())
def f_p_udf(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    """Upper-tail F p-value, for result tables with one row per step or group."""
    return _series_map(dist.f_upper_p, f, df1, df2)


@F.pandas_udf(T.DoubleType())
def chi2_p_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    """Upper-tail chi-squared p-value, one row per model."""
    return _series_map(dist.chi2_upper_p, x, df)


@F.pandas_udf(T.DoubleType())
def kolmogorov_p_udf(d: pd.Series, n: pd.Series) -> pd.Series:
    """Large-sample Kolmogorov-Smirnov p-value, one row per model."""
    return _series_map(dist.kolmogorov_p, d, n)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
