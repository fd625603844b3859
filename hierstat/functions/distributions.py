"""Tail probabilities and quantiles of the t, F, chi-squared and normal laws.

Spark has no incomplete beta or gamma function, so the few p-values of a
result table (one per model, step, term or pair) are computed here in plain
Python. Per-row normal probabilities stay in Spark: see ``functions.columns``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

_STD_NORMAL = NormalDist()
_EPS = 1e-15
_TINY = 1e-300


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 100000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(100000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cf(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_series(a, x)
    return _gamma_cf(a, x)


def _finite(*values) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in values)


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of a t statistic on ``df`` degrees of freedom."""
    if not _finite(t, df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return min(1.0, max(0.0, betainc(df / 2.0, 0.5, df / (df + t * t))))


def f_upper_p(f: float | None, df1: float | None, df2: float | None) -> float | None:
    """Upper-tail p-value of an F statistic."""
    if not _finite(f, df1, df2) or df1 <= 0 or df2 <= 0:
        return None
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return min(1.0, max(0.0, betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))))


def chi2_upper_p(x: float | None, df: float | None) -> float | None:
    """Upper-tail p-value of a chi-squared statistic."""
    if not _finite(x, df) or df <= 0:
        return None
    if x <= 0:
        return 1.0
    return min(1.0, max(0.0, gammaincc(df / 2.0, x / 2.0)))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t > 0 else tail


def t_quantile(prob: float, df: float | None) -> float | None:
    """Quantile of the t law, by bisection on its distribution function."""
    if not _finite(df) or df <= 0:
        return None
    if prob == 0.5:
        return 0.0
    if prob < 0.5:
        q = t_quantile(1.0 - prob, df)
        return None if q is None else -q
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < prob:
        hi *= 2.0
        if hi > 1e12:
            return math.inf
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < prob:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def norm_cdf(x: float) -> float:
    return _STD_NORMAL.cdf(x)


def norm_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def kolmogorov_p(d: float | None, n: int | None) -> float | None:
    """Large-sample two-sided p-value of the one-sample Kolmogorov-Smirnov D."""
    if not _finite(d, n) or n <= 0:
        return None
    lam2 = 2.0 * n * d * d
    if lam2 == 0:
        return 1.0
    total = 0.0
    for j in range(1, 100001):
        term = math.exp(-lam2 * j * j)
        total += term if j % 2 == 1 else -term
        if term < 1e-16:
            break
    return min(1.0, max(0.0, 2.0 * total))


def stars(p: float | None) -> str:
    """Significance stars with the marginal dot."""
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return ""
    if p < 0.001:
        return "***"
    if p < 0.01:
        return "**"
    if p < 0.05:
        return "*"
    if p < 0.10:
        return "."
    return ""
