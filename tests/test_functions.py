"""Distribution tails, normal column expressions and header cleaning."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from hierstat.functions import distributions as dist
from hierstat.functions.columns import fixed, normal_cdf, normal_ppf, p_text


def test_tails():
    assert dist.t_two_sided_p(2.228139, 10) == pytest.approx(0.05, abs=1e-6)
    assert dist.f_upper_p(4.964603, 1, 10) == pytest.approx(0.05, abs=1e-6)
    assert dist.chi2_upper_p(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.228139, rel=1e-6)
    assert dist.kolmogorov_p(0.0, 100) == 1.0


def test_normal_columns(spark):
    probs = [1e-10, 0.001, 0.02, 0.3, 0.5, 0.77, 0.99, 1 - 1e-9]
    xs = [-8.0, -3.1, -1.0, 0.0, 0.4, 2.5, 6.0]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r[0] for r in df.select(normal_ppf(F.col("p"))).collect()]
    assert got == pytest.approx([NormalDist().inv_cdf(p) for p in probs], rel=1e-9)
    dx = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in dx.select(normal_cdf(F.col("x"))).collect()]
    assert got == pytest.approx([0.5 * math.erfc(-x / math.sqrt(2)) for x in xs], rel=1e-7, abs=1e-300)


def test_formatting(spark):
    df = spark.createDataFrame([(-0.0004, 0.0004), (1.005, 0.0123), (None, None)], "x double, p double")
    rows = df.select(fixed(F.col("x"), 2).alias("f"), p_text(F.col("p")).alias("p")).collect()
    assert [r.f for r in rows] == ["0.00", "1.01", "NA"]
    assert [r.p for r in rows] == ["< .001", "= 0.01", "NA"]
