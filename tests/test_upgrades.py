"""Changed inputs, unique names, tied correlations and tests over neighbouring rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from hierstat import jobs
from hierstat.operators.correlate import correlation_kendall, correlation_spearman, discordant
from hierstat.plans.serial import serial_sums
from hierstat.session import files_key


def test_key_changes_with_the_files(spark, scratch):
    path = f"file://{scratch}/t.parquet"
    spark.range(5).write.parquet(path)
    before = files_key(spark, path)
    assert files_key(spark, path) == before
    spark.range(5).write.mode("append").parquet(path)
    assert files_key(spark, path) != before


def test_clean_responses_keeps_earlier_results(spark, data_root):
    first = jobs.clean_responses(spark, f"{data_root}/sf0.001")
    jobs.clean_responses(spark, f"{data_root}/sf0.001")
    assert first.count() == first.select("response_id").distinct().count() > 0


def test_discordant_pairs_match_brute_force():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 64, 101):
        y, w = rng.integers(0, 9, n), rng.integers(1, 5, n).astype(float)
        assert discordant(y, w) == sum(w[i] * w[j] for i, j in itertools.combinations(range(n), 2) if y[i] > y[j])


@pytest.fixture(scope="module")
def scores(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 8, 300)
    rows = np.column_stack([x, x + rng.integers(0, 6, 300), rng.integers(0, 50, 300), np.ones(300, int)])
    return rows, spark.createDataFrame(rows.astype(float).tolist(), "a double, b double, c double, same double").cache()


def test_spearman_is_pearson_on_average_ranks(scores):
    rows, df = scores
    ranks = np.array([[(col < v).sum() + ((col == v).sum() + 1) / 2 for v in col] for col in rows.T[:3]])
    expected = np.corrcoef(ranks)
    for r in correlation_spearman(df.select("a", "b", "c"), ["a", "b", "c"]).collect():
        assert r.rho == pytest.approx(expected["abc".index(r.var1), "abc".index(r.var2)], abs=1e-12)
        assert r.n == 300


def test_kendall_counts_ties_and_takes_constant_columns(scores):
    rows, df = scores
    found = {(r.var1, r.var2): r.tau for r in correlation_kendall(df, ["a", "b", "same"]).collect()}
    a, b = (np.sign(col[:, None] - col) for col in rows.T[:2].astype(int))
    assert found["a", "b"] == pytest.approx((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()))
    assert found["a", "same"] is None


def test_neighbour_sums_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(3)
    values = {1: rng.normal(size=(97, 3)), 2: rng.normal(size=(5, 2))}
    rows = [(k, i + 1, row.tolist()) for k, v in values.items() for i, row in enumerate(v)]
    df = spark.createDataFrame(rows, "spec_id long, position long, values array<double>")
    spread = df.repartition(7, F.col("position") % 7).sortWithinPartitions("spec_id", "position")
    for given in (spread, df.repartitionByRange(5, "spec_id", "position").sortWithinPartitions("spec_id", "position")):
        found = serial_sums(given, {1: 97, 2: 5})
        for k, x in values.items():
            step, n = np.diff(x, axis=0), len(x)
            middle = np.column_stack([np.ones(n), x])[int(np.ceil(1 + (n - 1) / 4)) - 1 :][: n // 2]
            assert np.allclose(found[k].steps, step.T @ step)
            assert np.allclose(found[k].turns, np.diff(step, axis=0).T @ np.diff(step, axis=0))
            assert np.allclose(found[k].middle, middle.T @ middle)
