"""Fits of any table, samples of very different shape, and tables without a valid spec."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hierstat.operators import describe, model
from hierstat.operators.custom import fit_blocks
from hierstat.plans.models import ModelSet
from hierstat.plans.moments import grouped_moments
from hierstat.sources.orders import order_table

SPEC = (
    "spec_id bigint, spec_name string, source_table string, outcome string, block_no int, block_name string, "
    "position int, predictor string, as_factor boolean"
)


def _model_set(spark, root, specs):
    """Six thousand rows whose ``many`` column has a level for every second row."""
    rows = spark.range(6000).select(
        F.col("id").alias("candidate_id"), F.lit("2025-01-01").cast("timestamp_ntz").alias("assessed_at"),
        (F.col("id") % 17).cast("double").alias("x"), (F.col("id") % 17 * 2 + F.col("id") % 5).cast("double").alias("y"),
        F.floor(F.col("id") / 2).cast("string").alias("many"),
    )
    rows.write.parquet(f"{root}/candidate_scores.parquet")
    rows.select(F.col("candidate_id").alias("response_id"), F.col("assessed_at").alias("submitted_at"), "y").write.parquet(
        f"{root}/survey_responses.parquet"
    )
    spark.createDataFrame(specs, SPEC).write.parquet(f"{root}/model_specs.parquet")
    return ModelSet(spark, root)


def test_fit_blocks_matches_least_squares_far_from_zero(spark):
    rng = np.random.default_rng(5)
    a, b, kind = rng.normal(1e7, 1, 400), rng.normal(size=400), rng.integers(0, 3, 400)
    y = 3 * (a - 1e7) - b + kind + rng.normal(size=400)
    rows = [(*map(float, r[:3]), "uvw"[r[3]]) for r in zip(y, a, b, kind)] + [(None, 1.0, 1.0, "z"), (1.0, None, 1.0, "u")]
    df = spark.createDataFrame(rows, "y double, a double, b double, kind string")
    found = fit_blocks(df, "y", [("first", ["a"]), ("second", ["kind", "b", "a"])]).collect()
    x = np.column_stack([np.ones(400), a - 1e7, kind == 1, kind == 2, b])
    expected = np.linalg.lstsq(x, y, rcond=None)[0][1:]
    second = {r.term: r for r in found if r.step == 2}
    assert [second[t].estimate for t in ("a", "kindv", "kindw", "b")] == pytest.approx(expected.tolist(), rel=1e-6)
    assert {(r.step, r.block_name, r.n) for r in found} == {(1, "first", 400), (2, "second", 400)}
    with pytest.raises(ValueError, match="text_outcome"):
        fit_blocks(df, "kind", [("first", ["a"])])
    assert fit_blocks(df.where("false"), "y", [("first", ["a"])]).count() == 0


def test_grouped_moments_match_numpy(spark):
    rng = np.random.default_rng(6)
    x, key = rng.normal(50, 2, (200, 2)), rng.integers(0, 4, 200)
    rows = [(None if k == 3 else int(k), *map(float, v)) for k, v in zip(key, x)]
    for r in grouped_moments(spark.createDataFrame(rows, "k int, a double, b double"), "k", ["a", "b"]).collect():
        mine = x[key == (3 if r.k is None else r.k)]
        assert r.n == len(mine) and r.means == pytest.approx(mine.mean(axis=0).tolist())
        assert r.covs == pytest.approx(np.cov(mine.T)[np.triu_indices(2)].tolist())


def test_order_table_keeps_unknown_customers_and_whole_sums(spark):
    orders = spark.createDataFrame([(1, 7, "a"), (2, None, "b"), (3, 7, "c")], "o_orderkey long, o_custkey long, o_orderpriority string")
    lines = spark.createDataFrame(
        [(1, 10.0, 0.5, 2.0), (1, 10.0, 0.5, 2.0), (2, float("nan"), 0.0, 1.0), (2, 4.0, 0.0, 1.0)],
        "l_orderkey long, l_extendedprice double, l_discount double, l_quantity double",
    )
    customer = spark.createDataFrame([(7, 1.5, "m")], "c_custkey long, c_acctbal double, c_mktsegment string")
    rows = {r.o_orderkey: (r.revenue, r.quantity, r.n_lines, r.c_acctbal) for r in order_table(orders, lines, customer).collect()}
    assert rows == {1: (10.0, 4.0, 2, 1.5), 2: (None, 2.0, 2, None)}


def test_levels_keep_their_decimals(spark):
    rows = spark.createDataFrame([(0.2, 1), (0.7, 1), (None, 2)], "share double, code int")
    found = describe.frequency_table({"t": rows}, {"t": ["share", "code"]}).collect()
    assert {(r.variable, r.level, r.frequency) for r in found} == {("share", "0.2", 1), ("share", "0.7", 1), ("share", None, 1), ("code", "1", 2), ("code", "2", 1)}
