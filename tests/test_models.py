"""Block-wise models on a twelve-row table with known results, and NumPy refits."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hierstat.operators import  model
from hierstat.plans.models import ModelSet

X1 = list(range(1, 13))
X2 = [2, 1, 4, 3, 6, 5, 8, 7, 10, 9, 12, 20]
Y = [3, 4, 8, 7, 11, 12, 15, 14, 21, 19, 24, 26]


def _folder(spark, root, specs):
    base = dt.datetime(2025, 1, 1)
    cand = spark.createDataFrame(
        [(i + 1, base + dt.timedelta(days=i), float(X1[i]), float(X2[i]), float(Y[i]), "a" if i % 3 else "b")
         for i in range(12)],
        "candidate_id bigint, assessed_at timestamp_ntz, x1 double, x2 double, y double, grp string",
    )
    cand.write.mode("overwrite").parquet(os.path.join(root, "candidate_scores.parquet"))
    surv = spark.createDataFrame(
        [(1, base, 1.0)], "response_id bigint, submitted_at timestamp_ntz, job_satisfaction double"
    )
    surv.write.mode("overwrite").parquet(os.path.join(root, "survey_responses.parquet"))
    spark.createDataFrame(
        specs,
        "spec_id bigint, spec_name string, source_table string, outcome string, block_no int, block_name string, "
        "position int, predictor string, as_factor boolean",
    ).write.mode("overwrite").parquet(os.path.join(root, "model_specs.parquet"))
    return ModelSet(spark, root)


@pytest.fixture
def twelve(spark, scratch):
    specs = [
        (1, "two blocks", "candidate_scores", "y", 1, None, 1, "x1", False),
        (1, "two blocks", "candidate_scores", "y", 2, None, 1, "x2", False),
        (2, "bad source", "nowhere", "y", 1, None, 1, "x1", False),
        (3, "outcome in blocks", "candidate_scores", "y", 1, None, 1, "y", False),
        (4, "unknown", "candidate_scores", "y", 1, None, 1, "zz", False),
        (5, "empty block", "candidate_scores", "y", 1, "A", 1, "x1", False),
        (5, "empty block", "candidate_scores", "y", 2, "B", 1, None, False),
        (5, "empty block", "candidate_scores", "y", 3, None, 1, "x1", False),
        (5, "empty block", "candidate_scores", "y", 3, None, 2, "grp", False),
    ]
    return _folder(spark, scratch, specs)


def _row(df, **keys):
    cond = None
    for k, v in keys.items():
        c = F.col(k) == v
        cond = c if cond is None else cond & c
    rows = df.where(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_validation_reasons(twelve):
    v = {r.spec_id: r for r in model.spec_validation(twelve).collect()}
    assert v[1].status == "valid" and v[1].n_complete == 12 and v[1].n_steps == 2
    assert v[2].reason == "unknown_source"
    assert v[3].reason == "outcome_in_blocks"
    assert v[4].reason == "unknown_column"
    assert v[5].status == "valid" and v[5].n_steps == 2 and v[5].n_predictors == 2


def test_coefficients_and_steps(twelve):
    coef = model.ols_coefficients(twelve).where("spec_id = 1").orderBy("term").collect()
    got = {r.term: (r.estimate, r.std_error) for r in coef}
    assert got["(Intercept)"] == pytest.approx((0.679631, 0.849315), rel=1e-5)
    assert got["x1"] == pytest.approx((1.573117, 0.259472), rel=1e-5)
    assert got["x2"] == pytest.approx((0.380934, 0.179667), rel=1e-5)
    ch = model.hierarchical_change(twelve).where("spec_id = 1").orderBy("step").collect()
    assert [r.r_squared for r in ch] == pytest.approx([0.962355, 0.974895], rel=1e-5)
    assert ch[1].f_change == pytest.approx(4.495366, rel=1e-5)
    assert ch[1].cohens_f2 == pytest.approx(0.499485, rel=1e-5)
    assert sum(r.delta_r2 for r in ch) == pytest.approx(ch[-1].r_squared)


def test_effect_sizes_and_vif(twelve):
    beta = {r.term: r.beta for r in model.standardized_coefficients(twelve).where("spec_id = 1").collect()}
    assert beta["x1"] == pytest.approx(0.745544, rel=1e-5) and beta["x2"] == pytest.approx(0.260726, rel=1e-5)
    pr = {r.term: r.partial_r for r in model.partial_correlations(twelve).where("spec_id = 1").collect()}
    assert pr["x1"] == pytest.approx(0.896276, rel=1e-5) and pr["x2"] == pytest.approx(0.577152, rel=1e-5)
    sr = {r.term: r.sr_squared for r in model.semipartial_correlations(twelve).where("spec_id = 1").collect()}
    assert sr["x1"] == pytest.approx(0.102534, rel=1e-4) and sr["x2"] == pytest.approx(0.012540, rel=1e-4)
    vif = model.vif(twelve).where("spec_id = 1").collect()
    assert {r.predictor: round(r.gvif, 6) for r in vif} == {"x1": 5.421004, "x2": 5.421004}
    assert {r.severity for r in vif} == {"Moderate"}


def test_factor_terms_and_empty_block(twelve):
    enc = model.encode_factors(twelve).where("spec_id = 5").orderBy("level").collect()
    assert [(r.level, r.is_baseline, r.term) for r in enc] == [("a", True, None), ("b", False, "grpb")]
    steps = model.hierarchical_change(twelve).where("spec_id = 5").orderBy("step").collect()
    assert [r.block_name for r in steps] == ["A", "Block 2"]
    # x1 repeats in the last block and keeps its first slot: the last step adds only grpb.
    assert steps[1].df_change == 1


def test_aliased_term(spark, scratch):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, base + dt.timedelta(hours=i), float(i), float((i * 7) % 5), float(i + (i * 7) % 5),
             float(3 * i + (i % 4))) for i in range(1, 31)]
    spark.createDataFrame(
        rows, "candidate_id bigint, assessed_at timestamp_ntz, x1 double, x2 double, x3 double, y double"
    ).write.parquet(os.path.join(scratch, "candidate_scores.parquet"))
    spark.createDataFrame([(1, base, 1.0)], "response_id bigint, submitted_at timestamp_ntz, job_satisfaction double") \
        .write.parquet(os.path.join(scratch, "survey_responses.parquet"))
    spark.createDataFrame(
        [(7, "collinear", "candidate_scores", "y", 1, None, p, v, False) for p, v in enumerate(["x1", "x2", "x3"], 1)],
        "spec_id bigint, spec_name string, source_table string, outcome string, block_no int, block_name string, "
        "position int, predictor string, as_factor boolean",
    ).write.parquet(os.path.join(scratch, "model_specs.parquet"))
    ms = ModelSet(spark, scratch)
    coef = {r.term: r.estimate for r in model.ols_coefficients(ms).collect()}
    assert coef["x3"] is None and coef["x1"] is not None
    vif = {r.predictor: r.gvif for r in model.vif(ms).collect()}
    assert vif["x3"] is None
