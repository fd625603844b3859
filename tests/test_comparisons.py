"""Models compared within persons, between groups, units and blocks, and saved models, all against direct computation."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hierstat import jobs
from hierstat.operators import compare, scoring
from hierstat.plans.models import model_set

CORE = ["tenure_years", "age", "workload", "autonomy", "supervisor_support"]
BATTERY = ["verbal", "numeracy", "reasoning", "work_sample", "personality", "biodata"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def ms(spark, small):
    return model_set(spark, small)


@pytest.fixture(scope="module")
def survey(ms):
    return ms.sources["survey_responses"].toPandas().dropna(subset=[*CORE, "job_satisfaction"])


def fitted(y, x):
    design = np.column_stack([np.ones(len(y)), x])
    return design @ np.linalg.lstsq(design, y, rcond=None)[0]


def r2(y, x):
    return 1 - ((y - fitted(y, x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_within_person_fit_equals_one_with_a_dummy_for_everybody(spark, small, survey):
    rows = survey.dropna(subset=["respondent_id"])
    rows = rows[rows.groupby("respondent_id").respondent_id.transform("size") > 1]
    dummies = pd.get_dummies(rows.respondent_id).to_numpy(float)
    design = np.hstack([dummies, rows[CORE]])
    slopes, _, rank, _ = np.linalg.lstsq(design, rows.job_satisfaction, rcond=None)
    errors = rows.job_satisfaction - design @ slopes
    variances = errors @ errors / (len(rows) - rank) * np.diag(np.linalg.pinv(design.T @ design))
    found = {r.term: r for r in jobs.within_person_fit(spark, small).collect()}
    for j, term in enumerate(CORE):
        row = found[term]
        assert (row.n, row.n_persons) == (len(rows), dummies.shape[1])
        assert (row.estimate, row.std_error) == pytest.approx((slopes[j - 5], variances[j - 5] ** 0.5), rel=1e-6)


def test_what_a_person_keeps_is_taken_out(spark):
    rng = np.random.default_rng(5)
    who = rng.integers(0, 2500, 8000)
    x = rng.normal(size=8000)
    rows = pd.DataFrame({"who": who, "x": x + 1e6 * who, "fixed": who * 0.1, "y": 2 * x + who})  # offsets far above the spread
    n, groups, _, within, between = compare.absorbed_products(spark.createDataFrame(rows), "who", ["x", "fixed", "y"])
    assert (n, groups) == (int((rows.groupby("who").who.transform("size") > 1).sum()), int((rows.groupby("who").size() > 1).sum()))
    assert within[1].tolist() == [0, 0, 0] and between[1, 1] > 0
    assert within[0, 2] / within[0, 0] == pytest.approx(2, rel=1e-6)


def test_differential_prediction_matches_refits(spark, small, ms):
    people = ms.sources["candidate_scores"].toPandas()
    found = {(r.group_variable, r.step): r for r in jobs.differential_prediction(spark, small).collect()}
    for group in ("female", "external_hire"):
        rows = people.dropna(subset=[*BATTERY, "supervisor_rating", group])
        y, x, g = rows.supervisor_rating.to_numpy(float), rows[BATTERY].to_numpy(float), rows[[group]].to_numpy(float)
        steps = [found[group, k] for k in (1, 2, 3)]
        assert [s.r_squared for s in steps] == pytest.approx([r2(y, x), r2(y, np.hstack([x, g])), r2(y, np.hstack([x, g, g * x]))])
        errors, ones = y - fitted(y, x), g[:, 0] == 1
        assert (steps[0].n_group, steps[1].gap) == (ones.sum(), None)
        assert steps[0].gap == pytest.approx(errors[ones].mean() - errors[~ones].mean())


def test_units_count_with_all_units_below(ms, survey):
    # A made-up tree over real units: 1 above 2 above 3, a circle of 4 and 5, and a parent that is not listed.
    ids = sorted(survey.unit_id.unique())[:6]
    parents = {ids[0]: None, ids[1]: ids[0], ids[2]: ids[1], ids[3]: ids[4], ids[4]: ids[3], ids[5]: -7}
    units = ms.spark.createDataFrame([(int(a), f"unit {a}", None if b is None else int(b)) for a, b in parents.items()], "unit_id long, unit_name string, parent_unit_id long")
    found = {r.unit_id: r for r in compare.unit_benchmark(ms, 101, units).collect()}
    errors = survey.job_satisfaction - fitted(survey.job_satisfaction, survey[CORE])
    groups = {ids[0]: ids[:3], ids[1]: ids[1:3], ids[2]: ids[2:3], ids[3]: ids[3:5], ids[4]: ids[3:5], ids[5]: ids[5:]}
    assert found.keys() == set(survey.unit_id)
    for unit, below in groups.items():
        part = errors[survey.unit_id.isin(below)]
        assert (found[unit].n, found[unit].n_units, found[unit].gap) == (len(part), len(below), pytest.approx(part.mean(), abs=1e-9))
        assert found[unit].gap_se == (pytest.approx(part.std() / len(part) ** 0.5) if len(part) > 1 else None)


def test_block_importance_averages_over_all_orders(spark, small, ms, survey):
    rows = [r for r in jobs.block_importance(spark, small).collect()]
    core = sorted((r for r in rows if r.spec_id == 101), key=lambda r: r.step)
    blocks = [CORE[:2], CORE[2:4], CORE[4:]]
    y = survey.job_satisfaction
    assert [r.alone for r in core] == pytest.approx([r2(y, survey[b]) for b in blocks])
    assert [r.last for r in core] == pytest.approx([r2(y, survey[CORE]) - r2(y, survey[[c for c in CORE if c not in b]]) for b in blocks])
    change = {(r.spec_id, r.step): r.delta_r2 for r in jobs.hierarchical_change(spark, small).collect()}
    assert {(r.spec_id, r.step): r.as_entered for r in rows} == pytest.approx(change, abs=1e-9)
    totals = {s.spec_id: sum(v for (k, _), v in change.items() if k == s.spec_id) for s in ms.fitted}
    assert {k: sum(r.average for r in rows if r.spec_id == k) for k in totals} == pytest.approx(totals, abs=1e-9)


def test_saved_model_scores_other_tables(spark, small, ms, scratch):
    scoring.save_model(ms, 102, scratch + "/m")  # has factors
    model = scoring.load_model(spark, scratch + "/m")
    rows = ms.sources["survey_responses"]
    scored = scoring.score(rows, model, ["response_id"]).withColumnRenamed("response_id", "row_id")
    both = jobs.prediction_intervals(spark, small).where("spec_id = 102").alias("a").join(scored.alias("b"), "row_id")
    apart = [F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}"))) for c in ("ci_low", "ci_high", "pi_low", "pi_high")]
    n, *differences = both.agg(F.count("b.predicted"), *apart).first()
    assert n == ms.spec(102).n_complete and max(differences) < 1e-9
    strange = rows.limit(5).withColumn("gender", F.lit("no such level"))
    assert scoring.score(strange, model, ["response_id"]).where("predicted is not null or ci_low is not null").count() == 0
