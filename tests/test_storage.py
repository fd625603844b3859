"""What model queries keep on disk follows the size of the tables, not the number of models."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hierstat import jobs
from hierstat.session import work_dir

ROWS = 20_000
BLOCKS = [["age"], ["load"], ["age", "load"], ["load", "age"], ["age", "team"], ["load", "team"], ["age", "load", "team"], ["team"]]


def stored_bytes(spark) -> int:
    work_dir(spark)
    return folder_bytes(spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def folder_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(base, name)) for base, _, names in os.walk(folder) for name in names)


@pytest.fixture
def many_models(spark, tmp_path):
    """Eight models of one table with 20,000 rows."""
    start = datetime(2025, 1, 1)
    survey = spark.range(ROWS).selectExpr(
        "id as response_id", "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, cast(id * 7919 % 20000 as int)) as submitted_at",
        "rand(1) as mood", "rand(2) as age", "rand(3) as load", "rand(4) as team",
    )
    survey.write.parquet(f"{tmp_path}/survey_responses.parquet")
    candidates = [(i, start + timedelta(i), i % 5, i % 7) for i in range(20)]
    spark.createDataFrame(candidates, "candidate_id long, assessed_at timestamp_ntz, rating int, verbal int").write.parquet(f"{tmp_path}/candidate_scores.parquet")
    slots = [(k, "made up", "survey_responses", "mood", 1, "All", i, name, False) for k, names in enumerate(BLOCKS) for i, name in enumerate(names)]
    fields = "spec_id long, spec_name string, source_table string, outcome string, block_no int, block_name string, position int, predictor string, as_factor boolean"
    spark.createDataFrame(slots, fields).write.parquet(f"{tmp_path}/model_specs.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [
    jobs.apa_report, jobs.assumption_narrative, jobs.assumption_summary, jobs.diagnostic_charts, jobs.durbin_watson,
    jobs.influence_summary, jobs.rainbow_test, jobs.regression_run, jobs.residual_panels, jobs.loess_smooth,
])
def test_rows_are_not_stored_for_every_model(spark, many_models, job):
    before = stored_bytes(spark)
    assert job(spark, many_models).count() > 0
    # A row of the table has six numbers.
    assert stored_bytes(spark) - before < 4 * ROWS * 6 * 8


def test_ranked_residuals_are_stored_without_other_measures(spark, many_models):
    before = stored_bytes(spark)
    assert jobs.qq_points(spark, many_models).count() == len(BLOCKS) * ROWS
    # Two ranked lists, each with a model, a value and a place.
    assert stored_bytes(spark) - before < 2 * len(BLOCKS) * ROWS * 3 * 8


@pytest.mark.parametrize("job", [jobs.influence_measures, jobs.added_variable])
def test_text_that_no_model_uses_is_not_copied(spark, many_models, tmp_path, job):
    table = f"{tmp_path}/survey_responses.parquet"
    # Comments made up for the test.
    spark.read.parquet(table).withColumn("comment", F.concat(*[F.sha2(F.concat("response_id", F.lit(k)), 512) for k in range(4)])).write.parquet(f"{tmp_path}/long/survey_responses.parquet")
    for name in ("candidate_scores", "model_specs"):
        os.symlink(f"{tmp_path}/{name}.parquet", f"{tmp_path}/long/{name}.parquet")
    before = folder_bytes(work_dir(spark))
    assert job(spark, f"{tmp_path}/long").count() > 0
    # A comment has 512 characters, which take half as many bytes at least.
    assert folder_bytes(work_dir(spark)) - before < ROWS * 256


def scans(df) -> int:
    """How often the plan of ``df`` computes row measures from the tables."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")


def test_narrative_runs_each_check_once(spark, many_models):
    assert scans(jobs.assumption_narrative(spark, many_models)) == scans(jobs.assumption_summary(spark, many_models))


def test_ranked_residuals_are_not_computed_again(spark, many_models):
    assert scans(jobs.kolmogorov_smirnov(spark, many_models)) == 0
