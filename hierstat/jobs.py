"""Query jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These bind the operators to the analysis tables of one folder
(``survey_responses``, ``candidate_scores``, ``model_specs`` and the upload
tables, each as ``<name>.parquet``). They are the functions a scheduler or
notebook calls; the operators themselves take DataFrames and model sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.operators import (
    charts, checks, compare, correlate, custom, describe, diagnostics, grouped, model, profile, report, scoring, series, upload_fits, validation,
)
from hierstat.plans.models import model_set
from hierstat.session import new_dir, table_path
from hierstat.sources import orders, stata, survey, uploads, workbooks


def _ms(spark: SparkSession, data_dir: str):
    return model_set(spark, data_dir)


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.spec_validation(_ms(spark, data_dir))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.complete_cases(_ms(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.missing_summary(_ms(spark, data_dir))


def encode_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.encode_factors(_ms(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.standardize(_ms(spark, data_dir))


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.ols_coefficients(_ms(spark, data_dir))


def ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.ols_fit_statistics(_ms(spark, data_dir))


def hierarchical_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.hierarchical_models(_ms(spark, data_dir))


def hierarchical_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.hierarchical_change(_ms(spark, data_dir))


def nested_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.nested_anova(_ms(spark, data_dir))


def standardized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.standardized_coefficients(_ms(spark, data_dir))


def partial_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.partial_correlations(_ms(spark, data_dir))


def semipartial_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.semipartial_correlations(_ms(spark, data_dir))


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.coefficient_table(_ms(spark, data_dir))


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.vif(_ms(spark, data_dir))


def ols_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.ols_augment(_ms(spark, data_dir))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.prediction_intervals(_ms(spark, data_dir))


def influence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.influence_summary(_ms(spark, data_dir))


def influential_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.influential_cases(_ms(spark, data_dir))


def influence_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.influence_measures(_ms(spark, data_dir))


def partial_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.partial_residuals(_ms(spark, data_dir))


def added_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.added_variable(_ms(spark, data_dir))


def overall_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.overall_fit(_ms(spark, data_dir))


def residual_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.residual_panels(_ms(spark, data_dir))


def residual_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.residual_shape(_ms(spark, data_dir))


def breusch_pagan(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.breusch_pagan(_ms(spark, data_dir))


def ncv_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.ncv_test(_ms(spark, data_dir))


def kolmogorov_smirnov(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.kolmogorov_smirnov(_ms(spark, data_dir))


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.shapiro_wilk(_ms(spark, data_dir))


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.durbin_watson(_ms(spark, data_dir))


def rainbow_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.rainbow_test(_ms(spark, data_dir))


def assumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assumption_summary(_ms(spark, data_dir))


def assumption_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assumption_narrative(_ms(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.qq_points(_ms(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.residual_histogram(_ms(spark, data_dir))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.residual_density(_ms(spark, data_dir))


def loess_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.loess_smooth(_ms(spark, data_dir))


# -- profiles and descriptives -------------------------------------------------



def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: survey.analysis_table(spark, data_dir, name) for name in survey.ANALYSIS_SOURCES}


_CONTINUOUS = {survey.SURVEY: describe.SURVEY_CONTINUOUS, survey.CANDIDATES: describe.CANDIDATE_CONTINUOUS}
_CATEGORICAL = {survey.SURVEY: describe.SURVEY_CATEGORICAL, survey.CANDIDATES: describe.CANDIDATE_CATEGORICAL}


def clean_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned response table to ``out_dir``, by default a new folder, and return it."""
    out = out_dir or new_dir(spark, "clean_responses")
    return survey.write_clean_responses(spark, table_path(data_dir, survey.SURVEY), out)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_summary(survey.analysis_table(spark, data_dir, survey.SURVEY))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(_tables(spark, data_dir))


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.classify_columns(_tables(spark, data_dir))


def model_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.model_candidates(_tables(spark, data_dir))


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_profile_distinct(_tables(spark, data_dir))


def describe_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.describe_continuous(_tables(spark, data_dir), _CONTINUOUS)


def approx_describe_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.describe_continuous(_tables(spark, data_dir), _CONTINUOUS, approx_accuracy=10000)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.frequency_table(_tables(spark, data_dir), _CATEGORICAL)


def describe_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey.analysis_table(spark, data_dir, survey.SURVEY)
    return describe.describe_by_group(df, "department", describe.SURVEY_SCALES)


def unit_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey.analysis_table(spark, data_dir, survey.SURVEY)
    units = spark.read.parquet(table_path(data_dir, "org_units"))
    return describe.unit_descriptives(df, units)


def correlation_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey.analysis_table(spark, data_dir, survey.SURVEY)
    return correlate.correlation_pearson(df, describe.SURVEY_CONTINUOUS)


def correlation_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey.analysis_table(spark, data_dir, survey.CANDIDATES)
    return correlate.correlation_spearman(df, describe.CANDIDATE_CONTINUOUS)


def correlation_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    df = survey.analysis_table(spark, data_dir, survey.CANDIDATES)
    return correlate.correlation_kendall(df, describe.CANDIDATE_CONTINUOUS)


def diagnostic_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.diagnostic_charts(_ms(spark, data_dir))


# -- grouped fits --------------------------------------------------------------

CORE_SPEC = 101
BATTERY_SPEC = 201


def per_unit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped.grouped_change(_ms(spark, data_dir), CORE_SPEC, "unit_id", "bigint")


def per_wave_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped.grouped_final(_ms(spark, data_dir), CORE_SPEC, "wave", "string")


def per_site_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return grouped.grouped_change(_ms(spark, data_dir), BATTERY_SPEC, "site_code", "string")


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted supervisor rating of every applicant without one, ranked, from the test battery's model."""
    return validation.score_unrated(_ms(spark, data_dir), BATTERY_SPEC).withColumnRenamed("row_id", "candidate_id")


def sensitivity_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.sensitivity_refit(_ms(spark, data_dir))


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the rows before 2026 and test on the rows since."""
    return validation.holdout_validation(_ms(spark, data_dir), "2026-01-01 00:00:00")


ORDER_BLOCKS = [
    ("Customer", ["c_acctbal", "c_mktsegment"]), ("Order", ["o_orderpriority"]), ("Basket", ["n_lines", "quantity"]),
]


def order_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of customer, order and basket explains the net revenue of an order."""
    tables = [spark.read.parquet(table_path(data_dir, name)) for name in ("orders", "lineitem", "customer")]
    return custom.fit_blocks(orders.order_table(*tables), "revenue", ORDER_BLOCKS)


def within_person_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a person's satisfaction move with their own working conditions?"""
    return compare.within_person_fit(_ms(spark, data_dir), CORE_SPEC, "respondent_id")


def differential_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the test battery predict job ratings alike for women and men, and for internal and external applicants?"""
    return compare.differential_prediction(_ms(spark, data_dir), BATTERY_SPEC, ("female", "external_hire"))


def unit_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which units, with all units below them, are more or less satisfied than their working conditions predict?"""
    return compare.unit_benchmark(_ms(spark, data_dir), CORE_SPEC, spark.read.parquet(table_path(data_dir, "org_units")))


def block_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much does each block of predictors explain, whatever the order of entry?"""
    return compare.block_importance(_ms(spark, data_dir))


# -- uploads -------------------------------------------------------------------

#: Columns of team surveys, their types, and what the headers of uploaded files have in common.
TEAM_SURVEY = [
    ("respondent", "string", "resp"), ("job_satisfaction", "double", "sat"), ("workload", "double", "work"), ("autonomy", "double", "autonomy"),
    ("supervisor_support", "double", "support"), ("tenure_years", "double", "tenure"), ("age", "double", "^age"), ("gender", "string", "gender"),
    ("department", "string", "dep"),
]
#: Blocks of the satisfaction model by the names of numeric columns.
UPLOAD_BLOCKS = [("Demographics", "tenure|^age"), ("Job demands", "work|autonomy"), ("Support", "support")]


def upload_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the satisfaction model to every uploaded file by itself; coefficients and lost rows are written too."""
    return upload_fits.fit_uploads(_lines(spark, data_dir), "sat", UPLOAD_BLOCKS, out_dir or new_dir(spark, "upload_regression"))


def merge_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All current team surveys in one table; cells that don't fit its types are written beside it."""
    return uploads.merge_uploads(_lines(spark, data_dir), TEAM_SURVEY, out_dir or new_dir(spark, "merged_uploads"))


def score_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the company's satisfaction model and apply it to every row of the uploaded team surveys."""
    path = f"{out_dir or new_dir(spark, 'saved_models')}/satisfaction"
    scoring.save_model(_ms(spark, data_dir), CORE_SPEC, path)
    surveys = merge_uploads(spark, data_dir).withColumn("observed", F.col("job_satisfaction"))
    return scoring.score(surveys, scoring.load_model(spark, path), ["file_id", "line_no", "observed"])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "upload_lines"))


def _workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "upload_workbooks"))


def import_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all uploads, write typed cells and quarantined lines, return the per-file report."""
    return uploads.import_upload(_lines(spark, data_dir), out_dir or new_dir(spark, "uploads"))


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.clean_names(_lines(spark, data_dir))


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.read_csv(_lines(spark, data_dir))


def profile_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile every column of every accepted upload, write the profile table and return it."""
    path = f"{out_dir or new_dir(spark, 'uploads')}/profile"
    found = uploads.profile_upload(_lines(spark, data_dir))
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def replace_on_reupload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current upload per file name; also overwrites the current-lines table."""
    out = out_dir or new_dir(spark, "uploads")
    return uploads.replace_on_reupload(_lines(spark, data_dir), out)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.preview(_lines(spark, data_dir))


def list_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.list_sheets(_workbooks(spark, data_dir))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.read_workbooks(_workbooks(spark, data_dir))


def workbook_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.workbook_profile(_workbooks(spark, data_dir))


def read_stata(spark: SparkSession, data_dir: str) -> DataFrame:
    return stata.read_stata(spark.read.parquet(table_path(data_dir, "upload_stata")))


# -- reports -------------------------------------------------------------------


def apa_regression_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.apa_regression_table(_ms(spark, data_dir))


def apa_hierarchical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.apa_hierarchical_table(_ms(spark, data_dir))


def apa_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.apa_coefficient_table(_ms(spark, data_dir))


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.descriptive_report(_ms(spark, data_dir))


def regression_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis run; side tables are written to ``out_dir``, by default a new folder."""
    return report.regression_run(_ms(spark, data_dir), out_dir or new_dir(spark, "regression_run"))


def apa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.apa_report(_ms(spark, data_dir))
