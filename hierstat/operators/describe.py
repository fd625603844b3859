"""Descriptive statistics: continuous summaries, frequency tables and group summaries.

Variables are unpivoted to a long (group, variable, value) table so that one
hash aggregation computes every summary. Exact quartiles use global ranks
(``plans.order.interpolated_quantiles``) instead of ``percentile``, which
would hold a whole group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierstat.plans.order import interpolated_quantiles, null_safe_join
from hierstat.plans.specs import level_label

SURVEY_CONTINUOUS = [
    "job_satisfaction", "workload", "autonomy", "supervisor_support",
    "tenure_years", "age", "team_size", "overtime_hours",
]
CANDIDATE_CONTINUOUS = [
    "supervisor_rating", "rating_followup", "work_sample", "verbal",
    "numeracy", "reasoning", "personality", "biodata",
]
SURVEY_CATEGORICAL = ["gender", "department", "channel", "wave"]
CANDIDATE_CATEGORICAL = ["site_code", "female", "external_hire"]
SURVEY_SCALES = ["job_satisfaction", "workload", "autonomy", "supervisor_support"]


def unpivot(df: DataFrame, variables: list[str], keep: list[Column | str] = ()) -> DataFrame:
    """(keep..., variable, value) with the value as double."""
    structs = [F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables]
    return df.select(*keep, F.inline(F.array(*structs)))


def _summary_aggs() -> list[Column]:
    m2 = F.var_pop("value")
    return [
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.when(m2 > 0, F.skewness("value")).alias("skewness"),
        F.when(m2 > 0, F.kurtosis("value")).alias("kurtosis"),
    ]


def _quartiles_wide(q: DataFrame, keys: list[str]) -> DataFrame:
    return q.groupBy(*keys).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q75"),
    )


def describe(long: DataFrame, keys: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """n, mean, sd, se, min, quartiles, max, skewness and kurtosis per key group."""
    stats = long.groupBy(*keys).agg(*_summary_aggs())
    if approx_accuracy is None:
        quart = _quartiles_wide(interpolated_quantiles(long, keys, "value", [0.25, 0.5, 0.75]), keys)
    else:
        quart = long.groupBy(*keys).agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], approx_accuracy).alias("_q")
        ).select(*keys, F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"))
    # Both sides have one row per group.
    joined = null_safe_join(stats, quart, keys, "left", small_right=False)
    sd = F.when(F.col("n") >= 2, F.col("sd"))
    return joined.select(
        *keys, F.col("n").cast("long").alias("n"), F.when(F.col("n") > 0, F.col("mean")).alias("mean"), sd.alias("sd"),
        (sd / F.sqrt(F.col("n"))).alias("se"), "min", "q25", "median", "q75", "max", "skewness", "kurtosis",
    )


def describe_continuous(tables: dict[str, DataFrame], variables: dict[str, list[str]],
                        approx_accuracy: int | None = None) -> DataFrame:
    """Summary statistics per source and variable; nulls dropped per variable."""
    parts = [
        unpivot(df, variables[source], [F.lit(source).alias("source")])
        for source, df in tables.items()
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return describe(long, ["source", "variable"], approx_accuracy)


def frequency_table(tables: dict[str, DataFrame], variables: dict[str, list[str]]) -> DataFrame:
    """Per level: frequency, percent of all rows and running percent; missing is the last level."""
    parts = []
    for source, df in tables.items():
        structs = []
        for v in variables[source]:
            level, num = level_label(df, v)
            structs.append(F.struct(F.lit(v).alias("variable"), level.alias("level"), num.alias("num")))
        parts.append(df.select(F.lit(source).alias("source"), F.inline(F.array(*structs))))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counts = long.groupBy("source", "variable", "level", "num").agg(F.count(F.lit(1)).alias("frequency"))
    # Level tables are small: one row per distinct value of a categorical variable.
    by_var = Window.partitionBy("source", "variable")
    ordered = by_var.orderBy(F.asc_nulls_last("num"), F.asc_nulls_last("level")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    pct = 100.0 * F.col("frequency") / F.sum("frequency").over(by_var)
    with_pct = counts.withColumn("percent", pct)
    return with_pct.select(
        "source", "variable", "level", F.col("frequency").cast("long"), "percent",
        F.sum("percent").over(ordered).alias("cum_percent"),
    )


def describe_by_group(df: DataFrame, group: str, variables: list[str]) -> DataFrame:
    """Per group value as stored (null is one group) and variable: n_rows, n, mean, sd, min, median, max."""
    long = unpivot(df, variables, [F.col(group)])
    stats = long.groupBy(group, "variable").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    med = interpolated_quantiles(long, [group, "variable"], "value", [0.5]).select(
        group, "variable", F.col("quantile").alias("median")
    )
    joined = null_safe_join(stats, med, [group, "variable"], "left", small_right=False)
    return joined.select(
        group, "variable", F.col("n_rows").cast("long"), F.col("n").cast("long"), "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min", "median", "max",
    )


def unit_descriptives(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Responses, respondents and satisfaction per unit, with the unit's name, region and share."""
    per_unit = responses.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("respondent_id").alias("n_respondents"),
        F.count("job_satisfaction").alias("n"),
        F.avg("job_satisfaction").alias("mean_satisfaction"),
        F.stddev_samp("job_satisfaction").alias("sd_satisfaction"),
    )
    # The unit dimension is a fixed table of a few hundred rows.
    dims = F.broadcast(units.select("unit_id", "unit_name", "region").dropDuplicates(["unit_id"]))
    joined = per_unit.join(dims, "unit_id", "left")
    # One row per unit: the window spans the unit table, not the responses.
    total = F.sum("n_rows").over(Window.partitionBy())
    return joined.select(
        "unit_id", "unit_name", "region", F.col("n_rows").cast("long"), F.col("n_respondents").cast("long"),
        F.col("n").cast("long"), "mean_satisfaction",
        F.when(F.col("n") >= 2, F.col("sd_satisfaction")).alias("sd_satisfaction"),
        (F.col("n_rows") / total).alias("share"),
    )
