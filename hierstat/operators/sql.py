"""Reference SQL for queries whose result plain SQL can state.

Each constant computes, over the raw tables registered as views under their
own names, what the query of the same name returns. ``tests/`` runs them in
DuckDB and compares with the Spark results.
"""

# The cleaned response table: one row per response_id, NaN read as null.
CLEAN_RESPONSES = """
WITH raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(job_satisfaction) THEN NULL ELSE job_satisfaction END AS job_satisfaction,
    CASE WHEN isnan(workload) THEN NULL ELSE workload END AS workload,
    CASE WHEN isnan(autonomy) THEN NULL ELSE autonomy END AS autonomy,
    CASE WHEN isnan(supervisor_support) THEN NULL ELSE supervisor_support END AS supervisor_support,
    CASE WHEN isnan(tenure_years) THEN NULL ELSE tenure_years END AS tenure_years,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
    CASE WHEN isnan(overtime_hours) THEN NULL ELSE overtime_hours END AS overtime_hours)
  FROM survey_responses)
SELECT DISTINCT ON (response_id) * FROM raw
"""

DATASET_SUMMARY = f"""
WITH c AS ({CLEAN_RESPONSES})
SELECT count(*)::BIGINT AS n_rows, 18 AS n_columns,
  (count(*) * 18 - (count(response_id) + count(respondent_id) + count(unit_id) + count(wave) + count(channel)
   + count(submitted_at) + count(received_at) + count(job_satisfaction) + count(workload) + count(autonomy)
   + count(supervisor_support) + count(tenure_years) + count(age) + count(team_size) + count(overtime_hours)
   + count(gender) + count(department) + count(comment)))::BIGINT AS missing_cells,
  100.0 * (count(*) * 18 - (count(response_id) + count(respondent_id) + count(unit_id) + count(wave)
   + count(channel) + count(submitted_at) + count(received_at) + count(job_satisfaction) + count(workload)
   + count(autonomy) + count(supervisor_support) + count(tenure_years) + count(age) + count(team_size)
   + count(overtime_hours) + count(gender) + count(department) + count(comment))) / (count(*) * 18) AS pct_missing
FROM c
"""

UNIT_DESCRIPTIVES = f"""
WITH c AS ({CLEAN_RESPONSES}),
u AS (SELECT unit_id, count(*) AS n_rows, count(DISTINCT respondent_id) AS n_respondents,
        count(job_satisfaction) AS n, avg(job_satisfaction) AS mean_satisfaction,
        CASE WHEN count(job_satisfaction) >= 2 THEN stddev_samp(job_satisfaction) END AS sd_satisfaction
      FROM c GROUP BY unit_id)
SELECT u.unit_id, o.unit_name, o.region, u.n_rows::BIGINT AS n_rows, u.n_respondents::BIGINT AS n_respondents,
  u.n::BIGINT AS n, u.mean_satisfaction, u.sd_satisfaction, u.n_rows / sum(u.n_rows) OVER () AS share
FROM u LEFT JOIN org_units o ON u.unit_id = o.unit_id
"""

FREQUENCY_TABLE = f"""
WITH c AS ({CLEAN_RESPONSES}),
long AS (
  SELECT 'survey_responses' AS source, 'gender' AS variable, gender AS level, NULL::DOUBLE AS num FROM c
  UNION ALL SELECT 'survey_responses', 'department', department, NULL FROM c
  UNION ALL SELECT 'survey_responses', 'channel', channel, NULL FROM c
  UNION ALL SELECT 'survey_responses', 'wave', wave, NULL FROM c
  UNION ALL SELECT 'candidate_scores', 'site_code', site_code, NULL FROM candidate_scores
  UNION ALL SELECT 'candidate_scores', 'female', CAST(female AS VARCHAR), female FROM candidate_scores
  UNION ALL SELECT 'candidate_scores', 'external_hire', CAST(external_hire AS VARCHAR), external_hire
    FROM candidate_scores),
f AS (SELECT source, variable, level, num, count(*) AS frequency FROM long GROUP BY ALL),
p AS (SELECT *, 100.0 * frequency / sum(frequency) OVER (PARTITION BY source, variable) AS percent FROM f)
SELECT source, variable, level, frequency::BIGINT AS frequency, percent,
  sum(percent) OVER (PARTITION BY source, variable ORDER BY num ASC NULLS LAST, level ASC NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_percent
FROM p
"""

DESCRIBE_BY_DEPARTMENT = f"""
WITH c AS ({CLEAN_RESPONSES}),
long AS (
  SELECT department, 'job_satisfaction' AS variable, job_satisfaction AS value FROM c
  UNION ALL SELECT department, 'workload', workload FROM c
  UNION ALL SELECT department, 'autonomy', autonomy FROM c
  UNION ALL SELECT department, 'supervisor_support', supervisor_support FROM c)
SELECT department, variable, count(*)::BIGINT AS n_rows, count(value)::BIGINT AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
  quantile_cont(value, 0.5) AS median, max(value) AS max
FROM long GROUP BY department, variable
"""

REPLACE_ON_REUPLOAD = """
WITH f AS (SELECT DISTINCT file_id, file_name, uploaded_at FROM upload_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) AS rn,
        count(*) OVER (PARTITION BY file_name) AS n_uploads FROM f)
SELECT file_name, file_id AS current_file_id, uploaded_at, n_uploads::INT AS n_uploads,
  (n_uploads - 1)::INT AS n_replaced
FROM r WHERE rn = 1
"""
