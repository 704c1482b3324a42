"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect).

Each job module states, as a top-level constant, SQL that computes the same
result over the raw tables registered as views under their own names.  The
tests run that SQL in DuckDB and compare it with the Spark job.
"""

CURRENT_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(payroll_number)) AS payroll_number),
           row_number() OVER (PARTITION BY employer_id, upper(trim(payroll_number))
                              ORDER BY pay_from_date DESC, loaded_at DESC, batch_id DESC) AS rn
    FROM payslips_multisite
    WHERE payroll_number IS NOT NULL AND pay_from_date IS NOT NULL)
  WHERE rn = 1)"""

PACKAGE_SQL = CURRENT_SQL + """,
pkg AS (
  SELECT *, ft_pay_amount + coalesce(try_cast(total_bonus_amount AS DOUBLE), 0) AS package
  FROM cur WHERE ft_pay_amount IS NOT NULL)"""

FOLD_GENDER_SQL = """CASE WHEN lower(trim(gender)) IN ('female', 'f') THEN 'Female'
     WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male' END"""

PEER_LABELS_SQL = PACKAGE_SQL + """,
bounds AS (
  SELECT employer_id, quantile_cont(package, 0.05) AS qlo, quantile_cont(package, 0.95) AS qhi
  FROM pkg GROUP BY employer_id),
kept AS (
  SELECT p.* FROM pkg p JOIN bounds b USING (employer_id)
  WHERE p.package BETWEEN b.qlo AND b.qhi),
normed AS (
  SELECT *,
    CASE WHEN division IS NOT NULL THEN avg(package) OVER (PARTITION BY employer_id, division) END
      AS norm_salary_division,
    CASE WHEN team IS NOT NULL THEN avg(package) OVER (PARTITION BY employer_id, team) END
      AS norm_salary_team,
    CASE WHEN career_level IS NOT NULL THEN avg(package) OVER (PARTITION BY employer_id, career_level) END
      AS norm_salary_career_level
  FROM kept),
expected AS (
  SELECT *,
    CASE WHEN (norm_salary_division IS NOT NULL)::INT + (norm_salary_team IS NOT NULL)::INT
              + (norm_salary_career_level IS NOT NULL)::INT > 0
         THEN (coalesce(norm_salary_division, 0) + coalesce(norm_salary_team, 0)
               + coalesce(norm_salary_career_level, 0))
              / ((norm_salary_division IS NOT NULL)::INT + (norm_salary_team IS NOT NULL)::INT
                 + (norm_salary_career_level IS NOT NULL)::INT) END AS expected_pay
  FROM normed),
diffs AS (
  SELECT *, package - expected_pay AS pay_difference FROM expected),
scaled AS (
  SELECT *,
    CASE WHEN pay_difference IS NULL THEN NULL
         WHEN max(pay_difference) OVER w = min(pay_difference) OVER w THEN -1.0
         ELSE 2.0 * (pay_difference - min(pay_difference) OVER w)
              / (max(pay_difference) OVER w - min(pay_difference) OVER w) - 1.0 END AS sd
  FROM diffs WINDOW w AS (PARTITION BY employer_id)),
labels AS (
  SELECT employer_id, payroll_number, gender, package, norm_salary_division, norm_salary_team,
    norm_salary_career_level, expected_pay, pay_difference, sd,
    CASE WHEN sd IS NULL THEN NULL WHEN sd < -0.6 THEN 'underpaid'
         WHEN sd > -0.45 THEN 'overpaid' ELSE 'fairly_paid' END AS pay_label,
    CASE WHEN sd IS NULL THEN NULL WHEN sd < -0.6 THEN -1
         WHEN sd > -0.45 THEN 1 ELSE 0 END::INT AS numeric_pay_label
  FROM scaled)"""

REVIEW_LABELS_SQL = """
reviews AS (
  SELECT employer_id, payroll_number, label FROM (
    SELECT employer_id, upper(trim(payroll_number)) AS payroll_number,
           replace(lower(trim(review_label)), ' ', '_') AS label,
           row_number() OVER (PARTITION BY employer_id, upper(trim(payroll_number))
                              ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM pay_reviews)
  WHERE rn = 1 AND label IN ('underpaid', 'fairly_paid', 'overpaid'))"""
