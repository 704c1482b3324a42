"""Cross-layout and publishing jobs: union of layouts, snapshot upsert, pseudonymised
extract and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.pay import hourly_from_annual, hourly_from_monthly, safe_div
from paylens.functions.text import city_from_location, fold_gender, service_years
from paylens.operators.keys import pseudonymize
from paylens.operators.ranking import latest_per_key
from paylens.operators.reports import gap_ratio
from paylens.plans.current import current_employees, keyed_lines
from paylens.session import materialize, scratch_path
from paylens.sources.files import csv_export
from paylens.sources.schemas import MULTISITE_COLUMNS
from paylens.sources.tables import read_table

UNION_COLUMNS = ["layout", "employer_id", "division", "location", "gender", "salary_annual",
                 "salary_hourly"]
SNAPSHOT_KEY = ["employer_id", "payroll_number", "pay_from_date"]
SOURCE_COLUMNS = [name for name, _ in MULTISITE_COLUMNS]
PSEUDONYM_COLUMNS = ["division", "groups", "area", "team", "job_title", "category", "post_name",
                     "benefit_level"]
EXTRACT_COLUMNS = ["employer_id", "division", "groups", "area", "team", "job_title", "category",
                   "company_tenure", "hourly_equivalent", "notice_rule", "gender", "work_style",
                   "qualified_solicitor", "appointment_type", "career_level", "role_level",
                   "ft_pay_amount", "post_name", "benefit_level", "total_bonus_amount", "city",
                   "service_length"]


def union_payrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four layouts as (layout, employer, division, location, gender, annual and hourly pay)."""
    ms = latest_per_key(keyed_lines(read_table(spark, data_dir, "payslips_multisite")),
                        SNAPSHOT_KEY, ["loaded_at", "batch_id"])
    multisite = ms.select(F.lit("multisite").alias("layout"), "employer_id", "division",
                          city_from_location("location").alias("location"), "gender",
                          (F.col("hourly_equivalent") * 35 * 52).alias("salary_annual"),
                          F.col("hourly_equivalent").alias("salary_hourly"))
    an = read_table(spark, data_dir, "payslips_annual").dropDuplicates()
    annual = an.select(F.lit("annual").alias("layout"), "employer_id", "division", "location",
                       "gender", F.col("salary_pa").alias("salary_annual"),
                       hourly_from_annual("salary_pa", "pt_hours").alias("salary_hourly"))
    hr = read_table(spark, data_dir, "payslips_hourly").dropDuplicates()
    hourly = hr.select(F.lit("hourly").alias("layout"), "employer_id", "division", "location",
                       "gender", (F.col("hourly_pay") * 35 * 52).alias("salary_annual"),
                       F.col("hourly_pay").alias("salary_hourly"))
    al = read_table(spark, data_dir, "payslips_allowance").dropDuplicates()
    rate = hourly_from_monthly("monthly_pay_basic", "actual_worked_hours")
    allowance = al.select(F.lit("allowance").alias("layout"), "employer_id",
                          F.col("rank_band").alias("division"),
                          F.lit(None).cast("string").alias("location"), "gender",
                          (rate * 35 * 52).alias("salary_annual"), rate.alias("salary_hourly"))
    return multisite.unionByName(annual).unionByName(hourly).unionByName(allowance)


def layout_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women's to men's mean annual and hourly pay per layout and employer."""
    u = union_payrolls(spark, data_dir).withColumn("gender", fold_gender("gender"))
    out = gap_ratio(u.where(F.col("gender").isNotNull()), ["layout", "employer_id"],
                    {"annual": "salary_annual", "hourly": "salary_hourly"},
                    mean_name="{g}_{k}", ratio_name="ratio_{k}")
    return out.select("layout", "employer_id", "females", "males", "female_annual", "male_annual",
                      "female_hourly", "male_hourly", "ratio_annual", "ratio_hourly")


def reduce_lines(lines: DataFrame) -> DataFrame:
    """Per (employer, payroll number, pay month): the latest arrival, then largest batch."""
    return latest_per_key(keyed_lines(lines), SNAPSHOT_KEY, ["loaded_at", "batch_id"])


def upsert(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Insert update keys missing from the target; replace every non-key column of
    existing keys by the update's values; other target rows stay.

    The keys in both are found and stored first. They are mostly few, so the wide rows of the target stay where they are."""
    replaced = materialize(target.select(*key).join(updates.select(*key), on=key, how="left_semi"), "replaced-keys")
    kept = target.join(replaced, on=key, how="left_anti").select(*target.columns)
    return kept.unionByName(updates.select(*target.columns))


def upsert_payroll_snapshot(spark: SparkSession, data_dir: str,
                            cut: str = "2026-01-01 00:00:00",
                            out_dir: str | None = None) -> DataFrame:
    """Merge lines loaded at or after ``cut`` into the snapshot of lines loaded before it.

    The snapshot and the merged result are written as separate table versions, so
    the merge never overwrites the files it reads.
    """
    base = out_dir or scratch_path(spark, "payroll-snapshot")
    lines = read_table(spark, data_dir, "payslips_multisite")
    t = F.lit(cut).cast("timestamp_ntz")
    target = reduce_lines(lines.where(F.col("loaded_at") < t)).select(*SOURCE_COLUMNS)
    target.write.mode("errorifexists").parquet(f"{base}/v1")
    stored = spark.read.parquet(f"{base}/v1")
    updates = reduce_lines(lines.where(F.col("loaded_at") >= t)).select(*SOURCE_COLUMNS)
    upsert(stored, updates, SNAPSHOT_KEY).write.mode("errorifexists").parquet(f"{base}/v2")
    return spark.read.parquet(f"{base}/v2").select(*SOURCE_COLUMNS)


def anonymized_extract(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Pseudonymised extract of current multi-site employees, written as a CSV folder."""
    cur = current_employees(read_table(spark, data_dir, "payslips_multisite"))
    anon = pseudonymize(cur, "employer_id", PSEUDONYM_COLUMNS, "payroll_number")
    anon = (anon.withColumn("city", city_from_location("location"))
            .withColumn("service_length", service_years("service_length")))
    out = anon.select(*EXTRACT_COLUMNS)
    path = out_path or scratch_path(spark, "anonymized-extract")
    csv_export(out, path)
    return out


def export_payroll_variants(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """CSV folders 'full', 'no_ethnicity' and 'no_tax' of the de-duplicated exports, their files compressed by gzip."""
    base = out_dir or scratch_path(spark, "payroll-variants")
    rows = materialize(read_table(spark, data_dir, "payslips_multisite").dropDuplicates(),
                       "payroll-variants-source")
    variants = {"full": [], "no_ethnicity": ["ethnic_origin"],
                "no_tax": ["tax", "net_pay", "total_gross"]}
    n = rows.count()
    out = []
    for name, drop in variants.items():
        frame = rows.drop(*drop)
        csv_export(frame, f"{base}/{name}", compression="gzip")
        out.append((name, n, len(frame.columns)))
    return spark.createDataFrame(out, "variant string, row_count bigint, column_count int")


# Reference SQL (DuckDB).
UNION_PAYROLLS_SQL = """
WITH l AS (SELECT * REPLACE (upper(trim(payroll_number)) AS payroll_number) FROM payslips_multisite
           WHERE payroll_number IS NOT NULL AND pay_from_date IS NOT NULL),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employer_id, payroll_number, pay_from_date
                                                  ORDER BY loaded_at DESC, batch_id DESC) AS rn FROM l)
      WHERE rn = 1)
SELECT 'multisite' AS layout, employer_id, division,
  CASE WHEN location IS NULL THEN NULL WHEN strpos(location, '-') > 0 THEN split_part(location, ' ', 1)
       ELSE string_split(location, ' ')[-1] END AS location, gender,
  hourly_equivalent * 35 * 52 AS salary_annual, hourly_equivalent AS salary_hourly FROM m
UNION ALL
SELECT 'annual', employer_id, division, location, gender, salary_pa,
  CASE WHEN pt_hours <> 0 THEN salary_pa / (52 * pt_hours) END FROM (SELECT DISTINCT * FROM payslips_annual)
UNION ALL
SELECT 'hourly', employer_id, division, location, gender, hourly_pay * 35 * 52, hourly_pay
FROM (SELECT DISTINCT * FROM payslips_hourly)
UNION ALL
SELECT 'allowance', employer_id, rank_band, NULL, gender,
  CASE WHEN actual_worked_hours <> 0 THEN monthly_pay_basic / (4 * actual_worked_hours) END * 35 * 52,
  CASE WHEN actual_worked_hours <> 0 THEN monthly_pay_basic / (4 * actual_worked_hours) END
FROM (SELECT DISTINCT * FROM payslips_allowance)"""

LAYOUT_PAY_GAP_SQL = "WITH u AS (" + UNION_PAYROLLS_SQL + """),
g AS (SELECT *, CASE WHEN lower(trim(gender)) IN ('female', 'f') THEN 'Female'
                     WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male' END AS g FROM u),
s AS (SELECT layout, employer_id, count(*) FILTER (WHERE g = 'Female') AS females,
        count(*) FILTER (WHERE g = 'Male') AS males,
        avg(salary_annual) FILTER (WHERE g = 'Female') AS female_annual,
        avg(salary_annual) FILTER (WHERE g = 'Male') AS male_annual,
        avg(salary_hourly) FILTER (WHERE g = 'Female') AS female_hourly,
        avg(salary_hourly) FILTER (WHERE g = 'Male') AS male_hourly
      FROM g WHERE g IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN male_annual <> 0 THEN female_annual / male_annual END AS ratio_annual,
  CASE WHEN male_hourly <> 0 THEN female_hourly / male_hourly END AS ratio_hourly FROM s"""

UPSERT_PAYROLL_SNAPSHOT_SQL = """
WITH l AS (SELECT * REPLACE (upper(trim(payroll_number)) AS payroll_number) FROM payslips_multisite
           WHERE payroll_number IS NOT NULL AND pay_from_date IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY employer_id, payroll_number, pay_from_date
                               ORDER BY loaded_at DESC, batch_id DESC) AS rn FROM l)
WHERE rn = 1"""

ANONYMIZED_EXTRACT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (upper(trim(payroll_number)) AS payroll_number),
      row_number() OVER (PARTITION BY employer_id, upper(trim(payroll_number))
                         ORDER BY pay_from_date DESC, loaded_at DESC, batch_id DESC) AS rn
    FROM payslips_multisite WHERE payroll_number IS NOT NULL AND pay_from_date IS NOT NULL)
  WHERE rn = 1)""" + "".join(f""",
d_{c} AS (SELECT employer_id, v, '{c}_' || dense_rank() OVER (PARTITION BY employer_id ORDER BY f, v) AS t
          FROM (SELECT employer_id, {c}::VARCHAR AS v, min(payroll_number) AS f FROM cur
                WHERE {c} IS NOT NULL GROUP BY ALL))""" for c in PSEUDONYM_COLUMNS) + """
SELECT cur.employer_id, """ + ", ".join(
    f"d_{c}.t AS {c}" if c in PSEUDONYM_COLUMNS else
    ("CASE WHEN location IS NULL THEN NULL WHEN strpos(location, '-') > 0 THEN split_part(location, ' ', 1) "
     "ELSE string_split(location, ' ')[-1] END AS city") if c == "city" else
    ("CASE WHEN regexp_matches(service_length, '^\\s*(\\d+) years? (\\d+) months?\\s*$') THEN "
     "round_even(regexp_extract(service_length, '^\\s*(\\d+) years? (\\d+) months?\\s*$', 1)::DOUBLE + "
     "regexp_extract(service_length, '^\\s*(\\d+) years? (\\d+) months?\\s*$', 2)::DOUBLE / 12, 2) "
     "WHEN regexp_matches(service_length, '^\\s*(\\d+) years?\\s*$') THEN "
     "regexp_extract(service_length, '^\\s*(\\d+) years?\\s*$', 1)::DOUBLE END AS service_length")
    if c == "service_length" else f"cur.{c}"
    for c in EXTRACT_COLUMNS[1:]) + "\nFROM cur" + "".join(
    f"\nLEFT JOIN d_{c} ON d_{c}.employer_id = cur.employer_id AND d_{c}.v = cur.{c}::VARCHAR"
    for c in PSEUDONYM_COLUMNS)
