"""Layout loads: clean each payroll export layout into a keyed table and store it.

Every load reads with the declared schema, reduces each business key to its
latest version (exact repeats are identical candidates, so they collapse in the
same shuffle), derives full-time pay, rounds money to 2 dp (ties to even), drops
incomplete rows and numbers the rows with a dense ``employee`` key in business-key
order.  Each run publishes a new version of the layout's table, so a rerun after a stop
or after new lines arrive leaves exactly the load's result over all lines present.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.pay import (annual_from_weekly, as_number, hourly_from_annual,
                                   hourly_from_monthly, monthly_from_weekly, weekly_from_hourly)
from paylens.functions.text import city_from_location, serial_or_slash_timestamp, year_ends_since
from paylens.operators.cleaning import drop_incomplete, fill_missing, round_doubles
from paylens.operators.ranking import dense_numbers, latest_per_key
from paylens.plans.current import keyed_lines
from paylens.sources.schemas import ALLOWANCE_COLUMNS
from paylens.session import checkpoint_root
from paylens.sources import versions
from paylens.sources.tables import read_table

MULTISITE_OUT = ["employee", "employer_id", "payroll_number", "pay_from_date", "division", "team",
                 "location", "city", "gender", "career_level", "hourly_equivalent",
                 "total_bonus_amount", "salary_per_week_35ft", "salary_per_month_35ft",
                 "salary_annual_35ft", "salary_plus_bonus_35ft"]
ANNUAL_OUT = ["employee", "employer_id", "staff_ref", "batch_id", "division", "team", "location",
              "category", "support_banding", "fee_earner_banding", "gender", "ethnic_category", "age",
              "weekly_hours", "annual_salary", "monthly_salary", "hourly_salary", "total_allowances",
              "bonus_annual", "commission_annual", "total_bonus_commission", "commission_tf",
              "bonus_tf"]
ANNUAL_REQUIRED = ["staff_ref", "division", "team", "location", "category", "support_banding",
                   "fee_earner_banding", "gender", "ethnic_category", "age", "pt_hours", "salary_pa",
                   "actual_salary_tp", "total_allowances_month", "bonus_annual", "commission_annual"]
HOURLY_OUT = ["employee", "employer_id", "employee_ref", "hourly_salary", "annual_salary",
              "total_package", "bonus_non_voucher", "total_bonus", "full_time_equivalent", "bonus_tf",
              "length_service", "years_service", "age", "gender", "location", "division", "category",
              "post_name", "job_level", "job_group", "ethnic_origin", "ethnic_grouping",
              "white_vs_bame"]
ALLOWANCE_OUT = ["employee", "employer_id", "unique_id", "pay_point", "main_band_range", "rank_band",
                 "monthly_pay_basic", "age", "actual_worked_hours", "full_time_equivalent",
                 "service_start_date", "gender", "disability", "ft_pt", "ethnicity",
                 *ALLOWANCE_COLUMNS, "total_allowances", "hourly_pay", "salary_per_week",
                 "salary_per_month", "salary_annual_35_ft"]


def clean_multisite(raw: DataFrame) -> DataFrame:
    """Multi-site exports: one row per employee and pay month with 35-hour pay."""
    lines = keyed_lines(raw)
    latest = latest_per_key(lines, ["employer_id", "payroll_number", "pay_from_date"],
                            ["loaded_at", "batch_id"])
    df = latest.where(F.col("location").isNotNull() & F.col("hourly_equivalent").isNotNull())
    df = df.withColumn("city", city_from_location("location"))
    df = fill_missing(df, {"gender": "Unknown", "career_level": "Unknown",
                           "total_bonus_amount": "No bonus"})
    week = weekly_from_hourly("hourly_equivalent")
    df = df.withColumns({
        "salary_per_week_35ft": week,
        "salary_per_month_35ft": monthly_from_weekly(week),
        "salary_annual_35ft": annual_from_weekly(week),
    })
    df = df.withColumn("salary_plus_bonus_35ft",
                       F.col("salary_annual_35ft") + as_number("total_bonus_amount"))
    df = round_doubles(df.select(*MULTISITE_OUT[1:]))
    df = drop_incomplete(df, except_cols=["salary_plus_bonus_35ft"])
    return number_rows(df, ["employer_id", "payroll_number", "pay_from_date"], MULTISITE_OUT)


def clean_annual(raw: DataFrame) -> DataFrame:
    """Annual-pay exports: the 19-column annual layout with hourly pay and bonus flags."""
    latest = latest_per_key(raw.drop("start_date_last_position", "mat"),
                            ["employer_id", "staff_ref", "batch_id"], ["loaded_at"])
    df = latest.dropna(how="any", subset=ANNUAL_REQUIRED)
    df = df.select(
        "employer_id", "staff_ref", "batch_id", "division", "team", "location", "category",
        "support_banding", "fee_earner_banding", "gender", "ethnic_category", "age",
        F.col("pt_hours").alias("weekly_hours"), F.col("salary_pa").alias("annual_salary"),
        F.col("actual_salary_tp").alias("monthly_salary"),
        hourly_from_annual("salary_pa", "pt_hours").alias("hourly_salary"),
        F.col("total_allowances_month").alias("total_allowances"), "bonus_annual",
        "commission_annual",
        F.coalesce("total_bonus_recipients", F.lit(0.0)).alias("total_bonus_commission"),
        (F.col("commission_annual") > 0).alias("commission_tf"),
        (F.col("bonus_annual") > 0).alias("bonus_tf"))
    return number_rows(round_doubles(df), ["employer_id", "staff_ref", "batch_id"], ANNUAL_OUT)


def clean_hourly(raw: DataFrame, employers: DataFrame) -> DataFrame:
    """Hourly-pay exports: parsed dates, age and service, 35-hour annual pay and package."""
    latest = latest_per_key(raw.drop("notes", "relevant_employee", "qualification_date"),
                            ["employer_id", "employee_ref"], ["loaded_at"])
    df = latest.where(F.lower(F.col("full_pay_relevant_employee")).isNull()
                      | (F.lower(F.col("full_pay_relevant_employee")) != "false"))
    as_of = employers.select("employer_id", "as_of_date")
    df = df.join(as_of, on="employer_id", how="left")
    birth = serial_or_slash_timestamp("birth_date")
    service = serial_or_slash_timestamp("continuous_service_date")
    annual = F.col("hourly_pay") * 35 * 52
    df = df.select(
        "employer_id", "employee_ref", F.col("hourly_pay").alias("hourly_salary"),
        annual.alias("annual_salary"), (annual + F.col("aggregate_bonus")).alias("total_package"),
        F.col("bonus_without_voucher").alias("bonus_non_voucher"),
        F.col("aggregate_bonus").alias("total_bonus"), "full_time_equivalent",
        ((F.col("bonus_without_voucher") > 0) | (F.col("aggregate_bonus") > 0)).alias("bonus_tf"),
        service.alias("length_service"),
        year_ends_since(service, "as_of_date").cast("int").alias("years_service"),
        year_ends_since(birth, "as_of_date").cast("int").alias("age"),
        "gender", "location", "division", "category", "post_name", "job_level", "job_group",
        "ethnic_origin", "ethnic_grouping", "white_vs_bame")
    df = drop_incomplete(round_doubles(df))
    return number_rows(df, ["employer_id", "employee_ref"], HOURLY_OUT)


def clean_allowance(raw: DataFrame) -> DataFrame:
    """Allowance-layout exports: filled and totalled allowances, hourly and 35-hour pay.

    ``ethnic_origin`` and ``spec_location_allowance`` are too sparse to carry
    (``sparse_column_report`` gives the NULL share of every column).
    """
    latest = latest_per_key(raw.drop("ethnic_origin", "spec_location_allowance"), ["employer_id", "unique_id"],
                            ["loaded_at"])
    total = F.aggregate(F.array(*[F.col(c) for c in ALLOWANCE_COLUMNS]), F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    df = fill_missing(latest.withColumn("total_allowances", total),
                      {c: 0.0 for c in ALLOWANCE_COLUMNS})
    hourly = hourly_from_monthly("monthly_pay_basic", "actual_worked_hours")
    week = hourly * 35
    df = df.withColumns({"hourly_pay": hourly, "salary_per_week": week,
                         "salary_per_month": monthly_from_weekly(week),
                         "salary_annual_35_ft": annual_from_weekly(week)})
    df = drop_incomplete(round_doubles(df.select(*ALLOWANCE_OUT[1:])))
    return number_rows(df, ["employer_id", "unique_id"], ALLOWANCE_OUT)


def number_rows(df: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    return dense_numbers(df, order, "employee").select(*columns)


def _stored(df: DataFrame, data_dir: str, layout: str, out_dir: str | None) -> DataFrame:
    """Publish a cleaned layout as the new version of its table and return the stored rows."""
    return versions.replace(df, f"{out_dir or layouts_path(df.sparkSession, data_dir)}/{layout}")


def layouts_path(spark: SparkSession, data_dir: str) -> str:
    """Where the cleaned tables of one data folder are kept unless a folder is named: the same
    place on every run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/payroll-layouts-{zlib.crc32(data_dir.encode()):08x}"


def load_multisite_payroll(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the multi-site layout."""
    return _stored(clean_multisite(read_table(spark, data_dir, "payslips_multisite")), data_dir, "multisite", out_dir)


def load_annual_payroll(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the annual-pay layout."""
    return _stored(clean_annual(read_table(spark, data_dir, "payslips_annual")), data_dir, "annual", out_dir)


def load_hourly_payroll(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the hourly-pay layout."""
    cleaned = clean_hourly(read_table(spark, data_dir, "payslips_hourly"), read_table(spark, data_dir, "employers"))
    return _stored(cleaned, data_dir, "hourly", out_dir)


def load_allowance_payroll(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and store the allowance layout."""
    return _stored(clean_allowance(read_table(spark, data_dir, "payslips_allowance")), data_dir, "allowance", out_dir)


LAYOUT_LOADS = {
    "multisite": ("payslips_multisite", load_multisite_payroll),
    "annual": ("payslips_annual", load_annual_payroll),
    "hourly": ("payslips_hourly", load_hourly_payroll),
    "allowance": ("payslips_allowance", load_allowance_payroll),
}


def load_all_payrolls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the four layout loads and report rows read and written per layout.

    Each layout table is replaced as a whole and only once its new version is complete. A run
    that stops halfway leaves the earlier versions readable; the next run brings every table to
    the load's result over all lines then present."""
    rows = []
    for layout, (table, load) in LAYOUT_LOADS.items():
        read = read_table(spark, data_dir, table).count()
        rows.append((layout, read, load(spark, data_dir, out_dir).count()))
    return spark.createDataFrame(rows, "layout string, rows_read bigint, rows_written bigint")


# Reference SQL (DuckDB).
def _r2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


_LOC_CITY_SQL = ("CASE WHEN location IS NULL THEN NULL WHEN strpos(location, '-') > 0 "
                 "THEN split_part(location, ' ', 1) ELSE string_split(location, ' ')[-1] END")

LOAD_MULTISITE_PAYROLL_SQL = """
WITH l AS (SELECT * REPLACE (upper(trim(payroll_number)) AS payroll_number) FROM payslips_multisite
           WHERE payroll_number IS NOT NULL AND pay_from_date IS NOT NULL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employer_id, payroll_number, pay_from_date
                                                  ORDER BY loaded_at DESC, batch_id DESC) AS rn FROM l)
      WHERE rn = 1 AND location IS NOT NULL AND hourly_equivalent IS NOT NULL),
d AS (
  SELECT employer_id, payroll_number, pay_from_date, division, team, location,
    """ + _LOC_CITY_SQL + """ AS city,
    coalesce(gender, 'Unknown') AS gender, coalesce(career_level, 'Unknown') AS career_level,
    """ + _r2("hourly_equivalent") + """ AS hourly_equivalent,
    coalesce(total_bonus_amount, 'No bonus') AS total_bonus_amount,
    """ + _r2("hourly_equivalent * 35") + """ AS salary_per_week_35ft,
    """ + _r2("hourly_equivalent * 35 * 52 / 12") + """ AS salary_per_month_35ft,
    """ + _r2("hourly_equivalent * 35 * 52") + """ AS salary_annual_35ft,
    """ + _r2("hourly_equivalent * 35 * 52 + try_cast(coalesce(total_bonus_amount, 'No bonus') AS DOUBLE)") + """
      AS salary_plus_bonus_35ft
  FROM r),
k AS (SELECT * FROM d WHERE division IS NOT NULL AND team IS NOT NULL AND location IS NOT NULL
        AND city IS NOT NULL AND hourly_equivalent IS NOT NULL)
SELECT row_number() OVER (ORDER BY employer_id, payroll_number, pay_from_date) AS employee, * FROM k"""

LOAD_ANNUAL_PAYROLL_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employer_id, staff_ref, batch_id
                                                       ORDER BY loaded_at DESC) AS rn FROM payslips_annual)
           WHERE rn = 1),
k AS (SELECT * FROM r WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in ANNUAL_REQUIRED) + """),
d AS (
  SELECT employer_id, staff_ref, batch_id, division, team, location, category, support_banding,
    fee_earner_banding, gender, ethnic_category, age, """ + _r2("pt_hours") + """ AS weekly_hours,
    """ + _r2("salary_pa") + """ AS annual_salary, """ + _r2("actual_salary_tp") + """ AS monthly_salary,
    """ + _r2("CASE WHEN pt_hours <> 0 THEN salary_pa / (52 * pt_hours) END") + """ AS hourly_salary,
    """ + _r2("total_allowances_month") + """ AS total_allowances,
    """ + _r2("bonus_annual") + """ AS bonus_annual, """ + _r2("commission_annual") + """ AS commission_annual,
    """ + _r2("coalesce(total_bonus_recipients, 0)") + """ AS total_bonus_commission,
    commission_annual > 0 AS commission_tf, bonus_annual > 0 AS bonus_tf
  FROM k)
SELECT row_number() OVER (ORDER BY employer_id, staff_ref, batch_id) AS employee, * FROM d"""


def _date_sql(c: str) -> str:
    s = f"trim({c})"
    return (f"CASE WHEN try_cast({s} AS DOUBLE) IS NOT NULL THEN make_timestamp("
            f"try_cast(round((try_cast({s} AS DOUBLE) - 25569) * 86400000000) AS BIGINT)) "
            f"WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') "
            f"THEN try_strptime({s}, '%d/%m/%Y') END")


LOAD_HOURLY_PAYROLL_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employer_id, employee_ref
                                                       ORDER BY loaded_at DESC) AS rn FROM payslips_hourly)
           WHERE rn = 1 AND (full_pay_relevant_employee IS NULL OR lower(full_pay_relevant_employee) <> 'false')),
t AS (SELECT r.*, e.as_of_date, """ + _date_sql("birth_date") + """ AS birth,
        """ + _date_sql("continuous_service_date") + """ AS service
      FROM r LEFT JOIN employers e USING (employer_id)),
d AS (
  SELECT employer_id, employee_ref, """ + _r2("hourly_pay") + """ AS hourly_salary,
    """ + _r2("hourly_pay * 35 * 52") + """ AS annual_salary,
    """ + _r2("hourly_pay * 35 * 52 + aggregate_bonus") + """ AS total_package,
    """ + _r2("bonus_without_voucher") + """ AS bonus_non_voucher, """ + _r2("aggregate_bonus") + """ AS total_bonus,
    """ + _r2("full_time_equivalent") + """ AS full_time_equivalent,
    bonus_without_voucher > 0 OR aggregate_bonus > 0 AS bonus_tf, service AS length_service,
    CASE WHEN service IS NOT NULL THEN greatest(0, year(as_of_date + INTERVAL 1 DAY) - year(service)) END::INT AS years_service,
    CASE WHEN birth IS NOT NULL THEN greatest(0, year(as_of_date + INTERVAL 1 DAY) - year(birth)) END::INT AS age,
    gender, location, division, category, post_name, job_level, job_group, ethnic_origin,
    ethnic_grouping, white_vs_bame
  FROM t),
k AS (SELECT * FROM d WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in HOURLY_OUT[1:]) + """)
SELECT row_number() OVER (ORDER BY employer_id, employee_ref) AS employee, * FROM k"""

_ALLOWANCE_KEEP = [c for c in ALLOWANCE_OUT if c not in ("employee", "ethnic_origin")]
LOAD_ALLOWANCE_PAYROLL_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employer_id, unique_id
                                                       ORDER BY loaded_at DESC) AS rn FROM payslips_allowance)
           WHERE rn = 1),
f AS (SELECT * REPLACE (""" + ", ".join(f"coalesce({c}, 0) AS {c}" for c in ALLOWANCE_COLUMNS) + """) FROM r),
h AS (SELECT *, """ + " + ".join(ALLOWANCE_COLUMNS) + """ AS total_allowances,
        CASE WHEN actual_worked_hours <> 0 THEN monthly_pay_basic / (4 * actual_worked_hours) END AS hourly_pay
      FROM f),
d AS (
  SELECT employer_id, unique_id, """ + ", ".join(
    f"{_r2(c)} AS {c}" if c in ("pay_point", "monthly_pay_basic", "age", "actual_worked_hours",
                                "full_time_equivalent", "service_start_date", *ALLOWANCE_COLUMNS,
                                "total_allowances", "hourly_pay") else c
    for c in _ALLOWANCE_KEEP[2:-3]) + """,
    """ + _r2("hourly_pay * 35") + """ AS salary_per_week,
    """ + _r2("hourly_pay * 35 * 52 / 12") + """ AS salary_per_month,
    """ + _r2("hourly_pay * 35 * 52") + """ AS salary_annual_35_ft
  FROM h),
k AS (SELECT * FROM d WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _ALLOWANCE_KEEP) + """)
SELECT row_number() OVER (ORDER BY employer_id, unique_id) AS employee, * FROM k"""
