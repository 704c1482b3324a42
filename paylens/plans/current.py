"""Current employees of the multi-site exports: the base of every benchmark and report.

An employee is (employer_id, payroll number trimmed and upper-cased).  The current
row is the latest pay month, then the latest arrival, then the largest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.pay import package
from paylens.functions.text import employee_key, fold_gender
from paylens.operators.ranking import latest_per_key
from paylens.sources.tables import read_table

EMPLOYEE = ["employer_id", "payroll_number"]
CURRENT_ORDER = ["pay_from_date", "loaded_at", "batch_id"]


def keyed_lines(multisite: DataFrame) -> DataFrame:
    """Normalise the payroll number and drop lines without a number or pay month."""
    return (multisite.withColumn("payroll_number", employee_key("payroll_number"))
            .where(F.col("payroll_number").isNotNull() & F.col("pay_from_date").isNotNull()))


def current_employees(multisite: DataFrame) -> DataFrame:
    """One row per employee: the newest pay month, then arrival, then batch."""
    return latest_per_key(keyed_lines(multisite), EMPLOYEE, CURRENT_ORDER)


def with_package(df: DataFrame) -> DataFrame:
    """Add ``package`` (full-time pay + numeric bonus) and drop rows without full-time pay."""
    return (df.where(F.col("ft_pay_amount").isNotNull())
            .withColumn("package", package("ft_pay_amount", "total_bonus_amount")))


def with_folded_gender(df: DataFrame, out_col: str = "gender") -> DataFrame:
    return df.withColumn(out_col, fold_gender("gender"))


def load_current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current employees read from ``data_dir`` (only the needed columns reach the scan)."""
    src = read_table(spark, data_dir, "payslips_multisite")
    if columns:
        need = sorted(set(columns) | set(EMPLOYEE) | set(CURRENT_ORDER))
        src = src.select(*need)
    return current_employees(src)


def current_packages(spark: SparkSession, data_dir: str, extra: list[str] = ()) -> DataFrame:
    cols = ["ft_pay_amount", "total_bonus_amount", *extra]
    return with_package(load_current(spark, data_dir, cols))
