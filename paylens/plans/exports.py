"""Raw CSV exports of employers: routed to their layout, checked record by record and made comparable."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.pay import as_number, hourly_from_annual, hourly_from_monthly
from paylens.operators.cleaning import recode
from paylens.session import checkpoint_root, materialize
from paylens.sources import versions
from paylens.sources.csv_text import canonical_name, split_records
from paylens.sources.tables import read_table

#: For each layout: the column that identifies a person, and hourly pay from the amounts of a record.
EXPORT_LAYOUTS: dict[str, tuple[str, Callable[[Callable[[str], Column]], Column]]] = {
    "multisite": ("payroll_number", lambda amount: amount("hourly_equivalent")),
    "annual": ("staff_ref", lambda amount: hourly_from_annual(amount("salary_pa"), amount("hours_pw"))),
    "hourly": ("employee_ref", lambda amount: amount("hourly_pay")),
    "allowance": ("unique_id", lambda amount: hourly_from_monthly(amount("monthly_pay_basic"), amount("actual_worked_hours"))),
}
GENDER_CODES = {"male": 1, "m": 1, "female": 2, "f": 2}


def route_files(files: DataFrame) -> DataFrame:
    """Add ``layout``, read from the end of the file name, and why a file is not loaded in ``skipped``.

    Only the newest of an employer's files of one name counts; case and spaces in names do not matter.
    """
    name = F.replace(F.lower("file_name"), F.lit(" "), F.lit("_"))
    layout = F.regexp_extract(name, rf"_({'|'.join(EXPORT_LAYOUTS)})\.csv$", 1)
    newest = Window.partitionBy("employer_id", name).orderBy(F.desc("received_at"), F.desc("file_id"))
    return files.withColumn("layout", F.nullif(layout, F.lit(""))).withColumn(
        "skipped", F.when(F.col("layout").isNull(), "no layout in the name").when(F.row_number().over(newest) > 1, "sent again later"))


def read_records(files: DataFrame) -> DataFrame:
    """One row for each data record of ``body``: its position, its fields and the names in the first record."""
    records = files.withColumn("_records", split_records(F.col("body"))).where(F.size("_records") > 1)
    names = F.transform(F.get("_records", F.lit(0)), canonical_name)
    data = F.slice("_records", F.lit(2), F.size("_records") - 1)
    rows = records.select("file_id", "employer_id", "file_name", "layout", names.alias("names"), F.posexplode(data).alias("_at", "fields"))
    return rows.withColumn("record", F.col("_at") + 1).drop("_at")


def _value(name: str) -> Column:
    """The field under a column name; empty text and columns that the file lacks are NULL."""
    return F.nullif(F.get("fields", F.array_position("names", F.lit(name)) - 1), F.lit(""))


def _amount(name: str) -> Column:
    """A number that may have thousands commas, else NULL."""
    text = F.replace(F.trim(_value(name)), F.lit(","), F.lit(""))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), as_number(text))


def comparable_pay(records: DataFrame) -> DataFrame:
    """Staff reference, division, gender code and hourly pay of every record, whatever its layout."""
    staff, hourly = F.lit(None).cast("string"), F.lit(None).cast("double")
    for layout, (reference, pay) in EXPORT_LAYOUTS.items():
        here = F.col("layout") == layout
        staff, hourly = F.when(here, _value(reference)).otherwise(staff), F.when(here, pay(_amount)).otherwise(hourly)
    rows = records.select(
        "file_id", "record", "employer_id", "layout", staff.alias("staff_ref"), _value("division").alias("division"),
        F.lower(F.trim(_value("gender"))).alias("gender_code"), hourly.alias("hourly_pay"))
    return recode(rows, "gender_code", GENDER_CODES)


def load_export_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load employers' raw CSV exports as comparable hourly pay and return the stored rows.

    Three tables are replaced in ``out_dir`` (by default a fixed place under the shared checkpoint
    folder): ``loaded``; ``quarantined``, records with a field too few or too many, with their file and
    position; ``skipped``, files that were not read and why.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/export-files-{zlib.crc32(data_dir.encode()):08x}"
    files = route_files(read_table(spark, data_dir, "export_files"))
    versions.replace(files.where("skipped is not null").select("file_id", "employer_id", "file_name", "received_at", "skipped"), f"{out_dir}/skipped")
    records = materialize(read_records(files.where("skipped is null")), "export-records")
    whole = F.size("fields") == F.size("names")
    broken = records.where(~whole).select("file_id", "employer_id", "file_name", "record", "fields", F.size("names").alias("expected_fields"))
    versions.replace(broken, f"{out_dir}/quarantined")
    return versions.replace(comparable_pay(records.where(whole)), f"{out_dir}/loaded")
