"""Stored tables that stay readable while they are rewritten.

A table is a folder with ``data`` and ``log``. Each write adds files of its own version to ``data``
and then one small file to ``log`` that names, for every part written, the version to read. Until
that last step readers see the earlier version, so a write that stops halfway changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VERSION, PART = "_version", "_part_of_table"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of each part, or None for a table without any complete version."""
    try:
        log = spark.read.parquet(f"{path}/log")
    except AnalysisException:
        return None
    return log.groupBy(PART).agg(F.max(VERSION).alias(VERSION))


def _part_name(value: str) -> Column:
    return F.concat(F.lit("p-"), F.coalesce(F.col(value).cast("string"), F.lit("")))


def read(spark: SparkSession, path: str, touched: DataFrame | None = None, part: str = "") -> DataFrame | None:
    """The table as last published, or None if there is none yet; with ``touched``, only the parts
    whose values its column ``part`` holds."""
    log = _log(spark, path)
    if log is None:
        return None
    if touched is not None:
        log = log.join(touched.select(_part_name(part).alias(PART)).distinct(), PART, "left_semi")
    # The folder names are text, whatever they look like.
    fields = [f for f in spark.read.parquet(f"{path}/data").schema if f.name not in (VERSION, PART)]
    schema = StructType([*fields, StructField(VERSION, StringType()), StructField(PART, StringType())])
    return spark.read.schema(schema).parquet(f"{path}/data").join(log, [VERSION, PART], "left_semi").drop(VERSION, PART)


def write_parts(df: DataFrame, path: str, part: str) -> None:
    """Replace the parts of the table that ``df`` holds, one for each value of its column ``part``;
    other parts stay."""
    spark = df.sparkSession
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    parts = df.withColumn(PART, _part_name(part))
    parts.write.partitionBy(PART).parquet(f"{path}/data/{VERSION}={version}")
    try:
        written = spark.read.parquet(f"{path}/data/{VERSION}={version}").select(PART).distinct()
    except AnalysisException:  # no rows, so no files
        return
    written.select(PART, F.lit(version).alias(VERSION)).coalesce(1).write.mode("append").parquet(f"{path}/log")


def replace(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table by ``df`` and return the rows as stored."""
    spark = df.sparkSession
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    stored = f"{path}/data/{VERSION}={version}/{PART}=all"
    df.write.parquet(stored)
    entry = spark.range(1).select(F.lit("all").alias(PART), F.lit(version).alias(VERSION))
    entry.write.mode("append").parquet(f"{path}/log")
    return spark.read.parquet(stored)
