"""File and database edges: CSV in and out, JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def csv_scan(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """CSV with a header row; quoted header names and values may hold newlines."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def csv_export(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a new CSV folder with a header row; NULLs become empty fields, outer spaces stay, quotes are doubled."""
    writer = df.write.mode(mode).option("header", True).option("nullValue", "").option("escape", '"').option("compression", compression)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def table_scan(spark: SparkSession, url: str, table_or_query: str,
               names: list[str] | None = None, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole table or a query over JDBC, optionally split on a numeric column, with
    optional column names."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and num_partitions:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    df = reader.load()
    return df.toDF(*names) if names else df


def table_write(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = 10000) -> None:
    """Batched JDBC write (one transaction per partition)."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def layout_files(spark: SparkSession, folder: str, layout: str) -> list[str]:
    """Export files in ``folder`` named ``*_<layout>.csv``, matched ignoring case.

    Only the folder listing is read (through the cluster file system); the files are
    neither opened nor renamed.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    suffix = f"_{layout}.csv".lower()
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(path)
                  if st.isFile() and st.getPath().getName().lower().endswith(suffix))


def layout_scan(spark: SparkSession, folder: str, layout: str, schema: str | None = None) -> DataFrame:
    """Read every export of one layout from a folder (header CSV, multi-line values)."""
    files = layout_files(spark, folder, layout)
    if not files:
        raise FileNotFoundError(f"no *_{layout}.csv export in {folder}")
    return csv_scan(spark, files, schema)
