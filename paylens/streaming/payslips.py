"""Stream multi-site export lines into a table holding the latest line per employee-month.

No watermark drops anything: lines that arrive weeks after their pay month are
merged like any other.  The target is stored in parts by pay month, so a micro-batch
rewrites only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans.current import keyed_lines
from paylens.plans.etl import SOURCE_COLUMNS, SNAPSHOT_KEY
from paylens.operators.ranking import latest_per_key
from paylens.sources.schemas import SCHEMAS
from paylens.sources import versions
from paylens.streaming.merge import merge_parts

PARTITION = "pay_month"


def _latest(df: DataFrame) -> DataFrame:
    # The choice between tied lines must hang on the line alone, so the part is taken off and put back.
    return _with_part(latest_per_key(df.drop(PARTITION), SNAPSHOT_KEY, ["loaded_at", "batch_id"]))


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.date_format("pay_from_date", "yyyy-MM"))


def apply_batch(batch: DataFrame, epoch_id: int, target_path: str) -> None:
    # Not reduced here: the merge keeps the latest of new and stored lines in one shuffle.
    updates = _with_part(keyed_lines(batch).select(*SOURCE_COLUMNS))
    merge_parts(updates, target_path, PARTITION, _latest)


def start_payslip_ingest(spark: SparkSession, source_dir: str, target_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the stream from a folder of arriving export files; returns the query handle."""
    reader = spark.readStream.schema(SCHEMAS["payslips_multisite"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, epoch: apply_batch(df, epoch, target_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target_path: str) -> DataFrame:
    """The upserted table: one row per key with all source columns."""
    return versions.read(spark, target_path).select(*SOURCE_COLUMNS)


def run_payslip_ingest(spark: SparkSession, source_dir: str, target_path: str,
                       checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file present now, then return the upserted table."""
    q = start_payslip_ingest(spark, source_dir, target_path, checkpoint_path, max_files_per_trigger)
    q.awaitTermination()
    return read_ingested(spark, target_path)
