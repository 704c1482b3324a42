"""Stream fetched price pages into the city price table.

A city's rows are replaced only when a newer valid page (fetched_at, then page_id)
arrives; older or rejected pages change nothing.  The table is stored in parts by city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.ranking import latest_per_key
from paylens.plans.prices import latest_valid_pages
from paylens.sources import prices as src
from paylens.sources.schemas import SCHEMAS
from paylens.sources import versions
from paylens.streaming.merge import merge_parts

OUTPUT = [*src.PRICE_COLUMNS, "page_id"]


def _keep_newest_page(df: DataFrame) -> DataFrame:
    """Per city keep only the rows of its newest page."""
    newest = latest_per_key(df.select("city", "fetched_at", "page_id").distinct(), ["city"],
                            ["fetched_at", "page_id"])
    return df.join(newest.select("city", "page_id"), on=["city", "page_id"], how="left_semi")


def apply_batch(batch: DataFrame, epoch_id: int, target_path: str) -> None:
    latest = latest_valid_pages(batch)
    rows = src.extract_page_prices(latest, ["city", "page_id", "fetched_at"])
    merge_parts(rows.select(*OUTPUT, "fetched_at"), target_path, "city", _keep_newest_page)


def run_price_refresh(spark: SparkSession, source_dir: str, target_path: str,
                      checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every page file present now, then return the city price table."""
    reader = spark.readStream.schema(SCHEMAS["price_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_path)
         .foreachBatch(lambda df, epoch: apply_batch(df, epoch, target_path))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return versions.read(spark, target_path).select(*OUTPUT)
