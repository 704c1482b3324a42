"""Keys and pseudonyms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.peers import long_attributes


def pseudonymize(df: DataFrame, group: str, columns: Sequence[str], order: str) -> DataFrame:
    """Replace each value by '<column>_<i>', i numbering the column's distinct non-null values
    per group from 1 in order of first appearance when rows are sorted by ``order``.

    The dictionary (distinct values per group and column, with the first ``order``
    value) is built by one aggregate; its window runs over distinct values only,
    never over rows.  NULL stays NULL.
    """
    long = long_attributes(df, [group], columns, extra=[order]).where(F.col("value").isNotNull())
    first = long.groupBy(group, "attribute", "value").agg(F.min(order).alias("_first"))
    w = Window.partitionBy(group, "attribute").orderBy("_first", "value")
    dictionary = first.withColumn(
        "_token", F.concat(F.col("attribute"), F.lit("_"), F.dense_rank().over(w).cast("string")))
    out = df
    for c in columns:
        d = dictionary.where(F.col("attribute") == c).select(
            group, F.col("value").alias(f"_v_{c}"), F.col("_token").alias(f"_t_{c}"))
        out = (out.withColumn(f"_v_{c}", F.col(c).cast("string"))
               .join(d, on=[group, f"_v_{c}"], how="left")
               .withColumn(c, F.col(f"_t_{c}")).drop(f"_v_{c}", f"_t_{c}"))
    return out
