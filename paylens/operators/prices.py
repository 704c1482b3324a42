"""Cost-of-living operators: baskets, city-pair price comparison, index and pay adjustment.

The price table is reference data (cities x items); it does not grow with payroll
rows, so the city-pair index it yields is small and bounded by cities squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSUMER = ["Restaurants", "Markets", "Clothing And Shoes", "Transportation", "Sports And Leisure",
            "Utilities (Monthly)", "Childcare"]
RENT = ["Rent Per Month"]
KINDS = {"consumer": CONSUMER, "rent": RENT, "combined": CONSUMER + RENT}


def with_basket_kinds(prices: DataFrame, kinds: dict[str, list[str]] = KINDS) -> DataFrame:
    """One row per price entry and basket kind containing its category (exact names)."""
    arr = F.array_compact(F.array(*[F.when(F.col("category").isin(cats), F.lit(kind))
                                    for kind, cats in kinds.items()]))
    return prices.withColumn("kind", F.explode(arr))


def first_entries(prices: DataFrame) -> DataFrame:
    """When an item repeats within a city's category, keep its first entry."""
    return (prices.groupBy("kind", "city", "category", "item")
            .agg(F.min_by("cost", "position").alias("cost")))


def price_pairs(prices: DataFrame) -> DataFrame:
    """Matched items of every ordered pair of different cities, per basket kind.

    The output is every pair by definition; its size is bounded by the fixed
    reference table (kinds x items x cities squared), not by payroll volume.
    """
    first = first_entries(prices).where(F.col("cost").isNotNull())
    a = first.select("kind", "category", "item", F.col("city").alias("city_a"), F.col("cost").alias("cost_a"))
    b = first.select("kind", "category", "item", F.col("city").alias("city_b"), F.col("cost").alias("cost_b"))
    pairs = a.join(b, on=["kind", "category", "item"]).where(
        (F.col("city_a") != F.col("city_b")) & (F.col("cost_b") != 0))
    return pairs.withColumn("pct_diff", F.lit(100.0) * F.col("cost_a") / F.col("cost_b") - F.lit(100.0))


def cost_index(pairs: DataFrame) -> DataFrame:
    """Unweighted mean percentage difference over matched items per kind and city pair."""
    return (pairs.groupBy("kind", "city_a", "city_b")
            .agg(F.avg("pct_diff").alias("mean_pct_diff"), F.count(F.lit(1)).alias("item_count")))


def adjust_for_location(df: DataFrame, index: DataFrame, reference: str, city: str,
                        pay: str, out_col: str = "adjusted_pay") -> DataFrame:
    """pay x (1 + diff / 100), diff = index(reference city -> employee city); 0 for the same
    city; unknown pairs keep the pay.  The index is cities squared, so it is broadcast."""
    idx = index.select(F.col("city_a").alias("_ra"), F.col("city_b").alias("_cb"),
                       F.col("mean_pct_diff").alias("_idx"))
    j = df.join(idx, (F.col(reference) == F.col("_ra")) & (F.col(city) == F.col("_cb")),
                "left")
    diff = F.when(F.col(reference) == F.col(city), F.lit(0.0)).otherwise(F.col("_idx"))
    j = j.withColumn("pct_diff", diff).drop("_ra", "_cb", "_idx")
    return j.withColumn(out_col, F.when(F.col("pct_diff").isNull(), F.col(pay)).otherwise(
        F.col(pay) * (F.lit(1.0) + F.col("pct_diff") / F.lit(100.0))))
