"""Peer benchmark: trimming, peer means, expected pay, scaled difference and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.ranking import quantile_columns

PEER_ATTRIBUTES = ("division", "team", "career_level")


def trim_to_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                      lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Keep rows whose ``value`` lies within the group's lo / hi quantiles, inclusive."""
    bounds = quantile_columns(df, groups, value, {"_qlo": lo, "_qhi": hi}).drop("n")
    return (df.join(bounds, on=list(groups), how="inner")
            .where(F.col(value).between(F.col("_qlo"), F.col("_qhi")))
            .drop("_qlo", "_qhi"))


def long_attributes(df: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                    extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot attribute columns to (keys..., extra..., attribute, value) rows."""
    cast = df.select(*keys, *extra, *[F.col(a).cast("string").alias(a) for a in attrs])
    return cast.unpivot([*keys, *extra], list(attrs), "attribute", "value")


def peer_means(df: DataFrame, group: str, attrs: Sequence[str] = PEER_ATTRIBUTES,
               value: str = "package") -> DataFrame:
    """Mean ``value`` of the rows sharing each non-null attribute value, per group.

    One unpivot and one aggregate (partial aggregation map-side) for all attributes.
    Returns (group, attribute, value, peer_mean, members).
    """
    long = long_attributes(df, [group], attrs, extra=[value]).withColumnRenamed("value", "_v")
    return (long.where(F.col("_v").isNotNull())
            .groupBy(group, "attribute", "_v")
            .agg(F.avg(value).alias("peer_mean"), F.count(F.lit(1)).alias("members"))
            .withColumnRenamed("_v", "value"))


def peer_benchmark(df: DataFrame, group: str, attrs: Sequence[str] = PEER_ATTRIBUTES,
                   value: str = "package", means: DataFrame | None = None) -> DataFrame:
    """Add norm_salary_<attr>, expected_pay (mean of the non-null norms) and pay_difference.

    The peer-mean table is joined back once per attribute; it holds one row per
    distinct (group, value), so AQE turns these joins into broadcasts when its
    measured size allows and keeps shuffle joins otherwise.
    """
    means = means if means is not None else peer_means(df, group, attrs, value)
    out = df
    for a in attrs:
        m = (means.where(F.col("attribute") == a)
             .select(F.col(group), F.col("value").alias(f"_key_{a}"),
                     F.col("peer_mean").alias(f"norm_salary_{a}")))
        out = (out.withColumn(f"_key_{a}", F.col(a).cast("string"))
               .join(m, on=[group, f"_key_{a}"], how="left").drop(f"_key_{a}"))
    norms = [F.col(f"norm_salary_{a}") for a in attrs]
    total = sum((F.coalesce(n, F.lit(0.0)) for n in norms[1:]), F.coalesce(norms[0], F.lit(0.0)))
    present = sum((n.isNotNull().cast("int") for n in norms[1:]), norms[0].isNotNull().cast("int"))
    out = out.withColumn("expected_pay", F.when(present > 0, total / present))
    return out.withColumn("pay_difference", F.col(value) - F.col("expected_pay"))


def scaled_difference(df: DataFrame, group: str, diff: str = "pay_difference",
                      out_col: str = "sd") -> DataFrame:
    """Min-max scale ``diff`` to [-1, 1] within each group; -1 when the group's range is 0."""
    stats = df.groupBy(group).agg(F.min(diff).alias("_dmin"), F.max(diff).alias("_dmax"))
    span = F.col("_dmax") - F.col("_dmin")
    scaled = F.when(F.col(diff).isNull(), F.lit(None).cast("double")).when(
        span == 0, F.lit(-1.0)).otherwise(
        F.lit(2.0) * (F.col(diff) - F.col("_dmin")) / span - F.lit(1.0))
    return df.join(stats, on=group, how="left").withColumn(out_col, scaled).drop("_dmin", "_dmax")


def peer_label(df: DataFrame, sd: str = "sd", lo: float = -0.6, hi: float = -0.45) -> DataFrame:
    """underpaid (-1) below ``lo``, overpaid (1) above ``hi``, else fairly_paid (0)."""
    s = F.col(sd)
    label = (F.when(s.isNull(), F.lit(None).cast("string"))
             .when(s < lo, F.lit("underpaid")).when(s > hi, F.lit("overpaid"))
             .otherwise(F.lit("fairly_paid")))
    numeric = (F.when(s.isNull(), F.lit(None).cast("int"))
               .when(s < lo, F.lit(-1)).when(s > hi, F.lit(1)).otherwise(F.lit(0)))
    return df.withColumn("pay_label", label).withColumn("numeric_pay_label", numeric)


def pay_status(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
               t: float = 0.1) -> DataFrame:
    """'under' when predicted - actual > t x actual, 'over' when < -t x actual, else 'fair'."""
    gap = F.col(predicted) - F.col(actual)
    band = F.lit(t) * F.col(actual)
    return df.withColumn("status", F.when(gap > band, "under").when(gap < -band, "over")
                         .otherwise("fair"))


def pay_direction(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """'underpaid' when predicted > actual, else 'overpaid' (ties included)."""
    return df.withColumn("direction", F.when(F.col(predicted) > F.col(actual), "underpaid")
                         .otherwise("overpaid"))


def extreme_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows tied at the group's maximum ('max') and at the smallest |value| ('nearest_zero')."""
    v = df.where(F.col(value).isNotNull())
    stats = v.groupBy(group).agg(F.max(value).alias("_max"), F.min(F.abs(value)).alias("_minabs"))
    joined = v.join(stats, on=group)
    top = joined.where(F.col(value) == F.col("_max")).withColumn("kind", F.lit("max"))
    near = joined.where(F.abs(value) == F.col("_minabs")).withColumn("kind", F.lit("nearest_zero"))
    return top.unionByName(near).drop("_max", "_minabs")
