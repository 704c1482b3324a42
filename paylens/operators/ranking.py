"""Order-dependent reductions that stay distributed.

* ``latest_per_key``: newest version of each business key (one shuffle on the key).
* ``row_positions``: dense 0-based positions in a global or per-group order without
  pulling a group into one task: a range-partitioned sort, per-partition counts
  (bounded by partitions x groups) and cumulative offsets.
* ``exact_quantiles``: linear-interpolation quantiles from counted values, spread over
  many tasks even for a hot group (one employer with a third of all rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str | Column],
                   order: Sequence[str | Column], smallest: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (descending, NULLs last), then the
    smallest by ``smallest``.

    Exact repeated lines are identical candidates of one key, so they collapse
    here too.  The choice is deterministic.  The ``row_number() == 1`` filter lets Spark apply a partial
    group limit before the shuffle.
    """
    order_cols = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]
    order_cols += [F.col(c).asc_nulls_last() for c in smallest]
    # Remaining ties between different lines are broken by a hash of the whole row, so a
    # re-evaluation (another branch of the plan, or a recomputed task) picks the same line.
    hashable = [f.name for f in df.schema.fields
                if "map<" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    if hashable:
        order_cols.append(F.xxhash64(*[F.col(c) for c in hashable]).desc())
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn("_latest_rank", F.row_number().over(w))
            .where(F.col("_latest_rank") == 1)
            .drop("_latest_rank"))


def row_positions(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                  position_col: str = "_pos", count_col: str | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row within its group in ``order``.

    Rows are range-partitioned on (groups, order), so a large group spans many
    partitions.  Each partition reports, per group, its first row id and row
    count; a window over that small table gives each (partition, group) its
    offset.  With ``count_col`` the group size is added too.  The partitioned rows
    are stored once in the shared checkpoint folder before the two branches read them.
    """
    sort_cols = [F.col(g) for g in groups] + [F.col(c) if isinstance(c, str) else c for c in order]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Partition ids and row ids are fixed by storing them once: the count branch and
    # the row branch then read the same rows, and a recomputed task cannot renumber.
    ordered = materialize(df.repartitionByRange(n, *sort_cols)
                          .sortWithinPartitions(*sort_cols)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_rowid", F.monotonically_increasing_id()), "positions")
    block = Window.partitionBy(*groups).orderBy("_part")
    counts = (ordered.groupBy(*groups, "_part")
              .agg(F.min("_rowid").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_offset", F.coalesce(
                  F.sum("_n").over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              )
    if count_col:
        counts = counts.withColumn(count_col, F.sum("_n").over(Window.partitionBy(*groups)))
    keep = [*groups, "_part", "_first", "_offset"] + ([count_col] if count_col else [])
    out = ordered.join(counts.select(*keep), on=[*groups, "_part"], how="inner")
    out = out.withColumn(position_col, F.col("_offset") + F.col("_rowid") - F.col("_first"))
    return out.drop("_part", "_rowid", "_first", "_offset")


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Per group and p: the quantile with linear interpolation between order statistics.

    h = (n - 1) p; q = v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).
    Returns (groups..., p, quantile, n); NULL values are ignored.
    """
    named = {f"_q{i}": float(p) for i, p in enumerate(probs)}
    wide = quantile_columns(df, groups, value, named)
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), F.col(c).alias("quantile")) for c, p in named.items()])
    return wide.select(*groups, F.explode(pairs).alias("_pair"), "n").select(*groups, "_pair.*", "n")


def quantile_columns(df: DataFrame, groups: Sequence[str], value: str,
                     named: dict[str, float]) -> DataFrame:
    """Wide form of ``exact_quantiles``: one row per group, one column per name.

    Equal values are counted first, so a common value is one row.  The counted values are
    range-partitioned on (groups, value): a large group spans many partitions, and a running
    count within each block plus the block's offset gives every value its positions.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_w")))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: the block sizes and the running counts must see the same blocks.
    blocks = materialize(counted.repartitionByRange(parts, *groups, "_v")
                         .withColumn("_part", F.spark_partition_id()), "value-counts")
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy(*groups, "_part").agg(F.sum("_w").alias("_size"))
    sizes = sizes.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_part").alias("_p"),
                         F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                         F.sum("_size").over(whole).alias("_n"))
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    running = F.sum("_w").over(Window.partitionBy(*groups, "_part").orderBy("_v"))
    ranked = blocks.withColumn("_upto", running).join(sizes, same).withColumn("_upto", F.col("_upto") + F.col("_before"))

    def at(position: Column) -> Column:
        """The value at a 0-based position: the least one that more rows than that reach up to."""
        return F.min(F.when(F.col("_upto") > position, F.col("_v")))

    found = ranked.groupBy(*groups).agg(F.first("_n").alias("n"), *[
        expr for name, p in named.items() for expr in (
            at(F.floor((F.col("_n") - 1) * F.lit(float(p)))).alias(f"_lo_{name}"),
            at(F.ceil((F.col("_n") - 1) * F.lit(float(p)))).alias(f"_hi_{name}"))])

    def between(name: str, p: float) -> Column:
        h = (F.col("n") - 1) * F.lit(float(p))
        return F.col(f"_lo_{name}") + (h - F.floor(h)) * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))

    return found.select(*groups, *[between(name, p).alias(name) for name, p in named.items()], "n")


def dense_numbers(df: DataFrame, order: Sequence[str], name: str = "employee",
                  start: int = 1) -> DataFrame:
    """Number rows start..start+n-1 in a global order, without a single-task window."""
    out = row_positions(df.withColumn("_all", F.lit(0)), ["_all"], order, position_col=name)
    return out.withColumn(name, (F.col(name) + start).cast("bigint")).drop("_all")
