"""Reproducible row assignment: cohorts, holdouts and cross-validation folds.

Assignments are pure functions of the row's key and a seed (a 64-bit xxhash),
so they do not change with partitioning, ordering or the presence of other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def unit_hash(keys: Sequence[str | Column], seed: int) -> Column:
    """A value in [0, 1) determined by the key columns and the seed."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(*cols, F.lit(int(seed))), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def holdout(df: DataFrame, keys: Sequence[str], test_share: float = 0.25, seed: int = 42,
            out_col: str = "is_test") -> DataFrame:
    return df.withColumn(out_col, unit_hash(keys, seed) < F.lit(test_share))


def folds(df: DataFrame, keys: Sequence[str], k: int = 10, repeats: int = 3,
          seed: int = 42) -> DataFrame:
    """One row per input row and repeat, with ``fold`` in 0..k-1."""
    rep = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    fold = F.floor(unit_hash([*keys, "repeat"], seed) * k).cast("int")
    return rep.withColumn("fold", fold)


def cohort(df: DataFrame, column: str, value: str, out_col: str = "is_train",
           short_forms: dict[str, str] | None = None) -> DataFrame:
    """True when the trimmed, case-folded column equals the folded split value."""
    def fold(c: Column) -> Column:
        v = F.lower(F.trim(c))
        for short, full in (short_forms or {}).items():
            v = F.when(v == short, F.lit(full)).otherwise(v)
        return v
    target = fold(F.lit(value))
    return df.withColumn(out_col, F.coalesce(fold(F.col(column)) == target, F.lit(False)))


def stratified_folds(df: DataFrame, keys: Sequence[str], label: str, k: int = 5,
                     seed: int = 42, group: Sequence[str] = ()) -> DataFrame:
    """Folds 0..k-1 balanced within each class: rows of a class (per group) are ordered by a
    seeded key hash and dealt round-robin, so every fold gets each class's share to within
    one row.  Positions come from the distributed ``row_positions``."""
    from paylens.operators.ranking import row_positions

    h = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in keys], F.lit(int(seed))))
    ranked = row_positions(h, [*group, label], ["_h", *keys], position_col="_p")
    return ranked.withColumn("fold", (F.col("_p") % k).cast("int")).drop("_h", "_p")
