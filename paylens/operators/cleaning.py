"""Cleaning operators: rounding, filling, sparse-column and incomplete-row removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.pay import round2


def round_doubles(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Round every DOUBLE column to 2 dp, ties to even on the scaled value."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType) and f.name not in exclude:
            cols.append(round2(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Per-column constants for NULLs (e.g. 'Unknown', 'No bonus', 0)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def drop_incomplete(df: DataFrame, except_cols: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a NULL in any column other than ``except_cols``."""
    return df.dropna(how="any", subset=[c for c in df.columns if c not in except_cols])


def sparse_columns(df: DataFrame, max_null: float = 0.4) -> list[str]:
    """Columns whose NULL share reaches ``max_null`` (one aggregate; one small row to the driver)."""
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns]).first()
    n = row["_n"] or 0
    if n == 0:
        return []
    return [c for c in df.columns if row[c] / n >= max_null]


def drop_sparse_columns(df: DataFrame, max_null: float = 0.4,
                        protect: Sequence[str] = ()) -> DataFrame:
    """Keep columns whose NULL share is strictly below ``max_null``."""
    drop = [c for c in sparse_columns(df, max_null) if c not in protect]
    return df.drop(*drop)


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Canonical column names: explicit renames first, then trimmed, lower-cased, with
    runs of spaces, line breaks and punctuation turned into single underscores."""
    import re

    renames = renames or {}

    def canon(name: str) -> str:
        name = renames.get(name, name)
        return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")

    return df.toDF(*[canon(c) for c in df.columns])


def recode(df: DataFrame, column: str, mapping: dict, out_col: str | None = None,
           default=None) -> DataFrame:
    """Map values through a fixed dictionary (a literal map, no join); others get ``default``."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    looked = F.element_at(F.create_map(*pairs), F.col(column).cast("string"))
    return df.withColumn(out_col or column, F.coalesce(looked, F.lit(default)) if default is not None else looked)
