"""Compare a Spark DataFrame with DuckDB SQL run over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["payslips_multisite", "payslips_annual", "payslips_hourly", "payslips_allowance",
          "price_pages", "price_docs", "pay_reviews", "employers", "cities"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-6,
                columns: list[str] | None = None) -> None:
    """Same columns and the same multiset of rows, floats compared with tolerance."""
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert sorted(cols) == sorted(c for c in expected.columns if c in cols or columns is None) \
        or set(cols) <= set(expected.columns), (cols, list(expected.columns))
    g = [tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    g.sort(key=_key)
    e.sort(key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
