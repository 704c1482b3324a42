"""Stored tables: a write that stops halfway loses nothing, and reruns bring them up to date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.plans import loads, prices
from paylens.session import scratch_path
from paylens.sources import versions
from paylens.streaming.merge import merge_parts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def largest(df):
    return df.groupBy("month", "key").agg(F.max("value").alias("value"))


def test_a_stopped_merge_keeps_stored_rows(spark, monkeypatch):
    path, schema = scratch_path(spark, "merge"), "month string, key int, value int"
    merge_parts(spark.createDataFrame([("2026-01", 1, 5), ("2026-02", 1, 7)], schema), path, "month", largest)
    update = spark.createDataFrame([("2026-01", 1, 6), ("2026-01", 2, 1), (None, 3, 3)], schema)

    with monkeypatch.context() as patched:  # stop after the data files are written, before they are named
        real = versions.F.lit
        patched.setattr(versions.F, "lit", lambda v: (_ for _ in ()).throw(KeyboardInterrupt) if str(v).startswith("v0") else real(v))
        with pytest.raises(KeyboardInterrupt):
            merge_parts(update, path, "month", largest)
    assert rows(versions.read(spark, path)) == [("2026-01", 1, 5), ("2026-02", 1, 7)]

    for _ in range(2):  # the replay, and a replay of the replay
        merge_parts(update, path, "month", largest)
        got = {tuple(r) for r in versions.read(spark, path).collect()}
        assert got == {("2026-01", 1, 6), ("2026-01", 2, 1), ("2026-02", 1, 7), (None, 3, 3)}


def test_loads_resume_after_a_stop(spark, small_dir, monkeypatch):
    out = scratch_path(spark, "loads")
    with monkeypatch.context() as patched:
        patched.setitem(loads.LAYOUT_LOADS, "hourly", ("payslips_hourly", lambda *_: 1 / 0))
        with pytest.raises(ZeroDivisionError):
            loads.load_all_payrolls(spark, small_dir, out)
    assert versions.read(spark, f"{out}/hourly") is None
    report = {r.layout: r.rows_written for r in loads.load_all_payrolls(spark, small_dir, out).collect()}
    keys = {"multisite": ["payroll_number", "pay_from_date"], "annual": ["staff_ref", "batch_id"], "hourly": ["employee_ref"], "allowance": ["unique_id"]}
    for layout, key in keys.items():
        stored = versions.read(spark, f"{out}/{layout}")
        assert stored.count() == report[layout] == stored.select("employer_id", *key).distinct().count()
        assert stored.agg(F.max("employee")).first()[0] == report[layout]


def test_extracted_prices_replace_the_stored_table(spark, small_dir):
    path = scratch_path(spark, "page-prices")
    for _ in range(2):
        found = rows(prices.extract_price_pages(spark, small_dir, path))
        assert found and rows(versions.read(spark, path)) == found
