"""Boundary cases of the column expressions and small operators, on rows built here."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.functions import pay, text
from paylens.operators import cleaning, peers, ranking


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("loc,city", [("Leeds - Dock", "Leeds"), ("HQ Leeds", "Leeds"),
                                      ("Port Elst - Head Office", "Port"), (None, None)])
def test_city_from_location(spark, loc, city):
    assert one(spark, text.city_from_location("v"), loc) == city


def test_spreadsheet_serial_and_slash_dates(spark):
    assert one(spark, text.serial_or_slash_timestamp("v"), "44197.5") == datetime.datetime(2021, 1, 1, 12)
    assert one(spark, text.serial_or_slash_timestamp("v"), "15/06/1990") == datetime.datetime(1990, 6, 15)
    assert one(spark, text.serial_or_slash_timestamp("v"), "31/02/2020") is None
    assert one(spark, text.serial_or_slash_timestamp("v"), "soon") is None


def test_year_ends_since(spark):
    df = spark.createDataFrame([(datetime.date(1990, 6, 15), datetime.date(2022, 4, 1))], "d date, a date")
    assert df.select(text.year_ends_since("d", "a")).first()[0] == 32


@pytest.mark.parametrize("s,years", [("3 years 4 months", 3.33), ("7 years", 7.0), ("n/a", None)])
def test_service_years(spark, s, years):
    assert one(spark, text.service_years("v"), s) == years


def test_pay_from_hourly_and_rounding(spark):
    df = spark.createDataFrame([(20.0,)], "h double")
    w = pay.weekly_from_hourly("h")
    r = df.select(pay.round2(w), pay.round2(pay.monthly_from_weekly(w)), pay.round2(pay.annual_from_weekly(w))).first()
    assert tuple(r) == (700.0, 3033.33, 36400.0)
    # exact binary halves round to even, as NumPy does
    assert one(spark, pay.round2(F.col("v")), 0.125, "v double") == 0.12
    assert one(spark, pay.round2(F.col("v")), 0.375, "v double") == 0.38


def test_fte_package_and_zero_hours(spark):
    df = spark.createDataFrame([(21000.0, 28.0), (21000.0, 0.0)], "p double, h double")
    got = [r[0] for r in df.select(pay.fte_scaled("p", "h", F.lit(35.0))).collect()]
    assert got == [26250.0, None]


@pytest.mark.parametrize("m,band", [(9500, "9000-10000"), (1499.99, "<1500"), (1500, "1500-2000"),
                                    (2000, "2000-3000"), (15000, "15000<")])
def test_salary_band(spark, m, band):
    assert one(spark, pay.salary_band("v"), float(m), "v double") == band


@pytest.mark.parametrize("y,band", [(0.5, "<1"), (1, "1-5"), (5.9, "1-5"), (30, "26-30"), (31, "30<")])
def test_service_band(spark, y, band):
    assert one(spark, pay.service_band("v"), float(y), "v double") == band


@pytest.mark.parametrize("p,fine,coarse", [(45000, "40 - 50", "40 - 69"), (9999, "0 - 10", None),
                                           (2300000, "2300 - 2310", "220 - 9999")])
def test_package_bands(spark, p, fine, coarse):
    assert one(spark, pay.package_band("v"), float(p), "v double") == fine
    assert one(spark, pay.coarse_band("v"), float(p), "v double") == coarse


def test_trim_percentiles_boundaries(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 4, 9, 20)], "g long, v double")
    kept = peers.trim_to_quantiles(df, ["g"], "v", 0.05, 0.95)
    assert sorted(r.v for r in kept.collect()) == [2.0, 4.0, 9.0]
    q = ranking.quantile_columns(df, ["g"], "v", {"lo": 0.05, "hi": 0.95}).first()
    assert q.lo == pytest.approx(1.2) and q.hi == pytest.approx(17.8)


def test_quantiles_match_numpy_with_ties_and_null_groups(spark):
    values = {1: [float((i * 37) % 11) for i in range(200)], 2: [3.0, -1.0, 3.0, 8.5], 3: [4.0], None: [1.0, 2.0]}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [(1, None), (4, None)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(5)
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = {(r.g, r.p): (r.quantile, r.n) for r in ranking.exact_quantiles(df, ["g"], "v", probs).collect()}
    assert got == {(g, p): (pytest.approx(np.quantile(vs, p)), len(vs)) for g, vs in values.items() for p in probs}


def test_dense_numbers_are_one_to_n(spark):
    df = spark.createDataFrame([(i % 3, f"k{i:03d}") for i in range(50)], "g long, k string")
    got = ranking.dense_numbers(df.repartition(5), ["g", "k"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 51))
    assert [(r.g, r.k) for r in got] == sorted((r.g, r.k) for r in got)


def test_peer_label_cut_offs_are_fair(spark):
    df = spark.createDataFrame([(-0.6,), (-0.45,), (-0.61,), (-0.44,), (None,)], "sd double")
    got = [r.pay_label for r in peers.peer_label(df, "sd").collect()]
    assert got == ["fairly_paid", "fairly_paid", "underpaid", "overpaid", None]


def test_pay_status_band(spark):
    df = spark.createDataFrame([(100.0, 111.0), (100.0, 110.0), (100.0, 89.0)], "actual double, predicted double")
    assert [r.status for r in peers.pay_status(df).collect()] == ["under", "fair", "over"]


def test_sparse_column_at_forty_percent_is_dropped(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 1.0), (4, 1.0), (5, 1.0)], "a long, b double")
    assert cleaning.sparse_columns(df, 0.4) == ["b"]


def test_normalize_columns_and_recode(spark):
    df = spark.createDataFrame([("Female", "underpaid")], ["Gender ", "Pay\nLabel"])
    norm = cleaning.normalize_columns(df, {"Gender ": "sex"})
    assert norm.columns == ["sex", "pay_label"]
    coded = cleaning.recode(norm, "pay_label", {"underpaid": 0, "fairly_paid": 1, "overpaid": 2}, "code")
    coded = cleaning.recode(coded, "sex", {"Female": 1, "Male": 2}, "sex_code")
    assert tuple(coded.select("code", "sex_code").first()) == (0, 1)


def test_stratified_folds_balance_each_class(spark):
    from paylens.operators import splits

    rows = [(f"k{i:03d}", "a" if i % 3 else "b") for i in range(90)]
    df = spark.createDataFrame(rows, "key string, label string")
    out = splits.stratified_folds(df, ["key"], "label", 5).groupBy("label", "fold").count().collect()
    sizes = {}
    for r in out:
        sizes.setdefault(r.label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in sizes.values())
