"""Results worked out by hand for missing dates, empty classes, constants and awkward text."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from paylens.functions.text import year_ends_since
from paylens.operators.multivariate import _corr, _covariance
from paylens.sources.files import csv_export, csv_scan


def test_years_since_a_missing_date_are_missing(spark):
    day = datetime.date
    df = spark.createDataFrame([(day(2020, 5, 1), day(2025, 4, 5)), (None, day(2025, 4, 5)), (day(2030, 1, 1), day(2025, 4, 5))], "a date, b date")
    assert [r[0] for r in df.select(year_ends_since("a", "b")).collect()] == [5, None, 0]


def test_constant_variable_has_no_correlation():
    x = np.column_stack([np.ones(500), np.full(500, 0.1 + 0.2), np.arange(500.0), np.zeros(500)])
    z = x.T @ x
    import paylens.operators.multivariate as multivariate

    original, multivariate._matrix = multivariate._matrix, lambda _: z
    try:
        r, constant = _corr(_covariance(pd.DataFrame())[1])
    finally:
        multivariate._matrix = original
    assert constant.tolist() == [True, False] and r[0, 1] == 0


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    rows = [(" a ", 'say "x", twice'), ("b", "two\nlines")]
    csv_export(spark.createDataFrame(rows, "a string, b string").coalesce(1), str(tmp_path / "out"))
    back = csv_scan(spark, str(tmp_path / "out")).orderBy(F.trim("a")).collect()
    assert [tuple(r) for r in back] == rows
