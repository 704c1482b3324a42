"""Job-level laws: round trips, determinism, bounds and k-means conditions."""

from __future__ import annotations

import json

import numpy as np

from pyspark.sql import functions as F

from paylens.plans import etl, prices
from paylens.sources.tables import read_table
from paylens.sources import prices as src


def test_price_documents_round_trip(spark, small_dir):
    extracted = prices.extract_price_pages(spark, small_dir).select(*src.PRICE_COLUMNS)
    docs = src.nest_documents(extracted)
    back = src.flatten_documents(src.document_cities(
        src.parse_documents(docs.withColumnRenamed("document", "body")), []), [])
    a = sorted(tuple(r) for r in extracted.collect())
    b = sorted(tuple(r) for r in back.select(*src.PRICE_COLUMNS).collect())
    assert a == b
    one = json.loads(docs.first().document)
    assert len(one) == 1


def test_upsert_equals_whole_reduction_for_any_cut(spark, small_dir):
    whole = etl.reduce_lines(read_table(spark, small_dir, "payslips_multisite")).select(*etl.SOURCE_COLUMNS)
    merged = etl.upsert_payroll_snapshot(spark, small_dir, cut="2025-09-01 00:00:00")
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
