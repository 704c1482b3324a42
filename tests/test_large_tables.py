"""How jobs spread their work, on small made-up rows: nothing grows that large tables could not hold."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from paylens.plans import etl
from paylens.session import materialize
from paylens.sources.files import csv_scan


def sent_whole(df) -> list[str]:
    """The parts of the plan of ``df`` whose rows are broadcast."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:+-]*", line)[0]) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found.append("\n".join(lines[i:end]))
    return found


def test_exports_are_compressed_and_whole(spark, small_dir, tmp_path):
    [full, *_] = etl.export_payroll_variants(spark, small_dir, str(tmp_path)).collect()
    stored = csv_scan(spark, str(tmp_path / "full"))
    assert stored.count() == full.row_count and len(stored.columns) == full.column_count == 47
    text = stored.agg(F.sum(F.length(F.concat_ws(",", *stored.columns)))).first()[0]
    assert sum(p.stat().st_size for p in Path(tmp_path / "full").glob("part-*")) < text / 2


def test_upsert_leaves_wide_rows_in_place(spark):
    """Only the keys in both tables are sent to the target's rows."""
    columns = "key long, wide string"
    target = materialize(spark.range(3000).select(F.col("id").alias("key"), F.lit("old").alias("wide")), "target")
    updates = spark.createDataFrame([(5, "new"), (9000, "new")], columns)
    merged = etl.upsert(target, updates, ["key"])
    assert any("replaced-keys" in part for part in sent_whole(merged))
    assert merged.count() == 3001 and {tuple(r) for r in merged.where("wide = 'new'").collect()} == {(5, "new"), (9000, "new")}
