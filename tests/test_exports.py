"""Raw CSV exports against Python's CSV reader, on the given files and on odd made-up ones."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paylens.plans import exports
from paylens.sources import versions
from paylens.sources.csv_text import split_records

PAY = {
    "multisite": ("payroll number", "hourly equivalent", None, 1),
    "annual": ("staff ref", "salary pa", "hours pw", 52),
    "hourly": ("employee ref", "hourly pay", None, 1),
    "allowance": ("unique id", "monthly pay basic", "actual worked hours", 4),
}


def expected(files: list[dict]) -> tuple[dict, set, set]:
    """Loaded records, quarantined (file, record) and skipped files."""
    newest, skipped = {}, set()
    for file in sorted(files, key=lambda x: (x["received_at"], x["file_id"])):
        name = file["file_name"].lower().replace(" ", "_")
        layout = re.search(r"_(\w+?)\.csv$", name[name.rfind("_") :])
        if not layout or layout[1] not in PAY:
            skipped.add(file["file_id"])
            continue
        if (file["employer_id"], name) in newest:
            skipped.add(newest[file["employer_id"], name][0]["file_id"])
        newest[file["employer_id"], name] = file, layout[1]

    def number(text: str | None) -> float | None:
        try:
            return float(text.replace(",", ""))
        except (ValueError, AttributeError):
            return None

    loaded, broken = {}, set()
    for file, layout in newest.values():
        records = [x for x in csv.reader(io.StringIO(file["body"], newline="")) if x]
        names = [x.lower().replace("\n", " ") for x in records[0]]
        for at, fields in enumerate(records[1:], 1):
            if len(fields) != len(names):
                broken.add((file["file_id"], at))
                continue
            row = dict(zip(names, (x or None for x in fields), strict=True))
            staff, amount, hours, factor = PAY[layout]
            pay, worked = number(row[amount]), number(row[hours]) if hours else 1.0
            hourly = pay / (factor * worked) if pay is not None and worked else None
            gender = {"male": 1, "m": 1, "female": 2, "f": 2}.get((row["gender"] or "").strip().lower())
            loaded[file["file_id"], at] = (file["employer_id"], layout, row[staff], row["division"], gender, hourly)
    return loaded, broken, skipped


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_exports_match_a_csv_reader(spark, data_root, scale, tmp_path):
    loaded, broken, skipped = expected(pq.read_table(os.path.join(data_root, scale, "export_files.parquet")).to_pylist())
    out = str(tmp_path / "exports")
    rows = exports.load_export_files(spark, os.path.join(data_root, scale), out).collect()
    assert len(rows) == len(loaded) and broken and (skipped or scale == "odd")
    for row in rows:
        *want, hourly = loaded[row.file_id, row.record]
        assert tuple(row[2:7]) == tuple(want) and row.hourly_pay == (pytest.approx(hourly) if hourly is not None else None)
    assert {(r.file_id, r.record) for r in versions.read(spark, f"{out}/quarantined").collect()} == broken
    assert {r.file_id for r in versions.read(spark, f"{out}/skipped").collect()} == skipped


def test_records_with_odd_quotes(spark):
    # texts made up for this test
    bodies = ['a,b\r\n"x ""y"", z","line\r\nbreak"\r\n\r\n,\n"""","",3\n', 'only "header"', "", 'a\n"open, never closed\n1,2']
    df = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "i int, body string")
    found = [r.x for r in df.orderBy("i").select(split_records(F.col("body")).alias("x")).collect()]
    assert found == [
        [["a", "b"], ['x "y", z', "line\r\nbreak"], ["", ""], ['"', "", "3"]], [['only "header"']], [], [["a"], ['"open, never closed\n1,2']],
    ]
