"""Source and sink edges on small files written by the tests."""

from __future__ import annotations

import os

from paylens.sources import files


def test_csv_header_with_newlines_round_trip(spark, tmp_path):
    path = tmp_path / "Client_Annual.csv"
    # made up for the test: a header cell holding a line break, as spreadsheet exports do
    path.write_text('staff ref,"Salary\nPA"\nA1,100.5\nA2,\n', encoding="utf-8")
    df = files.csv_scan(spark, str(path))
    assert df.columns == ["staff ref", "Salary\nPA"]
    assert sorted((r[0], r[1]) for r in df.collect()) == [("A1", "100.5"), ("A2", None)]
    out = tmp_path / "out"
    files.csv_export(df, str(out))
    back = files.csv_scan(spark, str(out))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_layout_files_match_ignoring_case(spark, tmp_path):
    for name in ("acme_ANNUAL.csv", "other_annual.CSV", "acme_hourly.csv", "notes.txt"):
        (tmp_path / name).write_text("a\n1\n", encoding="utf-8")
    got = [os.path.basename(p) for p in files.layout_files(spark, str(tmp_path), "annual")]
    assert got == ["acme_ANNUAL.csv", "other_annual.CSV"]
    assert files.layout_scan(spark, str(tmp_path), "annual").count() == 2


def test_jdbc_round_trip_in_process(spark):
    # Embedded in-memory Derby lives inside this JVM: no server and no port.
    url = "jdbc:derby:memory:paylens_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(i, f"e{i}", float(i) * 1.5) for i in range(1, 21)],
                               "employee long, name string, pay double")
    files.table_write(df, url, "payroll", mode="overwrite", properties=props)
    back = files.table_scan(spark, url, "payroll", properties=props, partition_column="employee",
                            lower=1, upper=20, num_partitions=4)
    assert back.count() == 20
    q = files.table_scan(spark, url, 'SELECT "name", "pay" FROM payroll WHERE "pay" > 15',
                         names=["who", "amount"], properties=props)
    assert q.columns == ["who", "amount"] and q.count() == 10
