"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from paylens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="paylens-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Tables with extra nulls, repeated rows and repeated keys, beside the scale folders."""
    return os.path.join(data_root, "odd")


# Key columns and ordering whose ties the jobs may break either way ("any one").
TIE_GROUPS = {
    "payslips_multisite": "employer_id, upper(trim(payroll_number)), pay_from_date, loaded_at, batch_id",
    "payslips_annual": "employer_id, staff_ref, batch_id, loaded_at",
    "payslips_hourly": "employer_id, employee_ref, loaded_at",
    "payslips_allowance": "employer_id, unique_id, loaded_at",
}


@pytest.fixture(scope="session")
def untied_dir(odd_dir, tmp_path_factory) -> str:
    """The odd tables with ambiguous tie groups removed (different lines sharing a key and
    its whole ordering); nulls, exact repeats and key variants stay."""
    import duckdb

    out = tmp_path_factory.mktemp("untied")
    con = duckdb.connect()
    for name in os.listdir(odd_dir):
        table = name.removesuffix(".parquet")
        src = os.path.join(odd_dir, name)
        dst = os.path.join(out, name)
        if table in TIE_GROUPS:
            keys = TIE_GROUPS[table]
            con.execute(f"""COPY (SELECT * FROM read_parquet('{src}') WHERE ({keys}) NOT IN (
                SELECT ({keys}) FROM (SELECT DISTINCT * FROM read_parquet('{src}'))
                GROUP BY ALL HAVING count(*) > 1)) TO '{dst}' (FORMAT parquet)""")
        else:
            con.execute(f"COPY (SELECT * FROM read_parquet('{src}')) TO '{dst}' (FORMAT parquet)")
    return str(out)
