"""Each report with reference SQL returns exactly the rows DuckDB computes from the raw tables.

The comparison runs on the sf0.01 tables and on the small tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from palletry import jobs
from palletry.oracles import reference_sql
from tests.conftest import rows_of

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(name, spark, duck, data_dir):
    sql = reference_sql()[name]
    expected = duck.execute(sql).fetchall()
    columns = [d[0] for d in duck.description]
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    assert df.columns == columns
    assert rows_of(df.collect()) == rows_of(expected)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql_on_odd_rows(name, spark, duck_odd, data_dir):
    sql = reference_sql()[name]
    expected = duck_odd.execute(sql).fetchall()
    columns = [d[0] for d in duck_odd.description]
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    assert df.columns == columns
    assert rows_of(df.collect()) == rows_of(expected)
