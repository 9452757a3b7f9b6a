"""Every report with a plain-SQL statement returns what DuckDB returns for it,
on the small scale and on the tables with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from revlens import jobs
from revlens.plans import report_sql, report_sql_names
from tests.conftest import data_dir
from tests.sql_compare import compare, duck_rows

NAMES = report_sql_names()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(jobs, name)(spark, base)
    cols, expected = duck_rows(report_sql(name), base)
    assert df.columns == cols
    problems = compare([tuple(r) for r in df.collect()], expected)
    assert not problems, problems


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)
