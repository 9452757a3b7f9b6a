"""Results that involve load instants do not depend on the session time zone."""

from __future__ import annotations

import pytest

from revlens import jobs
from revlens.plans import report_sql
from tests.sql_compare import compare, duck_rows


@pytest.mark.parametrize("name", ["late_arrivals_by_month", "revenue_as_of_load_time"])
def test_same_result_in_another_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    _, expected = duck_rows(report_sql(name), sf001)
    assert not compare(rows, expected)
