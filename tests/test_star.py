"""Sales built from the shared star-schema tables reproduce the control totals."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale, rows, total", [
    ("sf0.001", 6000, D("301270840.87")),
    ("sf0.01", 60000, D("3024008734.24")),
])
def test_adapter_control_totals(spark, scale, rows, total):
    sales = jobs.star_schema_sales_adapter(spark, data_dir(scale))
    got = sales.agg(F.count(F.lit(1)), F.sum("revenue_usd")).first()
    assert (got[0], got[1]) == (rows, total)


def test_region_totals_at_small_scale(spark, sf001):
    out = dict(jobs.star_total_revenue_by_region(spark, sf001).collect())
    assert out == {"ASIA": D("621949859.38"), "EUROPE": D("617998221.35"),
                   "AMERICA": D("606414090.03"), "AFRICA": D("588918633.02"),
                   "MIDDLE EAST": D("588727930.46")}


def test_reports_run_on_star_sales(spark, sf001):
    sales = jobs.star_schema_sales_adapter(spark, sf001)
    from revlens.plans import reports
    out = dict(reports.total_revenue_by_region(sales).collect())
    assert out == dict(jobs.star_total_revenue_by_region(spark, sf001).collect())
