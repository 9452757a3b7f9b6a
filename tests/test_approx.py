"""Sketch-based figures stay inside their stated error bounds (checked against
exact answers computed by brute force over the same sales)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import approx
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_distinct_customers_within_five_percent(spark, scale):
    sales = jobs.latest_sales(spark, data_dir(scale))
    est = dict(approx.distinct_customers_by_country_approx(sales).collect())
    exact = dict(sales.groupBy("country").agg(F.count_distinct("customer_ref")).collect())
    assert est.keys() == exact.keys()
    for country, n in exact.items():
        if n == 0:
            assert est[country] == 0
        else:
            assert abs(est[country] - n) <= 0.05 * n, country


@SCALES
def test_quantiles_respect_the_rank_bound(spark, scale):
    sales = jobs.latest_sales(spark, data_dir(scale))
    got = {r["category"]: r for r in approx.sale_value_quantiles_approx(sales).collect()}
    values = {}
    for cat, v in sales.where(F.col("revenue_usd").isNotNull()).select(
            "category", "revenue_usd").collect():
        values.setdefault(cat, []).append(float(v))
    assert got.keys() == values.keys()
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[cat][name]
            lo = sum(1 for v in vs if v < x) + 1
            hi = sum(1 for v in vs if v <= x)
            assert lo <= hi, (cat, name)
            assert min(abs(r - q * n) for r in range(lo, hi + 1)) <= 0.01 * n + 1, (cat, name)


@SCALES
def test_heavy_hitters_found_with_close_counts(spark, scale):
    sales = jobs.latest_sales(spark, data_dir(scale))
    got = dict(approx.heavy_hitter_skus_approx(sales).collect())
    total = sales.count()
    exact = dict(sales.where(F.col("sku").isNotNull()).groupBy("sku").count().collect())
    for sku, n in exact.items():
        if n >= 0.02 * total:
            assert sku in got
        if n < 0.01 * total:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - exact[sku]) <= 0.01 * exact[sku]
