"""Operators against brute-force answers, and the report-level invariants."""

from __future__ import annotations

import statistics
from decimal import Decimal as D

from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators.quantiles import exact_median
from revlens.plans import insights, reports


def test_exact_median_matches_brute_force(spark):
    # Made-up values: odd and even groups, repeated values, a NULL group key
    # and a group whose values are all NULL.
    data = [("a", D(x)) for x in ("1.00", "3.00", "2.00")]
    data += [("b", D(x)) for x in ("1.00", "1.00", "4.00", "10.00")]
    data += [(None, D("5.00")), (None, D("7.00")), ("c", None), ("c", None)]
    data += [("d", D(str(v))) for v in range(1, 1002)]
    df = spark.createDataFrame(data, "g string, v decimal(18,2)")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, "g", "v").collect()}
    groups = {}
    for g, v in data:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(float(v))
    want = {g: (len(vs), statistics.median(vs) if vs else None) for g, vs in groups.items()}
    assert got == want


def test_region_year_totals_sum_to_region_totals(spark, sf001):
    by_year = jobs.total_revenue_by_region_year(spark, sf001)
    summed = dict(by_year.groupBy("region").agg(F.sum("revenue")).collect())
    assert summed == dict(jobs.total_revenue_by_region(spark, sf001).collect())


def test_every_breakdown_sums_to_the_headline_total(spark, sf001):
    sales = jobs.latest_sales(spark, sf001)
    grand = insights.revenue_kpis(sales).first()["revenue"]
    for df in (reports.total_revenue_by_region(sales), reports.product_revenue_by_year(sales),
               reports.category_revenue_by_year(sales), insights.product_revenue_global(sales)):
        assert df.agg(F.sum("revenue")).first()[0] == grand


def test_subsets_hold(spark, sf001):
    def keyset(df, cols):
        return {tuple(r) for r in df.select(*cols).collect()}

    top = keyset(jobs.top_products_per_region(spark, sf001), ["region", "product_name", "revenue"])
    assert top <= keyset(jobs.region_product_revenue(spark, sf001),
                         ["region", "product_name", "revenue"])
    assert keyset(jobs.family_half_year_trend_recent(spark, sf001), ["product_name", "half_year", "year"]) \
        <= keyset(jobs.family_half_year_trend(spark, sf001), ["product_name", "half_year", "year"])
    assert keyset(jobs.family_regional_trend_recent(spark, sf001), ["region", "product_name", "year"]) \
        <= keyset(jobs.family_regional_trend(spark, sf001), ["region", "product_name", "year"])


def test_reports_ignore_input_partitioning(spark, sf001):
    sales = jobs.latest_sales(spark, sf001)
    a = sorted((tuple(r) for r in reports.top_products_per_region(sales).collect()), key=repr)
    b = sorted((tuple(r) for r in reports.top_products_per_region(sales.repartition(13)).collect()),
               key=repr)
    assert a == b


def test_rollup_detail_rows_sum_to_region_rows(spark, sf001):
    out = jobs.revenue_rollup_region_country_year(spark, sf001)
    detail = dict(out.where("level = 'detail'").groupBy("region").agg(F.sum("revenue")).collect())
    region = dict(out.where("level = 'region'").select("region", "revenue").collect())
    assert detail == region


def test_basket_sizes_account_for_every_sale(spark, sf001):
    dist = jobs.basket_size_distribution(spark, sf001)
    lines = dist.agg(F.sum(F.col("lines") * F.col("n_orders"))).first()[0]
    assert lines == jobs.latest_sales(spark, sf001).count()
