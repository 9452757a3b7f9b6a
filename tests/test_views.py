"""Dashboard SQL run through the registered views gives the reports' answers."""

from __future__ import annotations

from revlens import jobs
from revlens.sources.views import register_views


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_views_registered(spark, sf001):
    names = register_views(spark, sf001)
    assert {"sales", "product_sales", "country_map"} <= set(names)
    assert spark.table("sales").count() == spark.table("product_sales").select("sale_id").distinct().count()


def test_region_totals_in_sql(spark, sf001):
    register_views(spark, sf001)
    sql = spark.sql("""
        SELECT region, SUM(revenue_usd)::NUMERIC(38, 2) AS revenue
        FROM sales
        GROUP BY region
        ORDER BY revenue DESC NULLS FIRST, region""")
    assert rows(sql) == rows(jobs.total_revenue_by_region(spark, sf001))


def test_leading_products_in_sql(spark, sf001):
    """A product leads when fewer than three of its region's products have a greater total."""
    register_views(spark, sf001)
    totals = {}
    for region, product, revenue in spark.sql(
            "SELECT region, product_name, SUM(revenue_usd) FROM sales GROUP BY ALL").collect():
        totals.setdefault(region, {})[product] = float("inf") if revenue is None else revenue
    expected = {(region, product) for region, found in totals.items() for product, revenue in found.items()
                if sum(other > revenue for other in found.values()) < 3}
    report = jobs.top_products_per_region(spark, sf001).collect()
    assert {(r.region, r.product_name) for r in report} == expected
