"""Baskets, cohorts, upgrades and reach on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import customers

DAY = dt.date


def catalog(spark, *skus):
    return spark.createDataFrame([(s, f"Product {s.split('-')[0]}", "F") for s in skus], "sku string, product_name string, family string")


def test_pairs_count_orders_not_lines(spark):
    rows = [("o1", "A-1", 1), ("o1", "A-2", 1), ("o1", "B-1", None), ("o1", "B-1", 5), ("o2", "A-1", 1), ("o3", "B-1", 1),
            ("o3", "A-1", -1), ("o4", "Z", 1), ("o5", None, 1), ("o6", "C-1", 1)]
    sales = spark.createDataFrame(rows, "order_ref string, sku string, units_sold int")
    out = customers.products_bought_together(sales, catalog(spark, "A-1", "A-2", "B-1", "C-1")).collect()
    # Orders with sales that count are o1, o2, o3 and o6; only o1 holds two products.
    assert [tuple(r) for r in out] == [("Product A", "Product B", 1, 2, 2, 0.25, 1.0)]


def test_an_order_of_all_products_and_most_lines(spark):
    """One order holds most lines of the table and every product; its list stays as short as the catalogue."""
    skus = [f"{i:04d}-x" for i in range(600)]
    sales = (spark.range(60_000).select(F.lit("huge").alias("order_ref"), F.format_string("%04d-x", F.col("id") % 600).alias("sku"),
                                        F.lit(1).alias("units_sold")))
    found = customers.products_bought_together(sales, catalog(spark, *skus))
    assert found.count() == 600 * 599 // 2
    assert found.where("orders_together = 1 AND lift = 1 AND product_a < product_b").count() == 600 * 599 // 2


def test_cohorts_follow_calendar_quarters(spark):
    rows = [("a", DAY(2022, 3, 31), 10), ("a", DAY(2022, 4, 1), None), ("a", DAY(2023, 1, 1), -4), ("b", DAY(2022, 1, 1), 5),
            ("b", DAY(2022, 2, 1), 5), ("c", DAY(2022, 12, 31), 1), (None, DAY(2022, 1, 1), 99), ("d", None, 99)]
    sales = spark.createDataFrame([(c, d, None if r is None else Decimal(r)) for c, d, r in rows],
                                  "customer_ref string, sale_date date, revenue_usd decimal(18,2)")
    found = sorted(tuple(r) for r in customers.customer_cohort_retention(sales).collect())
    assert found == [(DAY(2022, 1, 1), 0, 2, 2, 1.0, Decimal(20)), (DAY(2022, 1, 1), 1, 1, 2, 0.5, None),
                     (DAY(2022, 1, 1), 4, 1, 2, 0.5, Decimal(-4)), (DAY(2022, 10, 1), 0, 1, 1, 1.0, Decimal(1))]


def test_upgrades_lead_to_the_next_day_only(spark):
    rows = [("a", "A-1", 1), ("a", "B-1", 1), ("a", "C-1", 5), ("a", "A-1", 7), ("a", "D-1", 9), ("b", "A-1", 2), ("b", "C-1", 4)]
    sales = spark.createDataFrame([(c, s, DAY(2023, 1, d), 1) for c, s, d in rows],
                                  "customer_ref string, sku string, sale_date date, units_sold int")
    found = sorted(tuple(r)[1:] for r in customers.product_upgrade_paths(sales, catalog(spark, "A-1", "B-1", "C-1", "D-1")).collect())
    assert found == [("Product A", "Product C", 2, 2, 1.0, 3.0), ("Product B", "Product C", 1, 1, 1.0, 4.0),
                     ("Product C", "Product D", 1, 2, 0.5, 4.0)]


def test_reach_is_close_to_exact_counts(spark):
    """Ten slices of 400,000 customers, more than a sketch keeps, against exact counts."""
    ids = F.col("id")
    sales = spark.range(900_000).select(
        F.concat(F.lit("c"), ids % 400_000).alias("customer_ref"), F.element_at(F.array(*map(F.lit, "NSEW")), (ids % 4 + 1).cast("int")).alias("region"),
        F.when(ids % 7 > 0, F.concat(F.lit("k"), ids % 7)).alias("country"), F.date_add(F.lit(DAY(2023, 1, 1)), (F.xxhash64("id") % 180 + 180).cast("int")).alias("sale_date"))
    months = [DAY(2023, m, 1) for m in range(1, 13)]
    filters = [customers.ReachFilter("all"), *[customers.ReachFilter(r, regions=[r]) for r in "NSEW"],
               customers.ReachFilter("first half", months=months[:6]), customers.ReachFilter("k1 in N", ["N"], ["k1"]),
               customers.ReachFilter("k2, k3", countries=["k2", "k3"]), customers.ReachFilter("June", months=months[5:6]),
               customers.ReachFilter("nobody", regions=["X"])]
    out = customers.customer_reach_by_filter(customers.customer_summaries(sales), filters).collect()
    assert len(out) == 45
    month = sales.withColumn("month", F.trunc("sale_date", "month"))
    exact = month.groupBy("customer_ref").agg(*[F.max(f.passes()).alias(f.name) for f in filters]).persist()
    sums = exact.agg(*[F.count_if(F.expr(f"`{r.filter_a}` {op} `{r.filter_b}`")) for r in out for op in ("OR", "AND")]).first()
    single = exact.agg(*[F.count_if(F.col(f"`{f.name}`")).alias(f.name) for f in filters]).first()
    for i, r in enumerate(out):
        either, both = sums[2 * i], sums[2 * i + 1]
        assert r.filter_a < r.filter_b
        assert r.customers_a == pytest.approx(single[r.filter_a], rel=0.03) and r.customers_b == pytest.approx(single[r.filter_b], rel=0.03)
        assert r.customers_either == pytest.approx(either, rel=0.03) and abs(r.customers_both - both) <= 0.03 * either


def test_reach_of_the_standard_filters(spark, sf001):
    out = jobs.customer_reach_by_filter(spark, sf001).collect()
    sales = jobs.latest_sales(spark, sf001).where("customer_ref IS NOT NULL AND year(sale_date) = 2023")
    counts = {r[0]: r[1] for r in sales.groupBy("region").agg(F.count_distinct("customer_ref")).collect()}
    assert len(out) == 45 and all(r.customers_a == counts[r.filter_a[:-5]] for r in out if r.filter_a.endswith("2023"))
