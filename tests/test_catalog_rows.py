"""Customer and store reports, wildcard names, running totals and the rollup on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.functions.expressions import name_like
from revlens.operators.running import global_running_total
from revlens.plans import catalog, insights
from revlens.sources.tables import load_sales


@pytest.fixture
def countries(spark):
    return spark.createDataFrame([("Germany", "DE", "Europe", ["Deutschland"])],
                                 "country_name string, iso2 string, region string, aliases array<string>")


def test_repeat_customers_count_orders_not_lines(spark, countries):
    sales = spark.createDataFrame(
        [("Germany", 2023, "a", "o1"), (" deutschland", 2023, "a", "o2"), ("Germany", 2023, "b", "o3"),
         ("Germany", 2023, "b", "o3"), ("Germany", 2023, None, "o4"), ("Nowhere", 2023, "c", "o5")],
        "country string, year int, customer_ref string, order_ref string")
    found = catalog.customer_repeat_rate_by_country(sales, countries).collect()
    assert {tuple(r) for r in found} == {("Germany", 2023, 2, 1, 0.5), (None, 2023, 1, 0, 0.0)}


def test_store_shares_follow_calendar_months(spark, countries):
    day = dt.date
    sales = spark.createDataFrame(
        [("Germany", "A", day(2023, 1, 5), Decimal(30)), ("Germany", "B", day(2023, 1, 9), Decimal(10)),
         ("Germany", "A", day(2023, 2, 1), Decimal(5)), ("Germany", "B", day(2023, 3, 1), Decimal(0)),
         ("Germany", "B", None, Decimal(9))],
        "country string, store_code string, sale_date date, revenue_usd decimal(18,2)")
    found = {(r.store_code, r.month.month): (r.share, r.prior_share)
             for r in catalog.store_share_trend(sales, countries).collect()}
    assert found == {("A", 1): (0.75, None), ("B", 1): (0.25, None), ("A", 2): (1.0, 0.75), ("B", 3): (None, None)}


def test_wildcard_names(spark):
    names = spark.createDataFrame([("Nimbus Buds 2",), ("nimbus buds",), (None,)], "name string")
    assert names.where(name_like("name", "%Buds%")).count() == 1
    assert names.where(name_like("name", "%BUDS", ignore_case=True)).count() == 1


def test_running_total_with_further_columns_numbers_every_row_once(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.lit(1).cast("long").alias("value"),
                                       F.col("id").alias("kept"))
    out = global_running_total(rows, [F.col("key")], "value")
    found = out.agg(F.count_distinct("position"), F.min("position"), F.max("position"),
                    F.count_if(F.col("position") != F.col("cumulative"))).first()
    assert tuple(found) == (400_000, 1, 400_000, 0)


def test_rollup_of_nothing_has_a_total(spark):
    empty = spark.createDataFrame([], "region string, country string, year int, revenue_usd decimal(18,2)")
    assert [tuple(r) for r in insights.revenue_rollup_region_country_year(empty).collect()] == [
        ("total", None, None, None, None, 0)]


def test_sales_from_a_table_in_a_named_database(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    spark.read.parquet(f"{sf001}/product_sales.parquet").limit(7).write.mode("overwrite").saveAsTable("shop.lines")
    assert load_sales(spark, "shop.lines").count() == 7
