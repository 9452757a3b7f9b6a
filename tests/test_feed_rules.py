"""Version picking, corrections and row rules on small made-up feed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from revlens.operators import first_versions, latest_versions
from revlens.operators.running import global_running_total
from revlens.plans import adjustments, quality
from revlens.sources.schemas import PRODUCT_CATALOG, PRODUCT_SALES, SALE_ADJUSTMENTS

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def sale(sale_id, batch_id, hours, revenue, **kw):
    row = dict(sale_id=sale_id, batch_id=batch_id, ingested_at=T0 + dt.timedelta(hours=hours),
               order_ref="O1", store_code="DE-001", customer_ref=None,
               sale_date=dt.date(2023, 12, 30), year=2023, quarter="Q4", region="Europe",
               country="Germany", sku="S1", product_name="Nimbus Phone 15",
               category="Smartphone", category_id=3, units_sold=1,
               unit_price_usd=D("100.00"), revenue_usd=revenue, remarks=None)
    row.update(kw)
    return tuple(row[f.name] for f in PRODUCT_SALES.fields)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        sale(1, 10, 0, D("100.00")),
        sale(1, 11, 5, D("90.00")),        # re-sent later with amended revenue
        sale(1, 12, 5, D("80.00")),        # same load time, higher batch wins
        sale(2, 10, 0, D("50.00")),
        sale(2, 10, 0, D("50.00")),        # exact copy in the same delivery
        sale(3, 13, 1, None, sale_date=None, year=2023, quarter="q3", region="europe",
             country=" Deutschland ", sku="XX", category_id=99, units_sold=0),
        sale(4, 13, 1, D("500.00"), country="Atlantis", units_sold=2),
    ]
    return spark.createDataFrame(rows, PRODUCT_SALES)


def test_latest_and_first_versions(feed):
    latest = {r["sale_id"]: (r["batch_id"], r["revenue_usd"]) for r in latest_versions(feed).collect()}
    assert latest[1] == (12, D("80.00")) and latest[2] == (10, D("50.00"))
    first = {r["sale_id"]: r["batch_id"] for r in first_versions(feed).collect()}
    assert first[1] == 10
    assert latest_versions(feed).count() == 4


def test_result_does_not_depend_on_partitioning(feed):
    a = sorted(tuple(r) for r in latest_versions(feed).collect())
    b = sorted(tuple(r) for r in latest_versions(feed.repartition(5, "batch_id")).collect())
    assert a == b


def test_row_rules(spark, feed, sf001):
    from revlens.sources import load_table
    catalog = spark.createDataFrame(
        [("S1", "Nimbus Phone 15", "Nimbus Phone", "Smartphone", 3, D("100.00"),
          dt.date(2023, 9, 1), None, (128, "Black", "K1"))], PRODUCT_CATALOG)
    out = quality.sales_row_validation(feed, catalog, load_table(spark, sf001, "country_map"),
                                       load_table(spark, sf001, "category_codes"))
    rules = {}
    for r in out.collect():
        rules.setdefault(r["sale_id"], set()).add(r["rule"])
    assert 1 not in rules and 2 not in rules
    assert rules[3] == {"missing_date", "missing_revenue", "unknown_sku", "year_mismatch",
                        "quarter_mismatch", "region_mismatch", "unknown_category", "bad_units"}
    assert rules[4] == {"unknown_country", "revenue_over_gross"}
    assert out.where("sale_id = 2").count() == 0


def test_duplicate_report(feed):
    out = {r["sale_id"]: tuple(r)[1:] for r in quality.duplicate_delivery_report(feed).collect()}
    assert out == {1: (3, 3, True), 2: (2, 1, False)}


def test_corrections_apply_latest_and_ignore_orphans(spark, feed):
    adj = spark.createDataFrame([
        (100, 1, T0, "price_fix", D("70.00"), None),
        (101, 1, T0 + dt.timedelta(days=1), "refund", D("0.00"), None),
        (102, 2, T0, "void", None, None),
        (103, 99, T0, "refund", D("1.00"), None),
    ], SALE_ADJUSTMENTS)
    sales = latest_versions(feed)
    out = {r["sale_id"]: tuple(r)[1:] for r in adjustments.apply_sale_adjustments(sales, adj).collect()}
    assert out[1] == (D("80.00"), D("0.00"), 101)
    assert 2 not in out and 99 not in out
    assert out[4] == (D("500.00"), D("500.00"), None)
    again = {r["sale_id"]: tuple(r)[1:] for r in adjustments.apply_sale_adjustments(sales, adj).collect()}
    assert again == out


def test_global_running_total_matches_brute_force(spark):
    df = spark.range(0, 2000, 1, 7).select(F.col("id").alias("k"), ((F.col("id") * 37) % 101).alias("v"))
    out = global_running_total(df, [F.col("v").desc(), F.col("k")], "v", partitions=6)
    got = sorted((r["position"], r["k"], r["cumulative"], r["grand_total"]) for r in out.collect())
    data = sorted(((r["v"], r["k"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    running, expect = 0, []
    for i, (v, k) in enumerate(data, start=1):
        running += v
        expect.append((i, k, running, sum(x for x, _ in data)))
    assert got == expect
