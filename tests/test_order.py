"""Row order of the ordered reports: the stated key first, grouping keys after."""

from __future__ import annotations

from revlens import jobs
from revlens.sources import load_sales


def _desc_nulls_first(values):
    return all(a is None or (b is not None and a >= b) for a, b in zip(values, values[1:]))


def test_totals_sorted_descending_nulls_first(spark, sf001):
    for name in ("total_revenue_by_region", "product_revenue_by_year", "region_product_revenue",
                 "avg_revenue_by_region_year", "product_revenue_global"):
        rows = jobs.__dict__[name](spark, sf001).collect()
        assert _desc_nulls_first([r["revenue"] for r in rows]), name


def test_quarter_report_sorted_by_label_then_year(spark, sf001):
    rows = [(r["quarter"], r["year"]) for r in jobs.avg_revenue_by_quarter(spark, sf001).collect()]
    labels = [q for q, _ in rows]
    assert _desc_nulls_first(labels)
    for (q1, y1), (q2, y2) in zip(rows, rows[1:]):
        if q1 == q2 and y1 is not None and y2 is not None:
            assert y1 <= y2


def test_region_reports_sorted_by_year_descending(spark, sf001):
    years = [r["year"] for r in jobs.region_quarterly_revenue(spark, sf001).collect()]
    assert _desc_nulls_first(years)


def test_ranked_reports_sorted_by_group(spark, sf001):
    regions = [r["region"] for r in jobs.top_products_per_region(spark, sf001).collect()]
    present = [r for r in regions if r is not None]
    assert present == sorted(present)
    assert all(r is not None for r in regions[:len(present)])


def test_load_sales_from_path_and_catalog(spark, sf001):
    path = sf001 + "/product_sales.parquet"
    by_path = load_sales(spark, path)
    by_path.createOrReplaceTempView("sales_feed_view")
    by_name = load_sales(spark, "sales_feed_view")
    assert by_path.schema == by_name.schema
    assert by_name.count() == by_path.count()


def test_load_sales_derives_missing_calendar_columns(spark, sf001):
    path = sf001 + "/product_sales.parquet"
    bare = spark.read.parquet(path).drop("year", "quarter").where("sale_date IS NOT NULL").limit(50)
    bare.createOrReplaceTempView("sales_without_calendar")
    out = load_sales(spark, "sales_without_calendar")
    assert [f.name for f in out.schema.fields] == [f.name for f in load_sales(spark, path).schema]
    assert out.where("year <> year(sale_date) OR quarter <> concat('Q', quarter(sale_date))").count() == 0
