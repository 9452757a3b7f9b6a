"""Hand-made sales rows for the cases the generated tables rarely show:
NULL revenue and keys, ties, negative amounts, mixed case and year gaps.
The rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from revlens.plans import insights, reports, trends

AS_OF = dt.date(2024, 12, 31)

SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("revenue_usd", T.DecimalType(18, 2)),
])


def d(s):
    return dt.date.fromisoformat(s) if s else None


ROWS = [
    (d("2024-01-01"), 2024, "Q1", "North", "N1", "Alpha Book", "Laptop", D("100.00")),
    (d("2024-06-30"), 2024, "Q2", "North", "N2", "Alpha Book", "Laptop", D("200.00")),
    (d("2024-07-01"), 2024, "Q3", "North", "N1", "Beta Phone", "Phone", D("300.00")),
    (d("2024-12-31"), 2024, "Q4", "North", "N1", "Gamma Buds", "Audio", D("50.00")),
    (d("2024-03-31"), 2024, "Q1", "North", "N2", "delta PHONE", "Phone", D("50.00")),
    (d("2023-04-01"), 2023, "Q2", "North", "N2", "Omega Tag", "Accessory", D("10.00")),
    (d("2022-01-15"), 2022, "Q1", "South", "S1", "Gamma Buds", "Audio", D("1.00")),
    (d("2022-02-15"), 2022, "Q1", "South", "S1", "Gamma Buds", "Audio", D("1.01")),
    (d("2022-03-15"), 2022, "Q1", "South", "S1", "Gamma Buds", "Audio", None),
    (d("2020-12-31"), 2020, "Q4", "South", "S1", "Alpha Book", "Laptop", D("70.00")),
    (None, None, None, "South", "S1", "Alpha Book", "Laptop", D("5.00")),
    (None, 2024, "Q5", None, None, "Alpha Book", "Laptop", D("-20.00")),
    (d("2024-05-05"), 2024, "Q2", "West", "W1", "Zeta Pad", "Tablet", None),
]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_null_total_sorts_first_and_null_key_is_a_group(sales):
    assert rows(reports.total_revenue_by_region(sales)) == [
        ("West", None), ("North", D("710.00")), ("South", D("77.01")), (None, D("-20.00"))]


def test_rank_keeps_ties_with_gaps(sales):
    north = sales.where("region = 'North'")
    counts = [reports.top_products_per_region(north, n=k).count() for k in (1, 2, 3)]
    assert counts == [2, 2, 4]


def test_top_products_in_year_null_counts_highest(sales):
    assert rows(reports.top_products_in_year(sales, 2024, 3)) == [
        ("Zeta Pad", None), ("Beta Phone", D("300.00")), ("Alpha Book", D("280.00"))]


def test_bottom_products_breaks_ties_by_name(sales):
    assert rows(reports.bottom_products_in_year(sales, 2024, 3)) == [
        ("Gamma Buds", D("50.00")), ("delta PHONE", D("50.00")), ("Alpha Book", D("280.00"))]


def test_quarterly_trend_rounds_mean_of_non_null_values(sales):
    out = rows(reports.family_quarterly_trend(sales, "Buds", 2, AS_OF))
    assert len(out) == 2
    q1 = [r for r in out if r[3] == 2022][0]
    assert q1[1] == D("2.01") and q1[2] == D("1.01")


def test_year_window_has_no_upper_bound_but_moves_with_as_of(sales):
    assert reports.family_quarterly_trend(sales, "Buds", 2, dt.date(2027, 1, 1)).count() == 0


def test_half_year_trend_keeps_every_real_year(sales):
    out = {(r[3], r[4]): r[1] for r in rows(reports.family_half_year_trend(sales, "Book"))}
    assert out == {("H1", 2024): D("300.00"), ("H2", 2020): D("70.00"), (None, 2024): D("-20.00")}
    recent = {(r[3], r[4]) for r in rows(reports.family_half_year_trend_recent(sales, "Book", 2, AS_OF))}
    assert recent == {("H1", 2024), (None, 2024)}


def test_like_is_case_sensitive_and_ilike_is_not(sales):
    assert reports.top_family_product_per_region(sales, "Phone").count() == 1
    assert reports.family_regional_trend(sales, "Phone").count() == 2


def test_growth_needs_the_previous_calendar_year(sales):
    out = {(r[0], r[1]): r for r in rows(insights.revenue_growth_yoy(sales))}
    assert out[("North", 2024)][4] == pytest.approx(69.0)
    assert out[("South", 2022)][3] is None and out[("South", 2022)][4] is None


def test_region_filter_is_exact(sales):
    assert reports.region_quarterly_revenue(sales, "north").count() == 0
    assert reports.region_quarterly_revenue(sales, "North").count() == 5


def test_slice_none_keeps_all_and_empty_keeps_nothing(sales):
    assert reports.slice_sales(sales).count() == len(ROWS)
    assert reports.slice_sales(sales, regions=[]).count() == 0
    assert reports.slice_sales(sales, regions=["North"], years=[2024]).count() == 5


def test_grain_must_be_known(sales):
    with pytest.raises(ValueError):
        insights.product_revenue_over_time(sales, grain="day")


def test_pareto_positions_and_head(sales):
    out = rows(trends.product_revenue_pareto(sales).orderBy("position"))
    assert [r[2] for r in out] == list(range(1, len(out) + 1))
    assert out[0][0] == "Alpha Book" and out[0][5] is True
    assert out[-1][3] == sum(r[1] for r in out)


def test_growth_by_another_key(sales):
    out = insights.revenue_growth_yoy(sales, key="category")
    assert out.columns == ["category", "year", "revenue", "prior_revenue", "growth"]
    got = {(r[0], r[1]): (r[3], r[4]) for r in out.collect()}
    # Audio: 2022 has 2.01, 2024 has 50.00; 2023 is missing, so no prior for 2024.
    assert got[("Audio", 2024)] == (None, None)
    # Laptop: 2024 totals 280.00 against nothing in 2023.
    assert got[("Laptop", 2024)] == (None, None)
    assert len(got) == sales.where("year IS NOT NULL").select("category", "year").distinct().count()
