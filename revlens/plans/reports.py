"""The dashboard's revenue reports.

Each report takes ``sales``, one row per sale (see
:func:`revlens.operators.latest_versions`), plus its parameters, and returns
a lazily evaluated, ordered DataFrame. Grouping keys are used as stored: case
and trailing spaces make different groups and a NULL key is a group of its
own. Totals are exact decimal sums; averages are exact means of sale lines
(never averages of averages). A NULL total sorts as the largest value.

Where a report sorts on one measure, the grouping keys follow ascending so
that the order is repeatable.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import (
    half_year, in_region, in_year, mean, mean_money, money, name_matches,
    since_years_back, total,
)
from revlens.operators.aggregate import ordered, revenue_by
from revlens.operators.ranking import top_n, top_n_per_group


# --- averages and totals by period and place ------------------------------

def avg_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Mean sale-line revenue per year."""
    out = revenue_by(sales, "year", revenue=mean())
    return ordered(out, "revenue", then=["year"]).select("year", "revenue")


def avg_revenue_by_quarter(sales: DataFrame) -> DataFrame:
    """Mean sale-line revenue per (year, quarter), sorted by quarter label descending."""
    out = revenue_by(sales, ["year", "quarter"], revenue=mean())
    return ordered(out, "quarter", then=["year"]).select("quarter", "year", "revenue")


def avg_revenue_by_region_year(sales: DataFrame) -> DataFrame:
    """Mean sale-line revenue per (region, year)."""
    out = revenue_by(sales, ["region", "year"], revenue=mean())
    return ordered(out, "revenue", then=["region", "year"]).select("region", "revenue", "year")


def total_revenue_by_region_year(sales: DataFrame) -> DataFrame:
    """Total revenue per (region, year)."""
    out = revenue_by(sales, ["region", "year"])
    return ordered(out, "revenue", then=["region", "year"]).select("region", "revenue", "year")


def avg_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Mean sale-line revenue per region."""
    out = revenue_by(sales, "region", revenue=mean())
    return ordered(out, "revenue", then=["region"]).select("region", "revenue")


def total_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Total revenue per region: which regions sell the most."""
    out = revenue_by(sales, "region")
    return ordered(out, "revenue", then=["region"]).select("region", "revenue")


def region_quarterly_revenue(sales: DataFrame, region: str = "Europe") -> DataFrame:
    """Quarterly totals of one region (exact name match), latest year first."""
    out = revenue_by(sales.where(in_region(region)), ["region", "year", "quarter"])
    return ordered(out, "year", then=["quarter"]).select("region", "revenue", "year", "quarter")


def region_yearly_avg_revenue(sales: DataFrame, region: str = "Europe") -> DataFrame:
    """Mean sale-line revenue per year for one region, latest year first."""
    out = revenue_by(sales.where(in_region(region)), ["region", "year"], revenue=mean())
    return ordered(out, "year").select("region", "revenue", "year")


def product_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Total revenue per (product name, year)."""
    out = revenue_by(sales, ["product_name", "year"])
    return ordered(out, "revenue", then=["product_name", "year"]).select(
        "product_name", "revenue", "year")


def category_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Total revenue per (category, year)."""
    out = revenue_by(sales, ["category", "year"])
    return ordered(out, "revenue", then=["category", "year"]).select("category", "revenue", "year")


def region_product_revenue(sales: DataFrame) -> DataFrame:
    """Total revenue, rounded to cents, of every product in every region."""
    out = revenue_by(sales, ["region", "product_name"], revenue=total())
    return (ordered(out, "revenue", then=["region", "product_name"])
            .select("region", "product_name", money("revenue").alias("revenue")))


# --- best and worst sellers ------------------------------------------------

def _year_product_totals(sales: DataFrame, year: int, exclude: str | None = None) -> DataFrame:
    kept = sales.where(in_year(year))
    if exclude is not None:
        kept = kept.where(~name_matches(exclude))
    return revenue_by(kept, "product_name")


def top_products_in_year(sales: DataFrame, year: int = 2024, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products of a year (NULL total counted highest)."""
    return top_n(_year_product_totals(sales, year), "revenue", n, then=["product_name"]).select(
        "product_name", "revenue")


def top_products_excluding_family(sales: DataFrame, year: int = 2024, pattern: str = "Book",
                                  n: int = 3) -> DataFrame:
    """:func:`top_products_in_year` without products whose name contains ``pattern``.

    ``NOT LIKE`` semantics: a NULL product name is dropped as well.
    """
    return top_n(_year_product_totals(sales, year, exclude=pattern), "revenue", n,
                 then=["product_name"]).select("product_name", "revenue")


def bottom_products_in_year(sales: DataFrame, year: int = 2024, n: int = 3) -> DataFrame:
    """The ``n`` worst sellers among products with sales that year; NULL totals last."""
    return top_n(_year_product_totals(sales, year), "revenue", n, ascending=True,
                 then=["product_name"]).select("product_name", "revenue")


def _ranked_report(sales: DataFrame, group: str, n: int, ascending: bool = False) -> DataFrame:
    out = top_n_per_group(sales, group, "product_name", n, ascending=ascending)
    return (out.orderBy(F.col(group).asc_nulls_last(),
                        F.col("revenue").asc_nulls_last() if ascending
                        else F.col("revenue").desc_nulls_first(),
                        F.col("product_name").asc_nulls_last())
               .select(group, "product_name", money("revenue").alias("revenue")))


def top_products_per_region(sales: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked 1..``n`` by total revenue in each region, ties kept."""
    return _ranked_report(sales, "region", n)


def top_products_per_country(sales: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked 1..``n`` in each stored country value, ties kept."""
    return _ranked_report(sales, "country", n)


def top_products_per_category(sales: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked 1..``n`` in each category, ties kept."""
    return _ranked_report(sales, "category", n)


def bottom_products_per_category(sales: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked 1..``n`` from the smallest total in each category; NULL totals last."""
    return _ranked_report(sales, "category", n, ascending=True)


def top_family_product_per_region(sales: DataFrame, pattern: str = "Phone") -> DataFrame:
    """Per region, the family member(s) with the highest total revenue."""
    return _ranked_report(sales.where(name_matches(pattern)), "region", 1)


# --- product-family trends ------------------------------------------------

def family_quarterly_trend(sales: DataFrame, pattern: str = "Buds", years_back: int = 2,
                           as_of: _dt.date | str | None = None) -> DataFrame:
    """Recent quarterly total and mean sale of each family member, rounded to cents.

    Keeps years from ``year(as_of) - years_back`` on, with no upper bound.
    """
    kept = sales.where(name_matches(pattern) & since_years_back(years_back, as_of))
    out = revenue_by(kept, ["product_name", "year", "quarter"],
                     revenue=money(total()), average=mean_money())
    return ordered(out, "revenue", then=["product_name", "year", "quarter"]).select(
        "product_name", "revenue", "average", "year", "quarter")


def _half_year_trend(kept: DataFrame) -> DataFrame:
    out = revenue_by(kept, ["product_name", half_year().alias("half_year"), "year"],
                     revenue=total(), average=mean())
    return ordered(out, "revenue", then=["product_name", "year", "half_year"]).select(
        "product_name", "revenue", "average", "half_year", "year")


def family_half_year_trend(sales: DataFrame, pattern: str = "Book") -> DataFrame:
    """Half-year total and mean of each family member, over all years; sales without a year drop out."""
    return _half_year_trend(sales.where(name_matches(pattern) & F.col("year").isNotNull()))


def family_half_year_trend_recent(sales: DataFrame, pattern: str = "Book", years_back: int = 2,
                                  as_of: _dt.date | str | None = None) -> DataFrame:
    """:func:`family_half_year_trend` limited to years from ``year(as_of) - years_back``."""
    kept = sales.where(name_matches(pattern) & since_years_back(years_back, as_of))
    return _half_year_trend(kept)


def product_half_year_trend(sales: DataFrame, pattern: str = "book pro") -> DataFrame:
    """Half-year trend of one product line matched in any letter case, over all years."""
    return _half_year_trend(sales.where(name_matches(pattern, ignore_case=True) & F.col("year").isNotNull()))


def _regional_trend(kept: DataFrame) -> DataFrame:
    out = revenue_by(kept, ["region", "product_name", "year"],
                     revenue=money(total()), average=mean_money())
    return ordered(out, "revenue", then=["region", "product_name", "year"]).select(
        "region", "product_name", "revenue", "average", "year")


def family_regional_trend(sales: DataFrame, pattern: str = "phone") -> DataFrame:
    """Yearly total and mean per region of a family matched in any case; all years."""
    return _regional_trend(sales.where(name_matches(pattern, ignore_case=True)))


def family_regional_trend_recent(sales: DataFrame, pattern: str = "phone", years_back: int = 3,
                                 as_of: _dt.date | str | None = None) -> DataFrame:
    """:func:`family_regional_trend` limited to years from ``year(as_of) - years_back``."""
    return _regional_trend(sales.where(name_matches(pattern, ignore_case=True)
                                       & since_years_back(years_back, as_of)))


# --- dashboard filters ----------------------------------------------------

def slice_sales(sales: DataFrame, regions: Sequence[str] | None = None,
                products: Sequence[str] | None = None,
                years: Sequence[int] | None = None) -> DataFrame:
    """Apply the dashboard filters. ``None`` keeps everything; ``[]`` keeps nothing.

    Members match stored values exactly; NULL never matches a list.
    """
    cond = F.lit(True)
    for column, values in (("region", regions), ("product_name", products), ("year", years)):
        if values is None:
            continue
        values = list(values)
        cond = cond & (F.col(column).isin(values) if values else F.lit(False))
    return sales.where(cond)


def filtered_region_product_revenue(sales: DataFrame, regions: Sequence[str] | None = None,
                                    products: Sequence[str] | None = None,
                                    years: Sequence[int] | None = None) -> DataFrame:
    """:func:`region_product_revenue` after :func:`slice_sales`."""
    return region_product_revenue(slice_sales(sales, regions, products, years))
