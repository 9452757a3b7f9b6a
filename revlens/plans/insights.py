"""Dashboard insights beyond the fixed reports: headline figures, shares,
leaders, growth, series over time and store, basket and return views.

Every function takes ``sales`` (one row per sale, latest version) and returns
a lazy DataFrame. Keys are grouped as stored; a NULL key is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import (
    MONEY_TOTAL, REVENUE, mean, name_matches, period_start, ratio, total,
)
from revlens.operators.aggregate import ordered, revenue_by
from revlens.operators.quantiles import exact_median
from revlens.operators.ranking import rank_within, top_n_per_group


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0)).cast(MONEY_TOTAL)


def product_revenue_global(sales: DataFrame) -> DataFrame:
    """All-time total revenue of every product name, best first."""
    return ordered(revenue_by(sales, "product_name"), "revenue", then=["product_name"]).select(
        "product_name", "revenue")


def country_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Total per (region, country, year) as keyed in."""
    return revenue_by(sales, ["region", "country", "year"]).select(
        "region", "country", "year", "revenue")


def revenue_kpis(sales: DataFrame) -> DataFrame:
    """One row of headline figures, also for an empty input."""
    return sales.agg(
        total().alias("revenue"),
        mean().alias("average"),
        F.count(F.lit(1)).alias("n_sales"),
        F.count_distinct("product_name").alias("n_products"),
        F.count_distinct("country").alias("n_countries"),
    )


def product_revenue_over_time(sales: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per (product, period); periods without sales are absent."""
    period = period_start(grain).alias("period")
    return revenue_by(sales, ["product_name", period]).select("product_name", "period", "revenue")


def region_revenue_over_time(sales: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue per (region, period); periods without sales are absent."""
    period = period_start(grain).alias("period")
    return revenue_by(sales, ["region", period]).select("region", "period", "revenue")


def family_share_by_region(sales: DataFrame, pattern: str = "Book") -> DataFrame:
    """Share of each region's revenue from products whose name contains ``pattern``."""
    family_part = F.when(name_matches(pattern), F.col(REVENUE))
    out = revenue_by(sales, "region",
                     family_revenue=_zero_if_null(F.sum(family_part)),
                     revenue=total())
    return out.select("region", "family_revenue", "revenue",
                      ratio("family_revenue", "revenue").alias("share"))


def region_leader_counts(sales: DataFrame) -> DataFrame:
    """How many regions each product leads (rank 1 by total; tied leaders all count)."""
    leaders = top_n_per_group(sales, "region", "product_name", 1)
    return leaders.groupBy("product_name").agg(F.count(F.lit(1)).alias("regions_led"))


def revenue_growth_yoy(sales: DataFrame, key: str = "region") -> DataFrame:
    """Year-over-year growth per ``key`` (region by default).

    ``prior_revenue`` is the key's total of the previous calendar year; a
    missing year is not bridged, and growth is NULL when either total is NULL
    or the prior one is zero.
    """
    yearly = revenue_by(sales.where(F.col("year").isNotNull()), [key, "year"])
    w = Window.partitionBy(key).orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    return (yearly.withColumn("prior_revenue", prior.cast(MONEY_TOTAL))
            .withColumn("growth", ratio(F.col("revenue") - F.col("prior_revenue"),
                                        "prior_revenue"))
            .select(key, "year", "revenue", "prior_revenue", "growth"))


def revenue_growth_qoq(sales: DataFrame) -> DataFrame:
    """Quarter-over-quarter growth per region by calendar quarter of the sale date."""
    quarterly = revenue_by(sales.where(F.col("sale_date").isNotNull()),
                           ["region", period_start("quarter").alias("quarter_start")])
    w = Window.partitionBy("region").orderBy("quarter_start")
    follows = F.add_months(F.lag("quarter_start").over(w), 3) == F.col("quarter_start")
    prior = F.when(follows, F.lag("revenue").over(w))
    return (quarterly.withColumn("prior_revenue", prior.cast(MONEY_TOTAL))
            .withColumn("growth", ratio(F.col("revenue") - F.col("prior_revenue"),
                                        "prior_revenue"))
            .select("region", "quarter_start", "revenue", "prior_revenue", "growth"))


def country_share_of_region(sales: DataFrame) -> DataFrame:
    """Each (region, country) total and its share of the region's total."""
    pairs = revenue_by(sales, ["region", "country"])
    w = Window.partitionBy("region")
    return (pairs.withColumn("region_revenue", F.sum("revenue").over(w).cast(MONEY_TOTAL))
            .select("region", "country", "revenue", "region_revenue",
                    ratio("revenue", "region_revenue").alias("share")))


def web_share_by_region(sales: DataFrame) -> DataFrame:
    """Share of each region's revenue sold by a web shop (store code ``WEB-...``)."""
    web = F.when(F.col("store_code").startswith("WEB-"), F.col(REVENUE))
    out = revenue_by(sales, "region", revenue=total(), web_revenue=_zero_if_null(F.sum(web)))
    return out.select("region", "revenue", "web_revenue",
                      ratio("web_revenue", "revenue").alias("web_share"))


def top_stores_per_country(sales: DataFrame, n: int = 5) -> DataFrame:
    """Stores (or web shops) ranked 1..``n`` by revenue in each country, ties kept."""
    totals = revenue_by(sales, ["country", "store_code"])
    ranked = rank_within(totals, "country", "revenue", name="rank")
    return (ranked.where(F.col("rank") <= n)
            .select("country", "store_code", "revenue", F.col("rank").cast("int")))


def avg_selling_price_by_sku(sales: DataFrame) -> DataFrame:
    """Realised revenue per unit of each sku, returns netted; NULL for zero units."""
    kept = sales.where(F.col("units_sold").isNotNull() & F.col(REVENUE).isNotNull())
    out = revenue_by(kept, "sku", units=F.sum("units_sold").cast("bigint"), revenue=total())
    return out.select("sku", "units", "revenue", ratio("revenue", "units").alias("asp"))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Number of orders with each number of sale lines."""
    sizes = sales.groupBy("order_ref").agg(F.count(F.lit(1)).alias("lines"))
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("n_orders"))


def return_rate_by_product(sales: DataFrame) -> DataFrame:
    """Share of lines that are returns (negative units) and the returned revenue."""
    is_return = F.col("units_sold") < 0
    out = revenue_by(
        sales, "product_name",
        n_lines=F.count("units_sold"),
        n_returns=F.count_if(is_return),
        returned_revenue=_zero_if_null(F.sum(F.when(is_return, F.col(REVENUE)))))
    return out.select("product_name", "n_lines", "n_returns",
                      ratio("n_returns", "n_lines").alias("return_rate"), "returned_revenue")


def median_sale_by_category(sales: DataFrame) -> DataFrame:
    """Exact median sale-line revenue per category (mean of the middle two for even n)."""
    return exact_median(sales, "category", REVENUE)


def distinct_customers_by_country(sales: DataFrame) -> DataFrame:
    """Exact number of distinct identified customers per stored country value."""
    return sales.groupBy("country").agg(F.count_distinct("customer_ref").alias("customers"))


def revenue_rollup_region_country_year(sales: DataFrame) -> DataFrame:
    """Totals at four drill levels: detail, country, region and grand total."""
    detail = sales.groupBy("region", "country", "year").agg(total().alias("_sum"), F.count(F.lit(1)).alias("_n"))
    sums = [F.sum("_sum").cast("decimal(38,2)").alias("revenue"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_sales")]
    levels = detail.rollup("region", "country", "year").agg(*sums, F.grouping_id().alias("_gid"))
    # The grand total comes from a plain aggregate, which has a row for empty input too.
    out = levels.where("_gid < 7").unionByName(detail.agg(*sums, F.lit(7).alias("_gid")), allowMissingColumns=True)
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "country")
              .when(F.col("_gid") == 3, "region").otherwise("total"))
    return out.select(level.alias("level"), "region", "country", "year", "revenue", "n_sales")
