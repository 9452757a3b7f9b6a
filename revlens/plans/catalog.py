"""Reports that label sales from the lookup tables: product catalogue
(family, launch date), country map and category codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import MONEY_TOTAL, REVENUE, money, ratio, total
from revlens.operators.aggregate import revenue_by
from revlens.operators.ranking import rank_within, top_n_per_group
from revlens.sources.lookups import attach_country

ENRICHED_COLUMNS = [
    "sale_id", "sale_date", "year", "quarter", "region", "map_region", "country",
    "country_name", "sku", "product_name", "canonical_name", "family", "category",
    "category_id", "category_label", "units_sold", "revenue_usd",
]


def _catalog_by_sku(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("sku").alias("_sku"), F.col("product_name").alias("canonical_name"),
                          "family", "launch_date")


def enriched_sales_view(sales: DataFrame, catalog: DataFrame, country_map: DataFrame,
                        category_codes: DataFrame) -> DataFrame:
    """The flat analysis table: each sale with family, canonical country/region
    and category label attached (NULL where a lookup has no match)."""
    labels = category_codes.select(F.col("category_id").alias("_cid"),
                                   F.col("category_name").alias("category_label"))
    by_sku = _catalog_by_sku(catalog).drop("launch_date")
    out = (attach_country(sales, country_map)
           .join(by_sku, F.col("sku") == F.col("_sku"), "left")
           .join(labels, F.col("category_id") == F.col("_cid"), "left"))
    return out.select(*ENRICHED_COLUMNS)


def revenue_by_family_year(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and sale count per catalogue family and stored year (by sku)."""
    by_sku = _catalog_by_sku(catalog).select("_sku", "family")
    labelled = sales.join(by_sku, F.col("sku") == F.col("_sku"), "left")
    out = revenue_by(labelled, ["family", "year"], revenue=total(),
                     n_sales=F.count(F.lit(1)))
    return out.select("family", "year", "revenue", "n_sales")


def revenue_by_category_label(sales: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Sales and revenue per category code, labelled after aggregation.

    Ids group separately even where two share a label; an unknown id keeps a
    NULL label. The lookup meets one row per id, not every sale.
    """
    per_id = revenue_by(sales, "category_id", n_sales=F.count(F.lit(1)), revenue=total())
    labels = category_codes.select(F.col("category_id").alias("_cid"), "category_name")
    return (per_id.join(labels, F.col("category_id") == F.col("_cid"), "left")
            .select("category_id", "category_name", "n_sales", "revenue"))


def new_product_ramp(sales: DataFrame, catalog: DataFrame, period_days: int = 91,
                     periods: int = 4) -> DataFrame:
    """Revenue and units of each catalogue sku in its first ``periods`` windows
    of ``period_days`` days after launch."""
    launches = _catalog_by_sku(catalog).select("_sku", "launch_date")
    joined = sales.where(F.col("sale_date").isNotNull()).join(
        launches, F.col("sku") == F.col("_sku"), "inner")
    d = F.datediff(F.col("sale_date"), F.col("launch_date"))
    kept = joined.where((d >= 0) & (d < period_days * periods))
    out = revenue_by(kept, ["sku", (F.floor(d / period_days) + 1).cast("int").alias("period")],
                     revenue=F.coalesce(total(), F.lit(0)).cast(MONEY_TOTAL),
                     units=F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint"))
    return out.select("sku", "period", "revenue", "units")




def top_products_per_canonical_country(sales: DataFrame, country_map: DataFrame,
                                       n: int = 3) -> DataFrame:
    """Top ``n`` products of each country after folding spellings and aliases.

    ``USA`` and ``United States`` count as one country here; sales whose
    country matches no spelling form the NULL country. Ranking follows the
    per-country report: RANK of the exact total, NULL totals first, ties kept.
    """
    labelled = attach_country(sales, country_map, name_as="country_name", region_as="_region")
    out = top_n_per_group(labelled, "country_name", "product_name", n)
    return (out.orderBy(F.col("country_name").asc_nulls_last(),
                        F.col("revenue").desc_nulls_first(), F.col("product_name"))
               .select("country_name", "product_name", money("revenue").alias("revenue")))


def top_products_by_units_per_canonical_country(sales: DataFrame, country_map: DataFrame,
                                                n: int = 3) -> DataFrame:
    """Top ``n`` products of each canonical country by units sold (returns net).

    Set beside :func:`top_products_per_canonical_country`, it shows where the
    products that sell the most pieces differ from those that bring the most
    revenue. NULL unit totals rank first; ties are kept.
    """
    labelled = attach_country(sales, country_map, name_as="country_name", region_as="_region")
    totals = revenue_by(labelled, ["country_name", "product_name"],
                        units=F.sum("units_sold").cast("bigint"), revenue=total())
    ranked = rank_within(totals, "country_name", "units", name="_rank").where(F.col("_rank") <= n)
    return (ranked.orderBy(F.col("country_name").asc_nulls_last(),
                           F.col("units").desc_nulls_first(), F.col("product_name"))
                  .select("country_name", "product_name", "units", "revenue"))


def sku_price_realisation(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Realised price per unit against list price, per catalogue sku and quarter.

    Counts sales with a sale date, units and revenue; returns net of returns.
    ``discount_depth`` is ``1 - realised_price / list_price_usd``; both are NULL
    when net units are zero.
    """
    prices = catalog.select(F.col("sku").alias("_sku"), "list_price_usd")
    kept = (sales.where(F.col("sale_date").isNotNull() & F.col("units_sold").isNotNull()
                        & F.col(REVENUE).isNotNull())
            .join(prices, F.col("sku") == F.col("_sku"), "inner"))
    out = revenue_by(kept, ["sku", F.trunc("sale_date", "quarter").alias("quarter_start")],
                     units=F.sum("units_sold").cast("bigint"), revenue=total(),
                     list_price_usd=F.max("list_price_usd"))
    realised = ratio("revenue", "units")
    return out.select("sku", "quarter_start", "units", "revenue", "list_price_usd",
                      realised.alias("realised_price"),
                      (F.lit(1.0) - F.try_divide(realised, F.col("list_price_usd").cast("double")))
                      .alias("discount_depth"))


__all__ = ["enriched_sales_view", "revenue_by_family_year", "revenue_by_category_label",
           "new_product_ramp", "top_products_per_canonical_country",
           "top_products_by_units_per_canonical_country", "sku_price_realisation",
           "ENRICHED_COLUMNS", "REVENUE"]


def customer_repeat_rate_by_country(sales: DataFrame, country_map: DataFrame) -> DataFrame:
    """Customers with more than one order as a share of all identified ones, per canonical country and year.

    Several lines of one order count once. Anonymous sales are left out; a country that matches no
    spelling and a missing year are groups of their own.
    """
    known = attach_country(sales.where("customer_ref IS NOT NULL"), country_map,
                           name_as="country_name", region_as="_region")
    # The least and the greatest order differ exactly when there is more than one.
    customers = (known.groupBy("country_name", "year", "customer_ref")
                 .agg((F.min("order_ref") != F.max("order_ref")).alias("_again")))
    return (customers.groupBy("country_name", "year")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("_again").alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def store_share_trend(sales: DataFrame, country_map: DataFrame) -> DataFrame:
    """Each store's monthly revenue, its share of its country's revenue, and the share of the month before.

    Sales without a date are left out. ``share`` is NULL when either revenue is, or the country's is zero;
    ``prior_share`` is NULL when the store sold nothing in the month before.
    """
    dated = attach_country(sales.where("sale_date IS NOT NULL"), country_map,
                           name_as="country_name", region_as="_region")
    stores = (dated.groupBy("country_name", "store_code", F.trunc("sale_date", "month").alias("month"))
              .agg(F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue")))
    country = F.sum("revenue").over(Window.partitionBy("country_name", "month")).cast("decimal(38,2)")
    share = F.col("revenue").cast("double") / F.nullif(F.col("country_revenue"), F.lit(0)).cast("double")
    by_month = Window.partitionBy("country_name", "store_code").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return (stores.withColumn("country_revenue", country).withColumn("share", share)
            .withColumn("prior_share", F.when(follows, F.lag("share").over(by_month)))
            .select("country_name", "store_code", "month", "revenue", "country_revenue", "share", "prior_share"))
