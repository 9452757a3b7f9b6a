"""One entry per report: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the tables as ``<name>.parquet``. Each job
reads what it needs with the declared schemas, picks the latest delivered
version of every sale where the report asks for it, and calls the report with
its standard parameters. The functions return lazy DataFrames; nothing is
collected.

Reports that look back from "today" are pinned to :data:`REPORT_AS_OF`, the
last day of the feed's final sales year, so a standard run does not drift with
the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import latest_versions
from revlens.plans import (
    adjustments, approx, catalog, customers, demand, growth, insights, loading, maintained, publishing, quality, repair,
    reports, trends,
)
from revlens.sources import load_sales_feed, load_table, star, table_path
from revlens.session import fresh_dir
from revlens.sources.lookups import load_lookup

#: ``as_of`` date of the standard runs of the year-window reports.
REPORT_AS_OF = _dt.date(2024, 12, 31)


def latest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale once, in its most recently delivered version."""
    return latest_versions(load_sales_feed(spark, base_dir))


# --- core dashboard reports ----------------------------------------------------

def avg_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale-line revenue per stored year."""
    return reports.avg_revenue_by_year(latest_sales(spark, base_dir))


def avg_revenue_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale-line revenue per stored (year, quarter), by quarter label."""
    return reports.avg_revenue_by_quarter(latest_sales(spark, base_dir))


def avg_revenue_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale-line revenue per stored (region, year)."""
    return reports.avg_revenue_by_region_year(latest_sales(spark, base_dir))


def total_revenue_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per stored (region, year)."""
    return reports.total_revenue_by_region_year(latest_sales(spark, base_dir))


def avg_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale-line revenue per stored region."""
    return reports.avg_revenue_by_region(latest_sales(spark, base_dir))


def total_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per stored region: which regions sell the most."""
    return reports.total_revenue_by_region(latest_sales(spark, base_dir))


def region_quarterly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly totals of the region 'Europe' (exact match)."""
    return reports.region_quarterly_revenue(latest_sales(spark, base_dir), region="Europe")


def region_yearly_avg_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mean sale-line revenue of the region 'Europe'."""
    return reports.region_yearly_avg_revenue(latest_sales(spark, base_dir), region="Europe")


def product_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per (product name, year)."""
    return reports.product_revenue_by_year(latest_sales(spark, base_dir))


def category_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per (category, year)."""
    return reports.category_revenue_by_year(latest_sales(spark, base_dir))


def top_products_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-selling products of 2024."""
    return reports.top_products_in_year(latest_sales(spark, base_dir), year=2024, n=3)


def family_quarterly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly total and mean sale of 'Buds' products, 2022 on (as of 2024-12-31)."""
    return reports.family_quarterly_trend(latest_sales(spark, base_dir), pattern="Buds",
                                          years_back=2, as_of=REPORT_AS_OF)


def family_half_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year total and mean sale of 'Book' products over all years."""
    return reports.family_half_year_trend(latest_sales(spark, base_dir), pattern="Book")


def family_regional_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly total and mean per region of products matching 'phone' in any case."""
    return reports.family_regional_trend(latest_sales(spark, base_dir), pattern="phone")


def top_family_product_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, the leading 'Phone' product (ties kept)."""
    return reports.top_family_product_per_region(latest_sales(spark, base_dir), pattern="Phone")


def top_products_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products of each region, ties kept."""
    return reports.top_products_per_region(latest_sales(spark, base_dir), n=3)


def region_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue of every product in every region, rounded to cents."""
    return reports.region_product_revenue(latest_sales(spark, base_dir))


def top_products_excluding_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best sellers of 2024 that are not 'Book' products."""
    return reports.top_products_excluding_family(latest_sales(spark, base_dir), year=2024,
                                                 pattern="Book", n=3)


def bottom_products_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three worst sellers among products sold in 2024."""
    return reports.bottom_products_in_year(latest_sales(spark, base_dir), year=2024, n=3)


def product_half_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year total and mean sale of the 'book pro' line in any case."""
    return reports.product_half_year_trend(latest_sales(spark, base_dir), pattern="book pro")


def family_half_year_trend_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trend of 'Book' products from 2022 on (as of 2024-12-31)."""
    return reports.family_half_year_trend_recent(latest_sales(spark, base_dir), pattern="Book",
                                                 years_back=2, as_of=REPORT_AS_OF)


def family_regional_trend_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional yearly trend of 'phone' products from 2021 on (as of 2024-12-31)."""
    return reports.family_regional_trend_recent(latest_sales(spark, base_dir), pattern="phone",
                                                years_back=3, as_of=REPORT_AS_OF)


def top_products_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products of each stored country value, ties kept."""
    return reports.top_products_per_country(latest_sales(spark, base_dir), n=3)


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products of each category, ties kept."""
    return reports.top_products_per_category(latest_sales(spark, base_dir), n=3)


def bottom_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bottom three products of each category, ties kept."""
    return reports.bottom_products_per_category(latest_sales(spark, base_dir), n=3)


def filtered_region_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-by-product revenue for two regions, two products and 2023-2024."""
    return reports.filtered_region_product_revenue(
        latest_sales(spark, base_dir), regions=["Europe", "Asia Pacific"],
        products=["Nimbus Phone 15", "Nimbus Pad Air (N1)"], years=[2023, 2024])


# --- insights ------------------------------------------------------------

def product_revenue_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time revenue of every product, best first."""
    return insights.product_revenue_global(latest_sales(spark, base_dir))


def country_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per (region, country, year) as keyed in."""
    return insights.country_revenue_by_year(latest_sales(spark, base_dir))


def revenue_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline figures: revenue, mean sale, sales, products, countries."""
    return insights.revenue_kpis(latest_sales(spark, base_dir))


def product_revenue_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue series per product."""
    return insights.product_revenue_over_time(latest_sales(spark, base_dir), grain="month")


def region_revenue_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue series per region."""
    return insights.region_revenue_over_time(latest_sales(spark, base_dir), grain="month")


def family_share_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each region's revenue from 'Book' products."""
    return insights.family_share_by_region(latest_sales(spark, base_dir), pattern="Book")


def region_leader_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of regions each product leads by revenue."""
    return insights.region_leader_counts(latest_sales(spark, base_dir))


def revenue_growth_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year revenue growth per region."""
    return insights.revenue_growth_yoy(latest_sales(spark, base_dir))


def revenue_growth_qoq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-over-quarter revenue growth per region by calendar quarter."""
    return insights.revenue_growth_qoq(latest_sales(spark, base_dir))


def country_share_of_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's share of its region's revenue."""
    return insights.country_share_of_region(latest_sales(spark, base_dir))


def web_share_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each region's revenue sold by web shops."""
    return insights.web_share_by_region(latest_sales(spark, base_dir))


def top_stores_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five stores or web shops of each country, with their rank."""
    return insights.top_stores_per_country(latest_sales(spark, base_dir), n=5)


def avg_selling_price_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realised revenue per unit of each sku, returns netted."""
    return insights.avg_selling_price_by_sku(latest_sales(spark, base_dir))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of orders by number of sale lines."""
    return insights.basket_size_distribution(latest_sales(spark, base_dir))


def return_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of return lines and returned revenue per product."""
    return insights.return_rate_by_product(latest_sales(spark, base_dir))


def median_sale_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median sale-line revenue per category."""
    return insights.median_sale_by_category(latest_sales(spark, base_dir))


def distinct_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count of distinct identified customers per country."""
    return insights.distinct_customers_by_country(latest_sales(spark, base_dir))


def revenue_rollup_region_country_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals at detail, country, region and grand-total level."""
    return insights.revenue_rollup_region_country_year(latest_sales(spark, base_dir))


# --- trends ---------------------------------------------------------------

def running_revenue_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per region with its running total."""
    return trends.running_revenue_by_region_month(latest_sales(spark, base_dir))


def rolling_three_month_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per product with a three-month rolling sum."""
    return trends.rolling_three_month_product_revenue(latest_sales(spark, base_dir))


def product_rank_change_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's yearly revenue rank and its change since the year before."""
    return trends.product_rank_change_yoy(latest_sales(spark, base_dir))


def product_revenue_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products by revenue with running total, cumulative share and head flag."""
    return trends.product_revenue_pareto(latest_sales(spark, base_dir))


def daily_revenue_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-days more than three standard deviations off their trailing 28 days."""
    return trends.daily_revenue_anomalies(latest_sales(spark, base_dir))


def quarterly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line fit of 2022-2024 quarterly revenue per region and next quarter."""
    return trends.quarterly_revenue_forecast(latest_sales(spark, base_dir))


# --- feed quality -----------------------------------------------------------

def latest_sale_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale once, in its most recently delivered version, as stored."""
    return latest_sales(spark, base_dir)


def sales_row_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (sale, delivery, rule) where a delivered row breaks a data rule."""
    return quality.sales_row_validation(
        load_sales_feed(spark, base_dir), load_table(spark, base_dir, "product_catalog"),
        load_table(spark, base_dir, "country_map"), load_table(spark, base_dir, "category_codes"))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw feed."""
    return quality.null_profile(load_sales_feed(spark, base_dir))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales delivered more than once and whether their revenue changed."""
    return quality.duplicate_delivery_report(load_sales_feed(spark, base_dir))


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against received rows for every delivery."""
    return quality.batch_reconciliation(load_sales_feed(spark, base_dir),
                                        load_table(spark, base_dir, "feed_batches"))


def orphan_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections that point at sales the feed never delivered."""
    return quality.orphan_adjustments(load_table(spark, base_dir, "sale_adjustments"),
                                      load_sales_feed(spark, base_dir))


def country_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored country spelling with its canonical country and region."""
    return quality.country_standardization(latest_sales(spark, base_dir),
                                           load_table(spark, base_dir, "country_map"))


def product_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-name spellings that differ only in case or spacing."""
    return quality.product_name_variants(latest_sales(spark, base_dir))


def late_arrivals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales first delivered more than a week late, by month of sale."""
    return quality.late_arrivals_by_month(load_sales_feed(spark, base_dir))


# --- lookups and catalogue ----------------------------------------------------

def load_category_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category-code lookup, read strictly (fails on malformed input)."""
    return load_lookup(spark, table_path(base_dir, "category_codes"))


def enriched_sales_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat analysis table: sales labelled with family, country and category."""
    return catalog.enriched_sales_view(
        latest_sales(spark, base_dir), load_table(spark, base_dir, "product_catalog"),
        load_table(spark, base_dir, "country_map"), load_table(spark, base_dir, "category_codes"))


def revenue_by_family_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and sales per catalogue family (by sku) and year."""
    return catalog.revenue_by_family_year(latest_sales(spark, base_dir),
                                          load_table(spark, base_dir, "product_catalog"))


def revenue_by_category_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and revenue per category code with its label."""
    return catalog.revenue_by_category_label(
        latest_sales(spark, base_dir),
        load_lookup(spark, table_path(base_dir, "category_codes")))


def new_product_ramp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and units of each sku in its first four 91-day periods."""
    return catalog.new_product_ramp(latest_sales(spark, base_dir),
                                    load_table(spark, base_dir, "product_catalog"))


# --- corrections and load time ----------------------------------------------

#: Load time of the standard "as known then" run: the start of 2024, UTC.
REPORT_CUTOFF = "2024-01-01 00:00:00Z"


def apply_sale_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every surviving sale before and after its winning correction.

    Stores the latest sale versions as a table keyed by ``sale_id``, upserts
    the corrections into it (voids delete, others update), and returns the
    table's sale id, delivered and corrected revenue, and correction id.
    """
    target = fresh_dir(spark, "corrected-sales")
    loading.write_keyed_table(load_sales_feed(spark, base_dir), target)
    loading.upsert_adjustments(spark, load_table(spark, base_dir, "sale_adjustments"), target)
    return loading.read_keyed(spark, target).select(
        "sale_id", "original_revenue_usd", "revenue_usd", "adjustment_id")


def net_revenue_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross and corrected revenue per (region, year)."""
    return adjustments.net_revenue_by_region_year(
        latest_sales(spark, base_dir), load_table(spark, base_dir, "sale_adjustments"))


def revenue_as_of_load_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-year revenue as known at the start of 2024."""
    return adjustments.revenue_as_of_load_time(load_sales_feed(spark, base_dir), REPORT_CUTOFF)


# --- approximate figures ------------------------------------------------------

def distinct_customers_by_country_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct identified customers per country."""
    return approx.distinct_customers_by_country_approx(latest_sales(spark, base_dir))


def sale_value_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale value per category."""
    return approx.sale_value_quantiles_approx(latest_sales(spark, base_dir))


def heavy_hitter_skus_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skus carrying the largest share of sale lines, from a frequent-items sketch."""
    return approx.heavy_hitter_skus_approx(latest_sales(spark, base_dir))


# --- star schema ---------------------------------------------------------------

def star_schema_sales_adapter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat sales built from the shared star-schema tables."""
    return star.star_sales(spark, base_dir)


def star_total_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per region over the star-schema tables."""
    return star.star_total_revenue_by_region(spark, base_dir)


# --- loading --------------------------------------------------------------------
# These jobs write tables. The standard runs write into a new folder below the
# session's shared folder (``spark.checkpoint.dir``) and return what they wrote.

REBUILD_COLUMNS = ["sale_id", "sale_date", "year", "region", "country", "sku", "product_name",
                   "units_sold", "revenue_usd"]


def _curated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return loading.curate_rows(load_sales_feed(spark, base_dir),
                               load_table(spark, base_dir, "product_catalog"),
                               load_table(spark, base_dir, "country_map"))


def _curated(spark: SparkSession, base_dir: str):
    return loading.curate(load_sales_feed(spark, base_dir),
                          load_table(spark, base_dir, "product_catalog"),
                          load_table(spark, base_dir, "country_map"))


def ingest_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and standardise the feed; write the curated and quarantine tables.

    Returns the curated table as written.
    """
    paths = loading.write_curated(_curated_rows(spark, base_dir), fresh_dir(spark, "curated"))
    return loading.read_curated(spark, paths["sales"])


def rebuild_year_partition(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Rebuild the 2024 partition of a freshly written curated table and return its rows."""
    good, _ = loading.curate(loading.feed_of_year(load_sales_feed(spark, base_dir), year),
                             load_table(spark, base_dir, "product_catalog"), load_table(spark, base_dir, "country_map"))
    paths = loading.write_curated(_curated_rows(spark, base_dir), fresh_dir(spark, "curated"))
    loading.rebuild_year(good, paths["sales"], year)
    table = loading.read_curated(spark, paths["sales"])
    return table.where(F.col("year") == year).select(*REBUILD_COLUMNS)


def incremental_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every delivery in load order into a new table and return the result."""
    target = fresh_dir(spark, "batch-load")
    loading.load_batches(spark, load_sales_feed(spark, base_dir),
                         load_table(spark, base_dir, "feed_batches"), target)
    return loading.read_loaded(spark, target)


# --- cleaned views ----------------------------------------------------------------

def standardized_revenue_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per canonical region and calendar year of validated sales."""
    good, _ = _curated(spark, base_dir)
    return loading.standardized_revenue_by_region_year(good)


def top_products_per_canonical_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products per canonical country (aliases folded)."""
    return catalog.top_products_per_canonical_country(
        latest_sales(spark, base_dir), load_table(spark, base_dir, "country_map"), n=3)


def sku_price_realisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realised unit price and discount depth per catalogue sku and quarter."""
    return catalog.sku_price_realisation(latest_sales(spark, base_dir),
                                         load_table(spark, base_dir, "product_catalog"))


def top_products_by_units_per_canonical_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products per canonical country by units sold."""
    return catalog.top_products_by_units_per_canonical_country(
        latest_sales(spark, base_dir), load_table(spark, base_dir, "country_map"), n=3)


def customer_repeat_rate_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of identified customers with more than one order, per canonical country and year."""
    return catalog.customer_repeat_rate_by_country(
        latest_sales(spark, base_dir), load_table(spark, base_dir, "country_map"))


def store_share_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue of each store and its share of its country's."""
    return catalog.store_share_trend(latest_sales(spark, base_dir), load_table(spark, base_dir, "country_map"))


# --- customers and baskets ----------------------------------------------------------

def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of catalogue products that share orders, with support and lift."""
    return customers.products_bought_together(latest_sales(spark, base_dir), load_table(spark, base_dir, "product_catalog"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers won in each quarter who buy again in later ones, and their revenue."""
    return customers.customer_cohort_retention(latest_sales(spark, base_dir))


def product_upgrade_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which product of a family customers buy next, and after how many days."""
    return customers.product_upgrade_paths(latest_sales(spark, base_dir), load_table(spark, base_dir, "product_catalog"))


#: Filters of the standard reach report: each region in each of two years.
REACH_FILTERS = tuple(
    customers.ReachFilter(f"{region} {year}", regions=[region], months=[_dt.date(year, month, 1) for month in range(1, 13)])
    for region in ("Europe", "North America", "Asia Pacific", "Latin America", "Middle East & Africa")
    for year in (2023, 2024))


def customer_reach_by_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated customers that each pair of dashboard filters reaches, from summaries stored first."""
    path = fresh_dir(spark, "customer-summaries")
    customers.customer_summaries(latest_sales(spark, base_dir)).write.parquet(path)
    return customers.customer_reach_by_filter(spark.read.parquet(path), REACH_FILTERS)


# --- growth -----------------------------------------------------------------------------

def market_gaps_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each family in each country in 2024 against what its worldwide share suggests."""
    return growth.market_gaps_by_family(latest_sales(spark, base_dir), load_table(spark, base_dir, "product_catalog"),
                                        load_table(spark, base_dir, "country_map"), year=2024)


def revenue_by_name_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sales of the product lines that the standard name patterns define."""
    return growth.revenue_by_name_pattern(latest_sales(spark, base_dir))


def growth_price_volume_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly growth per region and sku, split into price, volume, mix and range."""
    return growth.growth_price_volume_mix(latest_sales(spark, base_dir))


def revenue_turning_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which the revenue trend of a region or product turned."""
    return growth.revenue_turning_points(latest_sales(spark, base_dir))


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected monthly units of each product in each region over the next half year."""
    return demand.product_demand_forecast(latest_sales(spark, base_dir), load_table(spark, base_dir, "product_catalog"),
                                          REPORT_AS_OF)


# --- kept tables --------------------------------------------------------------------------

def publish_daily_sales_table(spark: SparkSession, base_dir: str, table: str = "sales_db.daily_sales") -> DataFrame:
    """Publish corrected daily sales under a database name and read them back by it."""
    return publishing.publish_daily_sales(
        latest_sales(spark, base_dir), load_table(spark, base_dir, "sale_adjustments"),
        load_table(spark, base_dir, "product_catalog"), load_table(spark, base_dir, "country_map"),
        fresh_dir(spark, "daily-sales"), table)


def repair_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with restored values and the names of the repaired columns; a log of all changes is written too."""
    target = fresh_dir(spark, "repaired-sales")
    repair.write_repaired(repair.repair_sales(latest_sales(spark, base_dir), load_table(spark, base_dir, "product_catalog"),
                                              load_table(spark, base_dir, "country_map")), target)
    return repair.read_repaired(spark, target)


def maintained_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored totals per region, year and month after every delivery has added its changes."""
    target = fresh_dir(spark, "revenue-totals")
    maintained.load_totals(spark, load_sales_feed(spark, base_dir), target)
    return maintained.read_totals(spark, target)


def sale_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of each sale with the time it was valid, written as a table."""
    path = fresh_dir(spark, "sale-history")
    history = adjustments.sale_version_history(load_sales_feed(spark, base_dir), load_table(spark, base_dir, "sale_adjustments"))
    history.write.parquet(path)
    return spark.read.parquet(path)
