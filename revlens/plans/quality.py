"""Data-quality views of the raw sale feed.

These work on raw delivered rows (``feed``), every re-delivery and copy
included, unless stated otherwise. They answer: which rows break which rule,
which columns are missing, which sales came more than once, whether each
delivery is complete, which corrections point nowhere, and how countries and
product names are spelt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import name_key, quarter_label
from revlens.operators.dedup import first_versions
from revlens.operators.parts import in_parts
from revlens.sources.lookups import attach_country, country_spellings


def sales_row_validation(feed: DataFrame, catalog: DataFrame, country_map: DataFrame,
                         category_codes: DataFrame) -> DataFrame:
    """One row per (sale_id, batch_id, rule) that a delivered row breaks.

    Rules: missing_date, missing_revenue, missing_sku, unknown_sku,
    year_mismatch, quarter_mismatch, unknown_country, region_mismatch,
    unknown_category, bad_units, revenue_over_gross. Exact copies of a row
    give one result row.
    """
    skus = catalog.select(F.col("sku").alias("_catalog_sku"))
    codes = category_codes.select(F.col("category_id").alias("_code"))
    rows = (attach_country(feed, country_map, name_as="_map_name", region_as="_map_region")
            .join(skus, F.col("sku") == F.col("_catalog_sku"), "left")
            .join(codes, F.col("category_id") == F.col("_code"), "left"))

    date_null = F.col("sale_date").isNull()
    year_bad = (F.col("year").isNull() != date_null) | (F.col("year") != F.year("sale_date"))
    quarter_bad = ((F.col("quarter").isNull() != date_null)
                   | (F.col("quarter") != quarter_label("sale_date")))
    matched = F.col("_map_name").isNotNull()
    gross = F.abs(F.col("units_sold")) * F.col("unit_price_usd")
    rules = {
        "missing_date": date_null,
        "missing_revenue": F.col("revenue_usd").isNull(),
        "missing_sku": F.col("sku").isNull(),
        "unknown_sku": F.col("sku").isNotNull() & F.col("_catalog_sku").isNull(),
        "year_mismatch": F.coalesce(year_bad, F.lit(False)),
        "quarter_mismatch": F.coalesce(quarter_bad, F.lit(False)),
        "unknown_country": ~matched,
        "region_mismatch": matched & ~F.col("region").eqNullSafe(F.col("_map_region")),
        "unknown_category": F.col("category_id").isNull() | F.col("_code").isNull(),
        "bad_units": F.col("units_sold").isNull() | (F.col("units_sold") == 0),
        "revenue_over_gross": F.coalesce(F.abs(F.col("revenue_usd")) > gross, F.lit(False)),
    }
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return (rows.select("sale_id", "batch_id", F.explode(broken).alias("rule"))
                .dropDuplicates(["sale_id", "batch_id", "rule"]))


def null_profile(feed: DataFrame) -> DataFrame:
    """Missing values per column of the feed, from one pass over the data."""
    counts = feed.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in feed.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in feed.columns)
    return counts.selectExpr(
        f"stack({len(feed.columns)}, {stack}) AS (column_name, n_null)", "_rows AS n_rows"
    ).select("column_name", "n_rows", "n_null")


def duplicate_delivery_report(feed: DataFrame) -> DataFrame:
    """Sales delivered in more than one row, and whether their revenue changed.

    Two aggregation steps: per (sale_id, batch_id) first, so exact copies are
    combined; then per sale. A large feed is shuffled once for both, into parts of bounded size.
    """
    rows = in_parts(feed.select("sale_id", "batch_id", "revenue_usd"), "sale_id")
    per_batch = rows.groupBy("sale_id", "batch_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("revenue_usd").alias("_min"), F.max("revenue_usd").alias("_max"),
        F.max(F.col("revenue_usd").isNull().cast("int")).alias("_has_null"),
        F.max(F.col("revenue_usd").isNotNull().cast("int")).alias("_has_value"))
    per_sale = per_batch.groupBy("sale_id").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_batches"),
        F.min("_min").alias("_min"), F.max("_max").alias("_max"),
        F.max("_has_null").alias("_has_null"), F.max("_has_value").alias("_has_value"))
    changed = ((F.col("_min") != F.col("_max"))
               | ((F.col("_has_null") == 1) & (F.col("_has_value") == 1)))
    return (per_sale.where(F.col("n_rows") > 1)
            .select("sale_id", F.col("n_rows").cast("bigint"), "n_batches",
                    F.coalesce(changed, F.lit(False)).alias("revenue_changed")))


def batch_reconciliation(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared against received rows per delivery: match, short, over or undeclared."""
    received = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"),
                                            F.count_distinct("sale_id").alias("distinct_sales"))
    declared = batches.select("batch_id", "source_system", "declared_rows",
                              F.lit(True).alias("_declared"))
    joined = declared.join(received, "batch_id", "full_outer")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_declared").isNull(), "undeclared")
               .when(actual == F.col("declared_rows"), "match")
               .when(actual < F.col("declared_rows"), "short")
               .otherwise("over"))
    return joined.select("batch_id", "source_system", "declared_rows",
                         actual.alias("actual_rows"),
                         F.coalesce(F.col("distinct_sales"), F.lit(0)).cast("bigint")
                         .alias("distinct_sales"),
                         status.alias("status"))


def orphan_adjustments(adjustments: DataFrame, feed: DataFrame) -> DataFrame:
    """Corrections whose sale_id no delivered row carries (an anti join).

    The feed's sale ids are de-duplicated first; the partial aggregate folds
    re-deliveries and copies map-side, so a much-repeated sale cannot pile up
    in one join task.
    """
    delivered = feed.select("sale_id").distinct()
    return (adjustments.join(delivered, "sale_id", "left_anti")
            .select("adjustment_id", "sale_id", "adjusted_at", "kind"))


def country_standardization(sales: DataFrame, country_map: DataFrame) -> DataFrame:
    """Every stored country spelling with its canonical country, region and sale count.

    Counts are taken first, so only one row per spelling meets the lookup.
    """
    counts = sales.groupBy("country").agg(F.count(F.lit(1)).alias("n_sales"))
    return attach_country(counts, country_map, region_as="region").select(
        "country", "country_name", "region", "n_sales")


def product_name_variants(sales: DataFrame) -> DataFrame:
    """Spellings of each product name that differ only in case or spacing."""
    named = sales.where(F.col("product_name").isNotNull())
    out = named.groupBy(name_key("product_name").alias("norm_name")).agg(
        F.array_sort(F.collect_set("product_name")).alias("variants"),
        F.count(F.lit(1)).alias("n_sales"))
    return out.select("norm_name", "variants", F.size("variants").cast("bigint").alias("n_variants"),
                      "n_sales")


def late_arrivals_by_month(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per month of sale: sales, sales first delivered more than ``late_after_days``
    days after the sale, and the longest delay."""
    first = first_versions(feed.where(F.col("sale_date").isNotNull())
                           .select("sale_id", "batch_id", "ingested_at", "sale_date"))
    # The load day is the UTC calendar day of the load instant, whatever the
    # session's time zone.
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    delay = F.datediff(load_day, F.col("sale_date"))
    return (first.withColumn("_delay", delay)
            .groupBy(F.trunc("sale_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.count_if(F.col("_delay") > late_after_days).alias("n_late"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


__all__ = ["sales_row_validation", "null_profile", "duplicate_delivery_report",
           "batch_reconciliation", "orphan_adjustments", "country_standardization",
           "product_name_variants", "late_arrivals_by_month", "country_spellings"]
