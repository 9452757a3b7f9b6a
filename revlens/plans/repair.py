"""Restoring sale values that other columns determine, with a log of every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import country_key, money, quarter_label
from revlens.sources.lookups import attach_country
from revlens.sources.schemas import PRODUCT_SALES

SALES_COLUMNS = [f.name for f in PRODUCT_SALES.fields]
#: Columns that a repair may change.
REPAIRED = ("category", "category_id", "country", "product_name", "quarter", "region", "revenue_usd", "sku", "year")


def _with_store_country(sales: DataFrame, country_map: DataFrame, needed: Column) -> DataFrame:
    """``sales`` with ``_store_country``: country and region of the first part between the dashes of the
    store's code that is a country's two letters, where ``needed``. The country map goes to every task as one row."""
    countries = (country_map.where(F.col("iso2").isNotNull()).groupBy("iso2")
                 .agg(F.min(F.struct("country_name", "region")).alias("_found"))
                 .agg(F.map_from_entries(F.collect_list(F.struct("iso2", "_found"))).alias("_countries")))
    parts = F.filter(F.split("store_code", "-"), lambda part: F.map_contains_key("_countries", part))
    found = F.try_element_at("_countries", F.get(parts, F.lit(0)))
    return (sales.crossJoin(F.broadcast(countries))
            .withColumn("_store_country", F.when(needed, found)).drop("_countries"))


def repair_sales(sales: DataFrame, catalog: DataFrame, country_map: DataFrame) -> DataFrame:
    """Sales with values restored, and ``changes``: the column, old and new value of each one changed.

    * sku, product name and category come from the catalogue, where the sku is known in any case;
    * country and region from the country map, by the country's spelling or else the store's code;
    * year and quarter from the sale date;
    * revenue above units times price was keyed in cents, if a hundredth of it is not.

    Where these do not tell, the stored value stays. Repairing the result again changes nothing.
    """
    fields = ["sku", "product_name", "category", "category_id"]
    # Should two skus differ in case only, the first one stands for both.
    products = (catalog.groupBy(country_key("sku").alias("_sku_key")).agg(F.min(F.struct(*fields)).alias("_product")))
    rows = (attach_country(sales, country_map, name_as="_name", region_as="_region")
            .withColumn("_key", country_key("sku")).join(products, F.col("_key") == F.col("_sku_key"), "left"))
    spelt = F.col("_name").isNotNull()
    rows = _with_store_country(rows, country_map, needed=~spelt)
    revenue, gross = F.abs("revenue_usd"), F.abs(F.col("units_sold") * F.col("unit_price_usd"))
    in_cents = (revenue > gross) & (revenue <= gross * 100)
    repaired = {
        **{name: F.col(f"_product.{name}") for name in fields},
        "country": F.when(spelt, F.col("_name")).otherwise(F.col("_store_country.country_name")),
        "region": F.when(spelt, F.col("_region")).otherwise(F.col("_store_country.region")),
        "year": F.year("sale_date"),
        "quarter": quarter_label("sale_date"),
        "revenue_usd": F.when(in_cents, money(F.col("revenue_usd") * F.lit("0.01").cast("decimal(3,2)"), 18)),
    }
    restored = {name: F.coalesce(value, F.col(name)) for name, value in repaired.items()}
    changes = F.array_compact(F.array(*[
        F.when(~restored[name].eqNullSafe(F.col(name)),
               F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("old_value"),
                        restored[name].cast("string").alias("new_value"))) for name in REPAIRED]))
    return rows.select(*[restored.get(name, F.col(name)).alias(name) for name in SALES_COLUMNS], changes.alias("changes"))


def write_repaired(repaired: DataFrame, target_dir: str) -> None:
    """Write repaired sales to ``target_dir/sales`` and the log of changes to ``target_dir/changes``.

    Sales are repaired once: the log is taken from the table just written. Both folders must be new.
    """
    spark = repaired.sparkSession
    repaired.write.parquet(f"{target_dir}/sales")
    written = spark.read.parquet(f"{target_dir}/sales")
    written.select("sale_id", F.inline("changes")).write.parquet(f"{target_dir}/changes")


def read_repaired(spark: SparkSession, target_dir: str) -> DataFrame:
    """Repaired sales, with the names of the columns that were changed in ``repaired``."""
    names = F.transform("changes", lambda change: change["column"]).alias("repaired")
    return spark.read.parquet(f"{target_dir}/sales").select(*SALES_COLUMNS, names)


def read_changes(spark: SparkSession, target_dir: str) -> DataFrame:
    """The log: ``sale_id``, ``column``, ``old_value`` and ``new_value`` of every change."""
    return spark.read.parquet(f"{target_dir}/changes")
