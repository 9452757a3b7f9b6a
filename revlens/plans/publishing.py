"""Corrected daily sales as a named table that dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import total
from revlens.plans.adjustments import adjusted_sales
from revlens.sources.lookups import attach_country


def daily_sales(sales: DataFrame, adjustments: DataFrame, catalog: DataFrame, country_map: DataFrame) -> DataFrame:
    """Revenue and number of sales per day, region, country and product, after corrections.

    Regions, countries and products carry their standard names; NULL where the lookups know none.
    """
    products = catalog.select(F.col("sku").alias("_sku"), F.col("product_name").alias("_product"))
    slim = sales.select("sale_id", "sale_date", "country", "sku", "revenue_usd")
    rows = (attach_country(adjusted_sales(slim, adjustments), country_map, region_as="region")
            .join(products, F.col("sku") == F.col("_sku"), "left"))
    return (rows.groupBy("sale_date", "region", "country_name", F.col("_product").alias("product_name"))
            .agg(total().alias("revenue"), F.count(F.lit(1)).alias("n_sales")))


def publish_table(rows: DataFrame, table: str, folder: str) -> DataFrame:
    """Make ``rows`` the content of the catalog table ``database.name`` and return the table.

    The rows are written to ``folder``, which must be new, and only then shown under the name, so that
    readers find the old content or the new, never a part. The database and table are created if
    missing. A table with other columns is refused. Folders of earlier content are left to whoever
    looks after the storage.
    """
    spark: SparkSession = rows.sparkSession
    database, _, name = table.rpartition(".")
    quoted = f"`{database}`.`{name}`"
    if not database:
        raise ValueError(f"name the database of {table}, as in database.{table}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    exists = spark.catalog.tableExists(quoted)
    if exists and spark.table(quoted).dtypes != rows.dtypes:
        raise ValueError(f"{table} has other columns: {spark.table(quoted).dtypes}")
    rows.write.parquet(folder)
    if exists:
        location = folder.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
        spark.catalog.refreshTable(quoted)
    else:
        spark.catalog.createTable(quoted, path=folder, source="parquet", schema=rows.schema)
    return spark.table(quoted)


def publish_daily_sales(sales: DataFrame, adjustments: DataFrame, catalog: DataFrame, country_map: DataFrame,
                        folder: str, table: str = "sales_db.daily_sales") -> DataFrame:
    """Publish :func:`daily_sales` as ``table``; files hold ranges of days, so that date filters skip most."""
    rows = daily_sales(sales, adjustments, catalog, country_map)
    return publish_table(rows.repartitionByRange("sale_date").sortWithinPartitions("sale_date"), table, folder)
