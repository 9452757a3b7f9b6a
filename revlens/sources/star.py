"""Flat sales built from the shared star-schema tables (orders, line items,
customers, nations, regions, parts), so every report can run on them.

Join strategy: ``nation`` and ``region`` are fixed 25- and 5-row tables and
are broadcast. The other tables grow with the data, so their joins are left
to Catalyst and adaptive execution, which broadcast a side only when its
measured size is under the threshold and otherwise shuffle both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import quarter_label, total
from revlens.sources.tables import load_table

STAR_SALES_COLUMNS = ["sale_date", "year", "quarter", "region", "country", "product_name",
                      "category", "category_id", "revenue_usd"]


def line_revenue() -> Column:
    """Extended price less discount, in cents: round(price * (1 - discount), 2)."""
    price = F.col("l_extendedprice").cast(T.DecimalType(12, 2))
    keep = F.lit(1) - F.col("l_discount").cast(T.DecimalType(3, 2))
    return F.round(price * keep, 2).cast(T.DecimalType(18, 2))


def _geography(spark: SparkSession, base_dir: str) -> DataFrame:
    nation = load_table(spark, base_dir, "nation")
    region = load_table(spark, base_dir, "region")
    return nation.join(F.broadcast(region), nation["n_regionkey"] == region["r_regionkey"])


def star_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sale per joined line item (inner joins; repeated lines kept)."""
    lineitem = load_table(spark, base_dir, "lineitem")
    orders = load_table(spark, base_dir, "orders")
    customer = load_table(spark, base_dir, "customer")
    part = load_table(spark, base_dir, "part")
    cust_geo = customer.join(F.broadcast(_geography(spark, base_dir)),
                             customer["c_nationkey"] == F.col("n_nationkey"))
    # Orders meet their customer's geography first (an orders-sized join), so
    # line items are shuffled twice (by order, then by part) instead of three
    # times; inner joins give the same rows in any order.
    order_geo = orders.join(cust_geo, orders["o_custkey"] == cust_geo["c_custkey"])
    joined = (lineitem
              .join(order_geo, lineitem["l_orderkey"] == order_geo["o_orderkey"])
              .join(part, lineitem["l_partkey"] == part["p_partkey"]))
    order_date = F.col("o_orderdate")
    return joined.select(
        F.to_date(order_date).alias("sale_date"),
        F.year(order_date).cast("int").alias("year"),
        quarter_label(order_date).alias("quarter"),
        F.col("r_name").alias("region"),
        F.col("n_name").alias("country"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("category"),
        F.col("p_size").cast("int").alias("category_id"),
        line_revenue().alias("revenue_usd"))


def star_total_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue per region over the star schema, aggregating early.

    Only the region of each line matters, so line revenue is summed per order
    before meeting ``orders`` and per customer before meeting ``customer``:
    each join then sees one row per order or customer instead of one per line
    item. The ``part`` inner join is kept as a semi join, so line items whose
    part is unknown still drop out.
    """
    lineitem = load_table(spark, base_dir, "lineitem")
    orders = load_table(spark, base_dir, "orders")
    customer = load_table(spark, base_dir, "customer")
    part = load_table(spark, base_dir, "part")
    lines = (lineitem.join(part.select(F.col("p_partkey").alias("l_partkey")), "l_partkey",
                           "left_semi")
             .groupBy("l_orderkey").agg(F.sum(line_revenue()).alias("_order_revenue")))
    per_customer = (lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"])
                    .groupBy("o_custkey").agg(F.sum("_order_revenue").alias("revenue_usd")))
    cust_geo = customer.join(F.broadcast(_geography(spark, base_dir)),
                             customer["c_nationkey"] == F.col("n_nationkey"))
    joined = per_customer.join(cust_geo, F.col("o_custkey") == F.col("c_custkey"))
    return (joined.groupBy(F.col("r_name").alias("region")).agg(total().alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("region")))
