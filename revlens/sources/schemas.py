"""Declared schemas of the feed tables.

Every reader in :mod:`revlens.sources` applies one of these; nothing is
inferred from the data.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PRODUCT_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("customer_ref", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("unit_price_usd", MONEY),
    T.StructField("revenue_usd", MONEY),
    T.StructField("remarks", T.StringType()),
])

FEED_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("schema_version", T.IntegerType()),
])

SALE_ADJUSTMENTS = T.StructType([
    T.StructField("adjustment_id", T.LongType()),
    T.StructField("sale_id", T.LongType()),
    T.StructField("adjusted_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("new_revenue_usd", MONEY),
    T.StructField("reason", T.StringType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("list_price_usd", MONEY),
    T.StructField("launch_date", T.DateType()),
    T.StructField("discontinued_on", T.DateType()),
    T.StructField("attrs", T.StructType([
        T.StructField("storage_gb", T.IntegerType()),
        T.StructField("color", T.StringType()),
        T.StructField("chip", T.StringType()),
    ])),
])

COUNTRY_MAP = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
])

CATEGORY_CODES = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
])

# The shared star-schema tables, limited to the columns the sales adapter uses.
LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

NATION = T.StructType([
    T.StructField("n_nationkey", T.IntegerType()),
    T.StructField("n_name", T.StringType()),
    T.StructField("n_regionkey", T.IntegerType()),
])

REGION = T.StructType([
    T.StructField("r_regionkey", T.IntegerType()),
    T.StructField("r_name", T.StringType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_size", T.IntegerType()),
    T.StructField("p_retailprice", T.DoubleType()),
])

#: Declared schema of each table by its name.
TABLES = {
    "product_sales": PRODUCT_SALES,
    "feed_batches": FEED_BATCHES,
    "sale_adjustments": SALE_ADJUSTMENTS,
    "product_catalog": PRODUCT_CATALOG,
    "country_map": COUNTRY_MAP,
    "category_codes": CATEGORY_CODES,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "nation": NATION,
    "region": REGION,
    "part": PART,
}
