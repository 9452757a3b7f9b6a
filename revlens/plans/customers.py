"""What identified customers and single orders buy: baskets, retention, upgrades and reach.

``sales`` has one row per sale, in its latest version. Customers are compared exactly as stored.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import MONEY_TOTAL, month_index, ratio


def _catalogue_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales of catalogue products, without returns, under the product's catalogue name."""
    products = catalog.select(F.col("sku").alias("_sku"), F.col("product_name").alias("product"), "family")
    bought = sales.where(F.col("units_sold").isNull() | (F.col("units_sold") >= 0))
    return bought.join(products, F.col("sku") == F.col("_sku"))


def products_bought_together(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with their support and lift.

    Each order becomes the sorted list of its distinct products. Equal lists are counted, and pairs
    are read off each list once, so that no order is joined with itself. A list has at most as many
    products as the catalogue, however many lines the order has.

    ``support`` is the share of all orders that hold both products; ``lift`` above 1 means that
    they meet in more orders than chance would bring.
    """
    orders = _catalogue_sales(sales, catalog).groupBy("order_ref").agg(F.sort_array(F.collect_set("product")).alias("products"))
    baskets = orders.groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    # The extra null product stands for every order, so that its count is that of all orders.
    counted = (baskets.select("n", F.explode(F.array_append("products", F.lit(None))).alias("product"))
               .groupBy("product").agg(F.sum("n").alias("orders")))
    everything = Window.partitionBy(F.lit(0))
    singles = (counted.withColumn("_all", F.max(F.when(F.col("product").isNull(), F.col("orders"))).over(everything))
               .where(F.col("product").isNotNull()))
    after = F.slice("products", F.col("_at") + 2, F.greatest(F.size("products") - F.col("_at") - 1, F.lit(0)))
    pairs = (baskets.select("n", "products", F.posexplode("products").alias("_at", "product_a"))
             .select("n", "product_a", F.explode(after).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together")))
    first = singles.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"), "_all")
    second = singles.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(first, "product_a").join(second, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    ratio("orders_together", "_all").alias("support"),
                    (F.col("orders_together").cast("double") * F.col("_all") / chance).alias("lift")))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per quarter in which customers first bought: how many buy in each later quarter, and for how much.

    Sales without a customer or date are left out. Lines are first added up per customer and quarter,
    so that only a customer's quarters are looked at together.
    """
    quarters = (sales.where("customer_ref IS NOT NULL AND sale_date IS NOT NULL")
                .groupBy("customer_ref", F.trunc("sale_date", "quarter").alias("_quarter"))
                .agg(F.sum("revenue_usd").alias("_revenue")))
    started = quarters.withColumn("cohort", F.min("_quarter").over(Window.partitionBy("customer_ref")))
    since = ((month_index("_quarter") - month_index("cohort")) / 3).cast("int")
    out = (started.groupBy("cohort", since.alias("quarters_since"))
           .agg(F.count(F.lit(1)).alias("customers"), F.sum("_revenue").cast(MONEY_TOTAL).alias("revenue")))
    # Every customer of a cohort bought in its first quarter.
    size = F.max(F.when(F.col("quarters_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return (out.withColumn("cohort_size", size)
            .select("cohort", "quarters_since", "customers", "cohort_size",
                    ratio("customers", "cohort_size").alias("retention"), "revenue"))


def product_upgrade_paths(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Which product of a family customers buy next, how many do, and after how many days.

    A customer owns a product from the first day they bought it. Moves lead from each product to those
    owned from the next later day on which the customer came to own another one of the family.
    """
    known = _catalogue_sales(sales.where("customer_ref IS NOT NULL AND sale_date IS NOT NULL"), catalog)
    owned = known.groupBy("customer_ref", "family", "product").agg(F.min("sale_date").alias("_day"))
    days = owned.groupBy("customer_ref", "family", "_day").agg(F.collect_list("product").alias("_products"))
    later = Window.partitionBy("customer_ref", "family").orderBy("_day")
    steps = (days.withColumn("_next", F.lead("_products").over(later))
             .withColumn("_days", F.datediff(F.lead("_day").over(later), "_day")))
    # Every product is owned from one day, so a product's rows count its owners, also without a next step.
    single = steps.select("family", "_days", "_next", F.explode("_products").alias("from_product"))
    owners = single.groupBy("family", "from_product").agg(F.count(F.lit(1)).alias("owners"))
    moves = (single.select("family", "from_product", "_days", F.explode("_next").alias("to_product"))
             .groupBy("family", "from_product", "to_product")
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("_days").alias("_all_days")))
    return (moves.join(owners, ["family", "from_product"])
            .select("family", "from_product", "to_product", "customers", "owners",
                    ratio("customers", "owners").alias("share"), ratio("_all_days", "customers").alias("avg_days")))


# --- reach from stored summaries ------------------------------------------------

#: Sketches keep up to 2**15 customers: a standard error of 0.55 %, so that 3 % is over five of them.
SKETCH_SIZE = 15


@dataclass(frozen=True)
class ReachFilter:
    """A named choice of regions, countries and calendar months (first days); None admits every sale."""

    name: str
    regions: Sequence[str] | None = None
    countries: Sequence[str] | None = None
    months: Sequence[_dt.date] | None = None

    def passes(self) -> Column:
        """True for summaries that pass; a null value passes only where any value does."""
        out = F.lit(True)
        for column, chosen in (("region", self.regions), ("country", self.countries), ("month", self.months)):
            if chosen is not None:
                out = out & F.coalesce(F.col(column).isin(list(chosen)), F.lit(False))
        return out


def customer_summaries(sales: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each stored region, country and month, to be kept as a table.

    A sketch has a bounded size, and sketches of any keys can be joined or intersected later.
    """
    return (sales.where("customer_ref IS NOT NULL")
            .groupBy("region", "country", F.trunc("sale_date", "month").alias("month"))
            .agg(F.theta_sketch_agg("customer_ref", SKETCH_SIZE).alias("customers")))


def customer_reach_by_filter(summaries: DataFrame, filters: Sequence[ReachFilter]) -> DataFrame:
    """Estimated distinct customers of each pair of filters: of each, of either and of both.

    Reads the ``summaries`` once, however many filters there are, and never the sales.
    """
    spark = summaries.sparkSession
    names = [f.name for f in filters]
    if len(set(names)) < len(names):
        raise ValueError("filters must have different names")
    hits = F.array_compact(F.array(*[F.when(f.passes(), F.lit(f.name)) for f in filters]))
    reached = (summaries.select(F.explode(hits).alias("_filter"), "customers")
               .groupBy("_filter").agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("_sketch")))
    out = spark.createDataFrame(list(combinations(sorted(names), 2)), "filter_a string, filter_b string")
    for side in ("a", "b"):
        out = out.join(reached.select(F.col("_filter").alias(f"filter_{side}"), F.col("_sketch").alias(f"_{side}")),
                       f"filter_{side}", "left")

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    customers_a, customers_b = size(F.col("_a")), size(F.col("_b"))
    either = F.when(F.col("_a").isNull(), customers_b).when(F.col("_b").isNull(), customers_a).otherwise(
        size(F.theta_union("_a", "_b", SKETCH_SIZE)))
    return out.select("filter_a", "filter_b", customers_a.alias("customers_a"), customers_b.alias("customers_b"),
                      either.alias("customers_either"), size(F.theta_intersection("_a", "_b")).alias("customers_both"))
