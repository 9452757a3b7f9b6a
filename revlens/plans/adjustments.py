"""Applying later corrections (refunds, price fixes, voids) to sales, and
viewing revenue as it was known at a past load time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import total
from revlens.operators.aggregate import revenue_by
from revlens.operators.dedup import latest_versions, pick_version
from revlens.operators.parts import in_parts


def winning_adjustments(adjustments: DataFrame) -> DataFrame:
    """Per sale, the correction that stands: latest ``adjusted_at``, then highest id."""
    return pick_version(adjustments, "sale_id", ("adjusted_at", "adjustment_id"), latest=True)


def adjusted_sales(sales: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Sales with the winning correction applied; voided sales removed.

    Adds ``original_revenue_usd`` (as delivered) and ``adjustment_id`` (NULL
    when none applies); ``revenue_usd`` becomes the corrected value. A
    correction for an unknown sale is ignored (left join from the sales side).
    Applying the same corrections again gives the same result, because the
    winner is chosen from the corrections alone, never from earlier output.
    """
    winners = winning_adjustments(adjustments).select(
        F.col("sale_id").alias("_adj_sale"), "adjustment_id", "kind", "new_revenue_usd")
    joined = sales.join(winners, F.col("sale_id") == F.col("_adj_sale"), "left")
    return (joined.where(F.col("kind").isNull() | (F.col("kind") != "void"))
            .withColumn("original_revenue_usd", F.col("revenue_usd"))
            .withColumn("revenue_usd",
                        F.when(F.col("adjustment_id").isNull(), F.col("revenue_usd"))
                         .otherwise(F.col("new_revenue_usd")))
            .drop("_adj_sale", "kind", "new_revenue_usd"))


def apply_sale_adjustments(sales: DataFrame, adjustments: DataFrame) -> DataFrame:
    """One row per surviving sale: revenue before and after its winning correction."""
    return adjusted_sales(sales.select("sale_id", "revenue_usd"), adjustments).select(
        "sale_id", "original_revenue_usd", "revenue_usd", "adjustment_id")


def net_revenue_by_region_year(sales: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Gross (as delivered, voided sales included) and net (corrected) revenue
    per (region, year), in one aggregation over the sales."""
    winners = winning_adjustments(adjustments).select(
        F.col("sale_id").alias("_adj_sale"), "adjustment_id", "kind", "new_revenue_usd")
    joined = sales.select("sale_id", "region", "year", "revenue_usd").join(
        winners, F.col("sale_id") == F.col("_adj_sale"), "left")
    net = (F.when(F.col("kind") == "void", F.lit(None))
            .when(F.col("adjustment_id").isNotNull(), F.col("new_revenue_usd"))
            .otherwise(F.col("revenue_usd")))
    out = revenue_by(joined.withColumn("_net", net), ["region", "year"],
                     gross_revenue=total("revenue_usd"), net_revenue=total("_net"))
    return out.select("region", "year", "gross_revenue", "net_revenue")


def revenue_as_of_load_time(feed: DataFrame, cutoff: _dt.datetime | str) -> DataFrame:
    """Region-year revenue and sale count from the deliveries loaded by ``cutoff``.

    ``cutoff`` is an instant: a time-zone-aware datetime or a string with an
    offset such as ``"2024-01-01 00:00:00Z"``; values without a zone are read
    in the session's time zone.
    """
    loaded = latest_versions(feed.where(F.col("ingested_at") <= F.lit(cutoff).cast("timestamp")))
    out = revenue_by(loaded, ["region", "year"], revenue=total(), n_sales=F.count(F.lit(1)))
    return out.select("region", "year", "revenue", "n_sales")


#: Columns of a sale that its history keeps, as stored in the delivery that held.
HISTORY_COLUMNS = ["sale_date", "year", "quarter", "region", "country", "sku", "product_name", "category", "units_sold"]


def sale_version_history(feed: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Every state that each sale has had, from ``valid_from`` until ``valid_to`` (NULL: still valid).

    A state is the latest delivery and the latest correction up to then. While a void applies the
    sale has none. The states of one moment are those valid from it or earlier and not yet ended.
    """
    delivered = feed.select(
        "sale_id", F.col("ingested_at").alias("valid_from"),
        F.struct("batch_id", F.col("revenue_usd").alias("_delivered"), *HISTORY_COLUMNS).alias("_sale"),
        F.lit(None).cast("struct<adjustment_id: bigint, kind: string, new_revenue_usd: decimal(18,2)>").alias("_correction"))
    corrected = adjustments.select(
        "sale_id", F.col("adjusted_at").alias("valid_from"), F.lit(None).cast(delivered.schema["_sale"].dataType).alias("_sale"),
        F.struct("adjustment_id", "kind", "new_revenue_usd").alias("_correction"))
    # What happens to a sale at one moment makes one state; copies of a row change nothing.
    moments = in_parts(delivered.unionByName(corrected), "sale_id").groupBy("sale_id", "valid_from").agg(
        F.max_by("_sale", "_sale.batch_id").alias("_sale"), F.max_by("_correction", "_correction.adjustment_id").alias("_correction"))
    in_time = Window.partitionBy("sale_id").orderBy("valid_from")
    states = (moments.withColumn("valid_to", F.lead("valid_from").over(in_time))
              .withColumn("_sale", F.last("_sale", ignorenulls=True).over(in_time))
              .withColumn("_correction", F.last("_correction", ignorenulls=True).over(in_time)))
    held = states.where(F.col("_sale").isNotNull() & (F.coalesce(F.col("_correction.kind"), F.lit("")) != "void"))
    revenue = F.when(F.col("_correction").isNull(), F.col("_sale._delivered")).otherwise(F.col("_correction.new_revenue_usd"))
    return held.select("sale_id", "valid_from", "valid_to", "_sale.batch_id", "_correction.adjustment_id",
                       *[f"_sale.{c}" for c in HISTORY_COLUMNS], revenue.alias("revenue_usd"))
