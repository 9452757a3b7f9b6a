"""Fast approximate figures from mergeable sketches.

Each sketch is built per partition, merged in the shuffle like any partial
aggregate, and has a bounded size, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import REVENUE


def distinct_customers_by_country_approx(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct identified customers per country.

    DataSketches HLL with ``2**lg_k`` buckets: relative standard error about
    ``1.04 / sqrt(2**lg_k)`` (0.8 % at the default), so a 5 % error band is
    more than six standard errors wide. Small sets are kept in exact list form,
    and an empty country estimates 0. Sketches are a few kilobytes per group
    and merge in the shuffle.
    """
    sketch = F.hll_sketch_agg(F.col("customer_ref"), lg_k)
    return sales.groupBy("country").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate"))


def sale_value_quantiles_approx(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of sale-line revenue per category.

    ``percentile_approx`` (a Greenwald-Khanna summary) returns values whose rank
    is within ``n / accuracy`` of the exact rank; ``n`` is an exact count.
    """
    kept = sales.where(F.col(REVENUE).isNotNull())
    qs = F.percentile_approx(F.col(REVENUE), [0.5, 0.9, 0.99], accuracy)
    out = kept.groupBy("category").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select("category", "n",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"))


def heavy_hitter_skus_approx(sales: DataFrame, min_share: float = 0.015,
                             max_tracked: int = 10000) -> DataFrame:
    """Skus whose estimated share of sale lines is at least ``min_share``.

    A frequent-items sketch (``approx_top_k``) keeps at most ``max_tracked``
    counters per partial aggregate; its count error is bounded by a small
    fraction of all lines and is zero while the distinct skus fit in the
    sketch. At most ``1 / min_share`` skus can qualify, so ``k`` is bounded
    too. The total line count comes from the same single pass.
    """
    k = int(1 / min_share) + 1
    top = sales.agg(
        F.expr(f"approx_top_k(sku, {k}, {max_tracked}) FILTER (WHERE sku IS NOT NULL)")
         .alias("_top"),
        F.count(F.lit(1)).alias("_all"))
    items = top.select(F.explode("_top").alias("_hit"), "_all")
    return (items.select(F.col("_hit.item").alias("sku"),
                         F.col("_hit.count").cast("double").alias("lines_estimate"), "_all")
            .where(F.col("sku").isNotNull()
                   & (F.col("lines_estimate") >= F.lit(min_share) * F.col("_all")))
            .select("sku", "lines_estimate"))
