"""Time-series views: running and rolling totals, rank movement, Pareto
ranking, anomaly days and a straight-line quarterly forecast.

All windows run on aggregated rows (one per key and period), never on raw
sale lines, so a window partition holds at most one row per period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import MONEY_TOTAL, REVENUE, month_index, period_start, ratio, total
from revlens.operators.aggregate import revenue_by
from revlens.operators.ranking import rank_within
from revlens.operators.running import global_running_total


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sale_date").isNotNull())


def _monthly(sales: DataFrame, key: str) -> DataFrame:
    return revenue_by(_dated(sales), [key, period_start("month").alias("month")],
                      revenue=F.coalesce(total(), F.lit(0)).cast(MONEY_TOTAL))


def running_revenue_by_region_month(sales: DataFrame) -> DataFrame:
    """Monthly revenue per region with the running total up to each month."""
    w = (Window.partitionBy("region").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_monthly(sales, "region")
            .withColumn("cumulative", F.sum("revenue").over(w).cast(MONEY_TOTAL))
            .select("region", "month", "revenue", "cumulative"))


def rolling_three_month_product_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue per product and its sum over this and the two prior months."""
    w = Window.partitionBy("product_name").orderBy(month_index("month")).rangeBetween(-2, 0)
    return (_monthly(sales, "product_name")
            .withColumn("rolling_3m", F.sum("revenue").over(w).cast(MONEY_TOTAL))
            .select("product_name", "month", "revenue", "rolling_3m"))


def product_rank_change_yoy(sales: DataFrame) -> DataFrame:
    """Each product's revenue rank per year and how far it moved since the year before.

    The prior rank comes from the previous row of the product's own yearly
    series, used only when that row is the previous calendar year, so the
    ranked totals are computed once.
    """
    totals = revenue_by(sales.where(F.col("year").isNotNull()), ["year", "product_name"])
    ranked = rank_within(totals, "year", "revenue", name="rank").withColumn(
        "rank", F.col("rank").cast("int"))
    by_product = Window.partitionBy("product_name").orderBy("year")
    follows = F.lag("year").over(by_product) == F.col("year") - 1
    prior = F.when(follows, F.lag("rank").over(by_product))
    return (ranked.withColumn("prior_rank", prior.cast("int"))
            .select("year", "product_name", "revenue", "rank", "prior_rank",
                    (F.col("prior_rank") - F.col("rank")).cast("int").alias("rank_change")))


def product_revenue_pareto(sales: DataFrame, head_share: float = 0.8) -> DataFrame:
    """Products by all-time revenue with running total and cumulative share.

    ``head`` marks the products reached before the running share hits
    ``head_share``: the few lines that make most of the revenue.
    """
    totals = revenue_by(sales, "product_name").where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("product_name").asc_nulls_last()]
    ran = global_running_total(totals, order, "revenue")
    before = F.col("cumulative") - F.col("revenue")
    return ran.select(
        "product_name", "revenue", "position", "cumulative",
        ratio("cumulative", "grand_total").alias("cumulative_share"),
        (before < F.col("grand_total") * F.lit(head_share)).alias("head"))


def daily_revenue_anomalies(sales: DataFrame, window_days: int = 28,
                            threshold: float = 3.0) -> DataFrame:
    """Region-days whose revenue is more than ``threshold`` population standard
    deviations away from the mean of the previous ``window_days`` days.

    Days without sales count as zero revenue between a region's first and
    last sale date.
    """
    daily = revenue_by(_dated(sales), ["region", "sale_date"], day_revenue=total())
    span = daily.groupBy("region").agg(F.min("sale_date").alias("_first"),
                                       F.max("sale_date").alias("_last"))
    calendar = span.select(
        F.col("region").alias("_region"),
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("_day"))
    full = calendar.join(
        daily,
        calendar["_region"].eqNullSafe(daily["region"]) & (calendar["_day"] == daily["sale_date"]),
        "left")
    series = full.select(
        F.col("_region").alias("region"), F.col("_day").alias("sale_date"),
        F.coalesce(F.col("day_revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    w = Window.partitionBy("region").orderBy("sale_date").rowsBetween(-window_days, -1)
    scored = (series
              .withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("baseline_mean", F.avg("revenue").over(w))
              .withColumn("baseline_std", F.stddev_pop("revenue").over(w)))
    return (scored
            .where((F.col("_n") == window_days) & (F.col("baseline_std") > 0)
                   & (F.abs(F.col("revenue") - F.col("baseline_mean"))
                      > F.lit(threshold) * F.col("baseline_std")))
            .select("region", "sale_date", "revenue", "baseline_mean", "baseline_std"))


def quarterly_revenue_forecast(sales: DataFrame, first_quarter: _dt.date = _dt.date(2022, 1, 1),
                               quarters: int = 12) -> DataFrame:
    """Least-squares line through each region's last ``quarters`` quarterly totals.

    Quarter ``i`` = 1 is the calendar quarter starting ``first_quarter``;
    quarters without sales count as zero. The fit needs only the sums of
    ``y`` and ``i * y`` per region, so it is one grouped aggregation.
    """
    start = F.lit(first_quarter)
    i = (F.floor(F.months_between(period_start("quarter"), start) / 3) + 1).cast("int")
    in_range = i.between(1, quarters)
    y = F.when(in_range, F.col(REVENUE))
    sums = revenue_by(_dated(sales), "region",
                      sy=F.coalesce(F.sum(y), F.lit(0)).cast("double"),
                      sxy=F.coalesce(F.sum(y * i), F.lit(0)).cast("double"))
    n = float(quarters)
    x_mean = (n + 1) / 2
    sxx = n * (n * n - 1) / 12
    slope = (F.col("sxy") - F.lit(x_mean) * F.col("sy")) / F.lit(sxx)
    intercept = F.col("sy") / F.lit(n) - slope * F.lit(x_mean)
    return sums.select("region", slope.alias("slope"), intercept.alias("intercept"),
                       (intercept + slope * F.lit(n + 1)).alias("forecast"))
