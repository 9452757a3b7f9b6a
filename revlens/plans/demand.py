"""Demand forecast: monthly units of each product in each region.

Expected units are a product of four parts. The *season* of a calendar month and the *launch
curve*, by months since the product came out, are learned from all products together. The *level*
of a product in a region is its own, from its recent months, and its *trend* is how that level moved.

Season and curve are a Poisson regression. Products that came out in the same month are on sale in
the same months, so the sums of their units say as much about season and curve as the single
products do. Those sums are a table as long as the calendar, however many products, regions and
sales there are, and the regression runs on it.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import month_index
from revlens.session import shared_dir

#: Months after which a product counts as established; the launch curve is 1 from then on.
LAUNCH_MONTHS = 12
#: Months in which a sale's weight for the level halves; and for the two levels whose ratio is the trend.
LEVEL_HALF_LIFE, TREND_HALF_LIVES = 6, (3, 12)
#: Part of the move between the two levels that is expected to go on.
TREND_SHARE = 0.5


class DemandShape(NamedTuple):
    """``season`` of January to December (1 on average) and launch ``curve`` by months since launch (last 1)."""

    season: np.ndarray
    curve: np.ndarray


def demand_shape(units: dict[tuple[int, int], float], first: int, last: int, rounds: int = 50) -> DemandShape:
    """Season and launch curve from units by (launch month, month of sale), over the months ``first`` to ``last``.

    Months count as :func:`month_index` does. Each round sets one part after the other to units
    sold over units that the other parts expect, which is the regression's own condition.
    """
    launches = sorted({launch for launch, _ in units})
    months = np.arange(first, last + 1)
    age = np.minimum(months[None, :] - np.array(launches, int)[:, None], LAUNCH_MONTHS)
    on_sale, age = age >= 0, np.maximum(age, 0)
    sold = np.array([[units.get((launch, month), 0.0) for month in months.tolist()] for launch in launches])
    sold = sold.reshape(age.shape) * on_sale
    calendar = np.broadcast_to(months % 12, age.shape)
    season, curve = np.ones(12), np.ones(LAUNCH_MONTHS + 1)

    def fitted(group: np.ndarray, size: int, others: np.ndarray) -> np.ndarray:
        # One unit more on both sides keeps months without sales, or not seen yet, at a usable value.
        return ((np.bincount(group.ravel(), sold.ravel(), size) + 1)
                / (np.bincount(group.ravel(), (others * on_sale).ravel(), size) + 1))

    for _ in range(rounds if launches else 0):
        shape = season[calendar] * curve[age] * on_sale
        level = (sold.sum(1) / np.maximum(shape.sum(1), 1e-9))[:, None]
        season = fitted(calendar, 12, level * curve[age])
        season /= season.mean()
        curve = fitted(age, len(curve), level * season[calendar])
        curve /= curve[-1]
    return DemandShape(season, curve)


def _monthly_units(sales: DataFrame, catalog: DataFrame, end: int) -> DataFrame:
    """Units per catalogue product, region and month up to ``end``, with the month the product came out.

    Sales meet the catalogue after they are added up per sku.
    """
    month = month_index("sale_date")
    per_sku = (sales.where((month <= end) & F.col("region").isNotNull())
               .groupBy(F.upper(F.trim("sku")).alias("_sku"), F.initcap(F.trim("region")).alias("region"), month.alias("month"))
               .agg(F.sum("units_sold").alias("units")))
    skus = catalog.groupBy(F.upper(F.trim("sku")).alias("_sku")).agg(F.min("product_name").alias("product_name"))
    launches = catalog.groupBy(F.col("product_name").alias("_name")).agg(F.min(month_index("launch_date")).alias("launch"))
    products = skus.join(launches, F.col("product_name") == F.col("_name")).drop("_name")
    return (per_sku.join(products, "_sku").groupBy("product_name", "region", "launch", "month")
            .agg(F.greatest(F.coalesce(F.sum("units"), F.lit(0)), F.lit(0)).alias("units")))


def product_demand_forecast(sales: DataFrame, catalog: DataFrame, as_of: _dt.date, months: int = 6) -> DataFrame:
    """Expected units of each product in each region in the ``months`` after that of ``as_of``.

    Returns ``product_name``, ``region`` (spellings that differ in case or outer spaces are one),
    ``month`` (its first day), ``expected_units`` and, to spot growth, ``units_year_before``, null
    where that month is still to come. Only sales up to the end of the month of ``as_of`` count, so
    that a forecast can be repeated for any past day. Returns are deducted within their month.
    Products that a region has not sold yet have no forecast there, nor have skus outside the
    catalogue. A sale before the launch date counts towards the launch month at the earliest sale.
    """
    end = as_of.year * 12 + as_of.month - 1
    shared_dir(sales.sparkSession)
    sold = _monthly_units(sales, catalog, end)
    series = (sold.groupBy("product_name", "region")
              .agg(F.least(F.min("launch"), F.min("month")).alias("launch"),
                   F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))).checkpoint()

    first = series.agg(F.min(F.array_min(F.map_keys("sold")))).first()[0]
    first = end if first is None else first
    # Products that were established when sales begin are alike, whenever they came out.
    launch = F.greatest("launch", F.lit(first - LAUNCH_MONTHS))
    cohorts = series.select(launch.alias("launch"), F.explode("sold").alias("month", "units"))
    cohorts = cohorts.groupBy("launch", "month").agg(F.sum("units").cast("double").alias("units")).collect()
    shape = demand_shape({(r.launch, r.month): r.units for r in cohorts}, first, end)
    season, curve = (F.array(*map(F.lit, part.tolist())) for part in shape)

    def expected(month: Column) -> Column:
        """Units in a month at a level of 1."""
        return F.get(season, month % 12) * F.get(curve, F.least(month - F.col("launch"), F.lit(LAUNCH_MONTHS)))

    def level(half_life: float) -> Column:
        """Units sold over units expected at a level of 1, recent months first."""
        def weight(month: Column) -> Column:
            return F.pow(F.lit(0.5), (end - month) / half_life)

        on_sale = F.sequence(F.greatest("launch", F.lit(first)), F.lit(end))
        units = F.aggregate(F.map_entries("sold"), F.lit(0.0), lambda total, x: total + x["value"] * weight(x["key"]))
        return units / F.aggregate(on_sale, F.lit(0.0), lambda total, month: total + expected(month) * weight(month))

    moved = F.coalesce(F.try_divide(*map(level, TREND_HALF_LIVES)), F.lit(1.0))
    trend = F.pow(moved, F.lit(TREND_SHARE))
    levels = series.withColumn("level", level(LEVEL_HALF_LIFE) * trend)
    ahead = levels.withColumn("_month", F.explode(F.sequence(F.lit(end + 1), F.lit(end + months))))
    before = F.col("_month") - 12
    return ahead.select(
        "product_name", "region",
        F.make_date((F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)).alias("month"),
        (F.col("level") * expected(F.col("_month"))).alias("expected_units"),
        F.when(before <= end, F.coalesce(F.try_element_at("sold", before), F.lit(0))).cast("long").alias("units_year_before"))
