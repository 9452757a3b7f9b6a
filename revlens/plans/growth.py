"""Where revenue grows and why: market gaps, product lines by name, parts of growth, turning points.

``sales`` has one row per sale, in its latest version.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import MONEY_TOTAL, name_like, ratio, rounded_quotient, total
from revlens.sources.lookups import attach_country


def market_gaps_by_family(sales: DataFrame, catalog: DataFrame, country_map: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue of every product family in every country against what its worldwide share suggests.

    ``expected_revenue`` is the country's revenue times the family's share of all revenue, and
    ``attainment`` below 1 marks a gap. Pairs without sales are there too, with a revenue of 0.
    """
    families = catalog.select(F.col("sku").alias("_sku"), "family")
    known = (attach_country(sales.where(F.col("year") == year), country_map, region_as="_region")
             .where("country_name IS NOT NULL").join(families, F.col("sku") == F.col("_sku")))
    cells = known.groupBy("country_name", "family").agg(F.coalesce(total(), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
    # From here on there is at most one row per country and family.
    countries = cells.groupBy("country_name").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "revenue"))).alias("_sold"))
    everywhere = Window.partitionBy(F.lit(0))
    all_families = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_sold")).over(everywhere)))
    grid = (countries.withColumn("_families", all_families)
            .select("country_name", "_sold", F.explode("_families").alias("family"))
            .withColumn("revenue", F.coalesce(F.try_element_at("_sold", F.col("family")), F.lit(0)).cast(MONEY_TOTAL)))

    def summed(*keys: str) -> Column:
        return F.sum("revenue").over(Window.partitionBy(*keys) if keys else everywhere).cast("double")

    expected = F.try_divide(summed("country_name") * summed("family"), summed())
    return (grid.withColumn("expected_revenue", expected)
            .select("country_name", "family", "revenue", "expected_revenue",
                    ratio("revenue", "expected_revenue").alias("attainment")))


#: Product lines of the standard comparison by name.
NAME_PATTERNS = ("%Buds%", "%Book%", "%Phone%", "Nimbus Phone __")


def revenue_by_name_pattern(sales: DataFrame, patterns: Sequence[str] = NAME_PATTERNS,
                            ignore_case: bool = False) -> DataFrame:
    """Sales, revenue and mean sale of the names that fit each wildcard pattern, for every year with sales.

    Patterns are matched in one pass, against each distinct name and year rather than each sale. A
    sale counts under every pattern that it fits; patterns that fit nothing have rows as well.
    """
    names = sales.groupBy("product_name", "year").agg(
        F.count(F.lit(1)).alias("_sales"), F.count("revenue_usd").alias("_valued"), F.sum("revenue_usd").alias("_revenue"))
    tried = F.array(*[F.struct(F.lit(p).alias("pattern"), F.coalesce(name_like("product_name", p, ignore_case), F.lit(False)).alias("fits"))
                      for p in dict.fromkeys(patterns)])
    rows = names.select("year", "_sales", "_valued", "_revenue", F.inline(tried))

    def fitting(column: str) -> Column:
        return F.sum(F.when(F.col("fits"), F.col(column)))

    return rows.groupBy("pattern", "year").agg(
        F.coalesce(fitting("_sales"), F.lit(0)).alias("n_sales"), fitting("_revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.try_divide(fitting("_revenue").cast("double"), fitting("_valued")).alias("average"))


def growth_price_volume_mix(sales: DataFrame) -> DataFrame:
    """Yearly growth of each sku in each region, split into the effects of price, volume, mix and range.

    For a sku sold in both years, ``price_effect`` is what the change of its price per unit brought;
    ``volume_effect`` what it would have gained had it grown with the region's units, and
    ``mix_effect`` the rest. New and dropped skus, and those with returns only, are ``range_effect``.
    The four add up to ``growth`` exactly.
    """
    years = (sales.where("year IS NOT NULL").groupBy("region", "year", "sku")
             .agg(F.coalesce(total(), F.lit(0)).cast(MONEY_TOTAL).alias("_revenue"),
                  F.coalesce(F.sum("units_sold"), F.lit(0)).alias("_units")))

    def part(year: Column, now: bool) -> Column:
        money_zero, zero = F.lit(0).cast(MONEY_TOTAL), F.lit(0).cast("long")
        values = {"revenue": (F.col("_revenue"), money_zero), "units": (F.col("_units"), zero), "seen": (F.lit(1), F.lit(0))}
        return F.struct(year.alias("year"), *[(a if now else b).alias(name) for name, (a, b) in values.items()],
                        *[(b if now else a).alias(f"prior_{name}") for name, (a, b) in values.items()])

    # A year's figures count for that year and as the prior ones of the next.
    both = years.select("region", "sku", F.inline(F.array(part(F.col("year"), True), part(F.col("year") + 1, False))))
    columns = ["revenue", "prior_revenue", "units", "prior_units", "seen", "prior_seen"]
    rows = both.groupBy("region", "year", "sku").agg(*[F.sum(c).alias(c) for c in columns])
    region = Window.partitionBy("region", "year")
    goes_on = (F.col("units") > 0) & (F.col("prior_units") > 0)
    rows = (rows.withColumn("_both", (F.max("seen").over(region) > 0) & (F.max("prior_seen").over(region) > 0))
            .withColumn("_goes_on", goes_on)
            .withColumn("_all", F.sum(F.when(goes_on, F.col("units"))).over(region))
            .withColumn("_prior_all", F.sum(F.when(goes_on, F.col("prior_units"))).over(region))
            .where("_both"))

    def whole(column: str | Column) -> Column:
        return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")

    def cents(column: str) -> Column:
        return whole(F.col(column) * 100)

    def effect(numerator: Column, denominator: str) -> Column:
        found = rounded_quotient(numerator, F.when(F.col("_goes_on"), whole(denominator)))
        return F.when(F.col("_goes_on"), (found.cast("decimal(20,0)") / 100).cast(MONEY_TOTAL)).otherwise(0).cast(MONEY_TOTAL)

    growth = (F.col("revenue") - F.col("prior_revenue")).cast(MONEY_TOTAL)
    price = effect(cents("revenue") * whole("prior_units") - cents("prior_revenue") * whole("units"), "prior_units")
    volume = effect(cents("prior_revenue") * whole(F.col("_all") - F.col("_prior_all")), "_prior_all")
    rows = rows.withColumns({"growth": growth, "price_effect": price, "volume_effect": volume})
    rest = (F.col("growth") - F.col("price_effect") - F.col("volume_effect")).cast(MONEY_TOTAL)
    zero = F.lit(0).cast(MONEY_TOTAL)
    return rows.select(
        "region", "year", "sku", F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.col("prior_revenue").cast(MONEY_TOTAL).alias("prior_revenue"), "units", "prior_units",
        "growth", "price_effect", "volume_effect", F.when(F.col("_goes_on"), rest).otherwise(zero).alias("mix_effect"),
        F.when(F.col("_goes_on"), zero).otherwise(F.col("growth")).alias("range_effect"))


#: Months that a run of a trend lasts at least.
LEAST_MONTHS = 6
#: What each run costs, as a share of the series' squared distances from its mean.
RUN_COST = 0.1


def trend_runs(values: np.ndarray, least: int = LEAST_MONTHS, run_cost: float = RUN_COST) -> list[tuple[int, int, float]]:
    """The best split of a series into runs with a straight trend each: (begin, end, slope).

    Minimises the squared distances from each run's least-squares line plus a cost per run, over all
    splits into runs of ``least`` values or more, or none. Of equal costs the fewest runs win, then
    the earliest begins.
    """
    n = len(values)
    scale = np.abs(values - values.mean()).max() or 1.0
    y, x = (values - values.mean()) / scale, np.arange(n, dtype=float)
    sums = np.concatenate((np.zeros((5, 1)), np.cumsum([y, x, x * y, y * y, x * x], axis=1)), axis=1)
    spread = float((y * y).sum())

    def line(begin: int, end: int) -> tuple[float, float]:
        """Squared distances from the line through a run, and its slope."""
        size = end - begin
        sy, sx, sxy, syy, sxx = sums[:, end] - sums[:, begin]
        across = sxx - sx * sx / size
        slope = (sxy - sx * sy / size) / across if size > 1 else 0.0
        return max(0.0, syy - sy * sy / size - slope * slope * across), slope

    def better(one: tuple, other: tuple | None) -> bool:
        if other is None:
            return True
        if abs(one[0] - other[0]) > 1e-9 * max(one[0], other[0]):
            return one[0] < other[0]
        return (len(one[1]), one[1]) < (len(other[1]), other[1])

    # Best split of what follows each month, from the last one back.
    best: list[tuple | None] = [None] * n + [(0.0, ())]
    for begin in range(n - 1, -1, -1):
        for end in range(begin + 1, n + 1):
            if best[end] is None or (end - begin < least and (begin, end) != (0, n)):
                continue
            found = (line(begin, end)[0] + run_cost * spread + best[end][0], (begin, *best[end][1]))
            if better(found, best[begin]):
                best[begin] = found
    begins = best[0][1]
    return [(a, b, line(a, b)[1] * scale) for a, b in zip(begins, [*begins[1:], n], strict=True)]


def revenue_turning_points(sales: DataFrame) -> DataFrame:
    """Runs of months in which the revenue of a region or product kept one trend, and its slope.

    Months without sales between the first and the last count as 0. Every series is split on its own,
    from its monthly totals; a series is as long as the calendar, not as the sales.
    """
    months = (sales.where("sale_date IS NOT NULL")
              .groupBy("region", "product_name", F.trunc("sale_date", "month").alias("month"))
              .agg(F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY_TOTAL).alias("_revenue")))
    kinds = F.array(F.struct(F.lit("region").alias("kind"), F.col("region").alias("name")),
                    F.struct(F.lit("product").alias("kind"), F.col("product_name").alias("name")))
    series = (months.select(F.inline(kinds), "month", "_revenue").groupBy("kind", "name", "month")
              .agg(F.sum("_revenue").cast(MONEY_TOTAL).alias("revenue"))
              .groupBy("kind", "name").agg(F.sort_array(F.collect_list(F.struct("month", "revenue"))).alias("sold")))
    # Whole months from the first to the last, each with its revenue or 0.
    calendar = F.sequence(F.element_at("sold", 1)["month"], F.element_at("sold", -1)["month"], F.expr("INTERVAL 1 MONTH"))
    by_month = F.map_from_entries("sold")
    zero = F.lit(0).cast(MONEY_TOTAL)
    series = series.select("kind", "name", calendar.alias("months"), by_month.alias("sold")).select(
        "kind", "name", "months",
        F.transform("months", lambda m: F.coalesce(F.try_element_at("sold", m), zero)).alias("revenue"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"begin": a, "size": b - a, "slope": slope} for a, b, slope in trend_runs(np.array(y.as_py(), float))]
                     for y in batch["revenue"]]
            runs = pa.array(found, pa.list_(pa.struct([("begin", pa.int32()), ("size", pa.int32()), ("slope", pa.float64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, runs], [*batch.schema.names, "runs"])

    runs = series.mapInArrow(split, "kind string, name string, months array<date>, revenue array<decimal(38,2)>, "
                                    "runs array<struct<begin: int, size: int, slope: double>>")
    run = runs.select("kind", "name", "months", "revenue", F.inline("runs"))
    inside = F.slice("revenue", F.col("begin") + 1, F.col("size"))
    return run.select("kind", "name", F.get("months", F.col("begin")).alias("first_month"),
                      F.get("months", F.col("begin") + F.col("size") - 1).alias("last_month"),
                      F.aggregate(inside, zero, lambda a, b: (a + b).cast(MONEY_TOTAL)).alias("revenue"), "slope")
