"""Exact medians without holding a group's values in memory.

Values are first counted per (group, value), which a partial aggregate
shrinks map-side. A window over each group's distinct values, sorted, gives
running counts; the one or two values at the middle positions are then
picked with a grouped aggregate. The window operator spills to disk, so a
group with many distinct values costs time, not memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, n, median``: count of non-null values and their median (double).

    For an even count the median is the mean of the two middle values. Groups
    whose values are all NULL get ``n = 0`` and a NULL median.
    """
    v = F.col(value)
    # One aggregation feeds both the group sizes and the running counts.
    all_counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = all_counts.where(v.isNotNull())
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ran = (counts.withColumn("_cum", F.sum("_n").over(ordered))
                 .withColumn("_total", F.sum("_n").over(Window.partitionBy(group))))
    lower = F.floor((F.col("_total") + 1) / 2)
    upper = F.floor(F.col("_total") / 2) + 1
    first_pos = F.col("_cum") - F.col("_n") + 1

    def covers(k):
        return (first_pos <= k) & (k <= F.col("_cum"))

    middles = ran.groupBy(group).agg(
        F.max(F.when(covers(lower), v)).alias("_lo"),
        F.max(F.when(covers(upper), v)).alias("_hi"))
    sizes = all_counts.groupBy(group).agg(
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col("_n"))), F.lit(0)).alias("n"))
    joined = sizes.join(middles, sizes[group].eqNullSafe(middles[group]), "left")
    median = ((joined["_lo"] + joined["_hi"]) / 2).cast("double")
    return joined.select(sizes[group].alias(group), "n", median.alias("median"))
