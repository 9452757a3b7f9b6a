"""Running totals over a global order without funnelling rows into one task.

A window with an ORDER BY but no PARTITION BY makes Spark move every row to a
single task. :func:`global_running_total` instead range-partitions the rows
on the sort key, runs the window inside each range, and adds the totals of
all earlier ranges, which form a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import shared_dir


def global_running_total(df: DataFrame, order: Sequence[Column], value: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based), ``cumulative`` and ``grand_total`` of ``value``.

    ``order`` must be a total order (no two rows tie on it), so that positions
    and running totals are well defined.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # Saved, so that both passes below see each row in the same range.
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    inside = Window.partitionBy("_range").orderBy(*order)
    local = (ranged
             .withColumn("_local_pos", F.row_number().over(inside))
             .withColumn("_local_sum", F.sum(value).over(
                 inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    # One row per range; small by construction (at most ``n`` rows).
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    ranges = (ranged.groupBy("_range")
              .agg(F.sum(value).alias("_range_sum"), F.count(F.lit(1)).alias("_range_n"))
              .select("_range",
                      F.coalesce(F.sum("_range_sum").over(earlier), F.lit(0)).alias("_before_sum"),
                      F.coalesce(F.sum("_range_n").over(earlier), F.lit(0)).alias("_before_n"),
                      F.sum("_range_sum").over(everything).alias("grand_total")))

    value_type = df.schema[value].dataType
    return (local.join(F.broadcast(ranges), "_range")
            .withColumn("position", (F.col("_before_n") + F.col("_local_pos")).cast("int"))
            .withColumn("cumulative",
                        (F.col("_before_sum") + F.col("_local_sum")).cast(value_type))
            .withColumn("grand_total", F.col("grand_total").cast(value_type))
            .drop("_range", "_local_pos", "_local_sum", "_before_sum", "_before_n"))
