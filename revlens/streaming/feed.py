"""Structured Streaming jobs over a landing folder of delivered files.

Deliveries of the sale feed land as Parquet files, each holding one delivery or several
consecutive ones. The file source picks files up in arrival order. A micro-batch may hold any
number of deliveries: results are those of taking them one by one. What a stream must remember
is stored as tables beside its output, one folder per micro-batch. A micro-batch that is repeated
after a stop replaces its own folder, so no delivery is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import MONEY_TOTAL
from revlens.operators.dedup import VERSION_ORDER, first_versions
from revlens.sources.ranged_table import path_exists, remove_folder
from revlens.sources.schemas import PRODUCT_SALES

DEDUP_COLUMNS = ["sale_id", "batch_id", "ingested_at", "sale_date", "region", "country", "sku",
                 "product_name", "units_sold", "revenue_usd"]
_VERSION_COLUMNS = ["sale_id", *VERSION_ORDER, "region", "revenue_usd"]


def read_feed_stream(spark: SparkSession, landing_dir: str,
                     files_per_trigger: int = 1) -> DataFrame:
    """Stream the delivered files of ``landing_dir`` with the declared schema."""
    return (spark.readStream.schema(PRODUCT_SALES)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def new_versions(delivered: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The versions that delivered rows add to each sale, in order, and the ``stored`` ones that stay.

    ``_old`` has the region and revenue that a version replaces, ``_last`` marks the one that counts
    from now on, ``_known`` one that was stored before. Copies and versions older than the stored one add nothing.
    """
    rows = delivered.select(*_VERSION_COLUMNS, F.lit(False).alias("_known"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*_VERSION_COLUMNS, F.lit(True).alias("_known")))
    sale = Window.partitionBy("sale_id")
    in_order = sale.orderBy(*VERSION_ORDER, F.col("_known").desc())
    version = F.struct(*VERSION_ORDER)
    rows = (rows.withColumn("_copy", version.eqNullSafe(F.lag(version).over(in_order)))
            .withColumn("_late", F.max("_known").over(sale) & ~F.max("_known").over(in_order))
            .where(~F.col("_copy") & ~F.col("_late")).drop("_copy", "_late"))
    return (rows.withColumn("_old", F.lag(F.struct("region", "revenue_usd")).over(in_order))
            .withColumn("_last", F.lead("_known").over(in_order).isNull())
            .where(~F.col("_known") | F.col("_last")))


def totals_after_deliveries(versions: DataFrame, before: DataFrame | None) -> DataFrame:
    """Totals per region after each delivery that changes them, numbered by ``step``.

    ``versions`` come from :func:`new_versions`; ``before`` has the totals so far, which are step 1.
    """
    def change(row: str, sign: int):
        revenue = F.col(f"{row}revenue_usd")
        return F.struct(F.col(f"{row}region").alias("region"), (revenue * sign).cast(MONEY_TOTAL).alias("_revenue"),
                        F.when(revenue.isNotNull(), sign).otherwise(0).cast("long").alias("_valued"),
                        F.lit(sign).cast("long").alias("n_sales"))

    sums = ["_revenue", "_valued", "n_sales"]
    changes = versions.where(~F.col("_known")).select(*VERSION_ORDER, F.inline(F.array_compact(F.array(
        change("", 1), F.when(F.col("_old").isNotNull(), change("_old.", -1))))))
    changes = (changes.groupBy("region", *VERSION_ORDER).agg(*[F.sum(c).alias(c) for c in sums])
               .withColumn("_new", F.lit(True)))
    if before is not None:
        changes = changes.unionByName(before.select("region", *VERSION_ORDER, *sums, F.lit(False).alias("_new")))
    in_order = Window.partitionBy("region").orderBy("_new", *VERSION_ORDER)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("region", *VERSION_ORDER, F.row_number().over(in_order).alias("step"),
                          F.sum("_revenue").over(so_far).cast(MONEY_TOTAL).alias("_revenue"),
                          *[F.sum(c).over(so_far).alias(c) for c in sums[1:]])


def _last_steps(totals: DataFrame) -> DataFrame:
    """Each region's totals after the last delivery of a micro-batch."""
    last = Window.partitionBy("region").orderBy(F.col("step").desc())
    return totals.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1).drop("_n")


def run_revenue_by_region(spark: SparkSession, landing_dir: str, work_dir: str,
                          available_now: bool = True, deliveries_per_trigger: int = 1):
    """Start the region-totals query: revenue and sale count per region, a re-sent sale
    replacing its earlier version. Returns the started query.

    Each trigger takes ``deliveries_per_trigger`` files and writes the totals after each of
    their deliveries to ``work_dir/totals/epoch=<n>``. ``work_dir/versions`` keeps the version of
    each sale that counts; every trigger writes it anew, so work off a long backlog in few triggers.
    """
    made: set[int] = set()

    def folder(name: str, epoch: int) -> str:
        return f"{work_dir}/{name}/epoch={epoch}"

    def add(df: DataFrame, epoch: int) -> None:
        session = df.sparkSession
        stored = session.read.parquet(folder("versions", epoch - 1)).where("_last") if epoch else None
        before = _last_steps(session.read.parquet(folder("totals", epoch - 1))) if epoch else None
        new_versions(df, stored).write.mode("overwrite").parquet(folder("versions", epoch))
        made.add(epoch)
        versions = session.read.parquet(folder("versions", epoch))
        totals_after_deliveries(versions, before).coalesce(1).write.mode("overwrite").parquet(folder("totals", epoch))
        if epoch - 2 in made:
            remove_folder(session, folder("versions", epoch - 2))

    writer = (read_feed_stream(spark, landing_dir, deliveries_per_trigger).writeStream
              .option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(add))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The totals after the last delivery that :func:`run_revenue_by_region` took; empty before the first."""
    if not path_exists(spark, f"{work_dir}/totals"):
        return spark.createDataFrame([], "region string, revenue decimal(38,2), n_sales long")
    totals = spark.read.parquet(f"{work_dir}/totals")
    last = totals.agg(F.max("epoch")).first()[0]
    return _last_steps(totals.where(F.col("epoch") == last)).where("n_sales > 0").select(
        "region", F.when(F.col("_valued") > 0, F.col("_revenue")).cast("decimal(38,2)").alias("revenue"), "n_sales")


def run_sale_dedup(spark: SparkSession, landing_dir: str, work_dir: str,
                   available_now: bool = True, deliveries_per_trigger: int = 1):
    """Start the dedup query: each sale is passed on once, as first delivered, to ``work_dir/sales``.

    The sales passed on by earlier triggers are the ones not to pass on again. A trigger that is
    repeated after a stop writes the same rows to the same folder. Returns the started query.
    """
    def pass_on(df: DataFrame, epoch: int) -> None:
        session, sales = df.sparkSession, f"{work_dir}/sales"
        new = first_versions(df.select(*DEDUP_COLUMNS))
        if epoch:
            passed = session.read.parquet(sales).where(F.col("epoch") < epoch)
            new = new.join(passed.select("sale_id"), "sale_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{sales}/epoch={epoch}")

    writer = (read_feed_stream(spark, landing_dir, deliveries_per_trigger).writeStream
              .option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(pass_on))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_dedup_sink(spark: SparkSession, work_dir: str) -> DataFrame:
    """Sales passed on by :func:`run_sale_dedup` so far."""
    if not path_exists(spark, f"{work_dir}/sales"):
        return spark.createDataFrame([], PRODUCT_SALES).select(*DEDUP_COLUMNS)
    return spark.read.parquet(f"{work_dir}/sales").select(*DEDUP_COLUMNS)
