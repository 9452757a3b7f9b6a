"""Revenue totals that are kept up to date as deliveries arrive.

Stored beside the totals is one short row per sale, the version that counts. A delivery is
compared with the stored rows of its own sales; what it changes is taken from the old totals
and added to the new. Earlier deliveries are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import MONEY_TOTAL
from revlens.operators.dedup import latest_versions
from revlens.plans.loading import DEFAULT_RANGE_WIDTH, growing_runs, record_batches
from revlens.session import shared_dir
from revlens.sources.ranged_table import path_exists, read_beside, read_ranges, remove_replaced, replace_ranges

KEYS = ["region", "year", "month"]
_STATE = ["sale_id", "ingested_at", "batch_id", *KEYS, "revenue_usd", "sale_range"]
#: Deliveries of a backlog whose changes are added together at first.
DELIVERIES_AT_ONCE = 25


def add_deliveries(spark: SparkSession, rows: DataFrame, target_dir: str, range_width: int = DEFAULT_RANGE_WIDTH) -> str:
    """Add the changes that delivered ``rows`` make to the totals in ``target_dir``.

    A sale counts once, with its latest version, whatever order deliveries come in. Re-sent sales replace
    their earlier revenue and move with their region, year or month; loading rows again changes
    nothing. Totals and stored versions change together or not at all. Returns the commit's id.
    """
    shared_dir(spark)
    month = F.trunc("sale_date", "month")
    incoming = (latest_versions(rows).withColumn("month", month)
                .withColumn("sale_range", F.floor(F.col("sale_id") / range_width).cast("long")).select(*_STATE).checkpoint())
    touched = incoming.select("sale_range").distinct()
    stored = read_ranges(spark, target_dir, touched)
    if stored is None:
        stored = incoming.limit(0)
    before = stored.select("sale_id", F.struct("ingested_at", "batch_id").alias("_version"), F.struct(*KEYS, "revenue_usd").alias("_old"))
    newer = F.col("_version").isNull() | (F.struct("ingested_at", "batch_id") > F.col("_version"))
    changed = incoming.join(before, "sale_id", "left").where(newer).checkpoint()

    def change(row: str, sign: int):
        value = F.col(f"{row}revenue_usd")
        return F.struct(*[F.col(f"{row}{k}").alias(k) for k in KEYS], (value * sign).cast(MONEY_TOTAL).alias("_revenue"),
                        F.when(value.isNotNull(), sign).otherwise(0).cast("long").alias("_valued"),
                        F.lit(sign).cast("long").alias("n_sales"))

    changes = changed.select(F.inline(F.array_compact(F.array(
        change("", 1), F.when(F.col("_old").isNotNull(), change("_old.", -1))))))
    totals = read_beside(spark, target_dir, "totals")
    totals = changes if totals is None else totals.unionByName(changes)
    totals = (totals.groupBy(*KEYS).agg(F.sum("_revenue").cast(MONEY_TOTAL).alias("_revenue"), F.sum("_valued").alias("_valued"),
                                        F.sum("n_sales").alias("n_sales")).where("n_sales > 0"))
    latest = stored.join(changed, "sale_id", "left_anti").unionByName(changed.select(*_STATE))
    return replace_ranges(latest, target_dir, touched, beside={"totals": totals})


def load_totals(spark: SparkSession, feed: DataFrame, target_dir: str, at_once: int = DELIVERIES_AT_ONCE,
                range_width: int = DEFAULT_RANGE_WIDTH) -> int:
    """Add every delivery of ``feed`` that ``target_dir`` does not have yet, oldest first.

    Only rows of the new deliveries are read. A run that stops continues with the first delivery not
    recorded. Of a backlog, ``at_once`` deliveries are added first, then longer runs. Returns the number added.
    """
    found = feed.groupBy("batch_id").agg(F.min("ingested_at").alias("at"))
    if path_exists(spark, f"{target_dir}/_loaded"):
        found = found.join(spark.read.parquet(f"{target_dir}/_loaded").select("batch_id"), "batch_id", "left_anti")
    pending: list[int] = [row.batch_id for row in found.orderBy("at", "batch_id").collect()]
    made: list[str] = []
    for run in growing_runs(pending, at_once):
        made.append(add_deliveries(spark, feed.where(F.col("batch_id").isin(run)), target_dir, range_width))
        record_batches(spark, target_dir, run)
        made = remove_replaced(spark, target_dir, made)
    return len(pending)


def read_totals(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored totals: revenue and number of sales per region, year and month."""
    totals = read_beside(spark, target_dir, "totals")
    if totals is None:
        return spark.createDataFrame([], "region string, year int, month date, revenue decimal(38,2), n_sales long")
    return totals.select(*KEYS, F.when(F.col("_valued") > 0, F.col("_revenue")).alias("revenue"), "n_sales")
