"""Loading the raw feed into the curated sales table.

* :func:`curate_rows` validates the latest version of each sale and
  standardises country, region, year and quarter; failing rows carry reason
  codes for the quarantine.
* :func:`write_curated` writes the curated table (partitioned by year) and the
  quarantine in one pass; a re-run replaces them rather than adding to them.
* :func:`rebuild_year` replaces one year's partition and leaves the others.
* :func:`load_batches` merges deliveries one after another into a table
  keyed by ``sale_id``, recording each delivery after its merge commits so a
  stopped run resumes at the first unrecorded one.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import quarter_label
from revlens.session import shared_dir
from revlens.operators.dedup import VERSION_ORDER, latest_versions, pick_version
from revlens.operators.parts import together
from revlens.sources.lookups import attach_country
from revlens.sources.ranged_table import path_exists, read_ranges, remove_replaced, replace_ranges
from revlens.sources.schemas import PRODUCT_SALES

SALES_COLUMNS = [f.name for f in PRODUCT_SALES.fields]

#: Reason codes of quarantined rows, in the order they are checked.
QUARANTINE_REASONS = ("missing_date", "missing_revenue", "missing_sku", "unknown_sku",
                      "unknown_country")


def _checked(latest: DataFrame, catalog: DataFrame, country_map: DataFrame) -> DataFrame:
    skus = catalog.select(F.col("sku").alias("_catalog_sku"))
    rows = (attach_country(latest, country_map, name_as="_canon_country",
                           region_as="_canon_region")
            .join(skus, F.col("sku") == F.col("_catalog_sku"), "left"))
    checks = {
        "missing_date": F.col("sale_date").isNull(),
        "missing_revenue": F.col("revenue_usd").isNull(),
        "missing_sku": F.col("sku").isNull(),
        "unknown_sku": F.col("sku").isNotNull() & F.col("_catalog_sku").isNull(),
        "unknown_country": F.col("_canon_country").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]))
    return rows.withColumn("reasons", reasons)


def curate_rows(feed: DataFrame, catalog: DataFrame, country_map: DataFrame) -> DataFrame:
    """The latest delivered version of each sale with its ``reasons`` for quarantine.

    Rows without reasons are good and carry the canonical country and region,
    and year and quarter recomputed from ``sale_date``; quarantined rows keep
    their stored values. A sale whose latest version is bad is quarantined; an
    older good version does not stand in for it.
    """
    checked = _checked(latest_versions(feed), catalog, country_map)
    good = F.size("reasons") == 0
    standard = {
        "region": F.col("_canon_region"),
        "country": F.col("_canon_country"),
        "year": F.year("sale_date"),
        "quarter": quarter_label("sale_date"),
    }
    return checked.select(
        *[F.when(good, standard[c]).otherwise(F.col(c)).alias(c) if c in standard else F.col(c)
          for c in SALES_COLUMNS],
        "reasons")


def curate(feed: DataFrame, catalog: DataFrame, country_map: DataFrame
           ) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantine)`` views of :func:`curate_rows`."""
    rows = curate_rows(feed, catalog, country_map)
    good = rows.where(F.size("reasons") == 0).select(*SALES_COLUMNS)
    bad = rows.where(F.size("reasons") > 0)
    return good, bad


def standardized_revenue_by_region_year(good: DataFrame) -> DataFrame:
    """Revenue and sale count per canonical region and calendar year of the
    curated (validated, standardised) sales: the cleaned counterpart of the
    region-year report on the raw feed."""
    return (good.groupBy("region", "year")
            .agg(F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("n_sales"))
            .orderBy(F.col("revenue").desc_nulls_first(), "region", "year"))


def write_curated(rows: DataFrame, target_dir: str) -> dict[str, str]:
    """Write the curated sales and the quarantine in one pass over the feed.

    ``rows`` comes from :func:`curate_rows`. One write, partitioned by
    ``status`` and ``year``, yields ``target_dir/status=curated`` (the curated
    table, partitioned by year) and ``target_dir/status=quarantine`` (rows
    with their reason codes), so the version pick over the feed runs once.
    The write replaces ``target_dir``; running the load again replaces rather
    than duplicates.
    """
    status = F.when(F.size("reasons") == 0, F.lit("curated")).otherwise(F.lit("quarantine"))
    (rows.withColumn("status", status)
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("status", "year").parquet(target_dir))
    return {"sales": os.path.join(target_dir, "status=curated"),
            "quarantine": os.path.join(target_dir, "status=quarantine")}


def write_latest_sales(feed: DataFrame, path: str) -> None:
    """Store the latest version of every sale once, partitioned by year.

    Dashboards that refresh many reports read this table instead of picking
    versions from the raw feed for every report; on it, region filters reach
    the Parquet scan and year filters prune partitions.
    """
    (latest_versions(feed).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(path))


def read_curated(spark: SparkSession, sales_path: str) -> DataFrame:
    """The curated sales table with the declared column order and types; empty if no row was good."""
    if not path_exists(spark, sales_path):
        return spark.createDataFrame([], PRODUCT_SALES)
    return spark.read.schema(PRODUCT_SALES).parquet(sales_path).select(*SALES_COLUMNS)


def feed_of_year(feed: DataFrame, year: int) -> DataFrame:
    """``feed`` for work on the sales of one year.

    Rows dated otherwise keep only what tells that they are a sale's latest version, so a
    sale that has left the year stays out and the rest of its row is not moved about.
    """
    dated = F.year("sale_date") == year
    return feed.select(*[F.col(c) if c in ("sale_id", *VERSION_ORDER) else F.when(dated, F.col(c)).alias(c)
                         for c in SALES_COLUMNS])


def rebuild_year(good: DataFrame, sales_path: str, year: int) -> DataFrame:
    """Replace the ``year`` partition of the curated table with freshly curated rows.

    Only the folder of that year is overwritten, also when the year has no valid
    rows any more. Running it again writes the same partition again.
    """
    rows = good.where(F.col("year") == F.lit(year))
    rows.drop("year").write.mode("overwrite").parquet(os.path.join(sales_path, f"year={year}"))
    return rows


# --- batch-at-a-time loading ------------------------------------------------

#: Width of the ``sale_id`` ranges the merged table is partitioned by.
DEFAULT_RANGE_WIDTH = 1_000_000
#: Files that a range is written in; as many tasks can work on it.
RANGE_SLICES = 8
#: Deliveries merged by the first commit of a backlog. Sale ids do not follow delivery time, so nearly
#: every merge rewrites most ranges; merging in long runs keeps the work close to the backlog's size.
BATCHES_PER_COMMIT = 500


def pending_batches(spark: SparkSession, batches: DataFrame, target_dir: str) -> list[int]:
    """Deliveries not yet recorded as loaded, in load order (delivered_at, batch_id).

    Only the ids of pending deliveries reach the driver, one small row each.
    """
    todo = batches.select("batch_id", "delivered_at")
    log = os.path.join(target_dir, "_loaded")
    if path_exists(spark, log):
        todo = todo.join(spark.read.parquet(log).select("batch_id"), "batch_id", "left_anti")
    return [r["batch_id"] for r in todo.orderBy("delivered_at", "batch_id").collect()]


def merge_batch(spark: SparkSession, feed: DataFrame, batch_id: int | list[int], target_dir: str,
                range_width: int = DEFAULT_RANGE_WIDTH) -> str:
    """Merge one delivery, or a run of consecutive ones, into ``target_dir/data``.

    Rows replace stored rows with the same ``sale_id``; exact copies inside a
    delivery count once. For a run of deliveries (given in load order) the
    row of the latest delivery wins, exactly as if they were merged one by
    one. Only the ``sale_id`` ranges the rows touch are read and rewritten, and
    readers see all of the merge or none. Returns the id of the commit.
    """
    run = [batch_id] if isinstance(batch_id, int) else list(batch_id)
    # Load position of each delivery in the run; at most len(run) rows.
    order = spark.createDataFrame([(int(b), i) for i, b in enumerate(run)], "batch_id long, _load_pos int")
    incoming = (feed.join(F.broadcast(order), "batch_id")
                .select(*SALES_COLUMNS, F.floor(F.col("sale_id") / range_width).cast("long").alias("sale_range"), "_load_pos"))
    touched = spark.createDataFrame(incoming.select("sale_range").distinct().collect(), "sale_range long")
    stored = read_ranges(spark, target_dir, touched)
    rows = incoming if stored is None else incoming.unionByName(stored.withColumn("_load_pos", F.lit(-1)))
    # Rows of a range are brought together once, for the choice of versions and for the write.
    latest = Window.partitionBy("sale_range", "_slice", "sale_id").orderBy(F.col("_load_pos").desc())
    merged = (by_range(rows).withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
              .drop("_n", "_load_pos", "_slice"))
    return replace_ranges(merged, target_dir, touched, placed=True)


def by_range(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """``rows`` with those of a sale together, each ``sale_range`` in a few slices (``_slice``) that tasks share.

    Rows placed ``like`` another table can be joined with it where they lie.
    """
    return together(rows.withColumn("_slice", F.pmod("sale_id", F.lit(RANGE_SLICES))), "sale_range", "_slice", like=like)


def growing_runs(pending: list[int], first: int) -> Iterator[list[int]]:
    """``pending`` in runs, the first of ``first`` deliveries, each later one twice as long as all before it.

    Every run rewrites most of what is stored. As runs grow with the table, all of them together
    write little more than its final size, however long the backlog is.
    """
    start = 0
    while start < len(pending):
        end = start + max(1, first, 2 * start)
        yield pending[start:end]
        start = end


def record_batches(spark: SparkSession, target_dir: str, batch_ids: list[int]) -> None:
    """Durably note that ``batch_ids`` have been merged (one small file per commit)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    log = spark.createDataFrame([(int(b), now) for b in batch_ids],
                                "batch_id long, loaded_at timestamp")
    log.coalesce(1).write.mode("append").parquet(os.path.join(target_dir, "_loaded"))


def load_batches(spark: SparkSession, feed: DataFrame, batches: DataFrame, target_dir: str,
                 range_width: int = DEFAULT_RANGE_WIDTH,
                 batches_per_commit: int = BATCHES_PER_COMMIT) -> int:
    """Merge every unrecorded delivery of ``batches`` in load order.

    Deliveries are recorded only after their merge has committed; on start the
    recorded ones are skipped. If a run stops between a merge and its record,
    the next run merges those deliveries again, which leaves the table as it
    was. The first commit merges ``batches_per_commit`` consecutive deliveries, later
    ones more (see :func:`growing_runs`; same final table, less to rewrite). Data that this run
    wrote and replaced again is removed. Returns the number of deliveries loaded in this run.
    """
    shared_dir(spark)
    pending = pending_batches(spark, batches, target_dir)
    made: list[str] = []
    for run in growing_runs(pending, int(batches_per_commit)):
        made.append(merge_batch(spark, feed, run if len(run) > 1 else run[0], target_dir, range_width))
        record_batches(spark, target_dir, run)
        made = remove_replaced(spark, target_dir, made)
    return len(pending)


def write_keyed_table(rows: DataFrame, target_dir: str,
                      range_width: int = DEFAULT_RANGE_WIDTH) -> None:
    """Write the latest version of each sale in ``rows`` as a table partitioned by ``sale_id`` range,
    ready for :func:`upsert_adjustments`: ``original_revenue_usd`` records the
    delivered revenue, ``adjustment_id`` and ``adjusted_at`` the correction applied (none yet)."""
    ranged = by_range(rows.withColumn("sale_range", F.floor(F.col("sale_id") / range_width).cast("long")))
    # Rows that do not tell their delivery are one per sale already.
    if set(VERSION_ORDER) <= set(rows.columns):
        ranged = pick_version(ranged, ["sale_range", "_slice", "sale_id"], placed=True)
    replace_ranges(
        ranged.drop("_slice")
        .withColumn("original_revenue_usd", F.col("revenue_usd"))
        .withColumn("adjustment_id", F.lit(None).cast("bigint"))
        .withColumn("adjusted_at", F.lit(None).cast("timestamp")), target_dir, placed=True)


def upsert_adjustments(spark: SparkSession, adjustments: DataFrame, target_dir: str,
                       range_width: int = DEFAULT_RANGE_WIDTH) -> int:
    """Apply the winning correction of each sale to the keyed table in ``target_dir``.

    The table is one written by :func:`write_keyed_table`. Voided sales are
    deleted; other corrected sales get ``revenue_usd`` set to the correction's
    value and ``adjustment_id`` to its id; ``original_revenue_usd`` keeps the
    delivered value. Corrections for sales the table does not hold are
    ignored, and so is one older than the correction a sale already has. Only the
    ``sale_id`` ranges with corrections are rewritten. Running it again with the
    same corrections leaves the table unchanged.
    Returns the number of ranges rewritten.
    """
    shared_dir(spark)
    winners = (pick_version(adjustments, "sale_id", ("adjusted_at", "adjustment_id"))
               .select("sale_id", F.col("adjustment_id").alias("_id"),
                       F.col("adjusted_at").alias("_at"), "kind", "new_revenue_usd",
                       F.floor(F.col("sale_id") / range_width).cast("long").alias("sale_range"))).checkpoint()
    ranges = winners.select("sale_range").distinct()
    stored = read_ranges(spark, target_dir, ranges)
    if stored is None:
        return 0
    # Both sides lie by range before the join, and so do its rows for the write.
    joined = by_range(stored).join(by_range(winners, like=stored), ["sale_range", "_slice", "sale_id"], "left")
    newer = F.col("adjusted_at").isNull() | (
        F.struct("_at", "_id") > F.struct("adjusted_at", "adjustment_id"))
    corrected = F.col("_id").isNotNull() & newer
    updated = (joined.withColumn("_corrected", corrected)
               .where(~F.col("_corrected") | (F.col("kind") != "void"))
               .withColumns({name: F.when(F.col("_corrected"), F.col(value)).otherwise(F.col(name))
                             for name, value in (("revenue_usd", "new_revenue_usd"), ("adjustment_id", "_id"),
                                                 ("adjusted_at", "_at"))})
               .drop("_slice", "_id", "_at", "kind", "new_revenue_usd", "_corrected"))
    replace_ranges(updated, target_dir, ranges, placed=True)
    return ranges.count()


def read_keyed(spark: SparkSession, target_dir: str) -> DataFrame:
    """Sales of a table that :func:`write_keyed_table` began, with the correction applied to each."""
    columns = ("sale_id long, original_revenue_usd decimal(18,2), revenue_usd decimal(18,2), "
               "adjustment_id long, adjusted_at timestamp")
    empty = spark.createDataFrame([], columns)
    rows = read_ranges(spark, target_dir)
    return empty if rows is None else rows.select(empty.columns)


def read_loaded(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged table: one row per loaded ``sale_id``, columns as stored."""
    rows = read_ranges(spark, target_dir)
    return spark.createDataFrame([], PRODUCT_SALES) if rows is None else rows.select(*SALES_COLUMNS)


def latest_loaded_rows(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """What :func:`load_batches` produces, stated declaratively: per sale, its
    row from the last delivery in load order, for deliveries listed in ``batches``."""
    order = batches.select("batch_id", "delivered_at")
    w = Window.partitionBy("sale_id").orderBy(F.col("delivered_at").desc(), F.col("batch_id").desc())
    return (feed.join(order, "batch_id")
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*SALES_COLUMNS))
