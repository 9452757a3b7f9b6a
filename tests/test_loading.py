"""Curated-table loading: validation and quarantine, year rebuild, and the
resumable batch-at-a-time merge (stop and restart gives the same table)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.plans import loading
from revlens.sources import load_sales_feed, load_table
from revlens.sources.ranged_table import _ranges, read_ranges, replace_ranges
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _curate(spark, base):
    return loading.curate(load_sales_feed(spark, base),
                          load_table(spark, base, "product_catalog"),
                          load_table(spark, base, "country_map"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_curate_splits_good_and_quarantine(spark, small):
    good, bad = _curate(spark, small)
    sales = load_sales_feed(spark, small).select("sale_id").distinct().count()
    assert good.count() + bad.count() == sales
    assert good.where(F.col("year") != F.year("sale_date")).count() == 0
    reasons = {r for row in bad.select("reasons").collect() for r in row[0]}
    assert reasons <= set(loading.QUARANTINE_REASONS) and reasons
    assert bad.where(F.size("reasons") == 0).count() == 0


def _rows_of(spark, base):
    return loading.curate_rows(load_sales_feed(spark, base),
                               load_table(spark, base, "product_catalog"),
                               load_table(spark, base, "country_map"))


def test_write_is_partitioned_and_rerun_replaces(spark, small, tmp_path):
    good, bad = _curate(spark, small)
    target = str(tmp_path / "curated")
    paths = loading.write_curated(_rows_of(spark, small), target)
    assert any(p.startswith("year=") for p in os.listdir(paths["sales"]))
    first = rows(loading.read_curated(spark, paths["sales"]))
    assert first == rows(good)
    loading.write_curated(_rows_of(spark, small), target)
    assert rows(loading.read_curated(spark, paths["sales"])) == first
    quarantined = spark.read.parquet(paths["quarantine"])
    assert quarantined.count() == bad.count()
    assert quarantined.where("size(reasons) = 0").count() == 0


def test_rebuild_touches_only_one_year(spark, small, tmp_path):
    good, _ = _curate(spark, small)
    paths = loading.write_curated(_rows_of(spark, small), str(tmp_path / "curated"))
    other = os.path.join(paths["sales"], "year=2023")
    before = sorted(os.listdir(other))
    table_before = rows(loading.read_curated(spark, paths["sales"]))
    loading.rebuild_year(good, paths["sales"], 2024)
    loading.rebuild_year(good, paths["sales"], 2024)
    assert sorted(os.listdir(other)) == before
    assert rows(loading.read_curated(spark, paths["sales"])) == table_before


def test_rebuild_of_a_year_without_valid_rows_empties_it(spark, small, tmp_path):
    good, _ = _curate(spark, small)
    paths = loading.write_curated(_rows_of(spark, small), str(tmp_path / "curated"))
    loading.rebuild_year(good.where("year <> 2023"), paths["sales"], 2023)
    table = loading.read_curated(spark, paths["sales"])
    assert table.where("year = 2023").count() == 0
    assert rows(table) == rows(good.where("year <> 2023"))


def test_batch_load_resumes_after_a_stop(spark, small, tmp_path):
    feed = load_sales_feed(spark, small)
    batches = load_table(spark, small, "feed_batches")
    expected = rows(loading.latest_loaded_rows(feed, batches))

    stopped = str(tmp_path / "stopped")
    n_first = loading.load_batches(spark, feed, batches.orderBy("delivered_at", "batch_id").limit(5), stopped)
    assert n_first == 5
    assert len(loading.pending_batches(spark, batches, stopped)) == batches.count() - 5
    loading.load_batches(spark, feed, batches, stopped)
    assert loading.pending_batches(spark, batches, stopped) == []
    assert rows(loading.read_loaded(spark, stopped)) == expected
    # Nothing left to do: a further run changes nothing.
    assert loading.load_batches(spark, feed, batches, stopped) == 0
    assert rows(loading.read_loaded(spark, stopped)) == expected


def test_runs_of_deliveries_give_the_same_table(spark, small, tmp_path):
    feed = load_sales_feed(spark, small)
    batches = load_table(spark, small, "feed_batches")
    expected = rows(loading.latest_loaded_rows(feed, batches))
    target = str(tmp_path / "runs")
    first = batches.orderBy("delivered_at", "batch_id").limit(7)
    loading.load_batches(spark, feed, first, target, batches_per_commit=3)
    assert len(loading.pending_batches(spark, batches, target)) == batches.count() - 7
    loading.load_batches(spark, feed, batches, target, batches_per_commit=8)
    assert rows(loading.read_loaded(spark, target)) == expected


def test_merge_again_after_a_missing_record_is_harmless(spark, small, tmp_path):
    feed = load_sales_feed(spark, small)
    batches = load_table(spark, small, "feed_batches")
    target = str(tmp_path / "replay")
    first = loading.pending_batches(spark, batches, target)[0]
    loading.merge_batch(spark, feed, first, target)
    once = rows(loading.read_loaded(spark, target))
    loading.merge_batch(spark, feed, first, target)
    assert rows(loading.read_loaded(spark, target)) == once


def test_corrections_upsert_is_idempotent_and_local(spark, small, tmp_path):
    from revlens.operators import latest_versions
    from revlens.plans import adjustments as adj_plans

    feed = load_sales_feed(spark, small)
    corrections = load_table(spark, small, "sale_adjustments")
    latest = latest_versions(feed)
    target = str(tmp_path / "keyed")
    width = 10
    loading.write_keyed_table(latest, target, range_width=width)
    touched = {r[0] // width for r in corrections.select("sale_id").collect()}

    def commits() -> dict[int, str]:
        found = _ranges(spark, target).collect()
        return {r["sale_range"]: r["commit"] for r in found if r["sale_range"] not in touched}

    before = commits()
    assert before
    columns = ["sale_id", "original_revenue_usd", "revenue_usd", "adjustment_id"]
    loading.upsert_adjustments(spark, corrections, target, range_width=width)
    once = rows(read_ranges(spark, target).select(columns))
    assert once == rows(adj_plans.apply_sale_adjustments(latest, corrections))
    assert commits() == before

    loading.upsert_adjustments(spark, corrections, target, range_width=width)
    assert rows(read_ranges(spark, target).select(columns)) == once


def _correction(spark, *found):
    return spark.createDataFrame([(i, sale, dt.datetime(2024, 1, day), kind, value) for i, sale, day, kind, value in found],
                                 "adjustment_id long, sale_id long, adjusted_at timestamp, kind string, "
                                 "new_revenue_usd decimal(18,2)")


def test_voids_empty_a_range_and_late_older_corrections_are_ignored(spark, tmp_path):
    target = str(tmp_path / "keyed")
    sales = spark.createDataFrame([(1, Decimal(5)), (2, Decimal(6)), (11, Decimal(7))],
                                  "sale_id long, revenue_usd decimal(18,2)")
    loading.write_keyed_table(sales, target, range_width=10)
    loading.upsert_adjustments(spark, _correction(
        spark, (1, 1, 5, "void", None), (2, 2, 5, "void", None), (3, 11, 5, "refund", Decimal(3))), target, range_width=10)
    loading.upsert_adjustments(spark, _correction(spark, (4, 11, 2, "price_fix", Decimal(9))), target, range_width=10)
    assert [(r.sale_id, r.revenue_usd) for r in loading.read_keyed(spark, target).collect()] == [(11, Decimal(3))]


def test_a_change_that_stops_before_publishing_leaves_the_table(spark, tmp_path):
    target = str(tmp_path / "keyed")
    row = spark.createDataFrame([(1, 0)], "sale_id long, sale_range long")
    replace_ranges(row, target)
    row.withColumn("sale_id", F.lit(2)).write.partitionBy("sale_range").parquet(f"{target}/data/commit=cstopped")
    assert read_ranges(spark, target).collect()[0].sale_id == 1


def test_rewrite_replaces_all_years_in_a_session_with_dynamic_overwrite(spark, small, tmp_path):
    feed, path = load_sales_feed(spark, small), str(tmp_path / "latest")
    child = spark.newSession()
    child.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    feed = load_sales_feed(child, small)
    loading.write_latest_sales(feed, path)
    loading.write_latest_sales(feed.where("year = 2023"), path)
    assert {r.year for r in child.read.parquet(path).select("year").distinct().collect()} == {2023}
