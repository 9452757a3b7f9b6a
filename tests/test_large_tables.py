"""Work that must not outgrow the tables: sizes of parts, lengths of runs, and what is shuffled."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revlens.operators import latest_versions, parts
from revlens.plans import adjustments, loading, maintained, quality, repair
from revlens.sources.schemas import PRODUCT_SALES, TABLES
from revlens.streaming import read_dedup_sink, run_revenue_by_region, run_sale_dedup


def sale(**values):
    return tuple(values.get(f.name) for f in PRODUCT_SALES.fields)


def delivered(sale_id, batch, **values):
    return sale(**{"sale_id": sale_id, "batch_id": batch, "ingested_at": dt.datetime(2024, 1, batch), "order_ref": "o",
                   "store_code": "S-DE-1", "region": "N", "sale_date": dt.date(2024, 1, 1), "revenue_usd": Decimal(batch), **values})


@pytest.fixture
def feed(spark, tmp_path):
    """Sale 1 comes in three deliveries and leaves the year with the last; sale 2 moves to another region."""
    rows = [delivered(1, 1), delivered(1, 2), delivered(1, 2), delivered(1, 3, sale_date=dt.date(2023, 1, 1)),
            delivered(2, 1), delivered(2, 3, region="S"), delivered(3, 2)]
    path = str(tmp_path / "feed")
    spark.createDataFrame(rows, PRODUCT_SALES).coalesce(1).write.parquet(path)
    return spark.read.schema(PRODUCT_SALES).parquet(path)


def test_runs_of_a_backlog_grow_with_what_is_loaded():
    runs = list(loading.growing_runs(list(range(37_500)), 500))
    assert [x for run in runs for x in run] == list(range(37_500))
    assert len(runs[0]) == 500 and len(runs) <= 6


def test_totals_of_a_backlog_take_few_commits(spark, feed, tmp_path):
    target = str(tmp_path / "totals")
    assert maintained.load_totals(spark, feed, target, at_once=1) == 3
    assert spark.read.parquet(f"{target}/_loaded").select("loaded_at").distinct().count() == 2


def test_large_feeds_are_cut_into_parts_by_size(spark, feed, monkeypatch):
    corrections = spark.createDataFrame([], TABLES["sale_adjustments"])
    reports = [latest_versions, quality.duplicate_delivery_report, lambda f: adjustments.sale_version_history(f, corrections)]
    expected = [sorted(map(str, report(feed).collect())) for report in reports]
    monkeypatch.setattr(parts, "PART_BYTES", parts.stored_bytes(feed) // 20)
    for report, rows in zip(reports, expected, strict=True):
        assert report(feed).rdd.getNumPartitions() >= 20
        assert sorted(map(str, report(feed).collect())) == rows


def test_keyed_table_picks_versions_as_it_is_written(spark, feed, tmp_path):
    loading.write_keyed_table(feed, str(tmp_path / "keyed"))
    found = loading.read_keyed(spark, str(tmp_path / "keyed")).select("sale_id", "revenue_usd").collect()
    assert sorted(map(tuple, found)) == [(1, 3), (2, 3), (3, 2)]


def test_feed_of_a_year_leaves_out_sales_that_left_it(feed):
    latest = latest_versions(loading.feed_of_year(feed, 2024)).collect()
    assert {r.sale_id: r.store_code for r in latest} == {1: None, 2: "S-DE-1", 3: "S-DE-1"}


def test_repair_finds_store_countries_without_a_shuffle(spark, feed):
    countries = spark.createDataFrame([("DE", "Germany", "Europe", [])], "iso2 string, country_name string, region string, aliases array<string>")
    catalog = spark.createDataFrame([], TABLES["product_catalog"])
    repaired = repair.repair_sales(feed, catalog, countries)
    assert "hashpartitioning(store_code" not in repaired._jdf.queryExecution().executedPlan().toString()
    assert {(r.country, r.region) for r in repaired.collect()} == {("Germany", "Europe")}


def test_streams_take_many_deliveries_at_once(spark, feed, tmp_path):
    landing = feed.inputFiles()[0].rpartition("/")[0]
    run_sale_dedup(spark, landing, str(tmp_path / "first"), deliveries_per_trigger=9).awaitTermination()
    passed = read_dedup_sink(spark, str(tmp_path / "first")).select("sale_id", "batch_id").collect()
    assert sorted(map(tuple, passed)) == [(1, 1), (2, 1), (3, 2)]

    run_revenue_by_region(spark, landing, str(tmp_path / "totals"), deliveries_per_trigger=9).awaitTermination()
    totals = spark.read.parquet(str(tmp_path / "totals" / "totals")).select("region", "batch_id", "_revenue", "n_sales").collect()
    assert sorted(map(tuple, totals)) == [("N", 1, 2, 2), ("N", 2, 5, 3), ("N", 3, 5, 2), ("S", 3, 3, 1)]
