"""Physical-plan properties that keep the reports cheap at scale."""

from __future__ import annotations

import pytest

from revlens import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_filter_applies_to_the_latest_version(spark, sf001):
    # A re-delivery may change a sale's region, so the filter must run on the
    # chosen version and cannot be pushed below the version pick.
    text = plan(jobs.region_quarterly_revenue(spark, sf001))
    assert text.index("Filter") < text.index("Window")


def test_region_filter_reaches_the_scan_of_a_stored_table(spark, sf001, tmp_path):
    from revlens.plans import loading, reports
    from revlens.sources import load_sales_feed
    path = str(tmp_path / "latest")
    loading.write_latest_sales(load_sales_feed(spark, sf001), path)
    stored = spark.read.parquet(path)
    assert stored.count() == jobs.latest_sales(spark, sf001).count()
    text = plan(reports.region_quarterly_revenue(stored, "Europe"))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Europe)]" in text
    text = plan(reports.top_products_in_year(stored, 2024))
    assert "PartitionFilters: [isnotnull(year" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(jobs.total_revenue_by_region(spark, sf001))
    assert ("ReadSchema: struct<sale_id:bigint,batch_id:bigint,ingested_at:timestamp,"
            "region:string,revenue_usd:decimal(18,2)>") in text


def test_version_pick_limits_before_the_shuffle(spark, sf001):
    text = plan(jobs.total_revenue_by_region(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_n_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.top_products_in_year(spark, sf001))


def test_rank_filter_becomes_window_group_limit(spark, sf001):
    assert plan(jobs.top_products_per_region(spark, sf001)).count("WindowGroupLimit") >= 4


@pytest.mark.parametrize("name", ["total_revenue_by_region", "sales_row_validation",
                                  "enriched_sales_view", "product_revenue_pareto",
                                  "daily_revenue_anomalies", "heavy_hitter_skus_approx"])
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_lookups_are_broadcast(spark, sf001):
    text = plan(jobs.enriched_sales_view(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 3
