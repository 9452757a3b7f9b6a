"""Tables that are kept over several runs: published, repaired, totalled by delivery, keyed by sale."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import loading, maintained, publishing, repair
from revlens.sources import load_sales_feed, load_table
from revlens.sources.ranged_table import read_beside, read_ranges, remove_replaced, replace_ranges
from revlens.sources.schemas import PRODUCT_SALES
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_publishing_again_replaces_the_table(spark, tmp_path):
    one = spark.createDataFrame([(1, "a")], "n int, s string")
    first = publishing.publish_table(one, "desk_db.numbers", str(tmp_path / "1"))
    assert rows(first) == [(1, "a")]
    publishing.publish_table(one.unionByName(one), "desk_db.numbers", str(tmp_path / "2"))
    assert rows(spark.table("desk_db.numbers")) == [(1, "a"), (1, "a")]
    publishing.publish_table(one.limit(0), "desk_db.numbers", str(tmp_path / "3"))
    assert spark.sql("SELECT * FROM desk_db.numbers").count() == 0
    with pytest.raises(ValueError, match="other columns"):
        publishing.publish_table(one.select("n"), "desk_db.numbers", str(tmp_path / "4"))
    with pytest.raises(ValueError, match="database"):
        publishing.publish_table(one, "numbers", str(tmp_path / "5"))


def sale(**values):
    return tuple(values.get(f.name) for f in PRODUCT_SALES.fields)


def test_repairs_restore_what_other_columns_tell(spark, tmp_path):
    countries = spark.createDataFrame([("Germany", "DE", "Europe", ["Deutschland"]), ("France", "FR", "Europe", None)],
                                      "country_name string, iso2 string, region string, aliases array<string>")
    catalog = spark.createDataFrame([("AB-1", "Phone 1", "Smartphone", 3)], "sku string, product_name string, category string, category_id int")
    day = dt.date(2023, 8, 9)
    right = dict(order_ref="o", store_code="DE-1", sale_date=day, year=2023, quarter="Q3", region="Europe", country="Germany", sku="AB-1",
                 product_name="Phone 1", category="Smartphone", category_id=3, units_sold=2, unit_price_usd=Decimal(10), revenue_usd=Decimal(19))
    feed = spark.createDataFrame([
        sale(sale_id=1, **right),
        sale(sale_id=2, **right | dict(sku=" ab-1", product_name=None, category_id=9, country="deutschland", region="europe ", year=None, quarter="q3",
                                       revenue_usd=Decimal("-1999.50"))),
        sale(sale_id=3, **right | dict(store_code="WEB-FR", country="Atlantis", revenue_usd=Decimal(2001))),
        sale(sale_id=4, **right | dict(store_code="XX", country=None, region="r", sku="zz", sale_date=None, units_sold=None, revenue_usd=Decimal(9999)))],
        PRODUCT_SALES)
    target = str(tmp_path / "repaired")
    repair.write_repaired(repair.repair_sales(feed, catalog, countries), target)
    found = {r.sale_id: r for r in repair.read_repaired(spark, target).collect()}
    assert found[1].repaired == [] and found[4].repaired == [] and found[4].revenue_usd == 9999
    assert found[2].repaired == ["category_id", "country", "product_name", "quarter", "region", "revenue_usd", "sku", "year"]
    assert (found[2].revenue_usd, found[2].sku, found[2].year, found[2].region) == (Decimal("-20.00"), "AB-1", 2023, "Europe")
    assert found[3].repaired == ["country"] and found[3].country == "France" and found[3].revenue_usd == 2001
    log = rows(repair.read_changes(spark, target).where("column IN ('country', 'year')"))
    assert log == [(2, "country", "deutschland", "Germany"), (2, "year", None, "2023"), (3, "country", "Atlantis", "France")]


def test_repairing_twice_changes_nothing(spark):
    base = data_dir("odd")
    lookups = load_table(spark, base, "product_catalog"), load_table(spark, base, "country_map")
    once = repair.repair_sales(jobs.latest_sales(spark, base), *lookups)
    assert once.where("size(changes) > 0").count() > 0
    assert repair.repair_sales(once.drop("changes"), *lookups).where("size(changes) > 0").count() == 0


def fresh_totals(feed: DataFrame) -> list[tuple]:
    from revlens.operators import latest_versions

    return rows(latest_versions(feed).groupBy("region", "year", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("revenue_usd").cast("decimal(38,2)"), F.count(F.lit(1))))


def test_totals_follow_deliveries_in_any_order(spark, tmp_path):
    """Re-sent, moved, repeated and valueless sales of a few ranges, each delivery loaded on its own."""
    pick = random.Random(9)
    feed = []
    for batch in range(1, 7):
        at = dt.datetime(2024, 1, batch)
        for i in pick.sample(range(30), 9):
            line = sale(sale_id=i, batch_id=batch, ingested_at=at, region=pick.choice(["N", "S", None]), year=pick.choice([2023, None]),
                        sale_date=pick.choice([dt.date(2023, 1, 9), dt.date(2023, 2, 1), None]), revenue_usd=pick.choice([None, Decimal(i), Decimal(-3)]))
            feed += [line] * pick.choice([1, 1, 2])
    table = spark.createDataFrame(feed, PRODUCT_SALES)
    target = str(tmp_path / "totals")
    seen = []
    for batch in (3, 1, 3, 6, 2, 5, 4):
        seen.append(batch)
        maintained.add_deliveries(spark, table.where(F.col("batch_id") == batch), target, range_width=10)
        assert rows(maintained.read_totals(spark, target)) == fresh_totals(table.where(F.col("batch_id").isin(seen)))


def test_loading_totals_resumes_and_reads_only_new_deliveries(spark, tmp_path):
    feed, target = load_sales_feed(spark, data_dir("sf0.001")), str(tmp_path / "totals")
    early = feed.where("ingested_at < '2024-01-01'").where("batch_id IS NOT NULL")
    first = maintained.load_totals(spark, early, target, at_once=9)
    assert rows(maintained.read_totals(spark, target)) == fresh_totals(early)
    # The rows of deliveries already loaded are gone; the totals do not need them.
    later = feed.join(early.select("batch_id").distinct(), "batch_id", "left_anti").select(feed.columns)
    second = maintained.load_totals(spark, later, target)
    assert first + second == feed.select("batch_id").distinct().count()
    assert rows(maintained.read_totals(spark, target)) == fresh_totals(feed)
    assert maintained.load_totals(spark, feed, target) == 0


@pytest.fixture
def keyed(spark, tmp_path):
    target = str(tmp_path / "keyed")
    first = replace_ranges(spark.createDataFrame([(1, 0), (11, 1)], "sale_id long, sale_range long"), target)
    return target, first


def change(spark, sale_id, sale_range):
    return (spark.createDataFrame([(sale_id, sale_range)], "sale_id long, sale_range long"),
            spark.createDataFrame([(sale_range,)], "sale_range long"))


def test_a_stop_while_publishing_does_not_block_later_changes(spark, keyed):
    target, _ = keyed
    # What a run leaves that stops while it writes the list of its version.
    os.makedirs(f"{target}/versions/2-cstopped/_temporary")
    for sale_id, sale_range in ((2, 0), (12, 1)):
        replaced, touched = change(spark, sale_id, sale_range)
        replace_ranges(replaced, target, touched)
    assert set(rows(read_ranges(spark, target))) == {(2, 0), (12, 1)}


def test_only_listed_folders_are_read_and_replaced_ones_removed(spark, keyed):
    target, first = keyed
    made = [first]
    for sale_id in (2, 3, 4):
        replaced, touched = change(spark, sale_id, 0)
        made.append(replace_ranges(replaced, target, touched, beside={"sizes": replaced.select("sale_id")}))
    files = read_ranges(spark, target).inputFiles()
    assert {name.split("commit=")[1].split("/")[0] for name in files} == {made[0], made[3]}
    # The last two versions stay readable; the first commit still holds a range.
    assert remove_replaced(spark, target, made) == [made[0], made[2], made[3]]
    assert not os.path.exists(f"{target}/data/commit={made[1]}")
    assert set(rows(read_ranges(spark, target))) == {(4, 0), (11, 1)} and rows(read_beside(spark, target, "sizes")) == [(4,)]


def test_curated_table_without_good_rows_is_empty(spark, tmp_path):
    base = data_dir("sf0.001")
    bad = loading.curate_rows(load_sales_feed(spark, base), load_table(spark, base, "product_catalog"),
                              load_table(spark, base, "country_map")).where("size(reasons) > 0")
    paths = loading.write_curated(bad, str(tmp_path / "curated"))
    found = loading.read_curated(spark, paths["sales"])
    assert found.count() == 0 and found.columns == loading.SALES_COLUMNS


def test_history_without_void_periods(spark):
    from revlens.plans.adjustments import sale_version_history

    def at(day):
        return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)

    feed = spark.createDataFrame([sale(sale_id=1, batch_id=b, ingested_at=at(d), region=r, revenue_usd=Decimal(v))
                                  for b, d, r, v in ((1, 2, "N", 5), (1, 2, "N", 5), (2, 6, "S", 6))], PRODUCT_SALES)
    fixes = spark.createDataFrame([(10, 1, at(1), "refund", Decimal(1)), (11, 1, at(4), "void", None), (12, 1, at(8), "price_fix", None), (13, 9, at(8), "refund", None)],
                                  "adjustment_id long, sale_id long, adjusted_at timestamp, kind string, new_revenue_usd decimal(18,2)")
    found = sale_version_history(feed, fixes).select(F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "batch_id", "adjustment_id", "region", "revenue_usd")
    assert rows(found) == [(2, 4, 1, 10, "N", Decimal(1)), (8, None, 2, 12, "S", None)]
