"""The strict lookup loader refuses malformed input."""

from __future__ import annotations

import os
import tempfile

import pytest

from revlens.sources import SchemaMismatch, load_table
from revlens.sources.lookups import attach_country, country_spellings, load_lookup


def write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="revlens-lookup-")
    path = os.path.join(folder, "lookup.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_good_csv_loads(spark):
    path = write("category_id,category_name\n1,Film & Animation\n2,Autos & Vehicles\n10,Music")
    assert sorted(tuple(r) for r in load_lookup(spark, path, fmt="csv").collect()) == [
        (1, "Film & Animation"), (2, "Autos & Vehicles"), (10, "Music")]


def test_repeated_labels_are_fine(spark):
    path = write("category_id,category_name\n23,Comedy\n34,Comedy")
    assert load_lookup(spark, path, fmt="csv").count() == 2


@pytest.mark.parametrize("text", [
    "id,name\n1,Music",
    "category_id,category_name\nx,Music",
    "category_id,category_name\n1,Music\n1,Comedy",
    "category_id,category_name\n,Music",
])
def test_bad_csv_fails(spark, text):
    with pytest.raises(Exception):
        load_lookup(spark, write(text), fmt="csv").collect()


def test_parquet_with_wrong_type_fails(spark):
    folder = tempfile.mkdtemp(prefix="revlens-lookup-")
    path = os.path.join(folder, "codes.parquet")
    spark.createDataFrame([("1", "Music")], "category_id string, category_name string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_lookup(spark, path)


def test_parquet_with_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="revlens-lookup-")
    path = os.path.join(folder, "codes.parquet")
    spark.createDataFrame([(1,)], "category_id int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_lookup(spark, path)


def test_country_spellings_match_after_trim_and_case(spark, sf001):
    cmap = load_table(spark, sf001, "country_map")
    keys = {r["country_key"]: r["country_name"] for r in country_spellings(cmap).collect()}
    assert keys["deutschland"] == "Germany"
    probe = spark.createDataFrame([(" GERMANY ",), ("Atlantis",), (None,)], "country string")
    out = {r["country"]: r["country_name"] for r in attach_country(probe, cmap).collect()}
    assert out == {" GERMANY ": "Germany", "Atlantis": None, None: None}


def test_feed_reader_refuses_a_renamed_column(spark, sf001, tmp_path):
    from revlens.sources import read_table
    from revlens.sources.schemas import PRODUCT_SALES
    path = str(tmp_path / "renamed.parquet")
    spark.read.parquet(sf001 + "/product_sales.parquet").limit(10) \
        .withColumnRenamed("revenue_usd", "revenue").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, PRODUCT_SALES)


def test_feed_reader_refuses_a_retyped_column(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from revlens.sources import read_table
    from revlens.sources.schemas import PRODUCT_SALES
    path = str(tmp_path / "retyped.parquet")
    spark.read.parquet(sf001 + "/product_sales.parquet").limit(10) \
        .withColumn("revenue_usd", F.col("revenue_usd").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, PRODUCT_SALES)
