"""Money rules: exact means, rounding half away from zero, overflow, empty input."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import mean, mean_money, money
from revlens.plans import insights, reports

SCHEMA = T.StructType([T.StructField("region", T.StringType()),
                       T.StructField("revenue_usd", T.DecimalType(18, 2))])


def test_rounded_mean_uses_exact_division(spark):
    df = spark.range(20001).select(
        F.lit("R").alias("region"),
        F.when(F.col("id") < 10000, F.lit(D("0.01"))).otherwise(F.lit(D("0.00")))
         .cast("decimal(18,2)").alias("revenue_usd"))
    row = df.agg(mean_money().alias("m"), F.round(F.avg("revenue_usd"), 2).alias("avg")).first()
    assert row["m"] == D("0.00")
    assert row["avg"] == D("0.01")


def test_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", D("0.01")), ("a", D("0.00")), ("b", D("-0.01")),
                                ("b", D("0.00"))], SCHEMA)
    out = dict(df.groupBy("region").agg(mean_money().alias("m")).collect())
    assert out == {"a": D("0.01"), "b": D("-0.01")}


def test_unrounded_mean_is_double(spark):
    df = spark.createDataFrame([("a", D("1.00")), ("a", D("2.00")), ("a", None)], SCHEMA)
    assert df.agg(mean().alias("m")).first()["m"] == pytest.approx(1.5)


def test_money_precision_limit(spark):
    df = spark.createDataFrame([("a", D("9999999999999999.99"))], SCHEMA)
    big = df.select((F.col("revenue_usd") * 1000).alias("x"))
    assert big.select(money("x")).first()[0] == D("9999999999999999990.00")
    with pytest.raises(Exception):
        big.select(money("x", precision=12)).collect()


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("product_name", F.lit(None).cast("string")) \
        .withColumn("country", F.lit(None).cast("string"))
    assert reports.total_revenue_by_region(empty).count() == 0
    kpi = insights.revenue_kpis(empty).collect()
    assert len(kpi) == 1
    assert kpi[0]["revenue"] is None and kpi[0]["average"] is None and kpi[0]["n_sales"] == 0
