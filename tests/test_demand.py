"""Demand forecasts: known seasons and launch curves, odd rows, and months held out of the test tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from revlens import jobs
from revlens.plans import demand
from revlens.sources import load_table

SALES = "sku string, region string, sale_date date, units_sold int"
CATALOG = "sku string, product_name string, launch_date date"


def test_shape_is_found_again():
    season = np.array([1, 1, 1, 1, 1, 1, 0.5, 0.5, 1, 1, 1, 2.0])
    curve = np.array([0.5, 2, 3, 3, 2, *[1.5] * 7, 1])
    units = {(launch, month): 1e6 * (launch + 13) * season[month % 12] * curve[min(month - launch, 12)]
             for launch in range(-12, 30, 3) for month in range(max(launch, 0), 36)}
    found = demand.demand_shape(units, 0, 35)
    assert found.season == pytest.approx(season / season.mean(), rel=0.01)
    assert found.curve == pytest.approx(curve, rel=0.01)


def test_steady_sales_go_on_and_odd_rows_are_borne(spark):
    catalog = spark.createDataFrame([("A-1", "Lamp", dt.date(2020, 1, 1)), ("A-2", "Lamp", dt.date(2020, 5, 1)),
                                     ("B", "Desk", dt.date(2030, 1, 1))], CATALOG)
    rows = [(sku, region, dt.date(2022 + m // 12, m % 12 + 1, 9), 500)
            for m in range(24) for sku, region in (("a-1", "North"), ("A-2", "north "))]
    odd = [("A-1", None, dt.date(2022, 1, 1), 9), (None, "North", dt.date(2022, 1, 1), 9), ("A-1", "North", None, 9),
           ("A-1", "North", dt.date(2024, 1, 1), 10**6), ("none", "North", dt.date(2022, 1, 1), 9),
           ("B", "South", dt.date(2023, 12, 1), -4), ("A-1", "South", dt.date(2023, 12, 1), None)]
    sales = spark.createDataFrame(rows + odd, SALES)
    found = demand.product_demand_forecast(sales, catalog, dt.date(2023, 12, 5), months=14).collect()
    lamps = sorted((r.month, r.expected_units, r.units_year_before) for r in found if (r.product_name, r.region) == ("Lamp", "North"))
    assert [r[0] for r in lamps] == [dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(14)]
    assert [r[1] for r in lamps] == pytest.approx([1000] * 14, rel=0.02)
    assert [r[2] for r in lamps] == [1000] * 12 + [None] * 2
    assert {(r.product_name, r.region) for r in found} == {("Lamp", "North"), ("Lamp", "South"), ("Desk", "South")}
    assert all(r.expected_units >= 0 for r in found)
    assert demand.product_demand_forecast(sales.limit(0), catalog, dt.date(2023, 12, 5)).count() == 0


@pytest.mark.parametrize("as_of", [dt.date(2023, 12, 31), dt.date(2024, 6, 30)])
def test_held_out_months_beat_repeating_the_last_month_or_year(spark, sf001, as_of):
    sales, catalog = jobs.latest_sales(spark, sf001), load_table(spark, sf001, "product_catalog")
    end = as_of.year * 12 + as_of.month - 1
    sold = {}
    for r in demand._monthly_units(sales, catalog, end + 6).collect():
        sold[r.product_name, r.region, r.month] = r.units
    errors = np.zeros(3)
    for r in demand.product_demand_forecast(sales, catalog, as_of).collect():
        true = sold.get((r.product_name, r.region, r.month.year * 12 + r.month.month - 1), 0)
        last = sold.get((r.product_name, r.region, end), 0)
        errors += np.abs(np.array([r.expected_units, last, r.units_year_before]) - true)
    assert errors[0] < 0.85 * min(errors[1:]), errors
