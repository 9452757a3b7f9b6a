"""Market gaps, name patterns, parts of growth and turning points on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from revlens.plans import growth


def money(value):
    return None if value is None else Decimal(str(value))


def test_gaps_cover_pairs_without_sales(spark):
    countries = spark.createDataFrame([("Germany", "DE", "Europe", ["Deutschland"]), ("France", "FR", "Europe", None)],
                                      "country_name string, iso2 string, region string, aliases array<string>")
    catalog = spark.createDataFrame([("a", "Phone"), ("b", "Book")], "sku string, family string")
    rows = [("deutschland ", "a", 2024, 30), ("Germany", "b", 2024, 10), ("France", "a", 2024, 60), ("France", "a", 2024, None),
            ("France", "b", 2023, 500), ("Nowhere", "b", 2024, 500), ("France", "z", 2024, 500)]
    sales = spark.createDataFrame([(c, s, y, money(r)) for c, s, y, r in rows],
                                  "country string, sku string, year int, revenue_usd decimal(18,2)")
    found = sorted(tuple(r) for r in growth.market_gaps_by_family(sales, catalog, countries).collect())
    assert found == [("France", "Book", Decimal(0), 6.0, 0.0), ("France", "Phone", Decimal(60), 54.0, pytest.approx(60 / 54)),
                     ("Germany", "Book", Decimal(10), 4.0, 2.5), ("Germany", "Phone", Decimal(30), 36.0, pytest.approx(30 / 36))]
    assert growth.market_gaps_by_family(sales, catalog, countries, year=1999).count() == 0


def test_name_patterns(spark):
    rows = [("Buds 2", 2023, 5), ("buds", 2023, 7), ("Buds\n2", 2023, None), ("100% a_b", 2024, 1), ("1000 aXb", 2024, 2), (None, None, 9)]
    sales = spark.createDataFrame([(n, y, money(r)) for n, y, r in rows], "product_name string, year int, revenue_usd decimal(18,2)")

    def found(*patterns, **options):
        out = growth.revenue_by_name_pattern(sales, patterns, **options).collect()
        assert len(out) == 3 * len(set(patterns))
        return {(r.pattern, r.year): (r.n_sales, r.revenue, r.average) for r in out if r.n_sales}

    assert found("Buds_2", "Buds_2", "none") == {("Buds_2", 2023): (2, Decimal(5), 5.0)}
    assert found("%") == {("%", 2023): (3, Decimal(12), 6.0), ("%", 2024): (2, Decimal(3), 1.5)}
    assert found("BUDS%", ignore_case=True) == {("BUDS%", 2023): (3, Decimal(12), 6.0)}
    assert found(r"100\% a\_b", r"\B\uds 2") == {(r"100\% a\_b", 2024): (1, Decimal(1), 1.0), (r"\B\uds 2", 2023): (1, Decimal(5), 5.0)}


def test_parts_of_growth_add_up(spark):
    rows = [("N", 2022, "a", 100, 10), ("N", 2023, "a", 240, 20), ("N", 2022, "b", 50, 10), ("N", 2023, "b", 50.01, 3),
            ("N", 2023, "new", 7, 1), ("N", 2022, "gone", 9, 1), ("N", 2023, "back", -5, -1), ("N", 2022, "back", 5, 1),
            ("N", 2025, "a", 1, 1), (None, 2022, None, 10, 3), (None, 2023, None, 11, 3), ("N", None, "a", 1, 1)]
    sales = spark.createDataFrame([(g, y, s, money(r), u) for g, y, s, r, u in rows],
                                  "region string, year int, sku string, revenue_usd decimal(18,2), units_sold int")
    out = growth.growth_price_volume_mix(sales).collect()
    assert {(r.region, r.year) for r in out} == {("N", 2023), (None, 2023)}
    effects = {r.sku: tuple(map(float, (r.growth, r.price_effect, r.volume_effect, r.mix_effect, r.range_effect))) for r in out}
    # Both skus that go on sold 20 units before and 23 after.
    assert effects == {"a": (140, 40, 15, 85, 0), "b": (0.01, 35.01, 7.5, -42.5, 0), "new": (7, 0, 0, 0, 7), "gone": (-9, 0, 0, 0, -9),
                       "back": (-10, 0, 0, 0, -10), None: (1, 1, 0, 0, 0)}


def all_splits(n, least):
    yield (0,)
    def further(begins):
        for begin in range(begins[-1] + least, n - least + 1):
            yield (*begins, begin)
            yield from further((*begins, begin))
    yield from further((0,))


def test_turning_points_match_trying_every_split():
    pick = random.Random(3)
    for _ in range(60):
        n, least = pick.randint(1, 14), pick.randint(2, 4)
        y = np.array([pick.choice((0, 5, 10, 40)) + pick.choice((0, 3)) * i for i in range(n)], float)
        spread = ((y - y.mean()) ** 2).sum()

        def cost(begins):
            total = 0.0
            for a, b in zip(begins, (*begins[1:], n), strict=True):
                x = np.arange(a, b)
                line = np.polyval(np.polyfit(x, y[a:b], 1), x) if b - a > 1 else y[a:b]
                total += ((y[a:b] - line) ** 2).sum() + 0.1 * spread
            return total

        costs = {begins: cost(begins) for begins in all_splits(n, least)}
        lowest = min(costs.values())
        best = min((len(b), b) for b, c in costs.items() if c <= lowest * (1 + 1e-9) + 1e-9)[1]
        assert tuple(a for a, _, _ in growth.trend_runs(y, least)) == best, (y, least)


def test_turning_points_fill_empty_months(spark):
    day = dt.date
    rows = [("N", "p", day(2022, 1, 5), 10), ("N", "p", day(2022, 1, 6), None), ("N", "p", day(2022, 4, 1), 40), (None, "q", day(2023, 5, 5), None),
            ("N", "p", None, 9)]
    sales = spark.createDataFrame([(g, p, d, money(r)) for g, p, d, r in rows],
                                  "region string, product_name string, sale_date date, revenue_usd decimal(18,2)")
    found = {(r.kind, r.name): tuple(r)[2:] for r in growth.revenue_turning_points(sales).collect()}
    slope = pytest.approx(np.polyfit(range(4), [10, 0, 0, 40], 1)[0])
    assert found == {("region", "N"): (day(2022, 1, 1), day(2022, 4, 1), Decimal(50), slope),
                     ("product", "p"): (day(2022, 1, 1), day(2022, 4, 1), Decimal(50), slope),
                     ("region", None): (day(2023, 5, 1), day(2023, 5, 1), Decimal(0), 0.0),
                     ("product", "q"): (day(2023, 5, 1), day(2023, 5, 1), Decimal(0), 0.0)}
