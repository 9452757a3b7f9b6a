"""Random small inputs (with NULLs, ties and repeated keys) checked against
plain-Python versions of version picking and ranked top-N."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.operators import latest_versions, top_n_per_group

T0 = dt.datetime(2024, 1, 1)

regions = st.sampled_from(["North", "South", None])
products = st.sampled_from(["a", "b", "c", "d", None])
amounts = st.one_of(st.none(), st.integers(-300, 300).map(lambda c: D(c) / 100))
lines = st.lists(st.tuples(regions, products, amounts), min_size=0, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_top(rows, n):
    totals = {}
    for region, product, amount in rows:
        key = (region, product)
        totals.setdefault(key, None)
        if amount is not None:
            totals[key] = (totals[key] or D(0)) + amount
    out = set()
    for (region, product), total in totals.items():
        peers = [t for (r, _), t in totals.items() if r == region]
        # NULL totals rank above every number and tie with each other.
        above = sum(1 for t in peers if (t is None and total is not None)
                    or (t is not None and total is not None and t > total))
        if above + 1 <= n:
            out.add((region, product, total))
    return out


@SETTINGS
@given(rows=lines, n=st.integers(1, 3))
def test_top_n_per_group_matches_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, "region string, product_name string, revenue_usd decimal(18,2)")
    got = {tuple(r) for r in top_n_per_group(df, "region", "product_name", n).select(
        "region", "product_name", "revenue").collect()}
    assert got == brute_top(rows, n)


versions = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 3), st.integers(1, 4), amounts),
                    min_size=0, max_size=40)


@SETTINGS
@given(rows=versions)
def test_latest_version_matches_brute_force(spark, rows):
    # Rows equal in (sale, delivery) must be copies: derive the value from them.
    feed = []
    for sale, hours, batch, _ in rows:
        value = D(sale * 100 + batch) / 100
        feed.append((sale, batch, T0 + dt.timedelta(hours=hours), value))
    df = spark.createDataFrame(feed, "sale_id long, batch_id long, ingested_at timestamp, "
                                     "revenue_usd decimal(18,2)")
    got = {(r["sale_id"], r["batch_id"], r["ingested_at"]) for r in latest_versions(df).collect()}
    best = {}
    for sale, batch, at, _ in feed:
        if sale not in best or (at, batch) > best[sale]:
            best[sale] = (at, batch)
    assert got == {(s, b, at) for s, (at, b) in best.items()}
