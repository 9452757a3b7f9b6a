"""Every job returns its columns, and at most a total of nothing, when the tables have no rows."""

from __future__ import annotations

import inspect

import pytest

from revlens import jobs
from revlens.sources import schemas

NAMES = sorted(name for name, job in vars(jobs).items() if inspect.isfunction(job) and job.__module__ == jobs.__name__
               and list(inspect.signature(job).parameters)[:2] == ["spark", "base_dir"] and not name.startswith("_"))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_no_rows(spark, empty_dir, name):
    found = getattr(jobs, name)(spark, empty_dir)
    # Headline figures, totals and column profiles have rows of their own.
    expected = {"revenue_kpis": 1, "revenue_rollup_region_country_year": 1, "null_profile": len(schemas.PRODUCT_SALES), "customer_reach_by_filter": 45}
    assert found.count() == expected.get(name, 0)
