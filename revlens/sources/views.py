"""SQL access: register the tables as temporary views for ``spark.sql``.

Analysts who keep their reports as SQL statements can run them on Spark
against the same tables the DataFrame reports use. ``sales`` is the view to
report on: every sale once, in its latest delivered version. Spark SQL
accepts the usual dashboard idioms (``::NUMERIC(12,2)`` casts, ``ILIKE``,
``EXTRACT(YEAR FROM CURRENT_DATE)``, ``RANK() OVER``), and Catalyst plans the
statements exactly like the DataFrame reports.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from revlens.operators.dedup import latest_versions
from revlens.sources.tables import load_sales_feed, load_table

LOOKUP_VIEWS = ("feed_batches", "sale_adjustments", "product_catalog", "country_map",
                "category_codes")


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register ``product_sales`` (raw feed), ``sales`` (latest versions) and the
    lookup tables found below ``base_dir`` as temporary views; returns their names."""
    feed = load_sales_feed(spark, base_dir)
    feed.createOrReplaceTempView("product_sales")
    latest_versions(feed).createOrReplaceTempView("sales")
    names = ["product_sales", "sales"]
    for name in LOOKUP_VIEWS:
        load_table(spark, base_dir, name).createOrReplaceTempView(name)
        names.append(name)
    return names
