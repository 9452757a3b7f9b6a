"""revlens: sales-revenue analytics on Apache Spark.

The package turns a raw, re-delivered sale-line feed into the revenue reports a
sales dashboard needs (totals and averages by period, region, country, category
and product; product-family trends; top-N rankings with ties; shares, growth and
headline figures), plus the data-quality, loading and streaming jobs that keep
the curated sales table honest.

Layout:

* ``revlens.sources``   - declared schemas and readers for the feed tables.
* ``revlens.functions`` - ``Column`` helpers (predicates, money, calendar).
* ``revlens.operators`` - reusable DataFrame -> DataFrame building blocks.
* ``revlens.plans``     - the reports and jobs, each a plain function.
* ``revlens.streaming`` - Structured Streaming versions of the feed jobs.
* ``revlens.jobs``      - one ``(spark, base_dir)`` entry per report.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
