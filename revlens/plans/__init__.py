"""Reports and jobs. Each module groups related ones; see :mod:`revlens.jobs`."""

import os

_HERE = os.path.dirname(__file__)


def report_sql(name: str) -> str:
    """Text of the plain-SQL statement of report ``name``, kept beside its code.

    The statements restate each report over the raw tables in portable SQL
    (tested with DuckDB). The test suite runs them next to the Spark version
    and compares the results.
    """
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def report_sql_names() -> list[str]:
    """Names of the reports that have a plain-SQL statement."""
    folder = os.path.join(_HERE, "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
