"""Grouped revenue and report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import total


def _as_cols(keys: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def revenue_by(df: DataFrame, keys: str | Column | Sequence[str | Column],
               **aggregates: Column) -> DataFrame:
    """Group by ``keys`` and compute named aggregates (default ``revenue=total()``).

    NULL keys form one group, as in SQL ``GROUP BY``. The aggregation runs as
    partial (map-side) and final steps, so a hot key is combined before the
    shuffle.
    """
    if not aggregates:
        aggregates = {"revenue": total()}
    return df.groupBy(*_as_cols(keys)).agg(*[c.alias(n) for n, c in aggregates.items()])


def sort_key(column: str, ascending: bool) -> Column:
    """Sort direction with NULL treated as the largest value.

    Descending puts NULL first and ascending puts it last, matching the
    reports' convention that a NULL total ranks above any number.
    """
    c = F.col(column)
    return c.asc_nulls_last() if ascending else c.desc_nulls_first()


def ordered(df: DataFrame, by: str, ascending: bool = False,
            then: Sequence[str] = ()) -> DataFrame:
    """Sort on one column, then on ``then`` ascending to make ties repeatable."""
    return df.orderBy(sort_key(by, ascending), *[F.col(c).asc_nulls_last() for c in then])
