"""Top-N and bottom-N, globally and per group, with SQL ``RANK`` tie rules.

``top_n`` keeps at most ``n`` rows and cuts through ties (SQL ``LIMIT``);
Catalyst turns the sort-and-limit into ``TakeOrderedAndProject``, so no full
sort happens. ``top_n_per_group`` keeps every row whose rank is at most
``n``; a filter on a rank window lets Catalyst add ``WindowGroupLimit`` so each
map task forwards at most the top rows of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.aggregate import revenue_by, sort_key


def top_n(df: DataFrame, by: str, n: int, ascending: bool = False,
          then: Sequence[str] = ()) -> DataFrame:
    """The ``n`` first rows by ``by`` (NULL counted largest); ties are cut."""
    return df.orderBy(sort_key(by, ascending), *[F.col(c).asc_nulls_last() for c in then]).limit(n)


def rank_within(df: DataFrame, group: str | Sequence[str], by: str,
                ascending: bool = False, name: str = "rnk") -> DataFrame:
    """Add ``RANK()`` of ``by`` inside each group: ties share a rank, gaps follow."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(sort_key(by, ascending))
    return df.withColumn(name, F.rank().over(w))


def top_n_per_group(df: DataFrame, group: str | Sequence[str], item: str | Sequence[str],
                    n: int, ascending: bool = False, value: str = "revenue",
                    keep_rank: str | None = None) -> DataFrame:
    """Total revenue per (group, item), then the items ranked ``<= n`` in each group.

    A group may return more than ``n`` rows when totals tie. The ranking uses
    the unrounded total.
    """
    groups = [group] if isinstance(group, str) else list(group)
    items = [item] if isinstance(item, str) else list(item)
    totals = revenue_by(df, groups + items)
    ranked = rank_within(totals, groups, value, ascending, name="_rank").where(F.col("_rank") <= n)
    if keep_rank:
        return ranked.withColumnRenamed("_rank", keep_rank)
    return ranked.drop("_rank")
