"""Choosing one version of each sale from a feed that re-delivers rows.

The feed sends some sales again in later deliveries, sometimes with amended
revenue, and repeats some lines inside one delivery as exact copies. Each
report therefore works on one version per ``sale_id``: by default the most
recent delivery (latest ``ingested_at``, then highest ``batch_id``).

Plan shape: ``row_number() = 1`` over ``sale_id`` lets Catalyst insert a
partial ``WindowGroupLimit`` before the shuffle, so every map task already
keeps just one row per sale it has seen; a sale that repeats many times costs
one shuffled row per task, not one per copy. Large tables are first shuffled
into parts of bounded size, so that no task sorts more as they grow. Only the columns the caller
later uses travel through the shuffle (column pruning reaches the scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.parts import in_parts

VERSION_ORDER = ("ingested_at", "batch_id")


def pick_version(df: DataFrame, key: str | Sequence[str] = "sale_id",
                 order: Sequence[str] = VERSION_ORDER, latest: bool = True, placed: bool = False) -> DataFrame:
    """One row per ``key``: the greatest (``latest``) or least row by ``order``.

    Rows tied on every ``order`` column must be identical copies; which of them
    is kept then does not matter. ``placed`` rows already have those of a key together.
    """
    keys = [key] if isinstance(key, str) else list(key)
    sort = [F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    rows = df if placed else in_parts(df, *keys)
    return (rows.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def latest_versions(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Each sale in its most recent delivered version, all columns as stored."""
    return pick_version(df, key, VERSION_ORDER, latest=True)


def first_versions(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Each sale as first delivered (earliest ``ingested_at``, then lowest ``batch_id``)."""
    return pick_version(df, key, VERSION_ORDER, latest=False)
