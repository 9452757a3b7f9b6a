"""A table keyed by ``sale_id`` that changes one range of ids at a time, and never by half.

Every change writes its ranges to a new folder ``data/commit=<id>``, then publishes a new
version: a small list of which commit holds each range. Readers open the folders that the latest
complete list names and no others, so a change that stops before publishing leaves the table as
it was, whenever it stops, and a range whose rows have all gone is simply no longer listed.

A commit may bring small tables that belong to it, such as totals kept up to date with the
rows. They change together with the rows.

One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system; other failures are raised."""
    found, files = _path(spark, path)
    return files.exists(found)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run made."""
    folder, files = _path(spark, path)
    files.delete(folder, True)


def _versions(spark: SparkSession, target_dir: str) -> list[str]:
    """Names of the complete versions, ``<number>-<commit>``, oldest first."""
    folder, files = _path(spark, f"{target_dir}/versions")
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    complete = [name for name in names if path_exists(spark, f"{target_dir}/versions/{name}/_SUCCESS")]
    return sorted(complete, key=lambda name: (int(name.partition("-")[0]), name))


def _ranges(spark: SparkSession, target_dir: str, back: int = 0) -> DataFrame:
    """``commit`` and ``sale_range`` of the latest version, or one further ``back``; no rows for none."""
    versions = _versions(spark, target_dir)
    if len(versions) <= back:
        return spark.createDataFrame([], "commit string, sale_range long")
    return spark.read.parquet(f"{target_dir}/versions/{versions[-1 - back]}")


def read_ranges(spark: SparkSession, target_dir: str, touched: DataFrame | None = None) -> DataFrame | None:
    """The table, or its rows in the ``touched`` ranges; None if it has no rows there.

    The driver receives one name per range; only files of those ranges are listed and read.
    """
    listed = _ranges(spark, target_dir)
    if touched is not None:
        listed = listed.join(touched, "sale_range", "left_semi")
    folders = [f"{target_dir}/data/commit={row.commit}/sale_range={row.sale_range}" for row in listed.collect()]
    if not folders:
        return None
    rows = spark.read.option("basePath", f"{target_dir}/data").parquet(*folders)
    return rows.withColumn("sale_range", F.col("sale_range").cast("long")).drop("commit")


def replace_ranges(rows: DataFrame, target_dir: str, touched: DataFrame | None = None,
                   beside: Mapping[str, DataFrame] | None = None, placed: bool = False) -> str:
    """Publish a version in which ``rows`` stand for the ``touched`` ranges, or for the whole table.

    ``beside`` has small tables by name, which :func:`read_beside` finds from then on. ``placed`` rows
    are already together by range and are not shuffled again. Returns the commit's id.
    """
    spark = rows.sparkSession
    versions, commit = _versions(spark, target_dir), f"c{uuid.uuid4().hex}"
    folder = f"{target_dir}/data/commit={commit}"
    (rows if placed else rows.repartition("sale_range")).write.partitionBy("sale_range").parquet(folder)
    for name, table in (beside or {}).items():
        table.write.parquet(f"{target_dir}/{name}/{commit}")
    listed = (spark.read.schema(rows.schema).parquet(folder).select("sale_range").distinct()
              .select(F.lit(commit).alias("commit"), F.col("sale_range").cast("long").alias("sale_range")))
    if touched is not None:
        listed = listed.unionByName(_ranges(spark, target_dir).join(touched, "sale_range", "left_anti"))
    number = int(versions[-1].partition("-")[0]) + 1 if versions else 1
    listed.coalesce(1).write.parquet(f"{target_dir}/versions/{number}-{commit}")
    return commit


def read_beside(spark: SparkSession, target_dir: str, name: str) -> DataFrame | None:
    """The small table ``name`` of the latest version; None for a new table."""
    versions = _versions(spark, target_dir)
    return spark.read.parquet(f"{target_dir}/{name}/{versions[-1].partition('-')[2]}") if versions else None


def remove_replaced(spark: SparkSession, target_dir: str, made: Iterable[str]) -> list[str]:
    """Remove the data of those of the commits ``made`` that neither of the last two versions lists.

    Pass only ids that :func:`replace_ranges` returned in the same run. Returns the ones that stay.
    """
    listed = _ranges(spark, target_dir).unionByName(_ranges(spark, target_dir, back=1))
    used = {row.commit for row in listed.select("commit").distinct().collect()}
    for commit in set(made) - used:
        remove_folder(spark, f"{target_dir}/data/commit={commit}")
    return [commit for commit in made if commit in used]
