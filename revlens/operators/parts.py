"""Shuffles whose parts stay small however large the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Stored bytes that one part should hold. Rows take some twenty times as much memory while they are sorted.
PART_BYTES = 4 << 20
#: Files whose sizes are looked up; more are taken to be as large on average.
FILES_SIZED = 200


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; 0 for none."""
    spark, files = df.sparkSession, df.inputFiles()
    sized = files[:: max(1, len(files) // FILES_SIZED)]
    total = 0
    for name in sized:
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        total += path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return total * len(files) // len(sized) if sized else 0


def _parts(df: DataFrame) -> int:
    """Parts for the size of the files that ``df`` reads; 0 if the session's number will do."""
    parts = stored_bytes(df) // PART_BYTES
    return parts if parts > df.sparkSession.sparkContext.defaultParallelism else 0


def together(df: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """``df`` shuffled so that rows with equal ``keys`` share a part; in as many parts as ``like``, if given."""
    parts = _parts(df if like is None else like)
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def in_parts(df: DataFrame, *keys: str) -> DataFrame:
    """Large tables shuffled as by :func:`together`; small ones as they are, for the next step to shuffle."""
    parts = _parts(df)
    return df.repartition(parts, *keys) if parts else df
