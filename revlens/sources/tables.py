"""Readers for the feed tables, always with a declared schema.

``load_table`` reads one table stored as ``<base_dir>/<name>.parquet`` (a file
or a folder of files); ``read_table`` reads any path in any file format.
Before applying the declared schema the reader compares it with the schema
stored in the files, so a renamed or retyped column fails the load instead of
silently turning into NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources import schemas


class SchemaMismatch(ValueError):
    """The stored columns do not match the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        return check_columns(stored, declared, raise_error=False)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, timestamps) and isinstance(stored, timestamps):
        return True
    return stored == declared


def _castable(stored: T.DataType, declared: T.DataType) -> bool:
    simple = (T.NumericType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)
    return isinstance(stored, simple) and isinstance(declared, simple)


def check_columns(stored: T.StructType, declared: T.StructType, raise_error: bool = True,
                  allow_casts: bool = False) -> bool:
    """True when every declared column is stored with the declared type.

    With ``allow_casts`` a numeric or string column that Spark can cast to the
    declared type is accepted too (for sources such as database tables that
    store money as another decimal or as text).
    """
    found = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name.lower() not in found:
            problems.append(f"missing column {field.name}")
        elif allow_casts and _castable(found[field.name.lower()], field.dataType):
            continue
        elif not _same_type(found[field.name.lower()], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name.lower()].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems and raise_error:
        raise SchemaMismatch("; ".join(problems))
    return not problems


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", check: bool = True) -> DataFrame:
    """Read ``path`` with ``schema``; for self-describing formats check it first."""
    if check and fmt in ("parquet", "orc"):
        stored = spark.read.format(fmt).load(path).schema
        check_columns(stored, schema)
        found = {f.name.lower(): f.dataType for f in stored.fields}
        if any(found[f.name.lower()] != f.dataType for f in schema.fields):
            # A compatible but different stored type (such as a timestamp
            # without time zone) is read as stored and cast, not mis-read.
            df = spark.read.format(fmt).load(path)
            return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.format(fmt).schema(schema).load(path)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` below ``base_dir`` with its declared schema."""
    return read_table(spark, table_path(base_dir, name), schemas.TABLES[name])


def load_sales(spark: SparkSession, source: str, fmt: str = "parquet",
               schema: T.StructType = schemas.PRODUCT_SALES) -> DataFrame:
    """Read a sales table from a path (any file format) or a catalog table name.

    A name without a slash is a catalog table (``sales``, ``db.sales``) if the catalog has it.

    The result always has the declared column names and types; a catalog
    table is cast to them, a path is read with them.
    """
    if "/" not in source and ("." not in source or spark.catalog.tableExists(source)):
        df = spark.table(source)
    elif fmt in ("parquet", "orc"):
        df = spark.read.format(fmt).load(source)
    else:
        return read_table(spark, source, schema, fmt=fmt)
    return with_calendar(df, schema)


def with_calendar(df: DataFrame, schema: T.StructType = schemas.PRODUCT_SALES) -> DataFrame:
    """Cast to ``schema``; derive ``year`` and ``quarter`` from ``sale_date`` only
    when the source has no such columns (stored values are trusted as keyed)."""
    present = {c.lower() for c in df.columns}
    if "sale_date" in present:
        if "year" not in present:
            df = df.withColumn("year", F.year("sale_date"))
        if "quarter" not in present:
            df = df.withColumn("quarter",
                               F.concat(F.lit("Q"), F.quarter("sale_date").cast("string")))
    check_columns(df.schema, schema, allow_casts=True)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ``product_sales`` lines, every delivery and copy included."""
    return load_table(spark, base_dir, "product_sales")
