"""Small lookup tables: country spellings, product catalogue, category codes.

The catalogue is keyed by ``sku`` and the category codes by ``category_id``
(each value once), so joins on those keys never multiply sales rows. Country
spellings are de-duplicated here, because an alias could repeat another
country's spelling.

They are fixed-size dimensions (tens to a few hundred rows). Joins against
them are left to Catalyst, whose size estimate from the Parquet footers
keeps them under the broadcast threshold, so the large sales side is never
shuffled for them. If a lookup ever outgrew the threshold, Spark would fall
back to a shuffle join on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import country_key
from revlens.sources import schemas
from revlens.sources.tables import SchemaMismatch, check_columns, read_table


def country_spellings(country_map: DataFrame) -> DataFrame:
    """One row per matching key: every canonical name and alias, trimmed and
    lower-cased (accents kept), with its canonical ``country_name`` and ``region``.
    """
    names = F.array_union(F.array(F.col("country_name")),
                          F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    keyed = (country_map
             .select(F.explode(names).alias("_spelling"), "country_name", "region")
             .select(country_key("_spelling").alias("country_key"),
                     F.struct("country_name", "region").alias("_match")))
    # Should two countries share a spelling, the alphabetically first wins,
    # so the choice is the same on every run.
    return (keyed.groupBy("country_key").agg(F.min("_match").alias("_match"))
            .select("country_key", "_match.country_name", "_match.region"))


def attach_country(df: DataFrame, country_map: DataFrame, column: str = "country",
                   name_as: str = "country_name", region_as: str = "map_region") -> DataFrame:
    """Left-join the canonical country and region for each stored spelling."""
    spellings = country_spellings(country_map).select(
        "country_key", F.col("country_name").alias(name_as), F.col("region").alias(region_as))
    return (df.withColumn("_country_key", country_key(column))
              .join(spellings, F.col("_country_key") == spellings["country_key"], "left")
              .drop("_country_key", "country_key"))


def load_lookup(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: T.StructType = schemas.CATEGORY_CODES) -> DataFrame:
    """Read an id-to-label lookup and refuse malformed input.

    The file must carry the declared columns with the declared types (for
    CSV: a header naming them, and values that parse). The first column is
    the id; the load fails if an id is NULL or repeats. The check is one small
    aggregate; on success the lookup comes back as a typed DataFrame.
    """
    id_col = schema.fields[0].name
    if fmt == "csv":
        df = (spark.read.schema(schema)
              .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
              .csv(path))
    else:
        stored = spark.read.format(fmt).load(path).schema
        check_columns(stored, schema)
        extra = [f.name for f in stored.fields
                 if f.name.lower() not in {d.name.lower() for d in schema.fields}]
        if extra:
            raise SchemaMismatch(f"unexpected columns {extra}")
        df = read_table(spark, path, schema, fmt=fmt, check=False)
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count(id_col).alias("ids"),
                   F.count_distinct(id_col).alias("distinct_ids")).first()
    if stats["ids"] != stats["rows"]:
        raise ValueError(f"{path}: {stats['rows'] - stats['ids']} rows without {id_col}")
    if stats["distinct_ids"] != stats["ids"]:
        raise ValueError(f"{path}: {id_col} repeats")
    return df
