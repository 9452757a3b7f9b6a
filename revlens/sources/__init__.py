"""Schemas and readers for the sale feed, its lookups and the star-schema tables."""

from revlens.sources.schemas import TABLES
from revlens.sources.tables import (
    SchemaMismatch, check_columns, load_sales, load_sales_feed, load_table, read_table, table_path,
)

__all__ = ["TABLES", "SchemaMismatch", "check_columns", "load_sales", "load_sales_feed", "load_table",
           "read_table", "table_path"]
