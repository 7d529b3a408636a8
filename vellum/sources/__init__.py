"""Readers and writers: declared-schema scans, partitioned sinks, JDBC."""

from vellum.sources.tables import (
    PRODUCTS_SCHEMA,
    PURCHASES_SCHEMA,
    read_csv_declared,
    read_products,
    read_purchases,
    read_table,
)

__all__ = [
    "PRODUCTS_SCHEMA",
    "PURCHASES_SCHEMA",
    "read_csv_declared",
    "read_products",
    "read_purchases",
    "read_table",
]
