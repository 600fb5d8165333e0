"""Readers and writers: catalog tables, JDBC sources and Parquet folders."""

from sensorslots.sources.tables import (
    catalog_scan,
    folder_exists,
    jdbc_scan,
    parquet_sink,
    qualified_name,
    read_input,
    read_table,
    table_sink,
)

__all__ = [
    "catalog_scan",
    "folder_exists",
    "jdbc_scan",
    "parquet_sink",
    "qualified_name",
    "read_input",
    "read_table",
    "table_sink",
]
