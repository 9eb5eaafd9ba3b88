"""Readers for the raw shop tables and writers for produced tables."""

from basketflow.sources.raw import (
    RAW_SCHEMAS,
    RAW_TABLES,
    MissingInputError,
    RawTables,
    raw_row_counts,
    read_raw,
    read_raw_table,
)
from basketflow.sources.sinks import table_path, write_record, write_table
from basketflow.sources.versions import TableVersions

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "MissingInputError",
    "RawTables",
    "TableVersions",
    "raw_row_counts",
    "read_raw",
    "read_raw_table",
    "table_path",
    "write_record",
    "write_table",
]
