"""Sources and sinks: declared schemas, table scans, validated loads, JDBC, safe writes."""

from ebbtide.sources.schemas import SCHEMAS
from ebbtide.sources.sinks import (
    UnsafeDestination,
    append_partitioned,
    assert_safe_destination,
    committed_tables,
    write_archive_run,
    write_new,
    write_tables,
)
from ebbtide.sources.tables import SchemaMismatch, Tables, jdbc_ranges, load_validated, read_declared, table_scan, validate_key

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "Tables",
    "UnsafeDestination",
    "append_partitioned",
    "assert_safe_destination",
    "committed_tables",
    "jdbc_ranges",
    "load_validated",
    "read_declared",
    "table_scan",
    "validate_key",
    "write_archive_run",
    "write_new",
    "write_tables",
]
