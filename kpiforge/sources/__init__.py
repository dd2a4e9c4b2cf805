"""Readers with declared schemas and writers for marts and extracts."""

from kpiforge.sources.tables import SCHEMAS, read_table, table_path
from kpiforge.sources.sinks import write_table, write_csv_extract

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table", "write_csv_extract"]
