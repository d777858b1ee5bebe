"""Readers for the raw export tables and CSV files, and the file sinks."""

from sesong.sources.tables import ExportTables, read_table, read_tables, register_view, scan_view

__all__ = ["ExportTables", "read_table", "read_tables", "register_view", "scan_view"]
