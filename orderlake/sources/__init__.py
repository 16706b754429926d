"""Sources: table scans, document schemas and the ERP extract reader."""

from orderlake.sources.tables import EXTRACT_TABLES, ExtractTables, table_path, table_scan

__all__ = ["EXTRACT_TABLES", "ExtractTables", "table_path", "table_scan"]
