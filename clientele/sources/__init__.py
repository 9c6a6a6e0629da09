"""Readers and writers: Parquet tables, the legacy text export, JDBC and report files."""

from clientele.sources.tables import (
    CANONICAL_COLUMNS,
    LINE_SCHEMA,
    read_table,
    read_sheet_lines,
    write_lines_by_sheet,
)
from clientele.sources.legacy import conform_legacy, LEGACY_COLUMN_MAP
from clientele.sources.export import export_table

__all__ = [
    "CANONICAL_COLUMNS",
    "LINE_SCHEMA",
    "read_table",
    "read_sheet_lines",
    "write_lines_by_sheet",
    "conform_legacy",
    "LEGACY_COLUMN_MAP",
    "export_table",
]
