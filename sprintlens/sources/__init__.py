"""Readers for the tracker tables, raw export lines and CSV files."""

from sprintlens.sources.tables import read_table, table_path
from sprintlens.sources.tracker import typed_samples

__all__ = ["read_table", "table_path", "typed_samples"]
